"""A local Spark session for all tests."""

from __future__ import annotations

import pytest

from inboxlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="inboxlens-tests", shuffle_partitions=8)
    yield session
    session.stop()
