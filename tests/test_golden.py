"""The worked example: two daily runs and a late file, in parity and corrected mode."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import golden_files, write_tables
from inboxlens.sources.tables import load_tables

T = dt.datetime


@pytest.fixture(scope="module")
def golden_root(spark):
    files, rows = golden_files()
    return write_tables(spark, files, rows)


def _visitors(df):
    return {r["email"]: (r["first_visit"], r["last_visit"], r["total_visits"], r["year_visits"], r["month_visits"])
            for r in df.collect()}


def test_visitor_changes_match_the_merge(spark):
    from table_checks import data_dir
    from inboxlens.plans.visitors import upsert_visitors as upsert_job, visitor_changes

    root = data_dir("sf0.001")
    changes = visitor_changes(spark, root).collect()
    merged = {r["email"]: r for r in upsert_job(spark, root).collect()}
    stored = {r["email"] for r in load_tables(spark, root).state.collect()}
    assert changes and all(r["total_visits"] == merged[r["email"]]["total_visits"] for r in changes)
    assert all((r["change"] == "updated") == (r["email"] in stored) for r in changes)
    assert all(r["total_visits"] > (r["old_total_visits"] or 0) for r in changes)
