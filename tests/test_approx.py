"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from inboxlens.plans import approx, visitors
from inboxlens.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_within_five_percent(spark, folder):
    root = data_dir(folder)
    est = {(r.year, r.month): r.approx_visitors for r in approx.approx_distinct_visitors_by_month(spark, root).collect()}
    exact = {(r.year, r.month): r.visitors for r in visitors.monthly_active_visitors(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_addresses_cover_hot_ones(spark, folder):
    root = data_dir(folder)
    est = {r.email: r.approx_share for r in approx.approx_heavy_addresses(spark, root).collect()}
    rows = load_tables(spark, root).rows
    total = rows.count()
    exact = {r.email: r["count"] / total for r in rows.groupBy("email").count().collect()}
    assert {e for e, s in exact.items() if s >= 0.01} <= set(est)
    assert all(exact[e] >= 0.005 for e in est)
    assert all(abs(est[e] - exact[e]) <= 0.001 for e in est)
