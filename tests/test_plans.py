"""Physical plans: no Python in the row path, one exchange per aggregate key, pushed scan filters."""

from __future__ import annotations

import datetime as dt
import re

from table_checks import data_dir
from inboxlens.plans import visitors
from inboxlens.plans.context import LoadContext
from inboxlens.plans.statistics import statistics_rows
from inboxlens.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visitor_totals_stay_on_the_jvm_and_shuffle_once_on_email(spark):
    plan = plan_of(visitors.build_visitors(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert len(re.findall(r"Exchange hashpartitioning\(email#", plan)) == 1
    assert "BroadcastExchange" in plan


def test_statistics_rows_stay_on_the_jvm(spark):
    plan = plan_of(statistics_rows(LoadContext(load_tables(spark, data_dir("sf0.001")))))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_scan_is_limited_to_the_run_files(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    files = tables.files.where("file_id > 1099511627800")
    narrowed = tables.restricted_to(files)
    plan = plan_of(narrowed.rows)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(file_id", plan)
