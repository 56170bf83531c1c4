"""The fused visitor aggregate equals the step-by-step joins-and-windows form, and is split-invariant."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from inboxlens.contract import DEFAULT_AS_OF
from inboxlens.operators.visitors import build_visitors, combine_per_file, visitors_by_joins
from inboxlens.plans.context import LoadContext
from inboxlens.sources.tables import load_tables


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fused_equals_joins_and_windows(spark, folder):
    visits = LoadContext(load_tables(spark, data_dir(folder))).visits()
    fused = build_visitors(visits, DEFAULT_AS_OF).select("email", "first_visit", "last_visit", "total_visits",
                                                          "year_visits", "month_visits")
    chained = visitors_by_joins(visits, DEFAULT_AS_OF, ["file_id", "row_no"])
    assert _rows(fused) == _rows(chained)


def test_splitting_rows_among_files_changes_nothing(spark):
    visits = LoadContext(load_tables(spark, data_dir("sf0.01"))).visits()
    whole = build_visitors(visits, DEFAULT_AS_OF)
    # Regroup the rows into made-up files by row number parity, then fold the per-file results.
    regrouped = visits.withColumn("file_id", F.col("row_no") % 2)
    folded = combine_per_file(build_visitors(regrouped, DEFAULT_AS_OF, by=("file_id",)))
    assert _rows(whole.select(*folded.columns)) == _rows(folded)


def test_month_count_differs_by_mode(spark):
    rows = spark.createDataFrame(
        [("a@m.mx", dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1), 1, 1)],
        "email string, sent_at timestamp_ntz, earliest timestamp_ntz, latest timestamp_ntz, file_id long, "
        "row_no long")
    parity = build_visitors(rows, dt.date(2025, 12, 31), "parity").first()
    corrected = build_visitors(rows, dt.date(2025, 12, 31), "corrected").first()
    assert (parity.month_visits, corrected.month_visits) == (1, 0)


def test_domain_check_drops_undeliverable_addresses(spark):
    root = data_dir("sf0.01")
    from inboxlens.plans import checks, visitors as visitor_jobs
    plain = {r.email for r in visitor_jobs.build_visitors(spark, root).collect()}
    checked = {r.email for r in visitor_jobs.build_visitors(spark, root, check_domains=True).collect()}
    undeliverable = {r.email for r in checks.email_domain_check(spark, root).where("NOT deliverable").collect()}
    assert checked == plain - undeliverable
    assert undeliverable & plain
