"""The error log holds every validation and column-limit error, each with a message."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from inboxlens.plans import checks, statistics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_log_is_validation_plus_constraints(spark, folder):
    root = data_dir(folder)
    log = checks.error_log(spark, root)
    rows = log.collect()
    validation = checks.validate_reports(spark, root).count()
    constraints = statistics.check_constraints(spark, root).count()
    assert len(rows) == validation + constraints
    assert all(r["message"] for r in rows)
    assert {r["rule"] for r in rows if r["row_no"] is None} <= {
        "empty_file", "column_count", "missing_columns", "column_types", "ragged_row", "date_format"}


def test_loadable_rows_match_cleaned_filter(spark):
    from inboxlens.operators import cleaning
    from inboxlens.plans.context import LoadContext
    from inboxlens.sources.tables import load_tables

    bound = LoadContext(load_tables(spark, data_dir("odd"))).accepted_bound
    fast = cleaning.loadable_rows(bound)
    slow = cleaning.loadable(cleaning.clean_rows(bound))
    assert sorted(map(repr, fast.collect())) == sorted(map(repr, slow.select(*fast.columns).collect()))
