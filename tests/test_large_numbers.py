"""Counters too large for their column are reported or fail the job; none becomes 0."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from inboxlens.contract import CELL_COLUMNS
from inboxlens.operators.cleaning import INT_CELLS, _violations_sql, fill_numeric


def test_a_forty_digit_counter(spark):
    # A made-up row: one counter has 40 digits.
    cells = dict.fromkeys(CELL_COLUMNS, "1") | {INT_CELLS[0]: "9" * 40}
    row = spark.createDataFrame([(1, 1, *cells.values())], "file_id long, row_no long, " + ", ".join(f"{c} string" for c in cells))
    found = row.select(F.expr(_violations_sql()).alias("v")).first()["v"]
    assert [v["rule"] for v in found] == ["out_of_range"]
    with pytest.raises(PySparkException, match="does not fit"):
        fill_numeric(row).collect()
