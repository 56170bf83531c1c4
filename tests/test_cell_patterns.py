"""Dates and numbers of report cells: each value meets its pattern at most once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.functions.dates import lenient_date, strict_date
from inboxlens.functions.tokens import cell_class


def values(spark, cells, sql):
    rows = spark.createDataFrame([(k, c) for k, c in enumerate(cells)], "k int, x string")
    return [r[0] for r in rows.orderBy("k").select(F.expr(sql)).collect()]


def test_dates(spark):
    day = dt.datetime(2024, 2, 1, 3, 4)
    cells = {"1/2/2024 3:4": day, "01/02/2024 \t03:04": day, " 1/2/2024 3:4": None, "1/2/2024": None, "31/2/2024 3:4": None,
             "1/2/0000 3:4": None, "2024-02-01 03:04:00": None, "2024-02-01 03:04:00 America/New_York": None, "/": None, "": None, None: None}
    assert values(spark, cells, lenient_date("x")) == list(cells.values())
    assert values(spark, [None, "1/2/2024 3:4"], strict_date("x", "sent")) == [None, day]
    with pytest.raises(Exception, match="not a day/month/year hour:minute date in sent: 2024-02-01"):
        values(spark, ["2024-02-01"], strict_date("x", "sent"))


def test_dates_are_matched_once():
    assert lenient_date("x").count("regexp_replace") == strict_date("x", "sent").count("regexp_replace") == 1


def test_cell_classes(spark):
    cells = {None: 0, "": 0, "7": 1, "+7": 1, "-07": 1, ".5": 2, "7.": 2, "1e5": 2, "inf": 2, "-Infinity": 2, "INF": 2, "True": 3, "false": 3,
             "i": 4, "+": 4, "1/2": 4, " 7": 4, "7 ": 4, ":7": 4, "é": 4, "ana@mail.mx": 4}
    assert values(spark, cells, cell_class("x")) == list(cells.values())
