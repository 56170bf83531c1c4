"""Generated strings: the Spark expressions and the DuckDB statements of the same rules agree."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inboxlens.functions.dates import lenient_date
from inboxlens.functions.emails import email_reason
from inboxlens.functions.tokens import cell_class
from inboxlens.plans.common_sql import date_sql, reason_sql

# Made-up address pieces, chosen to hit every rule: dots, signs, spaces, non-ASCII letters, digits.
LOCAL = st.text(alphabet="abcZ09._+-'é @", min_size=0, max_size=8)
DOMAIN = st.text(alphabet="abc09.-ñ \n", min_size=0, max_size=10)
TLD = st.sampled_from(["mx", "com", "test", "TEST", "local", "x1", "9", "", "c-", "ñu"])
ADDRESS = st.one_of(
    st.builds(lambda a, b, c: f"{a}@{b}.{c}", LOCAL, DOMAIN, TLD),
    st.builds(lambda a, b: f"{a}@@{b}", LOCAL, DOMAIN),
    st.text(alphabet="a@.b -", max_size=6),
)
DATE = st.builds(
    lambda d, m, y, sep, h, mi: f"{d}/{m}/{y}{sep}{h}:{mi}",
    st.sampled_from(["1", "01", "29", "30", "31", "32", "0", "7"]),
    st.sampled_from(["1", "02", "2", "12", "13", "0"]),
    st.sampled_from(["2024", "2025", "1999", "0000", "25", "20245"]),
    st.sampled_from([" ", "  ", "\t", "", "x"]),
    st.sampled_from(["0", "9", "23", "24", "07"]),
    st.sampled_from(["0", "5", "59", "60", "05"]),
)
CELL = st.one_of(st.sampled_from(["", "NaN", "-", "1.0", "+7", "-1", "2e3", ".5", "inf", "True", " 2", "many"]),
                 st.text(alphabet="0123456789.+-eE", max_size=5))

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def _duck(values, expr):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return dict(con.execute(f"SELECT i, {expr} FROM t").fetchall())


def _spark(spark, values, expr):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return {r[0]: r[1] for r in df.select("i", F.expr(expr)).collect()}


@SETTINGS
@given(st.lists(ADDRESS, min_size=1, max_size=60))
def test_address_reasons_agree(spark, values):
    assert _spark(spark, values, email_reason("v")) == _duck(values, reason_sql("v"))


@SETTINGS
@given(st.lists(DATE, min_size=1, max_size=60))
def test_dates_agree(spark, values):
    assert _spark(spark, values, lenient_date("v")) == _duck(values, date_sql("v"))


@SETTINGS
@given(st.lists(CELL, min_size=1, max_size=60))
def test_cell_classes_are_consistent(spark, values):
    classes = _spark(spark, values, cell_class("v"))
    ints = _duck(values, "regexp_full_match(v, '[+-]?[0-9]+')")
    for i, v in enumerate(values):
        if classes[i] == 1:
            assert ints[i]
        elif classes[i] in (2, 3, 4) and v not in ("",):
            assert not ints[i]
