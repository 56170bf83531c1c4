"""Scalar rules: address reasons, report dates, null markers and cell classes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.functions.dates import lenient_date, strict_date
from inboxlens.functions.emails import email_domain, email_reason
from inboxlens.functions.tokens import cell_class, null_if_marker

ADDRESSES = [
    ("ana@mail.mx", None), ("ANA@MAIL.MX", None), ("a.b+tag@sub.mail.mx", None), ("o'neil@mail.mx", None),
    ("josé@mail.mx", None), (None, "missing"), ("", "missing"), ("a" * 65 + "@mail.mx", "too_long"),
    ("no-at-sign.mx", "at_sign"), ("a@@mail.mx", "at_sign"), ("@mail.mx", "local_part"),
    (".ana@mail.mx", "local_part"), ("a..b@mail.mx", "local_part"), ("ana @mail.mx", "local_part"),
    ("ana@", "domain"), ("ana@mail", "domain"), ("ana@-mail.mx", "domain"), ("ana@mail.123", "domain"),
    ("ana@mail.mx.", "domain"), ("ana@mail.mx\n", "domain"), ("ana@mail.test", "reserved_domain"),
    ("ana@MAIL.TEST", "reserved_domain"), ("x@" + "b" * 250 + ".mx", "too_long"), ("N/A", "at_sign"),
    (" ana@mail.mx", "local_part"), ("ana@mail.mx ", "domain"), ("ana@bücher.example", None),
]


def test_email_reasons(spark):
    df = spark.createDataFrame(ADDRESSES, "email string, want string")
    got = df.select("email", "want", F.expr(email_reason("email")).alias("got")).collect()
    bad = [(r.email, r.want, r.got) for r in got if r.want != r.got]
    assert not bad


def test_email_domain(spark):
    df = spark.createDataFrame([("Ana@Mail.MX",), ("a@b@C.mx",)], "email string")
    assert [r[0] for r in df.select(F.expr(email_domain("email"))).collect()] == ["mail.mx", "c.mx"]


DATES = [
    ("08/02/2013 18:30", dt.datetime(2013, 2, 8, 18, 30)), ("8/2/2013 8:5", dt.datetime(2013, 2, 8, 8, 5)),
    ("08/02/2013  18:30", dt.datetime(2013, 2, 8, 18, 30)), ("08/02/2013\t18:30", dt.datetime(2013, 2, 8, 18, 30)),
    ("29/02/2024 00:00", dt.datetime(2024, 2, 29)), ("29/02/2025 00:00", None), ("31/02/2013 10:00", None),
    ("08/02/2013 24:00", None), ("08/02/2013 18:60", None), ("08/02/13 18:30", None),
    ("08/02/2013 18:30:00", None), ("2025-03-08 18:30", None), (" 08/02/2013 18:30", None),
    ("08/02/2013 18:30 ", None), ("-", None), ("", None), (None, None), ("08/02/0000 10:00", None),
    ("soon", None),
]


def test_lenient_dates(spark):
    df = spark.createDataFrame(DATES, "raw string, want timestamp_ntz")
    got = df.select("raw", "want", F.expr(lenient_date("raw")).alias("got")).collect()
    assert [(r.raw, r.got) for r in got] == [(r.raw, r.want) for r in got]


def test_dates_keep_wall_clock_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("10/03/2024 02:30",)], "raw string")
        assert df.select(F.expr(lenient_date("raw"))).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_dates_fail_on_bad_value(spark):
    df = spark.createDataFrame([("31/02/2024 10:00",)], "raw string")
    with pytest.raises(Exception):
        df.select(F.expr(strict_date("raw", "Fecha envio"))).collect()
    ok = spark.createDataFrame([("8/3/2025 9:5",), (None,)], "raw string")
    assert [r[0] for r in ok.select(F.expr(strict_date("raw", "Fecha envio"))).collect()] == [
        dt.datetime(2025, 3, 8, 9, 5), None]


def test_null_markers(spark):
    cells = ["-", "NaN", "", "NULL", "N/A", "#N/A N/A", " - ", "n.a.", "none", "x"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(F.expr(null_if_marker("c"))).collect()]
    assert got == [None] * 6 + [" - ", "n.a.", "none", "x"]


def test_cell_classes(spark):
    cells = [(None, 0), ("", 0), ("NaN", 0), ("12", 1), ("-1", 1), ("+7", 1), ("1.0", 2), ("2.5e3", 2),
             (".5", 2), ("inf", 2), ("-Infinity", 2), ("True", 3), ("false", 3), (" 2", 4), ("many", 4),
             ("1,5", 4), ("-", 4)]
    df = spark.createDataFrame(cells, "c string, want int")
    got = df.select("c", "want", F.expr(cell_class("c")).alias("got")).collect()
    assert [(r.c, r.got) for r in got] == [(r.c, r.want) for r in got]
