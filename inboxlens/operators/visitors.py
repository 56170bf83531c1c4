"""Per-address visitor measures: first and last activity and visit counts.

A visit is a report row, opened or not.  Computed step by step these measures
take three grouped counts, three joins, two windows and a de-duplication
(:func:`visitors_by_joins`); :func:`build_visitors` is one ``groupBy(email)``:
a single exchange with map-side partial aggregation, so a seed address on a
tenth of all rows costs one buffer per task.

Modes: ``parity`` groups by the exact address string and counts the month
number of any year; ``corrected`` groups by the lower-cased address and counts
the month only in the current year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.dates import lenient_date
from inboxlens.functions.emails import email_reason

VISITOR_COLUMNS = ("email", "first_visit", "last_visit", "total_visits", "year_visits", "month_visits")


def lenient_times(bound: DataFrame) -> DataFrame:
    """Bound rows with ``sent_at``, ``opened_at``, ``clicked_at`` parsed leniently (bad → NULL)."""
    return bound.select(
        "*",
        F.expr(lenient_date("fecha_envio")).alias("sent_at"),
        F.expr(lenient_date("fecha_open")).alias("opened_at"),
        F.expr(lenient_date("fecha_click")).alias("clicked_at"),
    )


def with_time_span(timed: DataFrame) -> DataFrame:
    """Add each row's ``earliest`` and ``latest`` activity time (NULLs skipped)."""
    return timed.select("*", F.expr("least(sent_at, opened_at, clicked_at)").alias("earliest"),
                        F.expr("greatest(sent_at, opened_at, clicked_at)").alias("latest"))


def visit_rows(bound: DataFrame, mode: str = "parity", undeliverable_domains: DataFrame | None = None) -> DataFrame:
    """Rows that count as visits: valid addresses only, with parsed times and time span.

    In corrected mode the grouping key ``email`` is the lower-cased address.
    When ``undeliverable_domains`` (one ``domain`` column, lower case) is given,
    addresses at those domains are dropped as well.
    """
    rows = with_time_span(lenient_times(bound)).where(F.expr(f"({email_reason('email')}) IS NULL"))
    if undeliverable_domains is not None:
        rows = rows.withColumn("_domain", F.lower(F.substring_index("email", "@", -1)))
        rows = rows.join(undeliverable_domains.withColumnRenamed("domain", "_domain"), "_domain", "left_anti")
        rows = rows.drop("_domain")
    if mode == "corrected":
        rows = rows.withColumn("email", F.lower("email"))
    elif mode != "parity":
        raise ValueError(f"unknown mode {mode!r}")
    return rows


def in_year(ts: Column, as_of: dt.date | Column) -> Column:
    return F.year(ts) == (F.year(as_of) if isinstance(as_of, Column) else as_of.year)


def in_month(ts: Column, as_of: dt.date | Column, mode: str) -> Column:
    same_month = F.month(ts) == (F.month(as_of) if isinstance(as_of, Column) else as_of.month)
    return same_month if mode == "parity" else same_month & in_year(ts, as_of)


def visitor_aggregates(as_of: dt.date | Column, mode: str = "parity") -> list[Column]:
    sent = F.col("sent_at")
    return [
        F.min("earliest").alias("first_visit"),
        F.max("latest").alias("last_visit"),
        F.count("*").alias("total_visits"),
        F.count_if(in_year(sent, as_of)).alias("year_visits"),
        F.count_if(in_month(sent, as_of, mode)).alias("month_visits"),
    ]


def build_visitors(visits: DataFrame, as_of: dt.date | Column, mode: str = "parity", by: tuple[str, ...] = ()) -> DataFrame:
    """One row per address (and per ``by`` key): first/last visit and total, year and month counts.

    ``as_of`` is one day for all visits, or a column that gives each visit its own.
    """
    return visits.groupBy(*by, "email").agg(*visitor_aggregates(as_of, mode))


def count_visits(bound: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows per exact address (NULL addresses dropped), optionally only rows meeting ``condition``."""
    rows = bound.where(F.col("email").isNotNull())
    if condition is not None:
        rows = rows.where(condition)
    return rows.groupBy("email").agg(F.count("*").alias("visits"))


def keep_last_per_address(bound: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Each address's last row in ``order``: ``max_by`` over a struct, a partial aggregate.

    Unlike ``dropDuplicates``, the kept row is deterministic, and unlike a
    window it never sorts one address's rows in a single task.
    """
    rows = bound.where(F.col("email").isNotNull())
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in keep])
    return rows.groupBy("email").agg(F.max_by(payload, ordering).alias("_last")).select("email", "_last.*")


def first_last_on_rows(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    """Each visit row with its address's overall first and last visit (aggregate joined back)."""
    span = visitors.select("email", "first_visit", "last_visit")
    return visits.join(span, "email", "inner")


def combine_per_file(per_file: DataFrame) -> DataFrame:
    """Fold per-file visitor rows into overall ones: sums of counts, min/max of times."""
    return per_file.groupBy("email").agg(
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.sum("total_visits").alias("total_visits"),
        F.sum("year_visits").alias("year_visits"),
        F.sum("month_visits").alias("month_visits"),
    )


def visitors_by_joins(visits: DataFrame, as_of: dt.date, order: list[str]) -> DataFrame:
    """The same per-address measures computed the long way, step by step.

    Total, year and month counts are three grouped counts left-joined onto
    the rows (missing counts become 0); each row then gets its address's
    earliest and latest time from windows, and the last row per address in
    ``order`` is kept.  :func:`build_visitors` fuses all of this into one
    aggregate; this form exists to check it and costs three extra shuffles.
    """
    from pyspark.sql import Window

    sent = F.col("sent_at")
    totals = visits.groupBy("email").agg(F.count("*").alias("total_visits"))
    year = visits.where(in_year(sent, as_of)).groupBy("email").agg(F.count("*").alias("year_visits"))
    month = visits.where(in_month(sent, as_of, "parity")).groupBy("email").agg(F.count("*").alias("month_visits"))
    rows = (visits.select("email", "earliest", "latest", *order)
            .join(totals, "email", "left").join(year, "email", "left").join(month, "email", "left")
            .fillna(0, ["year_visits", "month_visits"]))
    per_address = Window.partitionBy("email")
    spanned = rows.select(
        "*",
        F.min("earliest").over(per_address).alias("first_visit"),
        F.max("latest").over(per_address).alias("last_visit"),
    )
    last = keep_last_per_address(spanned, order, ["first_visit", "last_visit", "total_visits", "year_visits",
                                                  "month_visits"])
    return last.select(*VISITOR_COLUMNS)
