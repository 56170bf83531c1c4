"""Helpers for writing column expressions as Spark SQL text.

An expression written as text is parsed by one ``F.expr`` call, where the same
expression built from chained ``Column`` calls costs one driver round trip per
node; the wide expressions of the loader (a 16-way ``CASE`` per bound column,
a class per cell) are written this way.  Both evaluate identically on the JVM.
"""

from __future__ import annotations


def lit(s: str) -> str:
    """A Spark SQL string literal holding ``s`` exactly."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values) -> str:
    return ", ".join(lit(v) for v in values)


def wall_clock(ts) -> "Column":
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone.

    ``F.lit(datetime)`` builds a zoned timestamp from the Python process's
    local zone, which a cast then reads in the session's zone; going through
    ISO text avoids both.
    """
    from pyspark.sql import functions as F

    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
