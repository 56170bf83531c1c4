"""Cleaning and typing report rows for the statistics table.

Text cells lose their missing-value markers, counters become integers with
blanks as 0, ``jyv`` becomes a double with blanks as 0.0, and the three dates
are parsed strictly.  Rows the table's column limits would refuse are split
off as constraint violations instead of failing the load.

Markers are removed in one projection and everything else reads those
cleaned columns, so no expression repeats another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.contract import (
    CELL_COLUMNS, CLEAN_NAMES, DATE_CELLS, DATE_CLEAN, DATE_HEADERS, INT32_MAX, INT32_MIN,
    INT_CELLS, INT_CLEAN, LENGTH_LIMITS,
)
from inboxlens.functions.dates import strict_date
from inboxlens.functions.sqltext import lit
from inboxlens.functions.tokens import null_if_marker

KEY = ("file_id", "row_no")
# Digits that a cast refuses are too large, not missing.
WHOLE_NUMBER = "^ *[+-]?[0-9]+ *$"
CLEAN_OF = dict(zip(CELL_COLUMNS, CLEAN_NAMES))


def normalize_nulls(bound: DataFrame) -> DataFrame:
    """Every cell equal to a missing-value marker becomes NULL; other cells stay as written."""
    return bound.select(*KEY, *[F.expr(null_if_marker(c)).alias(c) for c in CELL_COLUMNS])


def fill_numeric(normalized: DataFrame) -> DataFrame:
    """``jyv`` as double and the four counters as bigint, with NULL as 0.

    A whole number too large for bigint fails the job.
    """
    return normalized.select(
        *KEY,
        F.expr("coalesce(try_cast(jyv AS DOUBLE), 0.0)").alias("jyv"),
        *[F.expr(f"CASE WHEN try_cast({c} AS BIGINT) IS NULL AND {c} RLIKE {lit(WHOLE_NUMBER)}"
                 f" THEN raise_error('a number in {c} does not fit a bigint')"
                 f" ELSE coalesce(try_cast({c} AS BIGINT), 0) END").alias(c) for c in INT_CELLS],
    )


def parse_dates_strict(normalized: DataFrame) -> DataFrame:
    """The three dates as timestamp_ntz; a value that is not a date fails the job."""
    return normalized.select(
        *KEY, *[F.expr(strict_date(c, h)).alias(n) for c, h, n in zip(DATE_CELLS, DATE_HEADERS, DATE_CLEAN)])


def _violation_items() -> list[tuple[str, str, str, str]]:
    """(column, rule, condition, length) SQL over normalized cells, one per column limit."""
    items = [("email", "not_null", "email IS NULL", "CAST(NULL AS BIGINT)")]
    for cell, clean in CLEAN_OF.items():
        if clean in LENGTH_LIMITS:
            items.append((clean, "too_long", f"coalesce(length({cell}) > {LENGTH_LIMITS[clean]}, false)",
                          f"CAST(length({cell}) AS BIGINT)"))
    for cell, clean in zip(INT_CELLS, INT_CLEAN):
        wide = f"try_cast({cell} AS DECIMAL(38,0))"
        items.append((clean, "out_of_range", f"coalesce(NOT ({wide} BETWEEN {INT32_MIN} AND {INT32_MAX}), {cell} RLIKE {lit(WHOLE_NUMBER)}, false)",
                      "CAST(NULL AS BIGINT)"))
    return items


def _violations_sql() -> str:
    parts = ", ".join(
        f"CASE WHEN {cond} THEN named_struct('column', {lit(col)}, 'rule', {lit(rule)}, 'length', {length}) END"
        for col, rule, cond, length in _violation_items())
    return f"array_compact(array({parts}))"


def clean_rows(bound: DataFrame) -> DataFrame:
    """Bound rows → cleaned, typed and renamed, plus ``violations``: (column, rule, length) structs."""
    norm = normalize_nulls(bound)
    return norm.select(*KEY, *_typed_columns(), F.expr(_violations_sql()).alias("violations"))


def _typed_columns() -> list:
    """The cleaned columns, typed and renamed, over normalized cells."""
    typed = []
    for cell, clean in CLEAN_OF.items():
        if cell == "jyv":
            expr = "coalesce(try_cast(jyv AS DOUBLE), 0.0)"
        elif cell in INT_CELLS:
            expr = f"coalesce(try_cast({cell} AS BIGINT), 0)"
        elif cell in DATE_CELLS:
            expr = strict_date(cell, DATE_HEADERS[DATE_CELLS.index(cell)])
        else:
            expr = cell
        typed.append(F.expr(expr).alias(clean))
    return typed


def loadable(cleaned: DataFrame) -> DataFrame:
    """Rows the statistics table accepts, from :func:`clean_rows` output."""
    return cleaned.where(F.size("violations") == 0).drop("violations")


def loadable_rows(bound: DataFrame) -> DataFrame:
    """Bound rows → the cleaned, typed rows the statistics table accepts.

    The same result as ``loadable(clean_rows(bound))``, judged by one boolean
    condition instead of building each row's list of violations.
    """
    norm = normalize_nulls(bound)
    ok = " AND ".join(f"NOT ({cond})" for _, _, cond, _ in _violation_items())
    return norm.where(F.expr(ok)).select(*KEY, *_typed_columns())


def constraint_violations(bound: DataFrame) -> DataFrame:
    """One row per (row, column) whose cleaned value breaks a column limit.

    Lengths and ranges are judged on the cleaned text, so this never parses dates.
    """
    norm = normalize_nulls(bound)
    return norm.select(*KEY, F.expr(f"inline({_violations_sql()})"))


def violation_summary(violations: DataFrame) -> DataFrame:
    """Violations per (column, rule): rows, distinct files and the longest offending value."""
    return violations.groupBy("column", "rule").agg(
        F.count("*").alias("violations"),
        F.count_distinct("file_id").alias("files"),
        F.max("length").alias("max_length"),
    )
