"""Token classes of raw report cells, as JVM-side column expressions.

The reader infers a column's type from its cells; these predicates classify a
single cell.  Values are taken as written: no trimming, so ``" 2"`` is text.
Each function takes a SQL expression (usually a column name) and returns SQL
text, to be parsed once with ``F.expr``.
"""

from __future__ import annotations

from inboxlens.contract import NULL_MARKERS, READER_NULL_TOKENS
from inboxlens.functions.sqltext import in_list, lit

INTEGER_RE = r"^[+-]?[0-9]+\z"
NUMBER_RE = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity))\z"
BOOL_TOKENS = ("True", "False", "true", "false", "TRUE", "FALSE")


def reader_null(x: str) -> str:
    """True when the reader would take the cell as missing (absent or a null token)."""
    return f"({x} IS NULL OR {x} IN ({in_list(READER_NULL_TOKENS)}))"


def integer(x: str) -> str:
    """Optional sign then digits; false for NULL."""
    return f"coalesce({x} RLIKE {lit(INTEGER_RE)}, false)"


def number(x: str) -> str:
    """An integer, a decimal with optional exponent, or infinity; false for NULL."""
    return f"coalesce({x} RLIKE {lit(NUMBER_RE)}, false)"


def cell_class(x: str) -> str:
    """One code per cell for type inference: 0 missing, 1 integer, 2 other number, 3 boolean, 4 text.

    The checks run in that order and stop at the first that holds, so the
    number expression only runs on cells that are not integers. Cells that
    start like no number (with a sign, point or digit, or the i of infinity)
    skip both expressions.
    """
    numeric = f"{x} >= '+' AND {x} < ':'"
    return (f"CASE WHEN {reader_null(x)} THEN 0 WHEN {numeric} AND {x} RLIKE {lit(INTEGER_RE)} THEN 1 "
            f"WHEN ({numeric} OR {x} LIKE 'i%' OR {x} LIKE 'I%') AND {x} RLIKE {lit(NUMBER_RE)} THEN 2 "
            f"WHEN {x} IN ({in_list(BOOL_TOKENS)}) THEN 3 ELSE 4 END")


NULL_MARKERS_SQL = NULL_MARKERS


def null_if_marker(x: str) -> str:
    """The cell, or NULL when it is a missing-value marker (whole value, untrimmed)."""
    return f"CASE WHEN {x} NOT IN ({in_list(NULL_MARKERS)}) THEN {x} END"
