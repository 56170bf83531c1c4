"""Binding delivered fields to contract columns by each file's own header.

A delivered line's fields are positional: field k sits in the k-th cell column
of ``report_rows`` (``extra`` holds fields beyond the 15th).  Which contract
column a field belongs to is decided by the file's header, so a file with two
swapped columns still loads each value under its own name.

The per-file header positions are a small table joined to the rows (broadcast
when the manifest is small), and the pick is a ``CASE`` on the position, which
keeps the whole projection in generated code with no per-row arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.contract import CELL_COLUMNS
from inboxlens.operators.manifest import with_header_shape

# Internal names of the positional fields once a row is joined to its file.
FIELD_COLUMNS = tuple(f"f{k}" for k in range(1, len(CELL_COLUMNS) + 1))


def field_at(pos: str) -> str:
    """SQL for the positional field at 1-based ``pos``; NULL for 0 or a field the line lacks."""
    n = len(FIELD_COLUMNS)
    branches = " ".join(f"WHEN {k} THEN {f}" for k, f in enumerate(FIELD_COLUMNS, 1))
    return f"CASE {pos} {branches} ELSE CASE WHEN {pos} > {n} THEN try_element_at(extra, CAST({pos} - {n} AS INT)) END END"


def field_count() -> str:
    """SQL for the number of fields on the delivered line: trailing absent fields are NULL cells."""
    n = len(FIELD_COLUMNS)
    present = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN {k} END" for k, c in enumerate(FIELD_COLUMNS, 1))
    return f"CASE WHEN size(extra) > 0 THEN size(extra) + {n} ELSE coalesce(greatest({present}), 0) END"


def positional_rows(rows: DataFrame) -> DataFrame:
    """Rename the cell columns to positional names so bound columns can reuse the contract names."""
    return rows.select(
        "file_id", "row_no",
        *[F.col(c).alias(f) for c, f in zip(CELL_COLUMNS, FIELD_COLUMNS)],
        "extra",
    )


def join_rows_to_files(rows: DataFrame, files: DataFrame, broadcast_files: bool,
                       columns: tuple[str, ...] = CELL_COLUMNS) -> DataFrame:
    """Each row with its file's header shape and the bound cells of ``columns``.

    ``files`` is any manifest subset (for example only accepted files); rows of
    other files drop out in the join.
    """
    shaped = with_header_shape(files).select(
        "file_id", "header_fields", *[f"pos{k}" for k in range(1, len(CELL_COLUMNS) + 1)]
    )
    if broadcast_files:
        shaped = F.broadcast(shaped)
    joined = positional_rows(rows).join(shaped, "file_id", "inner")
    bound = [F.expr(field_at(f"pos{k}")).alias(name) for k, name in enumerate(CELL_COLUMNS, 1) if name in columns]
    return joined.select("*", *bound)


def bound_columns() -> list[str]:
    return ["file_id", "row_no", *CELL_COLUMNS]


def scan_reports(rows: DataFrame, files: DataFrame, broadcast_files: bool) -> DataFrame:
    """Every row of the given files, bound by header name, cells as raw text."""
    return join_rows_to_files(rows, files, broadcast_files).select(*bound_columns())
