"""Layout and content checks of report files.

Per-file checks come from a single ``groupBy(file_id)`` over the bound rows:
its partial aggregation combines map-side, so even a file holding a third of
all rows sends one small buffer per task into the shuffle.  Row-level errors
(addresses, dates) are plain filters over the same bound rows.

Modes: ``parity`` reproduces the reader's data-dependent type inference;
``corrected`` judges types by castability and also enforces column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.contract import CONTRACT_NAMES, DATE_CELLS, DATE_HEADERS, INT_CELLS, REQUIRED_TYPES
from inboxlens.functions import tokens
from inboxlens.functions.dates import lenient_date
from inboxlens.functions.emails import email_reason
from inboxlens.functions.sqltext import in_list, lit
from inboxlens.operators.binding import FIELD_COLUMNS, field_count
from inboxlens.operators.manifest import header_width, is_empty_file, missing_columns, out_of_contract_order

FILE_RULES_PARITY = ("open_quote", "empty_file", "column_count", "missing_columns", "column_types", "ragged_row", "date_format")
FILE_RULES_CORRECTED = FILE_RULES_PARITY + ("column_order",)

N = len(CONTRACT_NAMES)


def inferred_type(n_rows: str, non_null: str, integers: str, numbers: str, bools: str) -> str:
    """SQL for the reader's type of a column, from counts over its cells; the first rule that holds wins."""
    return (f"CASE WHEN {n_rows} = 0 THEN 'object' WHEN {non_null} = 0 THEN 'float64' "
            f"WHEN {integers} = {n_rows} THEN 'int64' WHEN {numbers} = {non_null} THEN 'float64' "
            f"WHEN {bools} = {n_rows} THEN 'bool' ELSE 'object' END")


def with_clean_dates(df: DataFrame, prefix: str = "_d") -> DataFrame:
    """Add the three bound date cells with missing-value markers as NULL (``_d1`` .. ``_d3``)."""
    return df.select("*", *[F.expr(tokens.null_if_marker(c)).alias(f"{prefix}{i}") for i, c in enumerate(DATE_CELLS, 1)])


def date_error_flag(prefix: str = "_d") -> str:
    """SQL: some cleaned date cell is non-null and not a report date."""
    return " OR ".join(f"({prefix}{i} IS NOT NULL AND ({lenient_date(f'{prefix}{i}')}) IS NULL)" for i in (1, 2, 3))


def uncastable_flag() -> str:
    """SQL, corrected mode: a non-null jyv that is no number, or a counter that is no integer."""
    parts = [f"(jyv NOT IN ({in_list(tokens.NULL_MARKERS_SQL)}) AND NOT {tokens.number('jyv')})"]
    parts += [f"({c} NOT IN ({in_list(tokens.NULL_MARKERS_SQL)}) AND NOT {tokens.integer(c)})" for c in INT_CELLS]
    return " OR ".join(parts)


def file_profiles(joined: DataFrame, mode: str = "parity") -> DataFrame:
    """One row per file that has rows: cell-class counts per position and row-level flags.

    ``joined`` is the output of :func:`inboxlens.operators.binding.join_rows_to_files`.
    Parity mode counts cell classes per position (for type inference);
    corrected mode counts rows whose numeric cells do not cast instead.
    Each cell is classified once, in a projection below the aggregate.
    """
    staged = with_clean_dates(joined)
    cols = [F.col("file_id"), F.expr(field_count()).alias("_fields"), F.expr(date_error_flag()).alias("_date_err")]
    aggs = ["count(*) AS n_rows", "max(_fields) AS max_fields", "count_if(_date_err) AS date_error_rows"]
    if mode == "parity":
        cols += [F.expr(tokens.cell_class(f)).alias(f"_c{k}") for k, f in enumerate(FIELD_COLUMNS, 1)]
        for k in range(1, N + 1):
            aggs += [f"count_if(_c{k} != 0) AS nn{k}", f"count_if(_c{k} = 1) AS int{k}",
                     f"count_if(_c{k} IN (1, 2)) AS num{k}", f"count_if(_c{k} = 3) AS bool{k}"]
        aggs.append("CAST(0 AS BIGINT) AS uncastable_rows")
    elif mode == "corrected":
        cols.append(F.expr(f"coalesce({uncastable_flag()}, false)").alias("_uncastable"))
        aggs.append("count_if(_uncastable) AS uncastable_rows")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return staged.select(*cols).groupBy("file_id").agg(*[F.expr(a) for a in aggs])


def with_inferred_types(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Files joined to their profiles, with ``t1..t15`` inferred types and ``bad_columns``.

    Files without rows get ``n_rows`` 0, so every position infers as object.
    Without per-position counts (corrected profiles) ``bad_columns`` is empty.
    """
    df = files.join(profiles, "file_id", "left").withColumn("n_rows_", F.expr("coalesce(n_rows, 0)"))
    if "nn1" not in profiles.columns:
        return df.withColumn("bad_columns", F.expr("CAST(array() AS ARRAY<STRING>)"))
    types = [
        F.expr(inferred_type("n_rows_", *[f"coalesce({p}{k}, 0)" for p in ("nn", "int", "num", "bool")])).alias(f"t{k}")
        for k in range(1, N + 1)
    ]
    df = df.select("*", *types)
    width = "(CASE WHEN header IS NULL THEN 0 ELSE size(header) END)"
    bad = ", ".join(
        f"CASE WHEN {k} <= {width} AND t{k} != {lit(REQUIRED_TYPES[k - 1])} THEN element_at(header, {k}) END"
        for k in range(1, N + 1))
    return df.withColumn("bad_columns", F.expr(f"filter(array({bad}), x -> x IS NOT NULL)"))


def file_rules(df: DataFrame, mode: str = "parity") -> DataFrame:
    """Add ``rules``: the file-level rules a file breaks, and ``accepted``.

    ``df`` is the output of :func:`with_inferred_types` (with ``max_fields``,
    ``date_error_rows`` and ``uncastable_rows`` from the profiles). Manifests
    of real files say in ``open_quote`` if a file could not be cut into records.
    """
    header = F.col("header")
    empty = is_empty_file(F.col("size_bytes"), header)
    width = header_width(header)
    if mode == "parity":
        types_bad = F.size("bad_columns") > 0
    elif mode == "corrected":
        types_bad = F.coalesce(F.col("uncastable_rows"), F.lit(0)) > 0
    else:
        raise ValueError(f"unknown mode {mode!r}")
    checks = [
        ("column_count", width != N),
        ("missing_columns", F.size(missing_columns(header)) > 0),
        ("column_types", types_bad),
        ("ragged_row", F.coalesce(F.col("max_fields"), F.lit(0)) > width),
        ("date_format", F.coalesce(F.col("date_error_rows"), F.lit(0)) > 0),
    ]
    if mode == "corrected":
        checks.append(("column_order", out_of_contract_order(header)))
    non_empty_rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    rules = F.when(empty, F.array(F.lit("empty_file"))).otherwise(non_empty_rules)
    if "open_quote" in df.columns:
        rules = F.when(F.col("open_quote"), F.array(F.lit("open_quote"))).otherwise(rules)
    return df.withColumn("rules", rules).withColumn("accepted", F.size("rules") == 0)


def email_error_rows(joined: DataFrame) -> DataFrame:
    """Rows whose bound address is malformed, for files whose header has an exact ``email`` field."""
    return (
        joined.where(F.col("pos1") > 0)
        .select("file_id", "row_no", "email", F.expr(email_reason("email")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def date_error_rows(joined: DataFrame) -> DataFrame:
    """One row per non-empty date cell that is not a valid report date."""
    stack = ", ".join(f"named_struct('column_name', {lit(h)}, 'raw', {c})" for h, c in zip(DATE_HEADERS, DATE_CELLS))
    cells = joined.select("file_id", "row_no", F.expr(f"inline(array({stack}))"))
    cleaned = cells.withColumn("_v", F.expr(tokens.null_if_marker("raw")))
    return (cleaned.where(F.expr(f"_v IS NOT NULL AND ({lenient_date('_v')}) IS NULL"))
            .select("file_id", "row_no", "column_name", "raw"))


def inferred_column_types(files: DataFrame, profiles: DataFrame, extra_profiles: DataFrame) -> DataFrame:
    """One row per file with a header and per header position: the inferred type there."""
    df = with_inferred_types(files.where(F.col("header").isNotNull()), profiles)
    t = F.array(*[F.col(f"t{k}") for k in range(1, N + 1)])
    positions = df.select(
        "file_id", "n_rows_", t.alias("t"),
        F.posexplode("header").alias("p0", "column_name"),
    ).withColumn("position", (F.col("p0") + 1).cast("int"))
    extra = extra_profiles.withColumnRenamed("pos", "position")
    positions = positions.join(extra, ["file_id", "position"], "left")
    beyond = inferred_type("n_rows_", "coalesce(nn, 0)", "coalesce(ints, 0)", "coalesce(nums, 0)", "coalesce(bools, 0)")
    inferred = F.expr(f"CASE WHEN position <= {N} THEN element_at(t, position) ELSE {beyond} END")
    return positions.select("file_id", "position", "column_name", inferred.alias("inferred_type"))


def extra_field_profiles(rows: DataFrame) -> DataFrame:
    """Cell-class counts for fields beyond the 15th, per file and 1-based position."""
    ex = rows.where(F.size("extra") > 0).select("file_id", F.posexplode("extra").alias("p0", "v"))
    classed = ex.select("file_id", (F.col("p0") + N + 1).cast("int").alias("pos"), F.expr(tokens.cell_class("v")).alias("_c"))
    return classed.groupBy("file_id", "pos").agg(
        F.expr("count_if(_c != 0) AS nn"), F.expr("count_if(_c = 1) AS ints"),
        F.expr("count_if(_c IN (1, 2)) AS nums"), F.expr("count_if(_c = 3) AS bools"))


def rule_message(rule: str) -> str:
    """SQL for a readable message of a file-level rule, from the per-file verdict row's columns."""
    messages = {
        "open_quote": "'a quoted field never ends'",
        "empty_file": "'the file is empty or has no header'",
        "column_count": "format_string('the header has %d fields, not 15', size(header))",
        "missing_columns": "concat('missing columns: ', array_join(filter(array({names}), n -> NOT "
                           "array_contains(header, n)), ', '))",
        "column_types": "CASE WHEN size(bad_columns) > 0 "
                        "THEN concat('column types differ from the layout: ', array_join(bad_columns, ', ')) "
                        "ELSE format_string('%d lines have a number that does not cast to its column type', "
                        "uncastable_rows) END",
        "ragged_row": "format_string('a line has %d fields, more than the header', max_fields)",
        "date_format": "format_string('%d lines have a date that is not day/month/year hour:minute', "
                       "date_error_rows)",
        "column_order": "'the contract columns are out of order'",
    }
    names = ", ".join(lit(n) for n in CONTRACT_NAMES)
    return messages[rule].replace("{names}", names)


def validation_table(file_results: DataFrame, email_errors: DataFrame) -> DataFrame:
    """File-level errors (row_no NULL) and address errors, each with its file's verdict and a message."""
    verdict = file_results.select("file_id", "file_name", "accepted")
    branches = " ".join(f"WHEN {lit(r)} THEN {rule_message(r)}" for r in FILE_RULES_CORRECTED)
    file_level = file_results.select(
        "file_id", "file_name", "header", "bad_columns", "max_fields", "date_error_rows", "uncastable_rows",
        "accepted", F.explode("rules").alias("rule"),
    ).select(
        "file_id", "file_name", F.lit(None).cast("bigint").alias("row_no"), "rule", "accepted",
        F.expr(f"CASE rule {branches} END").alias("message"),
    )
    row_level = email_errors.join(verdict, "file_id", "inner").select(
        "file_id", "file_name", "row_no", F.lit("email").alias("rule"), "accepted",
        F.format_string("line %d: address is %s (%s)", F.col("row_no"), F.col("reason"), F.col("email"))
        .alias("message"),
    )
    return file_level.unionByName(row_level)
