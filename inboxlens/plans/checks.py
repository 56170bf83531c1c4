"""Row-level jobs: binding, null markers, dates, addresses and the validation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.contract import CELL_COLUMNS
from inboxlens.functions.emails import email_domain_col, email_reason_col
from inboxlens.operators import binding, cleaning, validation
from inboxlens.operators.state import canonical_email
from inboxlens.operators.visitors import lenient_times, with_time_span
from inboxlens.plans.context import LoadContext, with_fetch_day
from inboxlens.sources.tables import load_tables
from inboxlens.sources.warehouse import Warehouse
from inboxlens.session import new_output_dir


def _all_files(spark: SparkSession, root: str, mode: str = "parity") -> LoadContext:
    return LoadContext(load_tables(spark, root), mode)


def scan_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every discovered file, fields bound to contract columns by the file's header."""
    ctx = _all_files(spark, root)
    return ctx.bind(ctx.discovered).select(*binding.bound_columns())


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Bound rows with every missing-value marker turned into NULL."""
    return cleaning.normalize_nulls(scan_reports(spark, root))


def parse_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """The three dates of every bound row; anything that is not a report date becomes NULL."""
    return lenient_times(scan_reports(spark, root)).select("file_id", "row_no", "sent_at", "opened_at", "clicked_at")


def row_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Each bound row's earliest and latest activity among send, open and click."""
    return with_time_span(lenient_times(scan_reports(spark, root))).select("file_id", "row_no", "earliest", "latest")


def email_errors(spark: SparkSession, root: str) -> DataFrame:
    """Rows of files with an exact ``email`` header whose address is malformed, with the reason."""
    ctx = _all_files(spark, root)
    return validation.email_error_rows(ctx.bind(ctx.discovered))


def date_errors(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty date cells that are not day/month/year hour:minute dates."""
    ctx = _all_files(spark, root)
    return validation.date_error_rows(ctx.bind(ctx.discovered))


def _validate(spark: SparkSession, root: str, mode: str) -> DataFrame:
    ctx = _all_files(spark, root, mode)
    wh = Warehouse(spark, new_output_dir(spark, f"validation-{mode}"))
    ctx.freeze_verdicts()
    errors = wh.write_run(ctx.validation, "errors", 1)
    wh.write_run(ctx.accepted_files.select("file_id", "file_name"), "accepted_files", 1)
    return errors.select("file_id", "file_name", "row_no", "rule", "accepted")


def validate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Error table of a validation over every first delivery, with each file's verdict.

    Writes the error table and the list of accepted files, and returns the
    error table as written.
    """
    return _validate(spark, root, "parity")


def validate_reports_corrected(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`validate_reports`, with column order enforced and types judged by castability."""
    return _validate(spark, root, "corrected")


def error_log(spark: SparkSession, root: str) -> DataFrame:
    """The error table a load writes: layout, address and column-limit errors, each with a message.

    Covers every first delivery; column-limit rows come from accepted files,
    whose refused lines are kept out of the statistics table.
    """
    from inboxlens.plans.statistics import constraint_error_rows

    ctx = _all_files(spark, root)
    ctx.freeze_verdicts()
    return ctx.validation.unionByName(constraint_error_rows(ctx)).select(
        "file_id", "file_name", "row_no", "rule", "message")


def errors_by_rule_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch day and rule: error rows and distinct files."""
    ctx = _all_files(spark, root)
    dated = with_fetch_day(ctx, ctx.validation)
    return dated.groupBy("fetched_on", "rule").agg(
        F.count("*").alias("errors"), F.count_distinct("file_id").alias("files"))


def duplicate_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of rows of one file whose 15 bound cells are all equal (NULL equals NULL)."""
    bound = scan_reports(spark, root)
    return (bound.groupBy("file_id", *CELL_COLUMNS)
            .agg(F.min("row_no").alias("first_row"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_id", "first_row", "email", "copies"))


def email_syntax_check(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct address string with the reason it is malformed (NULL when well formed)."""
    emails = load_tables(spark, root).rows.select("email").distinct()
    return emails.select("email", email_reason_col("email").alias("reason"))


def email_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed distinct addresses, their domain and whether that domain accepts mail."""
    ctx = _all_files(spark, root)
    emails = ctx.tables.rows.select("email").distinct().where(email_reason_col("email").isNull())
    bad = ctx.undeliverable_domains().withColumn("_bad", F.lit(True))
    return (emails.withColumn("domain", email_domain_col("email"))
            .join(bad, "domain", "left")
            .select("email", "domain", F.col("_bad").isNull().alias("deliverable")))


def case_variant_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Canonical addresses (trimmed, lower-cased) written in two or more distinct ways."""
    tables = load_tables(spark, root)
    in_reports = tables.rows.groupBy("email").agg(F.count("*").alias("rows"))
    in_state = tables.state.select("email").distinct().withColumn("_state", F.lit(True))
    strings = in_reports.join(in_state, "email", "full_outer")
    return (strings.groupBy(canonical_email(F.col("email")).alias("canonical"))
            .agg(F.count("*").alias("variants"),
                 F.count_if(F.col("rows").isNotNull()).alias("in_reports"),
                 F.count_if(F.col("_state").isNotNull()).alias("in_state"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .where(F.col("variants") > 1))


def hot_addresses(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Addresses carrying at least ``min_share`` of all report rows, with rows, share and files.

    Per (address, file) counts are a partial aggregate, so a seed address on a
    tenth of all rows never gathers its rows in one task.
    """
    rows = load_tables(spark, root).rows
    total = rows.agg(F.count("*").alias("_total"))
    per_file = rows.groupBy("email", "file_id").agg(F.count("*").alias("_n"))
    per_address = per_file.groupBy("email").agg(F.sum("_n").alias("rows"), F.count("*").alias("files"))
    return (per_address.crossJoin(F.broadcast(total))
            .withColumn("share", F.col("rows") / F.col("_total"))
            .where(F.col("share") >= min_share)
            .select("email", F.col("rows").cast("bigint"), "share", F.col("files").cast("bigint")))
