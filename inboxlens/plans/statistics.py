"""Statistics jobs: cleaning, typing and loading accepted report rows."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.contract import CLEAN_NAMES, DEFAULT_AS_OF, DEFAULT_RUN_TIME
from inboxlens.functions.sqltext import wall_clock
from inboxlens.operators import cleaning
from inboxlens.operators.numbering import dense_ids
from inboxlens.plans.context import LoadContext
from inboxlens.session import new_output_dir
from inboxlens.sources.tables import load_tables
from inboxlens.sources.warehouse import RUN_LOG_SCHEMA, Warehouse

STATISTICS_COLUMNS = ["file_id", "row_no", *CLEAN_NAMES]


def _accepted(spark: SparkSession, root: str) -> LoadContext:
    return LoadContext(load_tables(spark, root), "parity")


def statistics_rows(ctx: LoadContext) -> DataFrame:
    """Cleaned rows of accepted files that the statistics table accepts."""
    return cleaning.loadable_rows(ctx.accepted_bound)


def fill_numeric_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Numeric cells of accepted files typed, with missing numbers as 0."""
    return cleaning.fill_numeric(cleaning.normalize_nulls(_accepted(spark, root).accepted_bound))


def parse_dates_strict(spark: SparkSession, root: str) -> DataFrame:
    """The three dates of accepted rows; a value that is not a date fails the job."""
    return cleaning.parse_dates_strict(cleaning.normalize_nulls(_accepted(spark, root).accepted_bound))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned accepted rows the statistics table would refuse, one row per (row, column)."""
    return cleaning.constraint_violations(_accepted(spark, root).accepted_bound).drop("length")


def constraint_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations per column and rule, with files and the longest offending value."""
    return cleaning.violation_summary(cleaning.constraint_violations(_accepted(spark, root).accepted_bound))


def constraint_error_rows(ctx: LoadContext) -> DataFrame:
    """Constraint violations shaped as error-table rows (rule ``constraint``)."""
    v = cleaning.constraint_violations(ctx.accepted_bound)
    names = ctx.per_file(ctx.accepted_files.select("file_id", "file_name"))
    return v.join(names, "file_id", "inner").select(
        "file_id", "file_name", "row_no", F.lit("constraint").alias("rule"), F.lit(True).alias("accepted"),
        F.format_string("line %d: %s breaks %s", F.col("row_no"), F.col("column"), F.col("rule")).alias("message"))


def load_statistics(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Load accepted rows into the statistics table under the run; refused rows go to the error table.

    Returns the statistics rows as written.
    """
    ctx = _accepted(spark, root)
    ctx.freeze_verdicts()
    wh = Warehouse(spark, new_output_dir(spark, "statistics"))
    wh.write_run(constraint_error_rows(ctx), "errors", run_id)
    return wh.write_run(statistics_rows(ctx).select(*STATISTICS_COLUMNS), "statistics", run_id)


def assign_audit_columns(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Surrogate ids 1..n and load times for the loaded statistics rows, as column defaults would."""
    rows = statistics_rows(_accepted(spark, root)).select("file_id", "row_no")
    ts = wall_clock(run_time)
    return dense_ids(rows).select("file_id", "row_no", "id", ts.alias("created_at"), ts.alias("updated_at"))


def run_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Files found and accepted over the whole drop folder, with elapsed time; appends the run-log row."""
    started = time.time()
    ctx = _accepted(spark, root)
    counts = ctx.accept_decisions.agg(
        F.count("*").alias("files_found"), F.count_if("accepted").alias("files_valid")).first()
    seconds = max(time.time() - started, 1e-6)
    wh = Warehouse(spark, new_output_dir(spark, "run-summary"))
    row = (1, as_of, None, counts["files_found"], counts["files_valid"], None, None, None, None, None, seconds,
           None, None)
    wh.write_runs(spark.createDataFrame([row], RUN_LOG_SCHEMA), "run_log")
    return wh.run_log().select("files_found", "files_valid", "seconds")
