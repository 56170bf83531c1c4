"""File-level jobs: what arrived, what is new, what was re-delivered or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import manifest, validation
from inboxlens.operators.visitors import lenient_times
from inboxlens.plans.context import LoadContext
from inboxlens.sources import archive
from inboxlens.sources.tables import load_tables
from inboxlens.session import new_output_dir


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries a run fetches by the report naming rule (``report*.txt``, case-sensitive)."""
    files = load_tables(spark, root).files
    return manifest.discover_files(files).select(*manifest.MANIFEST_COLUMNS)


def check_column_count(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose header does not have exactly 15 fields."""
    return manifest.check_column_count(manifest.discover_files(load_tables(spark, root).files))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose header lacks contract names, listed in contract order."""
    return manifest.check_required_columns(manifest.discover_files(load_tables(spark, root).files))


def check_column_order(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose header has the contract names in another order."""
    return manifest.check_column_order(manifest.discover_files(load_tables(spark, root).files))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of distinct delivered header lists."""
    return manifest.header_variants(manifest.discover_files(load_tables(spark, root).files))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """File names delivered more than once, and names reused for other content."""
    return manifest.redelivered_files(load_tables(spark, root).files)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Discovered deliveries no earlier run has loaded: the next run's backlog."""
    tables = load_tables(spark, root)
    return manifest.pending_files(manifest.discover_files(tables.files), tables.ledger)


def ledger_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per earlier run in the ledger: files, bytes, load times and entries whose file is gone."""
    tables = load_tables(spark, root)
    return manifest.ledger_run_summary(tables.ledger, tables.files)


def accept_files(spark: SparkSession, root: str) -> DataFrame:
    """For every discovered delivery: the delivery it repeats, if any, and whether it loads."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    return ctx.accept_decisions.select("file_id", "file_name", "duplicate_of", "accepted")


def file_acceptance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch day: deliveries found, accepted, duplicated, rejected, and rows accepted."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    sizes = ctx.per_file(ctx.profiles.select("file_id", "n_rows"))
    decided = ctx.accept_decisions.join(sizes, "file_id", "left")
    dup = F.col("duplicate_of").isNotNull()
    return decided.groupBy("fetched_on").agg(
        F.count("*").alias("found"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(dup).alias("duplicates"),
        F.count_if(~dup & ~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("accepted_rows"),
    )


def late_files(spark: SparkSession, root: str, max_lag_days: int = 14) -> DataFrame:
    """Deliveries fetched more than ``max_lag_days`` after the day of their latest send."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    bound = lenient_times(ctx.bind(ctx.discovered))
    latest = bound.groupBy("file_id").agg(F.max("sent_at").alias("latest_send")).where(F.col("latest_send").isNotNull())
    files = ctx.per_file(ctx.discovered.select("file_id", "file_name", "fetched_on"))
    lag = F.datediff(F.col("fetched_on"), F.to_date("latest_send")).cast("bigint")
    return (latest.join(files, "file_id", "inner")
            .select("file_id", "file_name", "fetched_on", "latest_send", lag.alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file with a header and per header position: the reader's inferred type."""
    tables = load_tables(spark, root)
    ctx = LoadContext(tables, "parity")
    joined = ctx.bind(ctx.discovered)
    profiles = ctx.per_file(validation.file_profiles(joined))
    extra = validation.extra_field_profiles(tables.rows.join(ctx.per_file(ctx.discovered.select("file_id")), "file_id", "left_semi"))
    return validation.inferred_column_types(ctx.discovered, profiles, extra)


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose inferred types differ from the layout's, with the offending names."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    profiles = ctx.per_file(validation.file_profiles(ctx.bind(ctx.discovered)))
    typed = validation.with_inferred_types(ctx.discovered.where(F.col("header").isNotNull()), profiles)
    return typed.where(F.size("bad_columns") > 0).select("file_id", "file_name", "bad_columns")


def archive_raw_files(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Archive every fetched delivery (valid or not) under the run, then summarise the archive.

    The summary is computed from the archive as read back, so it shows what a
    restore would give.
    """
    tables = load_tables(spark, root)
    discovered = manifest.discover_files(tables.files)
    target = new_output_dir(spark, "archive")
    archive.write_archive(tables, discovered, target, run_id)
    return archive.archive_summary(spark, target, run_id)
