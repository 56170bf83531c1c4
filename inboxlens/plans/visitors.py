"""Visitor jobs: per-address totals and the reports built on them.

Each function takes a session and the folder holding the input tables, and
returns a DataFrame.  Parameters pinned by default (``as_of``, run time) can be
passed explicitly for a real daily schedule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.contract import DEFAULT_AS_OF, DEFAULT_RUN_TIME
from inboxlens.functions.emails import email_domain_col
from inboxlens.operators import manifest, state, visitors
from inboxlens.plans.context import LoadContext
from inboxlens.sources.tables import load_tables
from inboxlens.sources.warehouse import Warehouse
from inboxlens.session import new_output_dir, work_dir

VISITOR_COLUMNS = list(visitors.VISITOR_COLUMNS)


def build_visitors(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                   check_domains: bool = False) -> DataFrame:
    """For each valid address: first and last activity, total, this-year and this-month visits.

    Rows of accepted files, bound by header, dates parsed leniently; addresses
    that fail the syntax check are left out (and, with ``check_domains``,
    addresses at domains listed as not accepting mail); grouping is by the
    exact string.
    """
    ctx = LoadContext(load_tables(spark, root), "parity")
    return ctx.visitors(as_of, check_domains=check_domains).select(*VISITOR_COLUMNS)


def build_visitors_corrected(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As :func:`build_visitors`, on files accepted in corrected mode, keyed by the lower-cased
    address, with the month counted only within the current year."""
    return LoadContext(load_tables(spark, root), "corrected").visitors(as_of).select(*VISITOR_COLUMNS)


def _scan_accepted(spark: SparkSession, root: str) -> DataFrame:
    return LoadContext(load_tables(spark, root), "parity").accepted_bound


def count_total_visits(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact address across accepted files; malformed addresses are kept."""
    return visitors.count_visits(_scan_accepted(spark, root))


def count_year_visits(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per exact address sent in the current year (unparseable send time never counts)."""
    bound = visitors.lenient_times(_scan_accepted(spark, root))
    return visitors.count_visits(bound, visitors.in_year(F.col("sent_at"), as_of))


def count_month_visits(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per exact address sent in the current month number, of any year."""
    bound = visitors.lenient_times(_scan_accepted(spark, root))
    return visitors.count_visits(bound, visitors.in_month(F.col("sent_at"), as_of, "parity"))


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Each address's last row in arrival order (fetch day, file, row), cells unchanged."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    days = ctx.per_file(ctx.accepted_files.select("file_id", "fetched_on"))
    rows = ctx.accepted_bound.join(days, "file_id", "inner")
    keep = ["file_id", "row_no", "fecha_envio", "fecha_open", "fecha_click", "opens", "clicks", "baja", "badmail"]
    return visitors.keep_last_per_address(rows, ["fetched_on", "file_id", "row_no"], keep)


def visitors_per_file(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Visitor measures of each accepted file on its own, one row per (file, address)."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    return ctx.visitors(as_of, by=("file_id",)).select("file_id", *VISITOR_COLUMNS)


def first_last_visit_per_row(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every visit row with its own time span and its address's overall first and last visit."""
    ctx = LoadContext(load_tables(spark, root), "parity")
    visits = ctx.visits()
    totals = visitors.build_visitors(visits, as_of)
    return visitors.first_last_on_rows(visits, totals).select(
        "file_id", "row_no", "email", "earliest", "latest", "first_visit", "last_visit")


def top_visitors(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` addresses with the most visits, ranked by visits then address.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    those short lists, never a full sort.
    """
    v = build_visitors(spark, root).select("email", "total_visits", "last_visit")
    top = v.orderBy(F.col("total_visits").desc(), F.col("email").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_visits").desc(), F.col("email").asc())).cast("int"))
    return ranked.select("rank", "email", "total_visits", "last_visit")


def visitors_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, visits and addresses active this year, per lower-cased recipient domain."""
    v = build_visitors(spark, root)
    return v.groupBy(email_domain_col("email").alias("domain")).agg(
        F.count("*").alias("visitors"),
        F.sum("total_visits").alias("total_visits"),
        F.count_if(F.col("year_visits") > 0).alias("active_2025"),
    )


def monthly_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per send month: distinct valid addresses, distinct openers and sends."""
    visits = LoadContext(load_tables(spark, root), "parity").visits().where(F.col("sent_at").isNotNull())
    per_address = visits.groupBy(
        F.year("sent_at").alias("year"), F.month("sent_at").alias("month"), "email"
    ).agg(F.count("*").alias("sends"), F.max(F.col("opens").try_cast("bigint") > 0).alias("opened"))
    return per_address.groupBy("year", "month").agg(
        F.count("*").alias("visitors"),
        F.count_if(F.coalesce(F.col("opened"), F.lit(False))).alias("openers"),
        F.sum("sends").alias("sends"),
    )


def _new_batch_context(spark: SparkSession, root: str, mode: str) -> LoadContext:
    tables = load_tables(spark, root)
    fresh = manifest.not_in_ledger(manifest.discover_files(tables.files), tables.ledger)
    return LoadContext(tables, mode, candidates=fresh)


def lookup_visitor_state(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each address of the new batch with its stored counters (NULLs when it has none)."""
    ctx = _new_batch_context(spark, root, "parity")
    return state.lookup_state(ctx.visitors(as_of), ctx.tables.state)


def _write_snapshot(spark: SparkSession, merged: DataFrame, label: str) -> DataFrame:
    wh = Warehouse(spark, new_output_dir(spark, label))
    return wh.write_run(merged.select(*state.STATE_COLUMNS), "visitors", 1)


def upsert_visitors(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Merge the new files' visitor totals into the stored table; written as a new snapshot."""
    ctx = _new_batch_context(spark, root, "parity")
    work_dir(spark)
    batch = ctx.visitors(as_of).checkpoint(eager=True)
    merged = state.upsert_visitors(ctx.tables.state, batch, run_time, batch.count())
    return _write_snapshot(spark, merged, "visitors-upsert")


def upsert_visitors_corrected(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                              run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Corrected merge: lower-cased keys, true first/last visits, counters reset by period.

    It takes the same files as the plain merge.
    """
    ctx = _new_batch_context(spark, root, "parity")
    batch = visitors.build_visitors(visitors.visit_rows(ctx.accepted_bound, "corrected"), as_of, "corrected")
    previous = ctx.tables.ledger.agg(F.max("as_of")).first()[0]
    merged = state.upsert_visitors_corrected(ctx.tables.state, batch, run_time, previous, as_of)
    return _write_snapshot(spark, merged, "visitors-upsert-corrected")


def visitor_state_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Stored visitor rows that break the table's own invariants, one row per issue."""
    return state.state_anomalies(load_tables(spark, root).state)


def visitor_changes(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """What the next daily merge does to the visitor table: each inserted or updated row, old and new.

    ``change`` is ``inserted`` or ``updated``; ``id`` and the ``old_*`` columns are
    NULL for inserts, whose ids the merge itself assigns.  The changed rows are at most the batch, whose counted size lets
    them be broadcast against the stored table.
    """
    ctx = _new_batch_context(spark, root, "parity")
    work_dir(spark)
    batch = ctx.visitors(as_of).checkpoint(eager=True)
    n = batch.count()
    merged = state.upsert_visitors(ctx.tables.state, batch, run_time, n).where("changed")
    old = ctx.tables.state.select(
        "email", *[F.col(c).alias(f"old_{c}") for c in ("first_visit", "last_visit", *state.COUNTERS)])
    changed = merged.join(F.broadcast(old.join(F.broadcast(batch.select("email")), "email", "left_semi"))
                          if n <= state.BROADCAST_BATCH_LIMIT else old, "email", "left")
    return changed.select(
        F.when(F.col("old_total_visits").isNotNull(), F.col("id")).alias("id"), "email",
        F.when(F.col("old_total_visits").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        "old_first_visit", "first_visit", "old_last_visit", "last_visit",
        "old_total_visits", "total_visits", "old_year_visits", "year_visits", "old_month_visits", "month_visits",
    )
