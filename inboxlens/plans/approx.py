"""Approximate reports: bounded-memory estimates for very large row counts.

- distinct visitors per month: HyperLogLog++ (``approx_count_distinct``)
- open-delay quantiles: Greenwald-Khanna summaries (``percentile_approx``)
- heavy addresses: frequent-items sketches (``approx_top_k``)

Each keeps a fixed-size summary per group or task, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.plans.context import LoadContext
from inboxlens.plans.engagement import open_delays
from inboxlens.plans.statistics import statistics_rows
from inboxlens.sources.tables import load_tables

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000
# Addresses a frequent-items sketch keeps count of.
TRACKED_ADDRESSES = 10_000


def approx_distinct_visitors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct valid addresses (exact string) per send month."""
    visits = LoadContext(load_tables(spark, root), "parity").visits().where(F.col("sent_at").isNotNull())
    return visits.groupBy(F.year("sent_at").alias("year"), F.month("sent_at").alias("month")).agg(
        F.approx_count_distinct("email", DISTINCT_RSD).cast("double").alias("approx_visitors"))


def approx_open_delay_quantiles(spark: SparkSession, root: str,
                                quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated median, 90th and 99th percentile of minutes from send to open, all files pooled."""
    delays = open_delays(statistics_rows(LoadContext(load_tables(spark, root), "parity")))
    est = delays.agg(F.percentile_approx("delay", list(quantiles), QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_q").alias("approx_minutes"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.approx_minutes").cast("double").alias("approx_minutes"))


def approx_heavy_addresses(spark: SparkSession, root: str, min_share: float = 0.01,
                           tracked: int = TRACKED_ADDRESSES) -> DataFrame:
    """Addresses with at least ``min_share`` of all report rows, found in one bounded-memory pass."""
    most = int(1 / (0.9 * min_share)) + 1  # no more addresses can have nearly that share
    found = (load_tables(spark, root).rows.where(F.col("email").isNotNull())
             .agg(F.expr(f"approx_top_k(email, {most}, {tracked})").alias("top"), F.count("*").alias("total")))
    share = F.col("heavy.count") / F.col("total")
    return (found.select(F.explode("top").alias("heavy"), "total").where(share >= 0.95 * min_share)
            .select(F.col("heavy.item").alias("email"), share.alias("approx_share")))
