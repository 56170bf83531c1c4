"""Weighted rendezvous hashing: which shard holds a record.

Every shard draws a score for a record's key from a hash of both, scaled by
the shard's weight, and the best score wins. A new shard only takes the
records for which its own score is best, so no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import number_within, read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (position in ``weights``) of each key; a shard of weight 0 gets no records.

    Null keys all go to one shard. Ties, which need equal 53-bit hashes, go to the lower shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.array(*draws))["shard"]


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its ``doc_id``.

    ``slot`` is the document's gapless position in its shard and ``grown_shard``
    its shard once one more is added. A null text counts as empty.
    """
    key = F.col("doc_id")
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"))
    return (number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
