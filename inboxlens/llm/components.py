"""Connected components of a graph of links, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Rounds of large-star and small-star replace each node's links by links to
    the least node it knows, which takes a logarithmic number of rounds. Every
    round is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(lowest.select("a", F.col("least").alias("b"))))
        edges = small.where("a > b").distinct().checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
