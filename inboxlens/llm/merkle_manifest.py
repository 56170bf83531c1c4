"""A Merkle manifest of a dataset: one root digest vouches for every record, and short proofs lead up to it.

Records of one group (a source, say) form a tree in the order of their keys, and
the groups' roots form one more tree. Runs of 16 nodes are hashed into their
parent. Only every second level is stored, in blocks of 256 nodes; a proof reads
the stored nodes below a missing level, hashes that level again within its
block, takes the siblings it needs and drops it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir, work_dir

RUN = 16
BLOCK = RUN * RUN

#: The level between two stored ones, and the node above it, from a block's `digests`; `size` counts the tree's nodes there.
MISSING_LEVEL = (f"transform(sequence(0, (size(digests) - 1) div {RUN}),"
                 f" r -> sha2(array_join(slice(digests, r * {RUN} + 1, {RUN}), ''), 256))")
BLOCK_TOP = (f"case when size = 1 then digests[0] when size <= {RUN} then missing[0]"
             f" else sha2(array_join(missing, ''), 256) end")
#: The siblings of node i of a block, before and after it, in its run and in the run of its parent.
OWN_STEPS = f"""slice(array(
    named_struct('before', array_join(slice(digests, i - i % {RUN} + 1, i % {RUN}), ''),
                 'after', array_join(slice(digests, i + 2, {RUN} - 1 - i % {RUN}), '')),
    named_struct('before', array_join(slice(missing, 1, i div {RUN}), ''),
                 'after', array_join(slice(missing, i div {RUN} + 2, {RUN}), ''))
    ), 1, case when size = 1 then 0 when size <= {RUN} then 1 else 2 end)"""


class Tree(NamedTuple):
    """Stored levels of the trees of some groups, lowest first, and each group's root (``tree``, ``digest``)."""

    levels: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    """The groups' trees, and the tree over their roots."""

    groups: Tree
    whole: Tree


def record_digest(*values: Column) -> Column:
    """SHA-256 over the values in turn: ``-`` for a null, else the length in bytes, a colon and the value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in text)), 256)


def in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the gapless place from 0 within ``tree`` by ``order``, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks, so a tree with most of the rows is spread;
    only its counts per task come together.
    """
    work_dir(nodes.sparkSession)
    placed = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
              .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    tree = Window.partitionBy("of")
    earlier = tree.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(F.col("tree").alias("of"), F.col("part").alias("in_part"))
            .agg(F.count("*").alias("n"), F.min("at").alias("first"))
            .select("of", "in_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(tree).alias("size")))
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "of", "in_part", "shift"))


def grow(nodes: DataFrame, folder: str) -> Tree:
    """Build the trees over ``nodes`` (``tree``, ``pos``, ``size``, ``digest``, ``record``); levels are written to ``folder``."""
    spark, levels, roots = nodes.sparkSession, [], []
    while True:
        path = f"{folder}/level_{2 * len(levels)}"
        (nodes.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block"))
         .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("pos", "digest", "record"))).alias("nodes"))
         .write.parquet(path))
        levels.append(spark.read.parquet(path))
        tops = with_missing_level(levels[-1]).select(
            "tree", F.col("block").alias("pos"), "size", F.expr(BLOCK_TOP).alias("digest"), F.lit(None).cast("string").alias("record"))
        roots.append(tops.where(f"size <= {BLOCK}").select("tree", "digest"))
        nodes = tops.where(f"size > {BLOCK}").withColumn("size", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}"))
        if levels[-1].where(f"size > {BLOCK}").isEmpty():
            return Tree(levels, reduce(DataFrame.unionByName, roots))


def with_missing_level(blocks: DataFrame) -> DataFrame:
    return (blocks.withColumn("digests", F.col("nodes.digest"))
            .withColumn("missing", F.expr(MISSING_LEVEL)))


def build_manifest(records: DataFrame, folder: str) -> Manifest:
    """The manifest of ``records``: ``tree`` (their group), ``key`` (their order there), ``digest`` and ``record``.

    ``record`` is any sortable value to carry along, such as a struct of an id
    and a claimed digest. Equal keys are ordered by digest, then record. Null
    groups form a tree of their own, the first one. No records, no root.
    """
    groups = grow(in_order(records, ["key", "digest", "record"]), f"{folder}/groups")
    roots = groups.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("record"), "digest")
    return Manifest(groups, grow(in_order(roots, ["record"]), f"{folder}/whole"))


def steps_up(tree: Tree, above: DataFrame | None = None) -> DataFrame:
    """For every leaf its ``record``, ``digest``, ``tree`` and ``steps``: the siblings before and after it, level by level.

    ``above`` (``of``, ``more``) has steps to go on with from each tree's root.
    """
    none = F.expr("cast(array() as array<struct<before string, after string>>)")
    higher = None
    for blocks in reversed(tree.levels):
        blocks = with_missing_level(blocks)
        last = blocks.where(f"size <= {BLOCK}")
        last = (last.withColumn("more", none) if above is None
                else last.join(above, F.col("tree").eqNullSafe(F.col("of"))).drop("of"))
        if higher is not None:
            inner = blocks.where(f"size > {BLOCK}").join(
                higher.select(F.col("tree").alias("of"), "pos", F.col("steps").alias("more")),
                F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("pos"))).drop("of", "pos")
            last = last.unionByName(inner)
        higher = last.select("tree", F.expr(
            "inline(transform(nodes, (x, i) -> named_struct('pos', x.pos, 'record', x.record, 'digest', x.digest,"
            f" 'steps', concat({OWN_STEPS}, more))))"))
    return higher


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """For every record: ``record``, ``digest``, ``subroot``, ``root`` and ``steps``, which fold the digest into the root."""
    top = manifest.whole.roots.select(F.col("digest").alias("root"))
    groups = steps_up(manifest.whole).select(F.col("record").alias("of"), F.col("digest").alias("subroot"),
                                             F.col("steps").alias("more"))
    proofs = steps_up(manifest.groups, groups.drop("subroot"))
    subroots = groups.drop("more")
    return (proofs.join(subroots, F.col("tree").eqNullSafe(F.col("of"))).crossJoin(top)
            .select("record", "digest", "subroot", "root", "steps"))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a record's digest leads to."""
    return F.aggregate(steps, digest, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of a proof: its siblings from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verify_records(records: DataFrame, claimed: Column, digest: Column, group: str, key: str) -> DataFrame:
    """Check what every record is ``claimed`` to be now against the manifest of what it was.

    Both are digests. Returns ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``, one row per record,
    repeated rows included. An empty table gives no rows.
    """
    spark: SparkSession = records.sparkSession
    leaves = records.select(F.col(group).alias("tree"), F.col(key).alias("key"), digest.alias("digest"),
                            F.struct(F.col(key).alias("key"), claimed.alias("claimed")).alias("record"))
    proofs = inclusion_proofs(build_manifest(leaves, new_output_dir(spark, "manifest")))
    return proofs.select(
        F.col("record.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root",
        siblings_digest(F.col("steps")).alias("proof_sha256"),
        fold(F.col("record.claimed"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
