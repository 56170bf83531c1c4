"""The tree of shared beginnings of conversations, and what storing each beginning once saves.

Conversations are sorted by the hashes of their turns and cut into shards. A
shard writes its tree as balanced parentheses, one pair a node, in depth-first
order. The position that closes a node delimits its subtree; counts of leaf
pairs and running sums then give the totals of any subtree. Only nodes on the
first and the last path of a shard can go on in another one: these spines are
merged, and their totals corrected for what several shards have counted.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.session import work_dir

BLOCK = 64
#: Bytes of a turn's hash.
DIGEST = 16
#: Role and text of a turn, told apart by the role's length.
TURN_HASH = ("substring(sha2(concat(octet_length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, '')), 256),"
             f" 1, {2 * DIGEST})")

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
        " ends_sha256 string")
PART = f"{NODE}, node binary, parent binary, tokens long, is_leaf int, ends string"


def ordered_turns(rows: DataFrame, *also: str) -> DataFrame:
    """One row per ``conv_id`` with ``turns``, an array of (role, text) by ``turn``; nulls come first.

    Columns named in ``also`` must be the same within a conversation and are kept.

    Null roles and texts become empty. Turns with the same number are ordered
    by role and text, and repeated rows stay. Rows without ``conv_id`` are left out.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return (rows.where(F.col("conv_id").isNotNull())
            .groupBy(*also, "conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *text))).alias("turns"))
            .select(*also, "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


class Parentheses:
    """A tree as a sequence of +1 (a node opens) and -1 (it closes), with the least excess of every block."""

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps)
        beyond = len(steps) + 1
        self.padded = np.append(self.excess, np.full(-len(steps) % BLOCK, beyond))
        # lows[k] has the least excess of runs of 2^k blocks.
        self.lows = [self.padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.lows[-1]) > 1:
            low = self.lows[-1]
            self.lows.append(np.append(low, [beyond] * (len(low) % 2)).reshape(-1, 2).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the nodes opened at these positions close: the next place with less excess than before the opening."""
        goal = self.excess[opens] - 1
        found = self._scan(opens + 1, (opens // BLOCK + 1) * BLOCK, goal)
        left = np.flatnonzero(found < 0)
        goal, run, level = goal[left], opens[left] // BLOCK, np.full(len(left), -1)
        # Climb from the own block until the run to the right goes low enough, then descend into that run.
        for k, low in enumerate(self.lows):
            right = np.minimum(run + 1, len(low) - 1)
            hit = (level < 0) & (run % 2 == 0) & (right > run) & (low[right] <= goal)
            run = np.where(hit, right, np.where(level < 0, run // 2, run))
            level[hit] = k
        for k in range(len(self.lows) - 1, 0, -1):
            here, low = level == k, self.lows[k - 1]
            first = np.minimum(2 * run, len(low) - 1)
            run = np.where(here, first + (low[first] > goal), run)
            level[here] = k - 1
        found[left] = self._scan(run * BLOCK, (run + 1) * BLOCK, goal)
        return found

    def _scan(self, start: np.ndarray, stop: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to before ``stop`` with the excess ``goal``, else -1."""
        at, found, live = start.copy(), np.full(len(start), -1), np.arange(len(start))
        while len(live := live[at[live] < stop[live]]):
            hit = self.padded[at[live]] == goal[live]
            found[live[hit]] = at[live[hit]]
            live = live[~hit]
            at[live] += 1
        return found


def range_min(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The least of ``values[start:stop]`` for each pair; no range is empty."""
    out, power = np.empty(len(start), values.dtype), np.log2(stop - start).astype(int)
    for k in range(int(power.max(initial=0)) + 1):
        mine = power == k
        out[mine] = np.minimum(values[start[mine]], values[stop[mine] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


def shared_turns(hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; 0 for the first."""
    shared, live, turn = np.zeros(len(start), int), np.arange(1, len(start)), 0
    while len(live := live[(length[live] > turn) & (length[live - 1] > turn)]):
        live = live[hashes[start[live] + turn] == hashes[start[live - 1] + turn]]
        turn += 1
        shared[live] = turn
    return shared


def spine_keys(path: bytes) -> list[bytes]:
    """A name for every beginning of a path, the empty one included."""
    whole, keys = hashlib.sha256(), [b""]
    for k in range(0, len(path), DIGEST):
        whole.update(path[k:k + DIGEST])
        keys.append(whole.digest()[:DIGEST])
    return keys


def shard_nodes(batches):
    """The nodes of one shard: rows (``path``, ``conv_id``, ``tokens``) sorted by path and id."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
    length = np.array([len(p) // DIGEST for p in paths])
    start = np.cumsum(length) - length
    hashes = np.frombuffer(b"".join(paths), f"V{DIGEST}")
    tokens = table["tokens"].combine_chunks().flatten().to_numpy()
    shared = shared_turns(hashes, start, length)
    opened, closed = length - shared, np.append(0, length[:-1]) - shared

    runs = np.ravel(np.column_stack([closed, opened]))
    steps = np.repeat(np.append(1, np.append(np.tile([-1, 1], len(ids)), -1)), np.append(1, np.append(runs, length[-1] + 1)))
    tree, opens = Parentheses(steps), np.flatnonzero(steps == 1)
    close, n, node = tree.find_close(opens), len(opens), np.arange(len(opens))
    depth, after = tree.excess[opens] - 1, node + (close - opens + 1) // 2

    first = np.append(0, np.repeat(np.arange(len(ids)), opened))
    beyond = np.searchsorted(1 + np.cumsum(closed + opened), close, "right")
    n_convs, conv_id = beyond - first, range_min(ids, first, beyond)
    own = np.append(0, tokens[np.repeat(start + shared - np.cumsum(opened) + opened, opened) + np.arange(n - 1)]).astype(np.int64)
    leaf = steps[opens + 1] == -1
    leaves = np.append(0, np.cumsum((steps[:-1] == 1) & (steps[1:] == -1)))
    saved = np.append(0, np.cumsum((n_convs - 1) * own))
    levels = np.sort(depth * n + node)
    parent = levels[np.searchsorted(levels, (depth - 1) * n + node) - 1] % n
    parent[0] = 0

    spine: dict[int, bytes] = dict(zip(range(length[0] + 1), spine_keys(paths[0])))
    spine |= dict(zip(np.flatnonzero(close >= len(steps) - length[-1] - 1).tolist(), spine_keys(paths[-1])))
    ends, end_node = defaultdict(str), np.cumsum(opened)
    cuts = np.append(np.flatnonzero(np.append(True, end_node[1:] != end_node[:-1])), len(ids))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        ends[int(end_node[a])] = ",".join(map(str, ids[a:b].tolist()))
    up = parent.tolist()
    inner = np.array([k not in spine for k in range(n)])
    known = inner & np.array([p not in spine for p in up])
    yield pa.RecordBatch.from_arrays([
        pa.array(conv_id), pa.array(depth), pa.array(conv_id[parent], mask=~known), pa.array(n_convs),
        pa.array(np.bincount(parent[1:], minlength=n)), pa.array(leaves[close] - leaves[opens]), pa.array(saved[after] - saved[node]),
        pa.array([None if k in spine else hashlib.sha256(ends.get(k, "").encode()).hexdigest() for k in range(n)], pa.string()),
        pa.array([spine.get(k) for k in range(n)], pa.binary()),
        pa.array([spine.get(p) if k else None for k, p in enumerate(up)], pa.binary()),
        pa.array(own), pa.array(leaf.astype(np.int32)), pa.array([ends.get(k) if k in spine else None for k in range(n)], pa.string()),
    ], [f.split()[0] for f in PART.split(", ")])


def spine_corrections(spines: pa.Table) -> pa.Table:
    """Add up ``leaves`` and ``saved`` over the subtree of each merged node (``node``, ``parent``, ``depth``)."""
    rows = sorted(spines.to_pylist(), key=lambda r: -r["depth"])
    total = {r["node"]: [r["leaves"], r["saved"]] for r in rows}
    for r in rows:
        if r["parent"] is not None:
            above, mine = total[r["parent"]], total[r["node"]]
            above[0] += mine[0]
            above[1] += mine[1]
    return pa.table({"node": pa.array(total, pa.binary()), "leaves": pa.array([v[0] for v in total.values()], pa.int64()),
                     "saved": pa.array([v[1] for v in total.values()], pa.int64())})


def hashed_ends(batches):
    """SHA-256 of each node's joined ids, from rows sorted by node and id; only one row is held at a time."""
    node, whole = None, None
    def done():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([whole.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for key, ids in zip(batch["node"], batch["ends"]):
            if node != key.as_py():
                if whole:
                    yield done()
                node, whole = key.as_py(), hashlib.sha256(ids.as_py().encode())
            else:
                whole.update(b"," + ids.as_py().encode())
    if whole:
        yield done()


def merge_spines(parts: DataFrame) -> DataFrame:
    """One row per node of the shards' first and last paths, with totals over all shards."""
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), (F.min("is_leaf") - F.sum("is_leaf")).alias("leaves"),
        ((F.count("*") - 1) * F.first("tokens")).alias("saved"), (F.count("*") - 1).alias("repeats"))
    repeated = merged.where("repeats > 0")
    # At most two paths of each shard meet here.
    corrections = repeated.select("node", "parent", "depth", "leaves", "saved").groupBy().applyInArrow(
        spine_corrections, "node binary, leaves long, saved long")
    children = repeated.groupBy(F.col("parent").alias("node")).agg(F.sum("repeats").alias("twice"))
    ends = (parts.where("ends is not null").select("node", "ends", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"))
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(hashed_ends, "node binary, ends_sha256 string"))
    return (merged.drop("leaves", "saved").join(corrections, "node", "left").join(children, "node", "left").join(ends, "node", "left")
            .select("node", "parent", "conv_id", "depth", "n_convs",
                    (F.col("n_children") - F.coalesce("twice", F.lit(0))).alias("n_children"),
                    (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id``, ``turns`` of role and text), one row per node.

    A node is found in its ``conv_id`` (the least that begins like it) at its
    ``depth`` in turns; ``n_convs`` conversations begin like it and those that
    also end there are hashed in ``ends_sha256``. ``saved_tokens`` says how many
    words its subtree saves by storing each beginning once. Null roles and texts
    count as empty, and a conversation without turns belongs to the root alone.
    Ids that occur twice count as two conversations. No conversations, no nodes.
    """
    work_dir(conversations.sparkSession)
    turns = F.coalesce("turns", F.expr("cast(array() as array<struct<role string, text string>>)"))
    hashed = conversations.select("conv_id", turns.alias("turns")).select(
        F.expr(f"unhex(array_join(transform(turns, t -> {TURN_HASH}), ''))").alias("path"), "conv_id",
        F.transform("turns", lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).alias("tokens"))
    parts = (hashed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
             .mapInArrow(shard_nodes, PART).checkpoint())
    spines = merge_spines(parts.where("node is not null")).checkpoint()
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = [F.col(f.split()[0]).cast(f.split()[1]) for f in NODE.split(", ")]
    inner = parts.where("node is null")
    return (inner.where("parent is null").select(*columns)
            .unionByName(inner.where("parent is not null").drop("parent_conv_id").join(above, "parent")
                         .withColumnRenamed("above", "parent_conv_id").select(*columns))
            .unionByName(spines.join(above, "parent", "left").withColumnRenamed("above", "parent_conv_id").select(*columns)))
