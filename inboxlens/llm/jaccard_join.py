"""Near-duplicate groups by Jaccard similarity of word shingles, exactly, with adaptive prefixes.

Similar sets must share tokens among the first few of each, in any common
order. Rare shingles come first here, by counts over all documents. A document
whose prefix looks costly takes a longer one and asks for more shared tokens
before a pair is compared. Equal sets count as one, and groups of near copies
are first linked to leaders, so no group is paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.components import connected_components
from inboxlens.llm.symbols import (
    LOWER_BYTES, WHITE_SPACE, mixed, packed, run_hashes, unpacked, word_bounds, word_hashes,
)
from inboxlens.llm.tables import read_table, stored
from inboxlens.session import work_dir

SHINGLE = 5
#: Documents link if PART * shared shingles >= SHARE * all their shingles.
SHARE, PART = 75, 100
CELLS = 1 << 20
LONGEST_MATCH = 4
#: A token's place in its prefix is sent as one of so many levels, beside the matches asked for, in one byte.
LEVELS = 256 // LONGEST_MATCH
BATCH_BYTES = 2_000_000
#: Texts are hashed so many bytes at a time, since that takes about 30 times their size in memory.
HASHED_BYTES = 250_000
#: A task matches the prefixes of sets with so many shingles at once, and holds several arrays of them.
BUCKET_SHINGLES = 1_000_000


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word runs; a shorter text is one run, an empty one has none."""
    encoded = [(t or "").encode() for t in texts]
    data = LOWER_BYTES[np.frombuffer(b" ".join([*encoded, b""]), np.uint8)]
    starts, ends = word_bounds(data, WHITE_SPACE)
    words = word_hashes(data, starts, ends)
    bounds = np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(t) + 1 for t in encoded]))])
    runs = run_hashes(words, SHINGLE)
    return [np.unique(runs[i:j - SHINGLE + 1]) if j - i >= SHINGLE else mixed(run_hashes(words[i:j], j - i)[:1] + np.uint64(j - i))
            if j > i else runs[:0] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        step = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.nbytes)))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            few = max(1, step * HASHED_BYTES // BATCH_BYTES)
            sets = [s for k in range(0, part.num_rows, few) for s in shingle_sets(part.column(1).slice(k, few).to_pylist())]
            yield part.column(0).to_pylist(), sets


def _batch(columns: dict[str, list], kinds: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns.values(), kinds.split(), strict=True)],
                                      names=list(columns))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two hashes of each document's set; at the end, how often shingles fell in each cell of a table."""
    counts = np.zeros(CELLS, np.uint32)
    for ids, sets in _by_batch(batches):
        sums = [(int(s.sum().astype(np.int64)), int(mixed(s + np.uint64(7)).sum().astype(np.int64))) for s in sets]
        np.add.at(counts, (np.concatenate(sets) >> np.uint64(44)).astype(np.int64), 1)
        yield _batch({"doc_id": ids, "n": [len(s) for s in sets], "h1": [a for a, _ in sums], "h2": [b for _, b in sums],
                      "counts": [None] * len(ids)}, "long long long long binary")
    parts = np.split(counts, 16)
    yield _batch({"doc_id": [None] * 16, "n": list(range(16)), "h1": [None] * 16, "h2": [None] * 16,
                  "counts": [p.tobytes() for p in parts]}, "long long long long binary")


def add_counts(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c, np.uint32).astype(np.uint64) for c in rows["counts"].to_pylist()], axis=0)
    return pa.table({"n": rows["n"][:1], "total": [total.tobytes()]})


def prefix(tokens: np.ndarray, counts: np.ndarray, usual: int) -> tuple[np.ndarray, int]:
    """A set's prefix, rare shingles first, and how many of its tokens a partner must share.

    Each further token asked for makes the prefix one longer. The cost of a
    choice is the documents met through the prefix, plus those likely to share
    enough of it and be compared.
    """
    often = counts[(tokens >> np.uint64(44)).astype(np.int64)]
    order = np.lexsort((tokens, often))
    least = len(tokens) - (SHARE * len(tokens) + PART - 1) // PART + 1
    met = np.cumsum(np.maximum(often[order].astype(np.int64) - usual, 0))
    matches = np.arange(1, min(LONGEST_MATCH, len(tokens) - least + 1) + 1)
    reach = met[least + matches - 2]
    best = int((reach + len(tokens) * reach / (least * matches ** 2)).argmin())
    return tokens[order[:least + best]], best + 1


def _prefix_sender(counts, usual: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _by_batch(batches):
            distinct = {}
            for i, s in sorted(((i, s) for i, s in zip(ids, sets, strict=True) if i is not None and len(s)), key=lambda x: x[0]):
                distinct.setdefault(s.tobytes(), (i, *prefix(s, counts.value, usual)))
            if not distinct:
                continue
            owners, tokens, matches = zip(*distinct.values(), strict=True)
            sizes = [len(t) for t in tokens]
            token, owner = np.concatenate(tokens), np.repeat(np.array(owners, np.int64), sizes)
            level = np.concatenate([np.arange(n) * LEVELS // n for n in sizes])
            need = (level * LONGEST_MATCH + np.repeat(np.array(matches), sizes) - 1).astype(np.uint8)
            bucket = (token % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = [b for b in range(buckets) if edges[b + 1] > edges[b]]
            cut = lambda array: [array[order[edges[b]:edges[b + 1]]].tobytes() for b in full]
            yield _batch({"bucket": full, "tokens": cut(token), "docs": cut(owner), "needs": cut(need)}, "int binary binary binary")

    return send


def shared_tokens(sent: pa.Table) -> pa.Table:
    """The bucket's tokens that two documents or more sent."""
    read = lambda column, kind: np.frombuffer(b"".join(sent[column].to_pylist()), kind)
    token, doc, need = read("tokens", np.int64), read("docs", np.int64), read("needs", np.uint8)
    order = np.argsort(token, kind="stable")
    ranked = token[order]
    same = ranked[1:] == ranked[:-1]
    kept = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    need = need[kept].astype(np.int32)
    return pa.table({"token": token[kept], "doc": doc[kept], "need": need % LONGEST_MATCH + 1, "level": need // LONGEST_MATCH})


def _place(ids: np.ndarray) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) >> np.uint64(38)).astype(np.int64)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has every id of ``ids`` (doc), and few others while they are few.

    It spares work on other documents; results don't depend on it.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_place(batch.column(0).to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 20), pa.array(at & 0xFFFFF)], names=["slice", "bit"])

    def bitmap(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << 20, bool)
        bits[rows["bit"].to_numpy()] = True
        return pa.table({"slice": rows["slice"][:1], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((64, 1 << 17), np.uint8)
    for row in (ids.mapInArrow(places, "slice long, bit long").distinct()
                .groupBy("slice").applyInArrow(bitmap, "slice long, bits binary").toLocalIterator()):
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def sets_of(docs: DataFrame, places: np.ndarray) -> DataFrame:
    """The sets (id, tokens) of all documents with a place in the bitmap ``places``.

    48 bits of each hash are enough to compare two sets.
    """
    chosen = docs.sparkSession.sparkContext.broadcast(places)

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch.column(0)))
            at = _place(batch.column(0).to_numpy())
            known = (chosen.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            for ids, sets in _by_batch([batch.filter(pa.array(known.astype(bool)))]):
                yield _batch({"id": ids, "tokens": [packed(s >> np.uint64(16)) for s in sets]}, "long binary")

    return stored(docs.mapInArrow(as_sets, "id long, tokens binary"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (unpacked(v.as_py()) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(PART * shared >= SHARE * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    def side(name: str, tokens: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("tokens").alias(tokens)).join(pairs.select(name).distinct(), name, "left_semi")

    return (pairs.join(side("b", "y"), "b").join(side("a", "x"), "a")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def reaches(shared: DataFrame) -> DataFrame:
    """How often each document meets others through its tokens; the middle of a group of copies does most."""
    sizes = shared.groupBy("token").agg(F.count("*").alias("size"))
    return shared.join(sizes, "token").groupBy("doc").agg(F.sum("size").alias("reach"))


def leader_pairs(labelled: DataFrame) -> DataFrame:
    """Each document with one leader from another group: the one it shares most tokens with.

    Every token has one leader, the document that meets most others; so there
    are no more pairs than documents.
    """
    leaders = (labelled.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max_by(F.struct("doc", "component", "n"), F.struct("reach", "doc")).alias("leader"))
        .where("low < high").select("token", "leader"))
    met = (labelled.join(leaders, "token").where(
        f"component <> leader.component and {PART} * least(n, leader.n) >= {SHARE} * greatest(n, leader.n)")
           .groupBy("doc", F.col("leader.doc").alias("leader")).agg(F.count("*").alias("n")))
    best = met.groupBy("doc").agg(F.max_by("leader", F.struct("n", -F.col("leader"))).alias("leader"))
    return best.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()


def remaining_pairs(labelled: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that share enough prefix tokens.

    That is as many as either asks for, and enough to be similar if all tokens
    behind one of the prefixes were shared too.

    A group's documents with equally many shingles form a block. A block has
    the tokens of all its documents, so two blocks share at least as many as any
    two of their documents. Both sizes fix how many shingles a similar pair
    shares, and so how early in both prefixes its first shared tokens come:
    later ones needn't be joined. Only where blocks share enough early tokens
    are the whole prefixes of their documents compared, once for each pair.
    """
    behind = f"greatest(ceil({SHARE} * n_a / {PART}) - need_a, ceil({SHARE} * n_b / {PART}) - need_b)"
    enough = f"shared >= need and {PART + SHARE} * (shared + behind) >= {SHARE} * (n_a + n_b)"

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(c if c == "token" else f"{c}_{name}") for c in rows.columns))

    block_a, block_b = (["component_a", "n_a"], ["component_b", "n_b"])
    # The first place that a token's level stands for.
    place = F.expr(f"ceil(level * (n - ceil({SHARE} * n / {PART}) + need) / {LEVELS})")
    tokens = labelled.groupBy("token", "component", "n").agg(
        F.min("need").alias("need"), F.max("need").alias("most"), F.min(place).alias("place"))
    early = " and ".join(f"place_{x} < n_{x} - ceil({SHARE} * (n_a + n_b) / {PART + SHARE}) + least(most_a, most_b)" for x in "ab")
    blocks = stored(
        side(tokens, "a").join(side(tokens, "b"), "token")
        .where(f"component_a < component_b and {PART} * least(n_a, n_b) >= {SHARE} * greatest(n_a, n_b) and {early}")
        .groupBy(*block_a, *block_b).agg(F.count("*").alias("shared"), F.min(F.least("need_a", "need_b")).alias("need"))
        .where("shared >= need").select(*block_a, *block_b))
    prefixes = labelled.groupBy("doc", "component", "n", "need").agg(F.collect_list("token").alias("tokens"))
    return (blocks.join(side(prefixes, "a"), block_a).join(side(prefixes, "b"), block_b)
            .selectExpr("least(doc_a, doc_b) a", "greatest(doc_a, doc_b) b", "n_a", "n_b", "least(need_a, need_b) need",
                        f"{behind} behind", "size(array_intersect(tokens_a, tokens_b)) shared")
            .where(enough).select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of shingles and the least doc_id its links lead to.

    Texts without words, and rows without a doc_id, link with nothing.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(signatures, "doc_id long, n long, h1 long, h2 long, counts binary").checkpoint()
    table = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["total"], np.uint64) for r in (
        signed.where("counts is not null").groupBy("n").applyInArrow(add_counts, "n long, total binary").orderBy("n").collect()))])
    if not len(table):
        table = np.zeros(CELLS, np.uint64)
    sizes = signed.where("counts is null").select("doc_id", "n", "h1", "h2")
    classes = (sizes.where("n > 0 and doc_id is not null").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first_id")))
    members = sizes.join(classes, ["n", "h1", "h2"], "left").select("doc_id", "n", "first_id")

    counts = docs.sparkSession.sparkContext.broadcast(table)
    buckets = max(8, int(table.sum()) // BUCKET_SHINGLES)
    firsts = classes.select(F.col("first_id").alias("doc"), "n")
    shared = (docs.mapInArrow(_prefix_sender(counts, int(np.median(table)) + 1, buckets),
                              "bucket int, tokens binary, docs binary, needs binary")
              .groupBy("bucket").applyInArrow(shared_tokens, "token long, doc long, need int, level int")
              .join(firsts, "doc", "left_semi").distinct())
    shared = stored(shared)

    links = sets = None
    known = np.zeros(1 << 23, np.uint8)
    firsts = stored(firsts.join(reaches(shared), "doc", "left"))
    groups = firsts.withColumn("component", F.col("doc"))
    for find_pairs in (leader_pairs, remaining_pairs):
        labelled = shared.join(groups, "doc")
        pairs = stored(find_pairs(labelled))
        new = id_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc"))) & ~known
        if sets is None or new.any():
            more = sets_of(docs, new)
            sets, known = more if sets is None else sets.unionByName(more), known | new
        found = stored(verified(pairs, sets))
        links = found if links is None else links.unionByName(found)
        named = connected_components(links).withColumnRenamed("node", "doc")
        groups = stored(firsts.join(named, "doc", "left").withColumn("component", F.coalesce("component", "doc")))
    return (members.join(groups.select(F.col("doc").alias("first_id"), "component"), "first_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Exactly one row of each group of near copies, that with the least doc_id; columns stay as they are.

    Rows that share a doc_id, or have none, are told apart by their texts. Of
    rows equal in both, one stays. Rows without a doc_id come last in a group.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        groups = near_duplicate_groups(docs.select("doc_id", "text"))
        others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("doc_id")).distinct()
        return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = (near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"))
              .groupBy(F.col("doc_id").alias("key"), "component_id").agg(F.count("*").alias("copies")))
    first = (rows.select("key", "row.doc_id").distinct().join(groups, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "copies")).alias("first")))
    kept = rows.join(first.select("first.key", "first.copies"), "key")
    return kept.where("copies = 1").unionByName(kept.where("copies > 1").dropDuplicates(["key"])).select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
