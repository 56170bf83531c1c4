"""Scores texts with a word n-gram model: interpolated modified Kneser-Ney, learnt from the corpus itself.

Texts are held in groups. Each group sends every distinct run of words it has
once to the shard that the run's hash names, so common words load no shard more
than rare ones do. A shard keeps its counts as sorted arrays of hashes in a
memory-mapped file, looks up there what each group asked for, and names one
group as the owner of each run. Owners then report what their runs say about
runs one word shorter, and so on down to single words. Neither texts nor the
whole model meet in one place.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.symbols import LOWER_BYTES, RUN_BASE, WHITE_SPACE, mixed, packed, unpacked, word_bounds, word_hashes
from inboxlens.llm.tables import read_table, stored

#: Bytes of text in a group (one longer text is a group of its own), bytes hashed at once, and runs in a shard.
GROUP_BYTES, HASHED_AT_ONCE, RUNS_A_SHARD = 6_000_000, 2_000_000, 1_500_000
FOLDS, HELD_OUT = 7, 2
#: Words in the longest runs counted.
ORDER = 3
#: Words are known by the high 48 bits of a hash. BEGIN and END stand for the edges of a text; WORD tells words from them.
LOW_BITS = np.uint64(16)
BEGIN, END, WORD = (np.uint64(n) << LOW_BITS for n in (1, 2, 4))

GROUPS = "part long, ids array<long>, lengths binary, words binary, places binary, tokens long"
ASKED = "shard long, part long, runs binary, counts binary"
GIVEN = "shard long, part long, length int, counts binary, totals array<long>"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(),
             "array<long>": pa.list_(pa.int64())}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.Table.from_arrays([pa.array(list(c), types[k]) for c, k in zip(columns, kinds, strict=True)], names=names)


def narrow(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes each as the largest needs."""
    size = next(n for n in (1, 2, 4, 8) if not int(numbers.max(initial=0)) >> 8 * n)
    return np.ascontiguousarray(numbers, f"<u{size}")


def squeezed(numbers: np.ndarray) -> bytes:
    """Counts are mostly small, so they shrink to a fraction; their high bytes lie together."""
    held = narrow(numbers)
    return zlib.compress(held.view(np.uint8).reshape(-1, held.itemsize).T.tobytes() + bytes([held.itemsize]), 1)


def spread(held: bytes) -> np.ndarray:
    data = np.frombuffer(zlib.decompress(held), np.uint8)
    size = int(data[-1])
    return np.ascontiguousarray(data[:-1].reshape(size, -1).T).view(f"<u{size}").reshape(-1).astype(np.int64)


def squeezed_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys by their distances."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)))


def spread_keys(held: bytes) -> np.ndarray:
    return np.cumsum(spread(held).view(np.uint64), dtype=np.uint64)


class HashArrays:
    """Numbers by 64-bit key: sorted arrays in a memory-mapped file that goes when they do."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.file = tempfile.TemporaryFile()
        self.arrays, written = [keys, *map(narrow, values)], 0
        for array in self.arrays:
            self.file.write(array.tobytes())
        self.file.flush()
        for k, array in enumerate(self.arrays if len(keys) else []):
            self.arrays[k] = np.memmap(self.file, array.dtype, "r", written, array.shape)
            written += array.nbytes

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The values of each key; all of them must be known."""
        at = np.searchsorted(self.arrays[0], keys)
        return [values[at].astype(np.int64) for values in self.arrays[1:]]


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text's END after its own, and the tokens of each text."""
    tokens, counts, waiting, size = [], [], [], 0
    for k, text in enumerate(texts):
        waiting.append(text.encode())
        size += len(waiting[-1])
        if size > HASHED_AT_ONCE or k == len(texts) - 1:
            data = LOWER_BYTES[np.frombuffer(b" ".join([*waiting, b""]), np.uint8)]
            starts, ends = word_bounds(data, WHITE_SPACE)
            tokens.append(word_hashes(data, starts, ends) >> LOW_BITS << LOW_BITS | WORD)
            counts.append(np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in waiting])), prepend=0))
            waiting, size = [], 0
    counts = np.concatenate(counts)
    return np.insert(np.concatenate(tokens), np.cumsum(counts), END), counts + 1


def group_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of texts: its distinct words, frequent ones first, and every token as a place among them."""
    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
        for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            if len(rows):
                own = batch.slice(rows[0], len(rows))
                tokens, lengths = hashed_words([t or "" for t in own.column(1).to_pylist()])
                words, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                yield from _rows(GROUPS, [(part, own.column(0).to_pylist(), squeezed(lengths),
                                           packed(words[order] >> LOW_BITS), squeezed(rank[places]), len(tokens))]).to_batches()
                part += 1


class TextGroup:
    """The tokens of a group of texts, and its distinct runs of each length."""

    def __init__(self, part: int, ids: list[int | None], lengths: bytes, words: bytes, places: bytes):
        self.part, self.ids, self.lengths = part, ids, spread(lengths)
        self.tokens = (unpacked(words) << LOW_BITS)[spread(places)]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.at = np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)
        self.held_out = np.array([zlib.crc32(("" if i is None else str(i)).encode()) % FOLDS == HELD_OUT for i in ids])
        self.learnt = np.repeat(~self.held_out, self.lengths)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs; and the places among them of the run that ends with each token, and of that before it.

        Before a text lie as many BEGINs as a run needs.
        """
        edge, ending = np.array([BEGIN]), self.tokens
        for _ in range(length - 1):
            before = np.roll(ending, 1)
            before[self.starts] = edge
            edge, ending = (mixed(x * np.uint64(RUN_BASE) + last) for x, last in ((edge, BEGIN), (before, self.tokens)))
        keys, places = np.unique(np.append(ending, edge), return_inverse=True)
        before = np.roll(places[:-1], 1)
        before[self.starts] = places[-1]
        return keys, places[:-1], before


def ask(group: TextGroup, length: int, shards: int, longer: np.ndarray | None) -> pa.Table:
    """What a group knows about its runs of ``length`` words, for the shard of each.

    The longest runs count by occurrence. A shorter one counts by the different
    words seen before it, or by occurrence where a text starts with it; and it
    knows how often it is followed by what. ``longer`` has the counts given for
    the runs one word longer; a group speaks for those it owns.
    """
    runs, ending, before = group.runs(length)
    add = lambda places, weights: np.bincount(places, weights, len(runs)).astype(np.int64)
    if longer is None:
        counts = [add(ending, group.learnt)]
    else:
        _, places, _ = group.runs(length + 1)
        token = np.zeros(longer.shape[1], np.int64)
        token[places] = np.arange(len(places))
        own = np.flatnonzero(longer[0] & 1)
        token, count = token[own], longer[0][own] >> 1
        counts = [add(ending[token], np.where(group.at[token] < length - 1, count, 1)),
                  *(add(before[token], x) for x in (count, count == 1, count == 2, count > 2))]
        if length == 1:
            counts.append(add(ending, group.learnt))
    counts = np.stack(counts)
    shard = (runs >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(runs)]
    return _rows(ASKED, [(int(shard[i]), group.part, squeezed_keys(runs[i:j]), squeezed(counts[:, i:j].ravel()))
                         for i, j in zip(edges[:-1], edges[1:], strict=True)])


def given_counts(given: pa.Table, length: int) -> np.ndarray:
    """A group's counts of its runs of ``length`` words from all shards, in the order of the runs."""
    own = given.filter(pa.compute.equal(given["length"], length)).sort_by("shard")
    width = own["totals"][0].as_py()[0]
    return np.concatenate([spread(x).reshape(width, -1) for x in own["counts"].to_pylist()], axis=1)


def _first_asker(length: int, shards: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns[:5], strict=True):
                yield from ask(TextGroup(*(x.as_py() for x in row)), length, shards, None).to_batches()

    return send


def read_group(held: pa.Table) -> TextGroup:
    return TextGroup(*(column[0].as_py() for column in held.columns[:5]))


def _next_asker(length: int, shards: int):
    return lambda held, given: ask(read_group(held), length, shards, given_counts(given, length + 1))


def _run_counter(length: int):
    def count(asked: pa.Table) -> pa.Table:
        """Add up a shard's runs, and give each group the sums of its own: the first is doubled, plus 1 for its owner."""
        asked = asked.sort_by("part")
        keys = [spread_keys(x) for x in asked["runs"].to_pylist()]
        counts = np.concatenate([spread(x).reshape(-1, len(k)) for x, k in zip(asked["counts"].to_pylist(), keys, strict=True)], axis=1)
        every = np.concatenate(keys)
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        sums = [np.add.reduceat(own[order], first) for own in counts]
        group = np.where(counts[0] > 0, np.repeat(np.arange(len(keys)), [len(k) for k in keys]), len(keys))
        table = HashArrays(every[first], *sums, np.minimum.reduceat(group[order], first))
        totals = [*(int((sums[0] == n).sum()) for n in (1, 2, 3, 4)), int(sums[0].sum()), int(sums[-1].sum()), int((sums[-1] > 0).sum())]
        shard, rows = asked["shard"][0].as_py(), []
        for k, (part, own) in enumerate(zip(asked["part"].to_pylist(), keys, strict=True)):
            *found, owner = table.find(own)
            found[0] = 2 * found[0] + (owner == k)
            rows.append((shard, part, length, squeezed(np.concatenate(found)), [len(found)]))
        return _rows(GIVEN, [*rows, (shard, None, length, None, totals)])

    return count


def discounts(sizes: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the numbers of runs seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, n) for n in sizes)
    share = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], [0, .1, .1, .1], [0, .9, 1.8, 2.7])


def _scorer(order: int, totals: dict[int, list[int]]):
    *_, types, tokens, vocabulary = totals[1]

    def score(held: pa.Table, given: pa.Table) -> pa.Table:
        group = read_group(held)
        for length in range(1, order + 1):
            _, ending, before = group.runs(length)
            counts = given_counts(given, length)
            count = (counts[0] >> 1)[ending]
            if length == 1:
                occurs = counts[5][ending]
                chance = (count + 0.5) / (types + 0.5 * (vocabulary + 1))
            else:
                off = discounts(totals[length][:4])
                rest = off[1] * seen[1] + off[2] * seen[2] + off[3] * seen[3]
                chance = np.where(seen[0] > 0, (count - off[np.minimum(count, 3)] + rest * chance) / np.maximum(seen[0], 1), chance)
            seen = counts[1:5, before] if length < order else None
        base = np.log10((occurs + 1) / (tokens + vocabulary + 1))
        columns = (group.lengths, np.add.reduceat(occurs > 0, group.starts, dtype=np.int64),
                   np.add.reduceat(base, group.starts), np.add.reduceat(np.log10(chance), group.starts))
        return _rows(SCORES, [(i, bool(out), int(a), int(b), tokens, float(c), float(d))
                              for i, out, a, b, c, d in zip(group.ids, group.held_out, *columns, strict=True)])

    return score


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text (doc_id, text); a seventh of the documents, by checksum of the id, teaches nothing.

    Null and empty texts consist of their end alone. Held-out words that
    training never saw keep a small chance. Repeated rows are scored, and
    learnt from, each on its own. Each word is judged by the ``order`` - 1 words
    before it; ``order`` is at least 2.
    """
    groups = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(group_texts, GROUPS))
    shards = (groups.agg(F.sum("tokens")).first()[0] or 0) // RUNS_A_SHARD + 8
    totals, given = {}, None
    for length in range(order, 0, -1):
        if given is None:
            asked = groups.mapInArrow(_first_asker(length, shards), ASKED)
        else:
            asked = groups.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_next_asker(length, shards), ASKED)
        counted = stored(asked.groupBy("shard").applyInArrow(_run_counter(length), GIVEN))
        sums = [F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(7)]
        totals[length] = list(counted.where("part is null").agg(*sums).first())
        known = counted.where("part is not null")
        given = known if given is None else given.unionByName(known)
    return groups.groupBy("part").cogroup(given.groupBy("part")).applyInArrow(_scorer(order, totals), SCORES)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, beside that of a unigram baseline."""
    return score_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
