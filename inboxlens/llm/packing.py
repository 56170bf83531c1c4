"""Packs tokenized documents into sequences of a fixed length with little padding.

A document is cut into full sequences and a rest. The rests are a cutting-stock
problem over a histogram of their lengths: a linear program chooses how often
each pattern of lengths is used, and a knapsack finds patterns worth adding.
Its size depends on the sequence length alone, not on the number of documents.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inboxlens.llm.tables import number_within, read_table
from inboxlens.session import new_output_dir

SEQUENCE, END_ID = 4096, 2
#: The linear program knows so many sizes; other lengths count as the next larger one.
MOST_SIZES = 128
#: The linear program stops when it needs at most this share of sequences too many.
TOLERANCE = 0.002
PIECES = "start long, length long, ids binary, doc_tokens long"
CACHED_WORDS, BYTES_A_BATCH = 800_000, 32 << 20


class CachedTokenizer:
    """Token ids as little-endian bytes; each word is tokenized once while it stays in the cache.

    Words can be tokenized apart because the tokenizer never joins text across
    a space, nor letters with punctuation.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        if (held := self.parts.get(part)) is None:
            if part.isascii() and part.isalpha():  # nothing to normalize or split
                ids = [token.id for token in self.tokenizer.model.tokenize(part)]
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            held = struct.pack(f"<{len(ids)}I", *ids)
            if len(part) <= 64:
                self.parts[part] = held
        return held

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(".,!?*%&$#|")
        # Lower-casing can add a mark (as to a dotted capital I) that then goes with the punctuation.
        if not letters.isalpha() or not letters.lower().isalpha():
            return self._part(word)
        # Case matters to no word of plain letters, so its spellings share an entry.
        return self._part(letters.lower() if letters.isascii() else letters) + self._part(word[len(letters):])

    def encode(self, text: str) -> bytes:
        if len(self.words) > CACHED_WORDS or len(self.parts) > CACHED_WORDS:
            self.words, self.parts = {"": b""}, {"": b""}
        words, found = self.words, text.replace("\n", " ").split(" ")
        for word in set(found).difference(words):
            words[word] = self._word(word)
        return b"".join(map(words.__getitem__, found))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachedTokenizer:
    """The tokenizer of this worker process, which keeps its cache from task to task."""
    return CachedTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most SEQUENCE tokens of each document, which ends with END_ID. Null counts as empty.

    ``ids`` holds a piece's token ids, four little-endian bytes each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        for batch in batches:
            from_row, rows, held = [], [], 0
            for row, value in enumerate(batch.column(1)):
                ids = tokenizer.encode(value.as_py() or "") + END_ID.to_bytes(4, "little")
                n, held = len(ids) // 4, held + len(ids)
                for start in range(0, n, SEQUENCE):
                    from_row.append(row)
                    rows.append((start, min(SEQUENCE, n - start), ids[4 * start:4 * (start + SEQUENCE)], n))
                if held > BYTES_A_BATCH or row == batch.num_rows - 1:
                    types = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(from_row, pa.int64())),
                         *(pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True))],
                        names=["key", "start", "length", "ids", "doc_tokens"])
                    from_row, rows, held = [], [], 0

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"key {kind}, {PIECES}").withColumnRenamed("key", key))


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming over 1, 2, 4, ... pieces of each size."""
    best, taken = np.zeros(capacity + 1), []
    for k, (size, value) in enumerate(zip(sizes.tolist(), values.tolist(), strict=True)):
        times = 1
        while value > 0 and times * size <= capacity:
            worth = best[:capacity + 1 - times * size] + times * value
            better = worth > best[times * size:] + 1e-12
            best[times * size:][better] = worth[better]
            taken.append((k, times, better))
            times *= 2
    pattern, room = np.zeros(len(sizes)), capacity
    for k, times, better in reversed(taken):
        left = room - times * int(sizes[k])
        if left >= 0 and better[left]:
            pattern[k] += times
            room = left
    return best[capacity], pattern


def size_classes(histogram: dict[int, int]) -> dict[int, int]:
    """For every length the size it counts as: itself where many pieces have it, else the next such length."""
    lengths = sorted(histogram)
    if len(lengths) <= MOST_SIZES:
        return {n: n for n in lengths}
    # Rounding up wastes least if the sizes lie as close as the root of how many pieces there are.
    weight = np.cumsum(np.sqrt([histogram[n] for n in lengths]))
    share = np.ceil(weight / weight[-1] * (MOST_SIZES - 1)).astype(int)
    sizes = np.array([n for n, own, before in zip(lengths, share, np.append(-1, share)) if own != before] + [lengths[-1]])
    return dict(zip(lengths, sizes[np.searchsorted(sizes, lengths)].tolist()))


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (count of each size) and how often to use them, so that all of ``demand`` is placed once.

    Column generation solves the linear program; its solution is rounded down
    and the few items left are placed largest first.
    """
    if not len(sizes):
        return []
    patterns = np.diag((capacity // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for _ in range(20 * len(sizes)):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = used - ratio[out] * change
        used[out] = ratio[out]
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        patterns[:, out] = pattern
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64), strict=True):
        held = pattern > 0
        times = min(int(times), int((left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    room, bins = np.zeros(0, np.int64), []
    for k in reversed(range(len(sizes))):
        for _ in range(int(left[k])):
            at = int((room >= sizes[k]).argmax()) if (room >= sizes[k]).any() else len(room)
            if at == len(room):
                room = np.append(room, capacity)
                bins.append(np.zeros(len(sizes), np.int64))
            room[at] -= sizes[k]
            bins[at][k] += 1
    return plan + [(b, 1) for b in bins]


def pack_pieces(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. ``pieces`` is read several times: store it first.

    Places are found without the token ids, which are moved only once: ``piece``
    tells pieces apart, and ``ids_hash`` orders those with the same key and start.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    classes = size_classes(histogram)
    known = pieces.sparkSession.createDataFrame(list(classes.items()), "length long, size_class int")
    sized = pieces.select("piece", key, "start", "length", "ids_hash").join(F.broadcast(known), "length")
    sizes = np.array(sorted(set(classes.values())), np.int64)
    demand = np.array([sum(histogram[n] for n, c in classes.items() if c == size) for size in sizes.tolist()], np.int64)
    slots, sequence, filled = [], 0, np.zeros(len(sizes), np.int64)
    for pattern, times in cutting_patterns(sizes, demand, SEQUENCE):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            slots.append((int(sizes[k]), int(filled[k]), int(filled[k]) + each * times, each, sequence))
            filled[k] += each * times
        sequence += times
    places = pieces.sparkSession.createDataFrame(
        slots, "slot_class int, first_rank long, end_rank long, each long, first_sequence long")
    ranked = number_within(sized, "size_class", [key, "start", "ids_hash"], "size_rank")
    placed = ranked.join(F.broadcast(places), F.expr(
        "size_class = slot_class and size_rank >= first_rank and size_rank < end_rank"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), key, "start", "size_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (placed.withColumn("sequence_id", F.expr("first_sequence + (size_rank - first_rank) div each"))
             .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
             .select("piece", "sequence_id", "offset"))
    return pieces.join(found, "piece").drop("piece", "ids_hash")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize and pack all documents; one row per piece, with its token ids."""
    path = new_output_dir(docs.sparkSession, "token-pieces")
    (token_pieces(docs, tokenizer_file)
     .withColumns({"piece": F.monotonically_increasing_id(), "ids_hash": F.crc32("ids")})
     .write.parquet(path, compression="zstd"))
    return pack_pieces(docs.sparkSession.read.parquet(path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, folder, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
