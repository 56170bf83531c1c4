"""Finds benchmark passages in training documents, and removes them or the documents.

The benchmark is a small, fixed set, so its n-grams are broadcast as a sorted
array of hashes. Tasks look up every window of every document and check each
hit word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.symbols import LOWER_BYTES, NOT_ALPHANUMERIC, run_hashes, word_bounds, word_hashes
from inboxlens.llm.tables import read_table

WINDOW = 13
#: A benchmark is broadcast, so one of more text than this is refused: split it and run once for each part.
MAX_BENCHMARK_BYTES = 256_000_000
BATCH_BYTES = 4_000_000
HITS = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, cleaned string"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only); ASCII other than letters and digits separates them."""
    data = LOWER_BYTES[np.frombuffer((text or "").encode(), np.uint8)]
    held = data.tobytes()
    return [held[i:j] for i, j in zip(*word_bounds(data, NOT_ALPHANUMERIC), strict=True)]


class BenchmarkWindows:
    """The benchmark's windows: ``window`` words each, or a whole item of fewer."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                self.owners[tuple(words[i:i + length])].add(str(item))
        by_length = defaultdict(list)
        for run in self.owners:
            data = np.frombuffer(b" ".join(run), np.uint8)
            by_length[len(run)].append(run_hashes(word_hashes(data, *word_bounds(data, NOT_ALPHANUMERIC)), len(run))[0])
        self.hashes = {length: np.unique(np.array(found, np.uint64)) for length, found in by_length.items()}

    def hits(self, symbols: np.ndarray) -> list[tuple[int, int]]:
        """Start and length of every run of words whose hash is known, in any text."""
        found = []
        for length, known in self.hashes.items():
            runs = run_hashes(symbols, length)
            # A table over the top 16 bits leaves few runs for the search.
            seen = np.zeros(1 << 16, bool)
            seen[(known >> np.uint64(48)).astype(np.int64)] = True
            at = np.flatnonzero(seen[(runs >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)
            found += [(int(i), length) for i in at[known[place] == runs[at]]]
        return found


def _scan(texts: list[str | None], windows: BenchmarkWindows, removing: bool) -> list[tuple]:
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    lowered = LOWER_BYTES[data]
    starts, ends = word_bounds(lowered, NOT_ALPHANUMERIC)
    text_ends = np.cumsum([len(t) + 1 for t in encoded])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    hit, items, held = np.zeros(len(starts), bool), defaultdict(set), lowered.tobytes()
    for at, length in windows.hits(word_hashes(lowered, starts, ends)):
        doc = int(np.searchsorted(bounds, at, "right")) - 1
        if at + length <= bounds[doc + 1]:
            run = tuple(held[i:j] for i, j in zip(starts[at:at + length], ends[at:at + length], strict=True))
            if run in windows.owners:
                hit[at:at + length] = True
                items[doc] |= windows.owners[run]
    rows = []
    for k, text in enumerate(texts):
        own = slice(bounds[k], bounds[k + 1])
        n, n_hit, found = int(bounds[k + 1] - bounds[k]), int(hit[own].sum()), sorted(items[k]) if k in items else []
        cleaned = text if removing else None
        if removing and n_hit:
            keep = np.ones(len(encoded[k]), bool)
            begin = text_ends[k] - len(encoded[k]) - 1
            for i, j in zip(starts[own][hit[own]], ends[own][hit[own]], strict=True):
                keep[i - begin:j - begin] = False
            cleaned = np.frombuffer(encoded[k], np.uint8)[keep].tobytes().decode()
        rows.append((n, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(),
                     n_hit > 0 and 20 * n_hit >= n, cleaned))
    return rows


def _shared_windows(benchmark: DataFrame, window: int):
    """The benchmark's windows as a broadcast variable, once its size is checked."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} are broadcast")
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    return benchmark.sparkSession.sparkContext.broadcast(BenchmarkWindows(items, window))


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.nbytes)))
    return (batch.slice(first, step) for first in range(0, batch.num_rows, step))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            window: int = WINDOW, removing: bool = False) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found, and whether it is contaminated.

    A document is contaminated if passages cover a twentieth of its words or
    more. With ``removing``, ``cleaned`` is the text without the words of
    passages. Null and empty texts have no words.
    """
    shared = _shared_windows(benchmark, window)
    names, kinds = zip(*(x.split() for x in HITS.split(", ")), strict=True)
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                columns = zip(*_scan(part.column(1).to_pylist(), shared.value, removing), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True))],
                    names=["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, f"key {kind}, {HITS}").withColumnRenamed("key", key))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    shared, place = _shared_windows(benchmark, window), docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                rows = _scan(part.column(place).to_pylist(), shared.value, False)
                yield part.filter(pa.array([not contaminated for *_, contaminated, _ in rows], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
                                   ).drop("cleaned")
