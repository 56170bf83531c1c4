"""Removes bytes that repeat a long string of an earlier document, by sorting suffixes.

Suffixes are sorted by eight of their bytes at a time, and only those that are
still equal to another go on to the next eight. So equal strings end up next to
each other, and are equal byte by byte.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.passages import ASKED, NEW, REPEATED, RecurringPassages
from inboxlens.llm.tables import read_table


class SuffixOrder:
    """Order of the suffixes of ``data`` by their first ``length`` bytes, of which there are eight or more."""

    def __init__(self, data: np.ndarray, length: int):
        padded = np.concatenate([data, np.zeros(length, np.uint8)])
        # The eight bytes from each place on, as one number that sorts as they do.
        self.pieces = np.zeros(len(padded) - 7, np.uint64)
        for k in range(8):
            self.pieces = (self.pieces << np.uint64(8)) | padded[k:k + len(self.pieces)]
        self.offsets = [*range(0, length - 8, 8), length - 8]

    def sort(self, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``at`` with each block sorted, and whether a suffix differs from the one before; blocks begin at ``first``.

        Eight bytes at a time; suffixes unlike all others so far are left where they are.
        """
        at, new = at.copy(), np.zeros(len(at), bool)
        new[first] = True
        for offset in self.offsets:
            tied = np.flatnonzero(~(new & np.append(new[1:], True)))
            if not len(tied):
                break
            block, suffixes = np.cumsum(new)[tied], at[tied]
            pieces = self.pieces[suffixes + offset]
            order = np.lexsort((pieces, block))
            at[tied], pieces = suffixes[order], pieces[order]
            new[tied[1:]] |= pieces[1:] != pieces[:-1]
        return at, new


class RepeatedBytes(RecurringPassages):
    """A string of ``window`` bytes goes if a document with a smaller doc_id has it too."""

    window, gram, symbol_type = 50, 20, np.uint8
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text_crc32 long, kept string"

    def __init__(self, with_text: bool = False):
        self.with_text = with_text

    def symbols(self, texts):
        return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)

    def weight(self, docs, inverse, n):
        least = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, docs)
        return least

    def settle(self, weights, stretch, contested):
        least = np.minimum.reduceat(weights, np.flatnonzero(np.diff(stretch, prepend=-1)))[stretch]
        return np.where(weights > least, REPEATED, np.where(contested, ASKED, NEW))

    def known(self, docs, weights):
        return docs > weights

    def compare(self, anchors, weights, starts, windows, symbols):
        texts = np.argsort(anchors, kind="stable")
        n = windows[texts]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(starts[texts], n) + inner
        edge = np.flatnonzero(np.diff(anchors[texts], prepend=anchors[texts[0]] + np.uint64(1)))
        first = (np.cumsum(n) - n)[edge]
        ranked, new = SuffixOrder(symbols, self.window).sort(at, first)
        group = np.flatnonzero(new)
        docs = weights[np.searchsorted(starts, ranked, "right") - 1]
        flags = np.zeros(len(symbols), bool)
        flags[ranked] = docs > np.repeat(np.minimum.reduceat(docs, group), np.diff(np.append(group, len(docs))))
        offsets = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        return flags[np.repeat(starts, windows) + offsets]

    def output(self, doc_id, text, removed):
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if removed.any() else text
        spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        return (doc_id, len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), zlib.crc32(text),
                kept.decode("utf-8", "ignore") if self.with_text else None)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut out of ``text``; those left without any text go.

    A character that loses some of its bytes goes whole. ``n_chars``, where
    there is such a column, follows the text. Rows that the cut doesn't touch stay as they are.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.col("text").isNull().alias("null"), F.struct("doc_id", *others).alias("row")).alias("rest")
    cut = RepeatedBytes(with_text=True).apply(docs.select("doc_id", "text", rest)).where("n_removed = 0 or kept <> ''")
    new = {"text": F.when(~F.col("rest.null"), F.col("kept"))}
    if "n_chars" in others:
        new["n_chars"] = F.when(F.col("n_removed") == 0, F.col("rest.row.n_chars")).otherwise(
            F.length("kept")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col("rest.row").getField(c)).alias(c) for c in docs.columns))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 50 bytes known from earlier ones are gone."""
    return RepeatedBytes().apply(read_table(spark, folder, "documents").select("doc_id", "text")).drop("kept", "text_crc32")
