"""Finding runs of symbols that recur anywhere in a corpus, without pairing documents.

Documents are dealt into small groups. The windows of a document that share
their least k-gram (their anchor) form one stretch of text, and equal windows
always share an anchor. Each group sends a hash of anchor and stretch to the
bucket of the anchor. There, equal stretches settle at once, however many
copies exist; only stretches that differ but share an anchor send their text,
one copy each, and are compared symbol by symbol with the subclass's method.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inboxlens.llm.symbols import PrefixHash, mixed, sliding_minimum

#: Windows handled at once, so that memory doesn't follow the longest document.
SLICE = 1 << 19
DOCUMENTS_A_GROUP, GROUPS_A_BUCKET = 256, 16
NEW, REPEATED, ASKED = 0, 1, 2
#: Rows without an id count as one document before all others.
NO_ID = -(1 << 63)

MESSAGE = "bucket int, part int, anchors binary, stretches binary, weights binary"
ANSWER = "part int, bucket int, codes binary, places binary, flags binary"
TEXTS = ("bucket int, part int, places binary, anchors binary, weights binary, lengths binary, windows binary, "
         "symbols binary")


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.Table.from_arrays([pa.array(list(c), types[k]) for c, k in zip(columns, kinds, strict=True)], names=names)


def _joined(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


class RecurringPassages:
    """Removes what is covered by windows of ``window`` symbols that recur; subclasses say what recurs and how to compare."""

    window: int
    gram: int
    symbol_type: type
    result: str

    # What subclasses define.
    def symbols(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All symbols of the texts in a row, and the number in each text."""
        raise NotImplementedError

    def weight(self, docs: np.ndarray, inverse: np.ndarray, n: int) -> np.ndarray:
        """One number for each distinct stretch of a group."""
        raise NotImplementedError

    def settle(self, weights: np.ndarray, stretch: np.ndarray, contested: np.ndarray) -> np.ndarray:
        """Code of each entry. ``stretch`` numbers equal stretches; ``contested``: others share the anchor."""
        raise NotImplementedError

    def known(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Which stretches recur by what their own group knows."""
        raise NotImplementedError

    def compare(self, anchors, weights, starts, windows, symbols) -> np.ndarray:
        """For every window of the texts, in their order, whether it recurs."""
        raise NotImplementedError

    def output(self, doc_id: int, text: bytes, removed: np.ndarray) -> tuple:
        """The result row of a document, given a flag for each of its symbols."""
        raise NotImplementedError

    # The common work.
    def stretches(self, symbols: np.ndarray, counts: np.ndarray):
        """Start, number of windows, anchor, hash and document of each stretch."""
        ends = np.cumsum(counts)
        found = []
        for first in range(0, max(0, len(symbols) - self.window + 1), SLICE):
            part = symbols[first:first + SLICE + self.window - 1]
            sums = PrefixHash(part)
            grams = mixed(sums.of(np.arange(len(part) - self.gram + 1), self.gram))
            place = np.arange(len(grams), dtype=np.uint64)
            least = sliding_minimum((grams & ~np.uint64(0xFFFFF)) | place, self.window - self.gram + 1) & np.uint64(0xFFFFF)
            starts = np.arange(len(least))
            doc = np.searchsorted(ends, starts + first, "right")
            whole = starts + first + self.window <= ends[doc]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new & whole)
            if not len(at):
                continue
            edges = np.flatnonzero(np.append(new | ~whole, True))
            n = edges[np.searchsorted(edges, at, "right")] - at
            anchor = least[at].astype(np.int64)
            text = mixed(sums.of(at, n + self.window - 1) + (anchor - at).astype(np.uint64))
            found.append((at + first, n, grams[anchor], text, doc[at]))
        if not found:
            return [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)]
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    def read_group(self, docs: pa.Table, buckets: int):
        """The group's stretches; distinct ones in the order in which they are sent."""
        rows = sorted(((i, (t or "").encode(), place) for place, (i, t) in
                       enumerate(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))),
                      key=lambda row: (NO_ID if row[0] is None else row[0], row[1]))
        texts = [t for _, t, _ in rows]
        symbols, counts = self.symbols(texts)
        start, n, anchor, text, doc = self.stretches(symbols, counts)
        ids = np.array([NO_ID if i is None else i for i, *_ in rows], np.int64)
        order = np.lexsort((text, anchor, anchor % np.uint64(buckets)))
        a, t = anchor[order], text[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (t[1:] != t[:-1])
        inverse = np.empty(len(a), np.int64)
        inverse[order] = np.cumsum(new) - 1
        first = order[new]
        weights = self.weight(ids[doc], inverse, len(first))
        bounds = np.searchsorted((anchor[first] % np.uint64(buckets)).astype(np.int64), np.arange(buckets + 1))
        return rows, symbols, counts, start, n, doc, ids, inverse, first, anchor[first], text[first], weights, bounds

    def send(self, docs: pa.Table, buckets: int) -> pa.Table:
        *_, anchors, texts, weights, bounds = self.read_group(docs, buckets)
        part = docs["part"][0].as_py()
        return _table(MESSAGE, [(b, part, anchors[i:j].tobytes(), texts[i:j].tobytes(), weights[i:j].tobytes())
                                for b, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if j > i])

    def settle_bucket(self, sent: pa.Table) -> pa.Table:
        anchors, texts = _joined(sent["anchors"], np.uint64), _joined(sent["stretches"], np.uint64)
        weights = _joined(sent["weights"], np.int64)
        order = np.lexsort((texts, anchors))
        a, t = anchors[order], texts[order]
        new_anchor = np.ones(len(a), bool)
        new_anchor[1:] = a[1:] != a[:-1]
        new = new_anchor.copy()
        new[1:] |= t[1:] != t[:-1]
        kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))
        contested = (kinds > 1)[np.cumsum(new_anchor) - 1]
        codes = np.empty(len(a), np.uint8)
        codes[order] = self.settle(weights[order], np.cumsum(new) - 1, contested)
        rows, at = [], 0
        for part, bucket, held in zip(sent["part"].to_pylist(), sent["bucket"].to_pylist(), sent["anchors"], strict=True):
            n = len(held.as_py()) // 8
            rows.append((part, bucket, codes[at:at + n].tobytes(), None, None))
            at += n
        return _table(ANSWER, rows)

    @staticmethod
    def _codes(answers: pa.Table, bounds: np.ndarray) -> np.ndarray:
        codes = np.zeros(bounds[-1], np.uint8)
        for bucket, held in zip(answers["bucket"].to_pylist(), answers["codes"].to_pylist(), strict=True):
            if held is not None:
                codes[bounds[bucket]:bounds[bucket + 1]] = np.frombuffer(held, np.uint8)
        return codes

    def send_texts(self, docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
        if not docs.num_rows or not answers.num_rows:
            return _table(TEXTS, [])
        _, symbols, _, start, n, _, _, _, first, anchors, _, weights, bounds = self.read_group(docs, buckets)
        asked = self._codes(answers, bounds) & ASKED > 0
        rows = []
        for bucket in range(buckets):
            i, j = bounds[bucket], bounds[bucket + 1]
            places = np.flatnonzero(asked[i:j])
            if not len(places):
                continue
            own = first[i + places]
            lengths = n[own] + self.window - 1
            inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            rows.append((bucket, docs["part"][0].as_py(), places.astype(np.uint32).tobytes(), anchors[i + places].tobytes(),
                         weights[i + places].tobytes(), lengths.astype(np.uint32).tobytes(),
                         n[own].astype(np.uint32).tobytes(), symbols[np.repeat(start[own], lengths) + inner].tobytes()))
        return _table(TEXTS, rows)

    def compare_bucket(self, sent: pa.Table) -> pa.Table:
        lengths, windows = (_joined(sent[c], np.uint32).astype(np.int64) for c in ("lengths", "windows"))
        flags = self.compare(_joined(sent["anchors"], np.uint64), _joined(sent["weights"], np.int64),
                             np.cumsum(lengths) - lengths, windows, _joined(sent["symbols"], self.symbol_type))
        rows, at, text = [], 0, 0
        for part, bucket, places in zip(*(sent[c].to_pylist() for c in ("part", "bucket", "places")), strict=True):
            k = len(places) // 4
            n = int(windows[text:text + k].sum())
            rows.append((part, bucket, None, places, np.packbits(flags[at:at + n]).tobytes()))
            at, text = at + n, text + k
        return _table(ANSWER, rows)

    def finish(self, docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
        if not docs.num_rows:
            return self.with_rest(_table(self.result, []), docs, [])
        rows, symbols, counts, start, n, doc, ids, inverse, first, _, _, weights, bounds = self.read_group(docs, buckets)
        steps = np.zeros(len(symbols) + 1, np.int64)

        def cover(begin, end):
            np.add.at(steps, begin, 1)
            np.add.at(steps, end, -1)

        codes = self._codes(answers, bounds)
        gone = (codes[inverse] & REPEATED > 0) | self.known(ids[doc], weights[inverse])
        cover(start[gone], (start + n + self.window - 1)[gone])
        held, flag_at, used = [np.zeros(0, bool)], np.full(len(first), -1), 0
        for bucket, places, flags in zip(*(answers[c].to_pylist() for c in ("bucket", "places", "flags")), strict=True):
            if places is not None:
                own = bounds[bucket] + np.frombuffer(places, np.uint32).astype(np.int64)
                sizes = n[first[own]]
                flag_at[own] = used + np.cumsum(sizes) - sizes
                held.append(np.unpackbits(np.frombuffer(flags, np.uint8), count=sizes.sum()).astype(bool))
                used += len(held[-1])
        every = np.flatnonzero(flag_at[inverse] >= 0)
        inner = np.arange(n[every].sum()) - np.repeat(np.cumsum(n[every]) - n[every], n[every])
        at = np.repeat(start[every], n[every]) + inner
        at = at[np.concatenate(held)[np.repeat(flag_at[inverse[every]], n[every]) + inner]]
        cover(at, at + self.window)
        removed = np.cumsum(steps[:-1]) > 0
        ends = np.cumsum(counts)
        found = _table(self.result, [self.output(i, text, removed[end - count:end])
                                     for (i, text, _), end, count in zip(rows, ends, counts, strict=True)])
        return self.with_rest(found, docs, [place for *_, place in rows])

    @staticmethod
    def with_rest(found: pa.Table, docs: pa.Table, places: list[int]) -> pa.Table:
        if "rest" not in docs.column_names:
            return found
        return found.append_column("rest", docs["rest"].take(pa.array(places, pa.int64())))

    def apply(self, docs: DataFrame) -> DataFrame:
        """One result row for each row of ``docs`` (doc_id, text). A null text counts as empty.

        A column ``rest`` is passed on as it is.
        """
        groups = docs.count() // DOCUMENTS_A_GROUP + 1
        buckets = groups // GROUPS_A_BUCKET + 1
        rest = [f for f in docs.schema if f.name == "rest"]
        dealt = docs.select("doc_id", "text", *(f.name for f in rest), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("part"))
        parts = dealt.groupBy("part")
        answers = (parts.applyInArrow(lambda t: self.send(t, buckets), MESSAGE)
                   .groupBy("bucket").applyInArrow(lambda t: self.settle_bucket(t), ANSWER))
        compared = (parts.cogroup(answers.groupBy("part"))
                    .applyInArrow(lambda d, a: self.send_texts(d, a, buckets), TEXTS)
                    .groupBy("bucket").applyInArrow(lambda t: self.compare_bucket(t), ANSWER))
        return parts.cogroup(answers.unionByName(compared).groupBy("part")).applyInArrow(
            lambda d, a: self.finish(d, a, buckets), StructType([*StructType.fromDDL(self.result), *rest]))
