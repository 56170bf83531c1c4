"""Removes passages that occur elsewhere in the corpus, found with suffix automata.

The reference shards are the texts that share an anchor. A shard's automaton
counts the occurrences of every substring; a text streamed through it gives, at
each word, the longest ending that occurs twice or more, and words inside
matches of at least the threshold are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm.passages import ASKED, NEW, REPEATED, RecurringPassages
from inboxlens.llm.symbols import WHITE_SPACE, word_bounds, word_hashes
from inboxlens.llm.tables import read_table


class SuffixAutomaton:
    """All substrings of some sequences, with their numbers of occurrences."""

    def __init__(self):
        self.next, self.link, self.length, self.count = [{}], [-1], [0], [0]

    def _state(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, target: int, symbol: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it by ``symbol`` from ``state``."""
        edges, links, lengths = self.next, self.link, self.length
        copy = self._state(lengths[state] + 1, dict(edges[target]), links[target])
        links[target] = copy
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = copy
            state = links[state]
        return copy

    def add(self, sequence: list[int], times: int) -> None:
        edges, links, lengths = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            target = edges[last].get(symbol)
            if target is not None:  # known from another sequence
                last = target if lengths[target] == lengths[last] + 1 else self._split(last, target, symbol)
            else:
                new, state = self._state(lengths[last] + 1, {}, 0), last
                while state >= 0 and symbol not in edges[state]:
                    edges[state][symbol] = new
                    state = links[state]
                if state >= 0:
                    target = edges[state][symbol]
                    links[new] = target if lengths[target] == lengths[state] + 1 else self._split(state, target, symbol)
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Give every state the occurrences of the longer strings that end in it."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated_lengths(self, sequence: list[int]) -> list[int]:
        """At each symbol of an added sequence, the length of the longest ending that occurs twice or more."""
        state, out = 0, []
        for symbol in sequence:
            state = self.next[state][symbol]
            found = state
            while found > 0 and self.count[found] < 2:
                found = self.link[found]
            out.append(self.length[found] if found > 0 else 0)
        return out


class RepeatedWords(RecurringPassages):
    """A run of ``window`` words goes if the corpus has it twice or more, in one document or in several."""

    window, gram, symbol_type = 35, 12, np.uint64
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"

    def __init__(self, with_text: bool = False):
        self.with_text = with_text

    def symbols(self, texts):
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        starts, ends = word_bounds(data, WHITE_SPACE)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return word_hashes(data, starts, ends), np.diff(np.searchsorted(starts, text_ends), prepend=0)

    def weight(self, docs, inverse, n):
        return np.bincount(inverse, minlength=n)

    def settle(self, weights, stretch, contested):
        new = np.diff(stretch, prepend=-1) > 0
        total = np.add.reduceat(weights, np.flatnonzero(new))[stretch]
        return np.where(total > 1, REPEATED, NEW) | np.where(contested & new, ASKED, NEW)

    def known(self, docs, weights):
        return weights > 1

    def compare(self, anchors, weights, starts, windows, symbols):
        order = np.argsort(anchors, kind="stable")
        edges = np.flatnonzero(np.diff(anchors[order], prepend=anchors[order[0]] + np.uint64(1)))
        flags = [None] * len(order)
        for shard in np.split(order, edges[1:]):
            automaton = SuffixAutomaton()
            texts = {int(t): symbols[starts[t]:starts[t] + windows[t] + self.window - 1].tolist() for t in shard}
            for t, text in texts.items():
                automaton.add(text, int(weights[t]))
            automaton.finish()
            for t, text in texts.items():
                flags[t] = [n >= self.window for n in automaton.repeated_lengths(text)[self.window - 1:]]
        return np.concatenate([np.array(x, bool) for x in flags])

    def output(self, doc_id, text, removed):
        words = text.split()
        kept = b" ".join(w for w, gone in zip(words, removed, strict=True) if not gone) if removed.any() else b" ".join(words)
        return (doc_id, len(words), int(removed.sum()), hashlib.sha256(kept).hexdigest(),
                kept.decode() if self.with_text else None)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once runs of 35 words found elsewhere too are gone."""
    return RepeatedWords().apply(read_table(spark, folder, "documents").select("doc_id", "text")).drop("kept")
