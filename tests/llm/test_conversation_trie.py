"""The conversation tree against plain dictionaries; the chats are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from inboxlens.llm.conversation_trie import Parentheses, ordered_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved, nodes = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        inside = members[path]
        leaves[path] = sum(leaves[k] for k in children[path]) or 1
        saved[path] = sum(saved[k] for k in children[path]) + (len(inside) - 1) * (len(path[-1][1].split()) if path else 0)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(path))))
        nodes.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), len(children[path]),
                   leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("partitions", [1, 23])
def test_against_plain_tree(spark, partitions):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "bot", None]), draw.choice(["a b", "a", "", None, "c d e"]), "extra")
            for c in range(300) for t in [None, *range(draw.randrange(5))]]
    # A large group of equal conversations, a very long one, a repeated row and turns with one number.
    rows += [(c, 0, "user", "same start", None) for c in range(300, 900)] + [(900, t, "user", "w", None) for t in range(700)]
    rows += [rows[0], (901, 1, "user", "b", None), (901, 1, "user", "a", None), (None, 1, "user", "lost", None)]
    conversations = defaultdict(list)
    for c, t, role, text, _ in sorted(rows[:-1], key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[c].append((role or "", text or ""))
    shuffled = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = [tuple(r) for r in prefix_tree(ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    finally:
        for key, value in shuffled.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_no_conversations_and_no_turns(spark):
    assert prefix_tree(ordered_turns(spark.createDataFrame([], SCHEMA))).collect() == []
    bare = spark.createDataFrame([(4, None), (2, [])], "conv_id long, turns array<struct<role string, text string>>")
    assert {tuple(r) for r in prefix_tree(bare).collect()} == plain_tree({4: [], 2: []})


def test_closing_positions():
    draw, steps, depth = random.Random(1), [1], 1
    while len(steps) < 30_000:
        step = 1 if depth == 1 else draw.choice([1, 1, -1] if len(steps) < 15_000 else [1, -1])
        steps.append(step)
        depth += step
    steps += [-1] * depth
    stack, close = [], {}
    for k, step in enumerate(steps):
        if step == 1:
            stack.append(k)
        else:
            close[stack.pop()] = k
    opens = np.array(sorted(close))
    assert Parentheses(np.array(steps)).find_close(opens).tolist() == [close[k] for k in opens.tolist()]
