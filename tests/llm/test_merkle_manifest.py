"""The manifest against a plain tree built level by level; records and ids are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from inboxlens.llm.merkle_manifest import record_digest, verify_records


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append([digest(*tree[-1][k:k + 16]) for k in range(0, len(tree[-1]), 16)])
    return tree


def proof(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for level in tree[:-1]:
        start = i - i % 16
        steps.append((level[start:i], level[i + 1:start + 16]))
        i //= 16
    return steps


# Sizes around one run, one stored block and two of them; a null group, and ids and texts that repeat.
SIZES = {None: 17, "": 1, "a": 16, "é": 257, "b": 4500}


def test_every_record_against_a_plain_tree(spark):
    rows = [(i // 2 if group == "a" else i, group, None if i % 7 == 0 else f"T{i % 5}é")
            for group, size in SIZES.items() for i in range(size)]
    docs = spark.createDataFrame(rows, "id long, grp string, text string").repartition(5)
    claimed = F.when(F.col("id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = sorted(map(tuple, verify_records(docs, record_digest(F.col("id"), claimed), record_digest(F.col("id"), F.col("text")),
                                           "grp", "id").collect()))
    leaf = lambda i, t: digest(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t.encode())}:{t}")
    groups = defaultdict(list)
    for i, group, text in rows:
        groups[group].append((i, leaf(i, text), leaf(i, text.lower() if text and i % 3 == 0 else text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([x[1] for x in sorted(groups[g])]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    want = []
    for k, g in enumerate(order):
        for i, (key, digested, folded) in enumerate(sorted(groups[g])):
            steps = proof(trees[g], i) + proof(top, k)
            for before, after in steps:
                folded = digest(*before, folded, *after)
            want.append((key, digested, trees[g][-1][0], top[-1][0],
                         digest(*(s for before, after in steps for s in before + after)), folded, folded == top[-1][0]))
    assert got == sorted(want)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_no_record_and_one(spark, rows):
    docs = spark.createDataFrame(rows, "id long, grp string, text string")
    found = verify_records(docs, record_digest(F.col("text")), record_digest(F.col("text")), "grp", "id").collect()
    assert [tuple(r) for r in found] == [(1, digest("-"), digest("-"), digest("-"), digest(), digest("-"), True)] * len(rows)
