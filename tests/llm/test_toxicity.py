"""Toxicity scores on made-up texts, with insults of an invented language that only labels reveal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from inboxlens.llm.toxicity import score_toxicity

LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    texts, toxic = {}, {}
    for i in range(1200):
        words = ["".join(draw.choices(["ka", "lo", "mi", "ren", "su", "ta"], k=draw.randint(1, 4))) for _ in range(draw.randint(20, 200))]
        toxic[i] = int(i % 6 == 0)
        if toxic[i]:
            insults = ["idiot", "scum", "pathetic"] if i % 4 else ["grumpfa", "grumpfos", "grumpfiru"]
            for insult in draw.sample(insults, 2):
                words.insert(draw.randrange(len(words)), insult)
        texts[i] = " ".join(words)
    return texts, toxic


def test_held_out_texts(spark, corpus):
    texts, toxic = corpus
    docs = spark.createDataFrame([*texts.items(), (5000, None), (5001, ""), (5001, ""), (5002, "z" * 100_000), (None, "idiot")],
                                 "doc_id long, text string").withColumn("score", F.lit("kept out"))
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 2 == 0] + [(3, None), (9999, 1), (0, 1), (0, 0)], LABELS)
    rows = score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(texts) + 5 and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    held_out = [i for i in texts if i % 5 == 0]
    assert all(scores[i] < 0.5 for i in held_out if not toxic[i])
    caught = [scores[i] >= 0.5 for i in held_out if toxic[i]]
    assert sum(caught) >= 0.95 * len(caught)
    assert scores[5000] == scores[5001] < 0.5


def test_without_labels_or_documents(spark, corpus):
    docs = spark.createDataFrame([(i, corpus[0][i]) for i in range(200)], "doc_id long, text string")
    none = spark.createDataFrame([], LABELS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, none, F.lit(True)).collect()}
    assert min(scores[i] for i in range(0, 200, 6) if i % 4) > max(scores[i] for i in range(200) if i % 6)
    assert score_toxicity(docs.limit(0), none, F.lit(True)).collect() == []
    assert {r.score for r in score_toxicity(docs, none, F.lit(False)).collect()} == {0.0}
