"""The whole corpus pipeline on made-up documents, each of which one stage should catch or keep."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from inboxlens.llm.quality_rules import keep_good_documents
from inboxlens.llm.suffix_dedup import without_repeated_bytes
from inboxlens.session import new_output_dir
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int) -> str:
    sentence = lambda n: " ".join("".join(draw.choices(["ka", "lo", "mi", "ren", "su", "ta"], k=draw.randint(1, 4))) for _ in range(n))
    return ". ".join(sentence(10).capitalize() for _ in range(words // 10)) + "."


def test_every_stage_takes_effect(spark):
    draw = random.Random(2)
    texts = {i: prose(draw, 150) for i in range(60)}
    question, shared = prose(draw, 40), prose(draw, 30)
    near = texts[1].split()
    near[40] = "changed"
    texts |= {100: texts[0], 101: " ".join(near), 102: "too short", 103: None, 104: "spam " * 300,
              105: prose(draw, 60) + " " + question, 106: shared + " " + prose(draw, 150), 107: prose(draw, 150) + " " + shared}
    folder = new_output_dir(spark, "pipeline-test")
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda text: b"".join(n.to_bytes(4, "little") for n in [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
    packed = {}
    for p in pieces:
        packed[p.doc_id] = packed.get(p.doc_id, b"") + bytes(p.ids)
    assert set(packed) == {*range(60), 106, 107}
    assert all(packed[i] == ids(texts[i]) for i in [*range(60), 106])
    assert packed[107] != ids(texts[107])


def test_cut_documents_keep_their_columns(spark):
    repeated = prose(random.Random(4), 20)
    rows = [(1, repeated, "a", "x", 5), (2, "new " + repeated, "b", None, 6), (3, repeated, "c", "x", 7), (4, None, None, "x", None),
            (5, "", "d", "x", 0), (None, "no id", "e", "x", 5)]
    kept = {r.lang: tuple(r) for r in without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {"a": rows[0], "b": (2, "new", "b", None, 3), None: rows[3], "d": rows[4], "e": rows[5]} or \
        kept == {"a": rows[0], "b": (2, "new ", "b", None, 4), None: rows[3], "d": rows[4], "e": rows[5]}


def test_texts_are_measured_once(spark):
    # Made up: one good text, one without enough words.
    rows = [(1, "The cat sat on the mat and looked at all the birds. Then it slept in the warm sun until the evening came."), (2, "Too short.")]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "regexp" not in kept._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [tuple(r) for r in kept.collect()] == rows[:1]
