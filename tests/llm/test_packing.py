"""Packing wastes little on short texts, and every word gets the tokenizer's own ids."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inboxlens.llm import packing


def test_odd_letters_get_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, cached, draw = Tokenizer.from_str(definition), packing.CachedTokenizer(definition), random.Random(3)
    texts = ["İ#", "aİ.", "İ", "DİYARBAKIR!?"] + ["".join(draw.choices("İiıIßẞéÉé̇ﬁΣς#.!a 1\n", k=9)) for _ in range(20_000)]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert cached.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_short_pieces_fill_their_sequences(spark):
    pieces = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.col("id").alias("piece"), F.lit(0).cast("long").alias("start"),
        F.lit(17).cast("long").alias("length"), F.lit(0).alias("ids_hash"))
    packed = packing.pack_pieces(pieces)
    assert packed.select("sequence_id").distinct().count() == 21
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= packing.SEQUENCE


def test_sizes_cover_all_lengths():
    histogram = {n: 1 + 5000 * (n == 17) for n in range(1, 4097)}
    classes = packing.size_classes(histogram)
    assert all(classes[n] >= n for n in histogram) and classes[17] == 17 and classes[4096] == 4096
    assert len(set(classes.values())) <= packing.MOST_SIZES
