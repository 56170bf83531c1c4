"""From raw documents to packed training sequences, in stages.

Each stage gets what the one before kept, as a stored table, and all but the
last return the columns of the documents. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm.decontamination import drop_contaminated
from inboxlens.llm.jaccard_join import keep_one_of_each_group
from inboxlens.llm.packing import pack_documents
from inboxlens.llm.quality_rules import keep_good_documents
from inboxlens.llm.suffix_dedup import without_repeated_bytes
from inboxlens.llm.tables import read_table
from inboxlens.session import new_output_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learnt quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings that an earlier document has too out of the texts."""
    return without_repeated_bytes(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences; one row per piece, with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
