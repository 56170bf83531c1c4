"""Toxicity scores by weak supervision: many voters, a model of how far to trust them, and a linear classifier.

Lexicons and patterns vote on every document. Some lexicons are written down
here; others hold word stems that set labelled toxic documents apart from clean
ones, so that they work in any language. A generative model estimates each
voter's accuracy and how much voters repeat each other, which gives every
document a probability of being toxic. A logistic regression over all stems
learns from these probabilities and scores the texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from inboxlens.llm.tables import read_table
from inboxlens.session import work_dir

#: Everyday insults by language; stems, so that inflected forms count.
INSULTS = {
    "en": ("idiot", "moron", "stupid", "dumb", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown"),
    "es": ("idiota", "imbécil", "estúpid", "inútil", "patétic", "asqueros", "basura", "escoria", "payas"),
    "fr": ("idiot", "imbécile", "stupide", "crétin", "minable", "pathétique", "dégoûtant", "ordure", "bouffon"),
    "de": ("idiot", "trottel", "dumm", "versager", "erbärmlich", "wertlos", "widerlich", "abschaum", "dreckig"),
}
PATTERNS = {
    "shouting": re.compile(r"[^\W\d_a-zß-ÿ]{4,}\W+[^\W\d_a-zß-ÿ]{4,}\W+[^\W\d_a-zß-ÿ]{4,}"),
    "masked": re.compile(r"\b\w[*#@$%]{2,}\w"),
    "exclaiming": re.compile(r"!!"),
    "addressed": re.compile(r"\byou(?:'re| are)? (?:an? |so |such )?(?:" + "|".join(INSULTS["en"]) + ")", re.I),
}
#: Learnt stems are dealt to so many lexicons. All voters together have at most 2 to the power of 16 outcomes.
LEARNT_LEXICONS = 8
VOTERS = [*INSULTS, *PATTERNS, *(f"learnt_{k}" for k in range(LEARNT_LEXICONS))]

WORD = re.compile(r"\w+")
STEM_LENGTHS = range(4, 9)
#: How many words of one stem a text has matters up to this number.
MOST_FORMS = 3


class Stem(NamedTuple):
    """A stem that marks toxic texts once they have ``forms`` different words of it."""

    stem: str
    forms: int
    weight: float


def stems(text: str) -> Counter:
    """For every beginning of 4 to 8 letters, and every shorter word, how many different words of the text have it."""
    found = Counter()
    for word in set(WORD.findall(text.lower())):
        found.update([word[:n] for n in STEM_LENGTHS if n <= len(word)] or [word])
    return found


def likeness_key(text: str) -> int:
    """Least hash of three words in a row: mostly equal for near copies, which then count once."""
    words = WORD.findall(text.lower())
    return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def share_of(rows: DataFrame, key: Column, wanted: int) -> Column:
    """True for about ``wanted`` rows, chosen by a hash of their key; for all if there are fewer."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, wanted / max(1, rows.count())) * (1 << 30))


def stem_counts(texts: DataFrame, among: set[str] | None) -> DataFrame:
    """Per stem and number of forms: in how many of the texts it has that many. With ``among``, only for these stems."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for stem, forms in stems(text).items():
                    if among is None or stem in among:
                        seen.update((stem, k) for k in range(1, min(forms, MOST_FORMS) + 1))
        if seen:
            names, forms = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(forms, pa.int32()), pa.array(seen.values(), pa.int64())],
                                             ["stem", "forms", "n"])

    return (texts.select("text").mapInArrow(count, "stem string, forms int, n long")
            .groupBy("stem", "forms").agg(F.sum("n").alias("n")))


def learn_stems(labelled: DataFrame, most: int = 1000, least_texts: int = 4) -> list[Stem]:
    """The ``most`` stems that best tell toxic texts from clean ones (``text``, ``toxic``), strongest first."""
    one_each = (labelled.select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
                .mapInArrow(lambda batches: (b.append_column("key", pa.array(map(likeness_key, b["text"].to_pylist()), pa.int64()))
                                             for b in batches), "text string, toxic int, key long")
                .dropDuplicates(["key", "toxic"]).checkpoint())
    totals = {r["toxic"]: r["n"] for r in one_each.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        return []
    toxic = {(r["stem"], r["forms"]): r["n"] for r in
             stem_counts(one_each.where("toxic = 1"), None).where(F.col("n") >= least_texts).toLocalIterator()}
    clean = {(r["stem"], r["forms"]): r["n"] for r in
             stem_counts(one_each.where("toxic = 0"), {stem for stem, _ in toxic}).toLocalIterator()}
    found = []
    for (stem, forms), n in toxic.items():
        with_, without = (n, clean.get((stem, forms), 0)), (totals[1] - n, totals[0] - clean.get((stem, forms), 0))
        if with_[0] * totals[0] > 3 * with_[1] * totals[1]:
            found.append(Stem(stem, forms, association(with_, without)))
    best = {}
    for stem in sorted(found, key=lambda s: (-s.weight, -len(s.stem), s.stem, s.forms)):
        best.setdefault(stem.stem, stem)
    return [s for s in list(best.values())[:most] if s.weight > 20]


def association(with_: tuple[int, int], without: tuple[int, int]) -> float:
    """G statistic of a two-by-two table: how surely a feature and a class go together."""
    rows, columns = (sum(with_), sum(without)), (with_[0] + without[0], with_[1] + without[1])
    cells = [(with_[0], 0, 0), (with_[1], 0, 1), (without[0], 1, 0), (without[1], 1, 1)]
    return 2 * sum(n * math.log(n * sum(rows) / (rows[r] * columns[c])) for n, r, c in cells if n)


def lexicons(learnt: list[Stem]) -> dict[str, list[tuple[str, int]]]:
    """Stems by voter. A learnt stem that begins or continues a stronger one is left to the classifier."""
    chosen: list[Stem] = []
    for s in learnt:
        if not any(s.stem.startswith(c.stem) or c.stem.startswith(s.stem) for c in chosen):
            chosen.append(s)
    words = {name: [(w[:STEM_LENGTHS[-1]], 1) for w in insults] for name, insults in INSULTS.items()}
    return words | {f"learnt_{k}": [(s.stem, s.forms) for s in chosen[k::LEARNT_LEXICONS]] for k in range(LEARNT_LEXICONS)}


def feature_names(learnt: list[Stem]) -> list[str]:
    """All features a text can have: stems by number of forms, and its length as a power of two."""
    known = {s.stem for s in learnt} | {w[:STEM_LENGTHS[-1]] for insults in INSULTS.values() for w in insults}
    return [f"{stem} {k}" for stem in sorted(known) for k in range(1, MOST_FORMS + 1)] + [f"length {k}" for k in range(64)]


def with_votes(docs: DataFrame, learnt: list[Stem]) -> DataFrame:
    """Replace ``text`` by its ``features`` and by ``votes``, one bit per voter; null texts count as empty."""
    by_voter, known = lexicons(learnt), {name.rsplit(" ", 1)[0] for name in feature_names(learnt)}
    bits: dict[str, list[tuple[int, int]]] = {}
    for voter, entries in by_voter.items():
        for stem, forms in entries:
            bits.setdefault(stem, []).append((forms, 1 << VOTERS.index(voter)))

    def read(text: str) -> tuple[list[str], int]:
        found, votes = stems(text), 0
        features = [f"length {sum(found.values()).bit_length()}"]
        for stem in found.keys() & known:
            features += [f"{stem} {k}" for k in range(1, min(found[stem], MOST_FORMS) + 1)]
            for forms, bit in bits.get(stem, ()):
                votes |= bit if found[stem] >= forms else 0
        for name, pattern in PATTERNS.items():
            votes |= bool(pattern.search(text)) << VOTERS.index(name)
        return features, votes

    def vote(batches):
        for batch in batches:
            seen = [read(t or "") for t in batch["text"].to_pylist()]
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([f for f, _ in seen], pa.list_(pa.string())),
                 pa.array([v for _, v in seen], pa.int32())], [*kept, "features", "votes"])

    return docs.mapInArrow(vote, StructType([
        *docs.drop("text").schema, StructField("features", ArrayType(StringType())), StructField("votes", IntegerType())]))


def posteriors(votes: np.ndarray, labels: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each outcome of all voters, seen ``n`` times.

    ``votes`` has a column per voter; ``labels`` is 1, 0, or -1 where none is
    known, and counts as one more voter that can be wrong. A voter that finds
    nothing abstains, since an insult in one language says nothing about the
    others; only the silence of all lexicons counts. Voters that agree more
    than their class explains share their weight.
    """
    seen = votes.astype(float)
    silent = ~votes[:, [v not in PATTERNS for v in VOTERS]].any(axis=1)
    labelled = labels >= 0
    toxic = np.where(labelled, np.where(labels == 1, 0.95, 0.02), np.where(seen[:, :len(INSULTS)].any(axis=1), 0.8, 0.03))
    for _ in range(rounds):
        weight = np.stack([n * (1 - toxic), n * toxic])
        total = weight.sum(axis=1)
        rate = (weight @ seen + [[0.05], [0.2]]) / (total[:, None] + 1)
        shared = np.zeros((seen.shape[1],) * 2)
        for w, p in zip(weight, rate):
            off = seen - p
            spread = np.sqrt(p * (1 - p))
            shared += (off * w[:, None]).T @ off / (w.sum() + 1) / np.outer(spread, spread) / 2
        np.fill_diagonal(shared, 0)
        trust = 1 / (1 + np.clip(shared, 0, 1).sum(axis=1))
        quiet = (weight @ silent + 0.5) / (total + 1)
        said = (weight @ (labels == 1) + [0.2, 9]) / (weight @ labelled + 10)
        logit = (math.log((total[1] + 1) / (total[0] + 1))
                 + seen @ (trust * np.log(rate[1] / rate[0])) + np.where(silent, math.log(quiet[1] / quiet[0]), 0)
                 + np.where(labels == 1, math.log(said[1] / said[0]), 0)
                 + np.where(labels == 0, math.log((1 - said[1]) / (1 - said[0])), 0))
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_classifier(voted: DataFrame, most_rows: int) -> LogisticRegressionModel | None:
    """Learn from ``vector``, ``votes``, ``toxic`` (null: no label) and ``key``; None without any rows.

    The voters are judged on all rows; the regression is fitted to about ``most_rows`` of them.
    """
    outcome = [F.col("votes"), F.coalesce("toxic", F.lit(-1)).alias("label")]
    counts = voted.groupBy(*outcome).agg(F.count("*").alias("n")).toPandas()
    if counts.empty:
        return None
    votes = (counts["votes"].to_numpy()[:, None] >> np.arange(len(VOTERS))) & 1
    counts["p"] = posteriors(votes, counts["label"].to_numpy(), counts["n"].to_numpy().astype(float))
    known = voted.sparkSession.createDataFrame(counts[["votes", "label", "p"]], "votes int, label int, p double")
    sample = voted.where(share_of(voted, F.col("key"), most_rows)).select("vector", *outcome).join(F.broadcast(known), ["votes", "label"])
    both = sample.select("vector", F.expr("inline(array(struct(1D as toxic, p as weight), struct(0D as toxic, 1 - p as weight)))"))
    return LogisticRegression(featuresCol="vector", labelCol="toxic", weightCol="weight", regParam=1e-4, maxIter=60).fit(both)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text",
                   most_labelled: int = 20_000, most_rows: int = 100_000) -> DataFrame:
    """Score every text from 0 to 1; returns ``key`` and ``score``, one row per row of ``docs``.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; null: not known; the highest
    counts if there are several). Only rows for which ``learn_from`` holds
    teach anything. Stems are learnt from about ``most_labelled`` labelled
    texts, the regression from about ``most_rows`` texts. Empty and null texts
    get the score of a text without words; without any texts to learn from,
    all scores are 0.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("teaches"))
    known = (labels.where(F.col("toxic").isNotNull()).groupBy(F.col(key).alias("key"))
             .agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = known.where(share_of(known, F.col("key"), most_labelled))
    learnt = learn_stems(texts.where("teaches").join(F.broadcast(chosen), "key"))
    voted = with_votes(texts, learnt).checkpoint()
    vectors = CountVectorizerModel.from_vocabulary(feature_names(learnt), "features", "vector").transform(voted)
    model = fit_classifier(vectors.where("teaches").join(known, "key", "left"), most_rows)
    if model is None:
        return voted.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    return model.setProbabilityCol("chances").transform(vectors).select(
        F.col("key").alias(key), F.get(vector_to_array("chances"), F.lit(1)).alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, by a checksum of ``doc_id``, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
