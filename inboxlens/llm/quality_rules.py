"""Quality verdicts by weak supervision: rules vote or abstain, and their accuracies are learnt.

No document has to pass every rule. Expectation-maximisation over the counts of
vote patterns estimates how often each rule is right and how many documents are
good; from these follows each document's probability of being good. All of it
is SQL functions, and only the model's few numbers reach the driver.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_table, stored
from inboxlens.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: (name, condition for "bad", condition for "good"); a document that meets neither gets no vote.
RULES = (
    ("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    ("letters", "n_letters < 0.93 * word_chars", "n_letters > 0.95 * word_chars"),
    ("word_length", "word_chars > 11 * n_words or word_chars < 2.5 * n_words",
     "word_chars between 4 * n_words and 8 * n_words"),
    ("repeated_lines", "n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0"),
    ("repeated_words", "n_repeat_words > 0.1 * n_words", "n_repeat_words = 0"),
    ("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    ("sentences", "n_words > 60 * n_stops or n_words < 2 * n_stops", "n_words between 4 * n_stops and 30 * n_stops"),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops",
            "n_letters")

#: Chances of a bad, a missing and a good vote on good and on bad documents, before any are seen;
#: they weigh as much as PRIOR_DOCUMENTS documents.
GOOD_START, BAD_START, SHARE_GOOD = (0.02, 0.28, 0.7), (0.4, 0.2, 0.4), 0.8
PRIOR_DOCUMENTS = 100.0

#: One round of expectation-maximisation. `patterns` has each distinct list of outcomes and its
#: number of documents n; `model` has the share of good documents and each outcome's chances.
EM_ROUND = """element_at(transform(
    array(transform(patterns, p -> named_struct('outcomes', p.outcomes, 'n', p.n, 'good',
        1 / (1 + exp(aggregate(p.outcomes, ln((1 - model.share) / model.share),
                               (x, o) -> x + ln(model.bad[o] / model.good[o]))))))),
    seen -> named_struct(
        'share', least(0.999D, greatest(0.001D, ({weight} * start.share + aggregate(seen, 0D, (x, p) -> x + p.n * p.good))
                                                / ({weight} + aggregate(seen, 0D, (x, p) -> x + p.n)))),
        'good', transform(start.good, (a, k) ->
            ({weight} * a + aggregate(seen, 0D, (x, p) -> x + if(array_contains(p.outcomes, k), p.n * p.good, 0D)))
            / ({weight} + aggregate(seen, 0D, (x, p) -> x + p.n * p.good))),
        'bad', transform(start.bad, (a, k) ->
            ({weight} * a + aggregate(seen, 0D, (x, p) -> x + if(array_contains(p.outcomes, k), p.n * (1 - p.good), 0D)))
            / ({weight} + aggregate(seen, 0D, (x, p) -> x + p.n * (1 - p.good)))))), 1)""".format(weight=PRIOR_DOCUMENTS)


class RuleModel(NamedTuple):
    """Share of good documents, and each outcome's chance on good and on bad ones (three per rule)."""

    share: float
    good: list[float]
    bad: list[float]


START = RuleModel(SHARE_GOOD, list(GOOD_START) * len(RULES), list(BAD_START) * len(RULES))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as struct ``row`` and counts over their whole text as struct ``measures``.

    A null text counts as empty. A word is repeated if it lies in an eight-word
    window that the text holds twice or more.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    window = ", ".join(["w", *(f"get(words, i + {k})" for k in range(1, WINDOW))])
    steps = docs.select(F.struct("*").alias("row"), content.alias("content")).withColumns({
        "words": F.filter(F.split("content", SPACE), lambda w: w != ""),
        "lines": F.filter(F.split("content", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))),
    }).withColumn("windows", F.expr(
        f"transform(slice(words, 1, greatest(0, size(words) - {WINDOW - 1})), (w, i) -> xxhash64({window}))")
    ).withColumn("ordered", F.expr(
        "case when size(array_distinct(windows)) < size(windows)"
        " then array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i))) end")
    ).withColumn("starts", F.expr(
        "array_sort(transform(filter(ordered, (x, k) -> coalesce(x.h = get(ordered, k - 1).h, false)"
        " or coalesce(x.h = get(ordered, k + 1).h, false)), x -> x.i))"))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.expr("aggregate(words, 0L, (n, w) -> n + length(w))"),
        "n_symbols": F.regexp_count("content", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(f"coalesce(aggregate(transform(starts, (s, k) -> least({WINDOW}, "
                                 f"s - coalesce(get(starts, k - 1), -{WINDOW}))), 0L, (n, x) -> n + x), 0L)"),
        "n_capitals": F.regexp_count("content", F.lit(r"\p{Lu}")),
        "n_stops": F.regexp_count("content", F.lit("[.!?]")),
        "n_letters": F.regexp_count("content", F.lit(r"\p{L}")),
    }
    return steps.select("row", F.struct(*(c.cast("long").alias(n) for n, c in measures.items())).alias("measures"))


def base_failed() -> Column:
    """Too short, or more than 30 % repeated words: no vote is taken."""
    return ((F.col("measures.n_words") < MIN_WORDS)
            | (100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measures.n_words")))


def outcomes() -> Column:
    """What each rule says on struct ``measures``: three times its position, plus 0 bad, 1 no vote or 2 good."""
    def case(place: int, bad: str, good: str) -> str:
        on = [re.sub(r"\b(" + "|".join(MEASURES) + r")\b", r"measures.\1", c) for c in (bad, good)]
        return f"case when {on[0]} then {3 * place} when {on[1]} then {3 * place + 2} else {3 * place + 1} end"

    return F.expr("array(" + ", ".join(case(i, bad, good) for i, (_, bad, good) in enumerate(RULES)) + ")")


def fit_rules(measured: DataFrame, rounds: int = 40) -> RuleModel:
    """Learn from all documents how good and bad ones fare under each rule; no labels are used.

    The documents are reduced to counts of their lists of outcomes, at most 3
    to the power of the number of rules.
    """
    start = "named_struct('share', {}D, 'good', array({}), 'bad', array({}))".format(
        START.share, *(", ".join(f"{x}D" for x in chances) for chances in (START.good, START.bad)))
    row = (measured.select(outcomes().alias("outcomes"), (~base_failed()).alias("votes"))
           .groupBy("outcomes").agg(F.count_if("votes").cast("double").alias("n"))
           .agg(F.array_sort(F.collect_list(F.struct("outcomes", "n"))).alias("patterns"))
           .withColumn("start", F.expr(start)).where(F.size("patterns") > 0)
           .select(F.expr(f"aggregate(sequence(1, {rounds}), start, (model, k) -> {EM_ROUND})").alias("m")).first())
    return RuleModel(row["m"]["share"], list(row["m"]["good"]), list(row["m"]["bad"])) if row else START


def probability_good(model: RuleModel) -> Column:
    """Probability that the document behind struct ``measures`` is good."""
    weights = F.array(*(F.lit(math.log(good / bad)) for good, bad in zip(model.good, model.bad, strict=True)))
    share = F.lit(math.log(model.share / (1 - model.share)))
    return 1 / (1 + F.exp(-F.aggregate(outcomes(), share, lambda x, o: x + F.get(weights, o))))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` to rows with struct ``measures``.

    Texts under 20 words, empty and null ones included, and texts with more
    than 30 % repeated words fail outright; the learnt model decides the others.
    """
    return (measured.withColumns({"base_failed": base_failed(), "quality": probability_good(fit_rules(measured))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    # Stored, the texts are measured once for both the model and the verdicts.
    return judge(stored(with_measures(docs, text))).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    work_dir(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # The counts are small; stored, the texts are measured once for both the model and the verdicts.
    measured = with_measures(docs).select("row.doc_id", "measures").checkpoint()
    return judge(measured).select(
        "doc_id", *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "quality")
