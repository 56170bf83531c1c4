"""Propensities judged on mails that came after everything they learnt from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from inboxlens.plans.propensity import FEATURES, examples, fit, month_starts, propensities, score
from table_checks import data_dir


def log_loss(rows, chance) -> float:
    hit, miss = F.sum(F.col("hits") * F.log(chance)), F.sum(F.col("misses") * F.log(1 - chance))
    return -rows.agg((hit + miss) / F.sum(F.col("hits") + F.col("misses"))).first()[0]


@pytest.mark.parametrize("outcome, margin", [("open", 0.95), ("unsubscribe", 1.0)])
def test_better_than_a_constant_on_later_mails(spark, outcome, margin):
    history = spark.read.parquet(data_dir("sf0.01") + "/mail_history.parquet")
    last, *earlier = month_starts(dt.date(2026, 1, 1), 8)
    rows = examples(history, [last, *earlier], outcome).cache()
    before = rows.where(F.col("cutoff") < F.lit(last))
    usual = before.agg(F.sum("hits") / F.sum(F.col("hits") + F.col("misses"))).first()[0]
    later = score(fit(before), rows.where(F.col("cutoff") == F.lit(last)))
    assert log_loss(later, F.col("score")) < margin * log_loss(later, F.lit(usual))


def test_examples_by_hand(spark):
    # Made up: one mail loaded twice, one reported only after the cutoff, another spelling, and one without a send time.
    day = lambda d: dt.date(2025, 3, d)
    row = lambda i, email, sent, opens, reported: (i, email, sent and dt.datetime(2025, 3, sent, 9), opens, 0, None, None, day(reported))
    history = spark.createDataFrame([
        row(1, "ana@mail.mx", 1, 1, 2), row(2, "ana@mail.mx", 1, 1, 2), row(3, " ANA@mail.mx", 3, 0, 4), row(4, "ana@mail.mx", 4, 1, 11),
        row(5, "ana@mail.mx", 12, 1, 13), row(6, "ana@mail.mx", None, 0, 14), row(7, "eva@mail.mx", 12, 1, 13), row(8, None, 1, 1, 2),
    ], "mail_id long, email string, sent_at timestamp_ntz, opens long, clicks long, badmail string, unsubscribed string, reported_on date")
    rows = examples(history, [day(10)], "open").collect()
    assert [(r.email, r.hits, r.misses, round(r.open_rate, 6)) for r in rows] == [("ana@mail.mx", 1, 1, round(2 / 6, 6))]
    assert propensities(history.limit(0), "open").collect() == []


@pytest.mark.parametrize("outcome", ["open", "unsubscribe"])
def test_mails_are_not_moved_once_for_every_cutoff(spark, outcome):
    history = spark.read.parquet(data_dir("sf0.01") + "/mail_history.parquet")
    plan = examples(history, month_starts(dt.date(2026, 1, 1), 8), outcome)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")


def test_scores_are_a_plain_expression_of_the_learnt_weights(spark):
    # Made up: recipients who opened more mails open the next one more often.
    examples = [tuple(float(k % (3 + j)) for j in range(len(FEATURES))) + (k % 5, 4 - k % 5) for k in range(60)]
    rows = spark.createDataFrame(examples, [*FEATURES, "hits", "misses"])
    model = fit(rows)
    scored = score(model, rows)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "UDF" not in plan
    expected = model.transform(rows).select(F.get(vector_to_array("chances"), F.lit(1))).collect()
    assert [r.score for r in scored.collect()] == pytest.approx([r[0] for r in expected], abs=1e-12)


def test_nobody_is_expected_to_opt_out_where_nobody_ever_did(spark):
    # Made up: five mails after the cutoff, none with an opt-out.
    rows = spark.createDataFrame([tuple(float(k + j) for j in range(len(FEATURES))) + (0, 5) for k in range(4)], [*FEATURES, "hits", "misses"])
    assert [r.score for r in score(fit(rows), rows).collect()] == [0.0] * 4


def test_a_model_can_be_sent_to_tasks_after_rows_were_observed(spark):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    # Made up: recipients with equally many opened and unopened mails.
    rows = spark.createDataFrame([tuple(float(k + j) for j in range(len(FEATURES))) + (2, 2) for k in range(4)], [*FEATURES, "hits", "misses"])
    assert fit(rows).transform(rows).select("chances").count() == len(fit(rows).transform(rows).select("chances").collect()) == 4
