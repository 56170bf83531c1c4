"""How likely each recipient is to open the next mail, or to opt out with it.

Every example is a recipient on a cutoff day: what was known of them by then,
and what they did with the mails of the next 30 days. One aggregate over the
mail history builds the examples of all cutoffs; a logistic regression learns
from them and scores everyone as of the last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir, work_dir
from inboxlens.sources.buckets import person

HORIZON, RECENT = 30, 90
#: What a mail shows about its recipient, and whether it counts as the outcome to predict.
OUTCOMES = {"open": "opens > 0", "unsubscribe": "coalesce(unsubscribed = 'SI', false)"}
FEATURES = ("log_mails", "log_recent", "open_rate", "recent_open_rate", "click_rate", "idle", "bounced", "opted_out")


def examples(history: DataFrame, cutoffs: list[dt.date], outcome: str) -> DataFrame:
    """One row per recipient and cutoff with mails known by then: features, and counts of later mails with and without the outcome.

    Spellings of an address that differ in case or surrounding blanks are one
    recipient, and a mail loaded twice counts once. Mails without a send time
    count as sent on the day they were reported. Null addresses are left out.

    Each recipient's mails are brought together before they are counted for every
    cutoff, so a task holds the counts of its own recipients only.
    """
    mails = history.select(
        person(F.col("email")).alias("email"), F.coalesce(F.to_date("sent_at"), "reported_on").alias("sent"), "sent_at",
        "reported_on", (F.col("opens") > 0).alias("opened"), (F.col("clicks") > 0).alias("clicked"),
        F.coalesce(F.col("badmail") == "HARD", F.lit(False)).alias("bounced"),
        F.coalesce(F.col("unsubscribed") == "SI", F.lit(False)).alias("opted_out"), F.expr(OUTCOMES[outcome]).alias("outcome"),
    ).where(F.col("email").isNotNull()).distinct().repartition("email")
    days = F.explode(F.array(*(F.lit(d) for d in cutoffs))).alias("cutoff")
    known, later = "reported_on < cutoff", f"sent >= cutoff and sent < date_add(cutoff, {HORIZON}) and reported_on >= cutoff"
    recent = f"{known} and sent >= date_sub(cutoff, {RECENT})"
    counts = mails.select("*", days).groupBy("email", "cutoff").agg(*(F.expr(f"{e} as {name}") for name, e in {
        "mails": f"count_if({known})", "recent": f"count_if({recent})", "opened": f"count_if({known} and opened)",
        "recent_opened": f"count_if({recent} and opened)", "clicked": f"count_if({known} and clicked)",
        "bounced": f"count_if({known} and bounced)", "opted_out": f"count_if({known} and opted_out)",
        "last_open": f"max(if({known} and opened, sent, null))",
        "hits": f"count_if({later} and outcome)", "misses": f"count_if({later} and not outcome)"}.items()))
    # Rates of few mails are drawn towards one in four.
    return counts.where("mails > 0").select(
        "email", "cutoff", "hits", "misses", F.log1p("mails").alias("log_mails"), F.log1p("recent").alias("log_recent"),
        F.expr("(opened + 1) / (mails + 4)").alias("open_rate"), F.expr("(recent_opened + 1) / (recent + 4)").alias("recent_open_rate"),
        F.expr("(clicked + 1) / (mails + 4)").alias("click_rate"),
        F.expr("ln(1 + coalesce(datediff(cutoff, last_open), 365))").alias("idle"),
        F.expr("if(bounced > 0, 1D, 0D)").alias("bounced"), F.expr("if(opted_out > 0, 1D, 0D)").alias("opted_out"))


def fit(seen: DataFrame) -> PipelineModel:
    """Learn from examples; every later mail counts as one case.

    The model is saved and loaded again: a fresh one keeps a summary with the
    session in it, and can't be sent to tasks once rows were observed there.
    """
    cases = seen.select(*FEATURES, F.expr("inline(array(struct(1D as label, double(hits) as weight), struct(0D as label, double(misses) as weight)))"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="vector"),
        LogisticRegression(featuresCol="vector", weightCol="weight", probabilityCol="chances", regParam=1e-4),
    ]).fit(cases.where("weight > 0"))
    path = new_output_dir(seen.sparkSession, "propensity-model")
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``, the chance of the outcome: the logistic function of the learnt weights' sum, as a plain expression."""
    learnt = model.stages[-1]
    total = sum((F.col(c) * float(w) for c, w in zip(FEATURES, learnt.coefficients.toArray())), F.lit(float(learnt.intercept)))
    return rows.withColumn("score", 1 / (1 + F.exp(-total)))


def month_starts(last: dt.date, n: int) -> list[dt.date]:
    """The last ``n`` days that begin a period of HORIZON days before ``last``, newest first."""
    return [last - dt.timedelta(days=HORIZON * k) for k in range(1, n + 1)]


def propensities(history: DataFrame, outcome: str, periods: int = 8) -> DataFrame:
    """``email``, ``score`` and ``mails`` for every recipient in ``history``: the chance that the next mail has the outcome.

    An empty history gives no rows.
    """
    work_dir(history.sparkSession)
    last = history.agg(F.max("reported_on")).first()[0]
    if last is None:
        return history.sparkSession.createDataFrame([], "email string, score double, mails long")
    today = last + dt.timedelta(days=1)
    rows = examples(history, [today, *month_starts(today, periods)], outcome).checkpoint()
    scored = score(fit(rows.where(F.col("cutoff") < F.lit(today))), rows.where(F.col("cutoff") == F.lit(today)))
    return scored.select("email", "score", F.round(F.expm1("log_mails")).cast("long").alias("mails"))


def open_propensity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each known recipient opens the next mail."""
    return propensities(spark.read.parquet(f"{root}/mail_history.parquet"), "open")


def unsubscribe_propensity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each known recipient opts out with the next mail."""
    return propensities(spark.read.parquet(f"{root}/mail_history.parquet"), "unsubscribe")
