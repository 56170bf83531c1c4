"""Who may be mailed, how often they were, and which addresses need repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.contract import EMAIL_MAX_LENGTH
from inboxlens.functions.emails import email_domain_col, email_reason_col
from inboxlens.plans.context import LoadContext
from inboxlens.plans.statistics import statistics_rows
from inboxlens.sources.buckets import person
from inboxlens.sources.tables import load_tables

#: Earlier mails count this far back, in microseconds; from MANY on they are not told apart.
PERIOD, MANY = 30 * 24 * 3600 * 1_000_000, 10


def next_mailing_list(spark: SparkSession, root: str) -> DataFrame:
    """Every known recipient with the reason why no mail may go to them; null where one may.

    All spellings of an address that differ in case or surrounding blanks are
    one recipient. The first reason that applies is given: ``erased``,
    ``malformed``, ``undeliverable``, ``opted_out`` or ``hard_bounce``. Null
    addresses are no recipients.
    """
    ctx = LoadContext(load_tables(spark, root), "parity")
    ctx.freeze_verdicts()
    signs = (F.coalesce(F.col("unsubscribed") == "SI", F.lit(False)).alias("opted_out"),
             F.coalesce(F.col("badmail") == "HARD", F.lit(False)).alias("bounced"))
    known = ctx.tables.state.select("email", F.lit(False).alias("opted_out"), F.lit(False).alias("bounced"))
    for rows in (ctx.tables.table("mail_history"), statistics_rows(ctx)):
        known = known.unionByName(rows.select("email", *signs))
    people = (known.where(F.col("email").isNotNull()).groupBy(person(F.col("email")).alias("email"))
              .agg(F.bool_or("opted_out").alias("opted_out"), F.bool_or("bounced").alias("bounced")))
    erased = (ctx.tables.table("erasure_requests").where(F.contains("email", F.lit("@")))
              .select(person(F.col("email")).alias("email"), F.lit(True).alias("erased")).distinct())
    refused = ctx.undeliverable_domains().withColumn("refused", F.lit(True))
    blocked = (F.when(F.col("erased"), "erased").when(email_reason_col("email").isNotNull(), "malformed")
               .when(F.col("refused"), "undeliverable").when(F.col("opted_out"), "opted_out").when(F.col("bounced"), "hard_bounce"))
    return (people.join(erased, "email", "left").withColumn("domain", email_domain_col("email")).join(refused, "domain", "left")
            .select("email", blocked.alias("blocked")))


def suggest_address_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Each malformed address in the reports, and the valid one it was most likely meant to be.

    Two strings at most one edit apart become equal when each loses at most one
    character, so both sides are joined on such shortened forms and then
    compared. Letter case and blanks around an address don't count. A missing
    address has no candidates. The suggestion is the candidate that is equal,
    else the only one there is.
    """
    written = (load_tables(spark, root).rows.groupBy("email").agg(F.count("*").alias("rows"))
               .withColumn("valid", email_reason_col("email").isNull()).withColumn("person", person(F.col("email"))))
    malformed = written.where("not valid")
    # Nothing longer can be near a valid address; lower-casing makes one letter two at most.
    shortened = F.explode(F.expr(
        "array_distinct(transform(sequence(0, length(person)), i -> xxhash64(substr(person, 1, i) || substr(person, i + 2))))"))

    def forms(rows: DataFrame, name: str) -> DataFrame:
        near = rows.where(F.length("person") <= 2 * EMAIL_MAX_LENGTH + 1).select("person").distinct()
        return near.select(F.col("person").alias(name), shortened.alias("form"))

    # An address has about as many forms as letters, so neither side is ever sent whole to every task.
    near = (forms(malformed, "person").join(forms(written.where("valid"), "meant").hint("merge"), "form").select("person", "meant").distinct()
            .where(F.levenshtein("person", "meant") <= 1).groupBy("person")
            .agg(F.count("*").alias("candidates"), F.max(F.when(F.col("person") == F.col("meant"), F.col("meant"))).alias("same"),
                 F.min("meant").alias("first")))
    return malformed.join(near, "person", "left").select(
        "email", "rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.coalesce("same", F.when(F.col("candidates") == 1, F.col("first"))).alias("suggestion"))


def distinct_mails(history: DataFrame) -> DataFrame:
    """Mails with lower-cased addresses; one loaded more than once stays under its lowest id."""
    lowered = history.withColumn("email", F.lower("email"))
    return lowered.groupBy(*(c for c in lowered.columns if c != "mail_id")).agg(F.min("mail_id").alias("mail_id"))


def mails_after_opt_out(spark: SparkSession, root: str) -> DataFrame:
    """Mails sent on a later day than the one on which the recipient's first opt-out was reported.

    Mails without a send time or an address are never listed.
    """
    history = load_tables(spark, root).table("mail_history")
    opt_outs = (history.where("unsubscribed = 'SI'").groupBy(F.lower("email").alias("email"))
                .agg(F.min("reported_on").alias("opted_out_on")))
    return (distinct_mails(history.where("sent_at is not null")).join(opt_outs, "email")
            .withColumn("days_after", F.datediff("sent_at", "opted_out_on")).where("days_after > 0")
            .select("mail_id", "email", F.col("sent_at").cast("timestamp_ntz").alias("sent_at"), "opted_out_on", "days_after"))


def mail_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Shares of opens, clicks and opt-outs by how many mails the recipient got in the 30 days before.

    A recipient's mails are first added up by send time, then counted within
    periods of 30 days that also see the period before. So no task holds more
    than two periods of one recipient, however many mails they got. Mails
    without an address count as one recipient's.
    """
    sent = distinct_mails(load_tables(spark, root).table("mail_history").where("sent_at is not null"))
    moments = (sent.groupBy("email", F.unix_micros(F.col("sent_at").cast("timestamp")).alias("time"))
               .agg(F.count("*").alias("mails"), F.count_if(F.col("opens") > 0).alias("opened"),
                    F.count_if(F.col("clicks") > 0).alias("clicked"), F.count_if(F.col("unsubscribed") == "SI").alias("opted_out")))
    before = Window.partitionBy("email", "period").orderBy("time").rangeBetween(-PERIOD, -1)
    return (moments.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("period", F.floor(F.col("time") / PERIOD) + F.col("later"))
            .withColumn("recent", F.coalesce(F.sum("mails").over(before), F.lit(0))).where("later = 0")
            .groupBy(F.least("recent", F.lit(MANY)).cast("int").alias("recent_mails"))
            .agg(F.sum("mails").alias("mails"), *((F.sum(c) / F.sum("mails")).alias(name) for c, name in (
                ("opened", "open_rate"), ("clicked", "click_rate"), ("opted_out", "opt_out_rate")))))
