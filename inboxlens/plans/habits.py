"""What recipients do over time and with a mail's links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.operators.cleaning import normalize_nulls
from inboxlens.plans.context import LoadContext
from inboxlens.sources.tables import load_tables


def month_number(time) -> "F.Column":
    return F.year(time) * 12 + F.month(time) - 1


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the addresses first mailed in a month, how many opened mails in that and each later month.

    One aggregate per address gives its first month and the set of months in
    which it opened; an address without any send time belongs to no cohort.
    """
    visits = LoadContext(load_tables(spark, root), "parity").visits()
    people = (visits.groupBy("email").agg(month_number(F.min("sent_at")).alias("first"),
                                          F.collect_set(month_number(F.col("opened_at"))).alias("opened"))
              .where(F.col("first").isNotNull()))
    # Each address also counts once without a month, for the size of its cohort.
    months = F.concat(F.array(F.lit(None).cast("int")), F.filter("opened", lambda m: m >= F.col("first")))
    counts = (people.select("first", F.explode(months).alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("active"))
              .withColumn("cohort_size", F.max(F.when(F.col("months_later").isNull(), F.col("active"))).over(
                  Window.partitionBy("first"))))
    return counts.where(F.col("months_later").isNotNull()).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def clicks_by_link(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file and link name: rows that name it, distinct addresses among them, and its share of rows with links.

    Names are cut at commas, without the spaces around them; a name counts once
    per row. Repeated rows each count.
    """
    rows = normalize_nulls(LoadContext(load_tables(spark, root), "parity").accepted_bound)
    names = F.array_distinct(F.filter(F.transform(F.split("links", ","), lambda n: F.trim(n)), lambda n: n != ""))
    named = rows.select("file_id", "email", names.alias("names")).where(F.size("names") > 0)
    # The entry without a name counts the row itself.
    entries = named.select("file_id", "email", F.explode(F.concat(F.array(F.lit(None).cast("string")), "names")).alias("link"))
    per_address = (entries.groupBy("file_id", "link", F.when(F.col("link").isNotNull(), F.col("email")).alias("email"))
                   .agg(F.count("*").alias("n")))
    links = per_address.groupBy("file_id", "link").agg(F.sum("n").alias("rows"), F.count("email").alias("clickers"))
    whole = F.max(F.when(F.col("link").isNull(), F.col("rows"))).over(Window.partitionBy("file_id"))
    return (links.withColumn("whole", whole).where(F.col("link").isNotNull())
            .select("file_id", "link", "rows", "clickers", (F.col("rows") / F.col("whole")).alias("share")))
