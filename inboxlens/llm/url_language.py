"""URL filter: allow and block rules, then a ratio of two character language models.

URLs that a rule decides train two character models, one of accepted and one of
rejected URLs. A URL without a rule gets the verdict of the mean log-likelihood
difference per character, against a threshold set on the URLs with a rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Characters the models tell apart besides letters; digits count as 0 and all others as *.
MODEL_OTHERS = "[^a-z0./?#=&_:%^$-]"
#: Histogram cells on each side of 0 for the threshold, each so wide.
CELLS, CELL_WIDTH = 2000, 0.005


class UrlRule(NamedTuple):
    """Holds for a host and its subdomains, on paths that start with ``path``."""

    allow: bool
    host: str
    path: str


SITE_RULES = (
    UrlRule(True, "com", "/"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct (rule, allow); null where none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))
                       ).otherwise(found)
    return found


def _trigrams(urls: DataFrame) -> DataFrame:
    """One row per character of each URL, with the two characters before it."""
    plain = F.regexp_replace(F.regexp_replace(F.translate("url", UPPER, LOWER), "[0-9]", "0"), MODEL_OTHERS, "*")
    framed = urls.withColumn("framed", F.concat(F.lit("^^"), plain, F.lit("$")))
    return framed.select("url", "allow", F.explode(F.expr(
        "transform(sequence(1, length(framed) - 2), i -> substring(framed, i, 3))")).alias("gram"))


def character_model(trigrams: DataFrame) -> DataFrame:
    """Log-likelihood difference of every trigram (accepted less rejected).

    Each model blends orders 3, 2 and 1: a context seen often trusts its own
    counts, a rare one the shorter context. The alphabet bounds the table.
    """
    counts = trigrams.groupBy("gram").agg(
        *(F.count(F.when(F.col("allow") == flag, 1)).cast("double").alias(name)
          for name, flag in (("good", True), ("bad", False)))
    ).withColumns({"xy": F.substring("gram", 1, 2), "yz": F.substring("gram", 2, 2),
                   "y": F.substring("gram", 2, 1), "z": F.substring("gram", 3, 1)})
    likelihood = {}
    for name in ("good", "bad"):
        total = lambda *by, n=name: F.sum(n).over(Window.partitionBy(*by))
        kinds = lambda *by, n=name: F.greatest(F.lit(1.0), F.count(F.when(F.col(n) > 0, 1)).over(Window.partitionBy(*by)))
        one = (total("z") + 0.5) / (total(F.lit(0)) + 25)
        two = (total("yz") + kinds("y") * one) / (total("y") + kinds("y"))
        likelihood[name] = (F.col(name) + kinds("xy") * two) / (total("xy") + kinds("xy"))
    return counts.select("gram", (F.log(likelihood["good"]) - F.log(likelihood["bad"])).alias("difference"))


def calibrated_threshold(scores: DataFrame) -> float:
    """The score that best splits URLs allowed and blocked by rule: highest sum of both hit rates.

    0 if either kind is missing.
    """
    cell = F.least(F.greatest(F.floor(F.col("score") / CELL_WIDTH), F.lit(-CELLS)), F.lit(CELLS))
    cells = (scores.where("allow is not null").groupBy(cell.alias("cell"))
             .agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")))
    below = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    best = cells.select(
        "cell", (F.sum("bad").over(below) / F.sum("bad").over(whole)
                 - F.sum("good").over(below) / F.sum("good").over(whole)).alias("gain"),
        (F.least(F.sum("good").over(whole), F.sum("bad").over(whole)) > 0).alias("both"))
    row = best.where("both and gain is not null").orderBy(F.desc("gain"), "cell").first()
    return row["cell"] * CELL_WIDTH if row else 0.0


def filter_urls(rows: DataFrame, url: str, rules: tuple[UrlRule, ...] = SITE_RULES) -> DataFrame:
    """Add host, path, rule, score and verdict (``allow`` or ``block``) to each row.

    A null or empty URL has no score and is blocked. Models learn from each
    distinct URL once, however many rows repeat it.
    """
    parts = {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    judged = (rows.withColumns(parts).withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    urls = (judged.where(F.length(url) > 0)
            .select(F.col(url).alias("url"), F.col("matched.allow").alias("allow")).distinct())
    trigrams = _trigrams(urls)
    model = character_model(trigrams)
    scores = (trigrams.join(F.broadcast(model), "gram").groupBy("url")
              .agg(F.avg("difference").alias("score"), F.first("allow").alias("allow")))
    threshold = calibrated_threshold(scores)
    allowed = F.coalesce(F.col("matched.allow"), F.col("score") >= threshold, F.lit(False))
    found = scores.select(F.col("url").alias("scored_url"), "score")
    return (judged.join(found, judged[url] == found["scored_url"], "left")
            .withColumns({"rule": F.col("matched.rule"), "verdict": F.when(allowed, "allow").otherwise("block")})
            .drop("matched", "scored_url"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, "url").select("page_id", "host", "path", "rule", "verdict", "score")
