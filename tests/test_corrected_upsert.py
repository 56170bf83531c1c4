"""The corrected merge counts the visits of the same files as the plain merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from inboxlens.plans.visitors import upsert_visitors, upsert_visitors_corrected
from table_checks import data_dir


def test_both_merges_take_the_same_files(spark):
    root = data_dir("sf0.01")
    plain, corrected = (merge(spark, root).agg(F.sum("total_visits")).first()[0]
                        for merge in (upsert_visitors, upsert_visitors_corrected))
    assert plain == corrected
