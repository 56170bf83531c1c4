"""Reading input tables and numbering rows without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that Spark knows their size."""
    path = new_output_dir(rows.sparkSession, "interim")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_within(rows: DataFrame, group: str, order: list[str], name: str,
                  rows_per_block: int = 100_000) -> DataFrame:
    """Add column ``name``: gapless numbers from 0 within each value of ``group``.

    A group may hold most of the rows, so it is split into blocks by a hash of
    ``order``; blocks are numbered on their own and shifted by the sizes of
    those before them. ``rows`` is evaluated three times and must be repeatable.
    """
    blocks = rows.count() // rows_per_block + 1
    block, before = f"{name}_block", f"{name}_before"
    blocked = rows.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(group, block).count()
               .select(F.col(group).alias(f"{group}_of"), F.col(block).alias(f"{block}_of"),
                       F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    own = Window.partitionBy(group, block).orderBy(*order)
    numbered = blocked.withColumn(name, F.row_number().over(own).cast("long") - 1)
    same = (numbered[group].eqNullSafe(offsets[f"{group}_of"])) & (numbered[block] == offsets[f"{block}_of"])
    return (numbered.join(offsets, same)
            .withColumn(name, F.col(name) + F.col(before))
            .drop(block, before, f"{group}_of", f"{block}_of"))
