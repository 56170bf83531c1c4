"""File-level operators: discovery, re-deliveries and header checks.

All of them work on the manifest (one row per delivered file), which is tiny
next to the report rows; none reads a data line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.contract import CONTRACT_NAMES, FILE_IDENTITY, REPORT_PREFIX, REPORT_SUFFIX

MANIFEST_COLUMNS = ("file_id", "file_name", "fetched_on", "modified_at", "size_bytes")


def contract_array() -> Column:
    return F.array(*[F.lit(n) for n in CONTRACT_NAMES])


def header_width(header: Column) -> Column:
    """Number of header fields; 0 when there is no header."""
    return F.when(header.isNull(), F.lit(0)).otherwise(F.size(header)).cast("int")


def discover_files(files: DataFrame, prefix: str = REPORT_PREFIX, suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Deliveries a run fetches: names that start with ``prefix`` and end with ``suffix``.

    The match is case-sensitive.  Empty files and re-deliveries are kept.
    """
    name = F.col("file_name")
    return files.where(name.startswith(prefix) & name.endswith(suffix))


def mark_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Add ``duplicate_of``: the lowest file_id of the same identity when that is another delivery.

    The identity is (file_name, size_bytes, modified_at).  The per-identity
    minimum is a partial aggregate, so a heavily re-delivered file never lands
    whole in one task.
    """
    firsts = deliveries.groupBy(*FILE_IDENTITY).agg(F.min("file_id").alias("_first_id"))
    joined = deliveries.join(firsts, list(FILE_IDENTITY), "left")
    return joined.withColumn(
        "duplicate_of", F.when(F.col("_first_id") != F.col("file_id"), F.col("_first_id"))
    ).drop("_first_id")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One delivery per identity: the one with the lowest file_id."""
    return mark_redeliveries(deliveries).where(F.col("duplicate_of").isNull()).drop("duplicate_of")


def with_header_shape(files: DataFrame) -> DataFrame:
    """Add ``header_fields`` and, per contract name, its first exact header position (0 if absent)."""
    cols = [header_width(F.col("header")).alias("header_fields")]
    header = F.col("header")
    for i, name in enumerate(CONTRACT_NAMES):
        cols.append(F.coalesce(F.array_position(header, F.lit(name)), F.lit(0)).cast("int").alias(f"pos{i + 1}"))
    return files.select("*", *cols)


def is_empty_file(size_bytes: Column, header: Column) -> Column:
    return (size_bytes == 0) | header.isNull()


def check_column_count(deliveries: DataFrame, expected: int = len(CONTRACT_NAMES)) -> DataFrame:
    """Files whose header does not have exactly ``expected`` fields (empty files excluded)."""
    return (
        deliveries.where(F.col("header").isNotNull() & (F.size("header") != expected))
        .select("file_id", "file_name", F.size("header").cast("bigint").alias("header_fields"))
    )


def missing_columns(header: Column) -> Column:
    """Contract names that equal no header field exactly, in contract order."""
    return F.filter(contract_array(), lambda n: ~F.array_contains(header, n))


def check_required_columns(deliveries: DataFrame) -> DataFrame:
    """Files whose header lacks a contract name (exact, case-sensitive, untrimmed)."""
    return (
        deliveries.where(F.col("header").isNotNull())
        .select("file_id", "file_name", missing_columns(F.col("header")).alias("missing"))
        .where(F.size("missing") > 0)
    )


def contract_order_found(header: Column) -> Column:
    """The header fields that are contract names, in header order."""
    names = contract_array()
    return F.filter(header, lambda h: F.array_contains(names, h))


def out_of_contract_order(header: Column) -> Column:
    """True when the contract names in the header are not in contract order."""
    names = contract_array()
    found = contract_order_found(header)
    ordered = F.transform(
        F.array_sort(F.transform(found, lambda h: F.struct(F.array_position(names, h).alias("p"), h.alias("n")))),
        lambda s: s["n"],
    )
    return found != ordered


def check_column_order(deliveries: DataFrame) -> DataFrame:
    """Files whose header holds the contract names in another order."""
    header = F.col("header")
    return (
        deliveries.where(header.isNotNull() & out_of_contract_order(header))
        .select("file_id", "file_name", contract_order_found(header).alias("found_order"))
    )


def header_variants(deliveries: DataFrame) -> DataFrame:
    """Distinct header lists with how many deliveries carry each and when it was first seen."""
    return (
        deliveries.where(F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.count("*").alias("files"), F.min("fetched_on").alias("first_fetched"))
        .withColumn("matches_contract", F.col("header") == contract_array())
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """File names delivered more than once, with the number of distinct (size, time) identities."""
    return (
        files.groupBy("file_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("size_bytes", "modified_at").alias("identities"),
            F.min("fetched_on").alias("first_fetched"),
            F.max("fetched_on").alias("last_fetched"),
        )
        .where(F.col("deliveries") > 1)
    )


def not_in_ledger(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries whose identity no ledger row holds (all three attributes compared exactly)."""
    seen = ledger.select(*FILE_IDENTITY).distinct()
    return deliveries.join(seen, list(FILE_IDENTITY), "left_anti")


def pending_files(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """The next run's backlog: unledgered deliveries, flagging each identity's first delivery."""
    marked = mark_redeliveries(not_in_ledger(deliveries, ledger))
    return marked.select(
        "file_id", "file_name", "fetched_on", "size_bytes",
        F.col("duplicate_of").isNull().alias("first_delivery"),
    )


def ledger_run_summary(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per earlier run: files, bytes, load-time span and entries whose source file is gone."""
    sources = files.select(*FILE_IDENTITY).distinct().withColumn("_present", F.lit(True))
    entries = ledger.join(sources, list(FILE_IDENTITY), "left")
    return entries.groupBy("run_id").agg(
        F.min("as_of").alias("as_of"),
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_if(F.col("_present").isNull()).alias("missing_sources"),
    )
