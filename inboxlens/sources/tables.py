"""The input tables of a loader run, read lazily from one folder.

``report_files`` (one row per delivered file, with its header fields) and
``report_rows`` (one row per data line, fields in delivered order) describe the
drop folder; ``visitor_state`` and ``load_ledger`` are what earlier runs left;
``mail_domains`` lists checked mail domains.  Reads are plain Parquet scans, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("report_files", "report_rows", "visitor_state", "load_ledger", "mail_domains")

# A per-file table is broadcast only when the file manifest has at most this many rows.  The
# broadcast per-file tables are narrow (file id and a few numbers or a name, under ~100 bytes a
# file), so this keeps a broadcast under ~50 MB; beyond it the joins shuffle.
BROADCAST_FILE_LIMIT = 500_000
# The domain table is broadcast only below this many rows.
BROADCAST_DOMAIN_LIMIT = 1_000_000


def table_path(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + f"/{name}.parquet"
    return os.path.join(root, f"{name}.parquet")


@dataclass
class ReportTables:
    """Lazy handles on the input tables under ``root``."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]

    @property
    def files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def rows(self) -> DataFrame:
        """The report lines as stored; row groups and files give the parallelism."""
        return self.table("report_rows")

    @property
    def state(self) -> DataFrame:
        return self.table("visitor_state")

    @property
    def ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @property
    def domains(self) -> DataFrame:
        return self.table("mail_domains")

    def restricted_to(self, files: DataFrame, id_range: tuple | None = None) -> "ReportTables":
        """The same tables with ``report_rows`` limited to the id range of ``files``.

        A daily run reads only its new files' lines, but a join alone cannot
        skip the history stored before them.  The range filter on
        ``file_id`` is pushed into the Parquet scan, whose row-group
        statistics then skip the stored lines of older files; the join still
        selects the exact files.  Only two scalars cross to the driver
        (``id_range`` passes them when already known).
        """
        lo, hi = id_range if id_range is not None else files.agg(F.min("file_id"), F.max("file_id")).first()
        out = ReportTables(self.spark, self.root)
        out._cache.update({k: v for k, v in self._cache.items() if not k.startswith("_")})
        rows = self.table("report_rows")
        out._cache["report_rows"] = rows.where(F.col("file_id").between(lo, hi)) if lo is not None else rows.where(F.lit(False))
        return out

    def files_fit_broadcast(self) -> bool:
        """Whether per-file tables are small enough to broadcast.

        The manifest's row count comes from Parquet footers, so the check costs
        no data scan.  Every per-file table has at most that many rows.
        """
        if "_files_small" not in self._cache:
            self._cache["_files_small"] = self.files.count() <= BROADCAST_FILE_LIMIT
        return self._cache["_files_small"]

    def domains_fit_broadcast(self) -> bool:
        if "_domains_small" not in self._cache:
            self._cache["_domains_small"] = self.domains.count() <= BROADCAST_DOMAIN_LIMIT
        return self._cache["_domains_small"]

    def per_file(self, df: DataFrame) -> DataFrame:
        """Mark a per-file table for broadcast when the manifest's size allows it.

        Beyond the limit the join falls back to a shuffle join, and adaptive
        execution still converts it at run time if the side turns out small.
        """
        return F.broadcast(df) if self.files_fit_broadcast() else df


STATE_SCHEMA = ("id bigint, email string, first_visit timestamp_ntz, last_visit timestamp_ntz, total_visits bigint,"
                " year_visits bigint, month_visits bigint, created_at timestamp_ntz, updated_at timestamp_ntz")
LEDGER_SCHEMA = ("run_id bigint, as_of date, file_name string, size_bytes bigint, modified_at timestamp_ntz,"
                 " loaded_at timestamp_ntz")
DOMAINS_SCHEMA = "domain string, deliverable boolean, checked_at timestamp_ntz"


def new_tables(spark: SparkSession, files: DataFrame, rows: DataFrame) -> ReportTables:
    """Tables for a first load of ``files`` and their ``rows``: no visitors, ledger entries or domains yet."""
    tables = ReportTables(spark, "")
    tables._cache |= {"report_files": files, "report_rows": rows}
    for name, schema in (("visitor_state", STATE_SCHEMA), ("load_ledger", LEDGER_SCHEMA), ("mail_domains", DOMAINS_SCHEMA)):
        tables._cache[name] = spark.createDataFrame([], schema)
    return tables


def load_tables(spark: SparkSession, root: str) -> ReportTables:
    return ReportTables(spark, root)
