"""The daily load from real report files in a drop folder.

Each run keeps the files as they came, reads them once into tables of records
under the run, and hands those to the daily load, which validates them, fills
the statistics, error and visitor tables, and writes the run-log row last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.contract import REPORT_PREFIX, REPORT_SUFFIX
from inboxlens.plans.daily import RUN_HOUR, RunOutcome, daily_run, run_id_of
from inboxlens.plans.statistics import STATISTICS_COLUMNS
from inboxlens.sources.archive import archive_folder_bytes
from inboxlens.sources.csv_folder import read_report_folder
from inboxlens.sources.tables import new_tables
from inboxlens.sources.warehouse import Warehouse


def load_day(spark: SparkSession, folder: str, wh: Warehouse, day: dt.date, ids: DataFrame | None = None) -> RunOutcome | None:
    """Load the report files in ``folder`` as the run of ``day``; None if that day is loaded already.

    A file equal in name, size and modification time to one loaded before is
    skipped. ``ids`` gives file ids by path below the folder; otherwise they
    go on from those of earlier runs.
    """
    run_id = run_id_of(day)
    if not wh.run_log().where(F.col("run_id") == run_id).isEmpty():
        return None
    archive_folder_bytes(spark, folder, wh.root, run_id)
    earlier = wh.committed("delivered_files")
    last_id = 0 if earlier is None else earlier.agg(F.coalesce(F.max("file_id"), F.lit(0))).first()[0]
    files, rows = read_report_folder(spark, folder, day, last_id + 1, ids, f"{REPORT_PREFIX}*{REPORT_SUFFIX}")
    tables = new_tables(spark, wh.write_run(files, "delivered_files", run_id), wh.write_run(rows, "delivered_rows", run_id))
    return daily_run(tables, wh, day, dt.datetime.combine(day, dt.time(RUN_HOUR)), run_id)


def loaded_statistics(wh: Warehouse) -> DataFrame:
    """The statistics rows of all finished runs."""
    return wh.committed("statistics").select(*STATISTICS_COLUMNS)
