"""Session settings and the shared working folder.

Outputs that must survive a lost executor (archives, snapshots, ledgers,
checkpoints) go under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent, as in a local test session, is a fresh
folder made and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stages wider than HotSpot's JIT limit fall back to smaller generated methods that get compiled.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = "local[*]", app: str = "inboxlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, adaptive execution).

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable outputs: the session's checkpoint folder.

    When the session has none (a local run), a fresh folder is made and set as
    the checkpoint folder, so that ``DataFrame.checkpoint`` also works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            current = tempfile.mkdtemp(prefix="inboxlens-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, for one job's written tables."""
    base = work_dir(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
