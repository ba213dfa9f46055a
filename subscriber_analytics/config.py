"""Session settings and the shared work folder.

Every job runs with the session time zone pinned to UTC: calendar months, days
and hours in the reports are UTC, and wall-clock session times are read as UTC.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir`` (or the
checkpoint directory already set on the SparkContext). Only a local-mode
session without either gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. AQE re-plans joins (broadcast only when the
#: measured side is small), coalesces small shuffle partitions and splits
#: skewed join partitions at run time.
ANALYTICS_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Sizes that hold unless the session names its own. A task sorts what it scans before
#: it hands it on, and rows take some 20 times their Parquet size in memory, so small
#: splits keep a task's memory the same however large the table is.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "16m"}

#: A shuffle of a table is cut into at least one partition for this many bytes of its files,
#: for the same reason. Spark joins small partitions again at run time.
PARTITION_BYTES = 16 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_raising = threading.Lock()


def build_session(
    app_name: str = "subscriber-analytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the analytics settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(ANALYTICS_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_analytics_conf(spark)
    return spark


def apply_analytics_conf(spark: SparkSession) -> None:
    """Apply the runtime settings that every job depends on (UTC above all)."""
    for key, value in ANALYTICS_CONF.items():
        spark.conf.set(key, value)
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle starts with."""
    return int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS))


def fit_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Raise the partitions that shuffles start with to what a table of this size needs; never lower them."""
    needed = -(-table_bytes // PARTITION_BYTES)
    with _raising:
        if needed > shuffle_partitions(spark):
            spark.conf.set(FIRST_PARTITIONS, str(needed))


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting a local one if needed.

    The cluster's ``spark.checkpoint.dir`` wins. A session in local mode with no
    checkpoint folder gets a fresh temporary one; any other session must be
    configured, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _local_form(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="subscriber-analytics-")
    sc.setCheckpointDir(folder)
    return folder


def _local_form(path: str) -> str:
    """Plain path for local files ('file:/x' becomes '/x'); other URIs unchanged."""
    path = path.rstrip("/")
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared folder.

    Each run writes below its own folder, so nothing written earlier is ever
    overwritten or deleted by a later run.
    """
    base = shared_dir(spark)
    run = f"{base}/runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in run:
        os.makedirs(run, exist_ok=True)
    return run
