"""Stored tables that change all at once.

Every write goes to a folder of its own. Only then is a small record published
that names the folder of each partition, and readers follow the newest complete
record. A write that stops halfway is therefore never seen, and a rerun starts
from the table as it was. Folders that no record names any more are left alone,
so a reader that began earlier can finish.

A table has one writer at a time; of two that publish the same version, the
second fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RECORD = "number int, folder string, source int, schema string, partition string, held_in string"


@dataclass(frozen=True)
class Version:
    """One published state: the ``folder`` of each partition (``month=2026-01-01``, or empty for a whole table).

    ``source`` is the version of the table that this one was derived from.
    """

    number: int
    folder: str
    source: int
    schema: T.StructType
    partitions: dict[str, str]


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder on any file system that Hadoop can reach; none if it is missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def published(spark: SparkSession, path: str, after: int = 0) -> list[Version]:
    """Complete versions later than ``after``, the earliest first."""
    numbers = [int(n) for n in _names(spark, f"{path}/versions") if n.isdigit() and int(n) > after]
    return [_read_record(spark, path, n) for n in numbers if "_SUCCESS" in _names(spark, f"{path}/versions/{n:08d}")]


def _read_record(spark: SparkSession, path: str, number: int) -> Version:
    rows = spark.read.schema(_RECORD).json(f"{path}/versions/{number:08d}").collect()
    held = {r["partition"]: r["held_in"] for r in rows if r["held_in"] is not None}
    return Version(number, rows[0]["folder"], rows[0]["source"], T.StructType.fromJson(json.loads(rows[0]["schema"])), held)


def latest(spark: SparkSession, path: str) -> Version | None:
    for name in reversed([n for n in _names(spark, f"{path}/versions") if n.isdigit()]):
        if "_SUCCESS" in _names(spark, f"{path}/versions/{name}"):
            return _read_record(spark, path, int(name))
    return None


def write_rows(rows: DataFrame, path: str, by: str | None = None) -> str:
    """Write rows, partitioned by a column if named, where no reader looks yet; returns the folder's name."""
    folder = f"version={uuid.uuid4().hex}"
    writer = rows.write.partitionBy(by) if by else rows.write
    writer.parquet(f"{path}/data/{folder}")
    return folder


def publish(
    rows: DataFrame, path: str, folder: str, by: str | None = None, replaced: set[str] | None = None, source: int = 0
) -> Version:
    """Make written rows visible.

    ``replaced`` names the partitions that they stand for, also those that are
    now empty; all others stay. Without it they replace the whole table.
    """
    spark, before = rows.sparkSession, latest(rows.sparkSession, path)
    kept = {k: v for k, v in before.partitions.items() if k not in replaced} if before and replaced is not None else {}
    new = [n for n in _names(spark, f"{path}/data/{folder}") if n.startswith(f"{by}=")] if by else [""]
    version = Version(before.number + 1 if before else 1, folder, source, rows.schema, kept | dict.fromkeys(new, folder))
    head = (version.number, folder, source, rows.schema.json())
    record = [(*head, None, None), *((*head, k, v) for k, v in version.partitions.items())]
    spark.createDataFrame(record, _RECORD).coalesce(1).write.json(f"{path}/versions/{version.number:08d}")
    return version


def replace_table(rows: DataFrame, path: str, source: int = 0) -> Version:
    return publish(rows, path, write_rows(rows, path), source=source)


def read_version(spark: SparkSession, path: str, version: Version | None = None) -> DataFrame:
    """The table as last published, or as in an earlier version."""
    version = version or latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version in {path}")
    if not version.partitions:
        return spark.createDataFrame([], version.schema)
    folders = [f"{path}/data/{held_in}/{partition}" for partition, held_in in version.partitions.items()]
    schema = T.StructType([*version.schema, T.StructField("version", T.StringType())])
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(version.schema.names)
