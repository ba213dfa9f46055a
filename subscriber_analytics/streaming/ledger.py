"""Exactly-once keyed ingestion for micro-batch streams.

Structured Streaming hands each micro-batch to ``foreachBatch`` with a batch
id that is stable across restarts: after a failure the last uncommitted batch
is replayed with the same id and the same rows. Everything written here is
stored under that id and overwritten on replay, so a stop and restart never
loses or doubles a row.

The first delivered row of every key is found by :func:`first_rows`, which keeps
the keys in the stream's own state, so a batch costs as much as its rows, however
many came before. A :class:`FirstRowLedger` stores those rows in
``<root>/rows/batch_id=<n>``. Per-batch aggregates (deltas) live in
``<root>/deltas/<name>/batch_id=<n>``; summing the deltas of all committed
batches gives the current totals, so a running total costs one small aggregate
per batch rather than a rewrite of the totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.exports import DELIVERY_SEQ

BATCH = "batch_id"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def first_rows(stream: DataFrame, key: str) -> DataFrame:
    """Rows of a stream whose key no earlier row had, in delivery order; write them in update mode.

    The state holds each key's first row with the time of its batch. A batch that
    brings a known key again leaves that time as it was, and the row is not new.
    """
    others = [c for c in stream.columns if c not in (key, DELIVERY_SEQ)]
    row = F.struct(F.current_timestamp().alias("arrived"), DELIVERY_SEQ, *others)
    kept = stream.select(key, row.alias("row")).groupBy(key).agg(F.min("row").alias("first"))
    return kept.where(F.col("first.arrived") == F.current_timestamp()).select(key, *[f"first.{c}" for c in (*others, DELIVERY_SEQ)])


class FirstRowLedger:
    """First row per key across micro-batches, stored per batch id."""

    def __init__(
        self,
        root: str,
        key: str,
        deltas: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.root = root.rstrip("/")
        self.key = key
        self.deltas = deltas or {}

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    def delta_path(self, name: str) -> str:
        return f"{self.root}/deltas/{name}"

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``foreachBatch`` handler: store this batch's new first rows and deltas; returns those rows."""
        target = f"{self.rows_path}/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        admitted = batch.sparkSession.read.schema(batch.schema).parquet(target)
        for name, build in self.deltas.items():
            build(admitted).write.mode("overwrite").parquet(f"{self.delta_path(name)}/{BATCH}={batch_id}")
        return admitted

    def rows(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """All admitted rows, one per key, without bookkeeping columns."""
        if not _exists(spark, self.rows_path):
            if schema is None:
                raise FileNotFoundError(self.rows_path)
            return spark.createDataFrame([], schema)
        df = spark.read.parquet(self.rows_path)
        return df.drop(BATCH, DELIVERY_SEQ)

    def delta(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.delta_path(name)).drop(BATCH)
