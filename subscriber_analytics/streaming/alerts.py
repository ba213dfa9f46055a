"""Alerts that are raised once per customer while sessions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parse_wallclock
from ..functions.labels import MISMATCH_MB_ABOVE
from ..sources.exports import DELIVERY_SEQ
from .ledger import BATCH, FirstRowLedger

MB = "decimal(20,2)"
ALERT = f"customer_id bigint, session_id bigint, total_mb {MB}, start_time timestamp"
#: A customer's sessions of one batch are summed up in blocks of delivered rows, so a busy customer is spread over many tasks.
BLOCK_ROWS = 1 << 16


def _used(admitted: DataFrame) -> DataFrame:
    known = admitted.where("customer_id is not null")
    return known.groupBy("customer_id").agg(F.sum(F.coalesce("data_used_mb", F.lit(0))).cast(MB).alias("mb"))


def first_past_mark(sessions: DataFrame, before: DataFrame, mark: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The first session of each customer, in delivery order, after which its total exceeds ``mark``.

    ``before`` holds each customer's megabytes (``mb``) of earlier batches.
    """
    at = F.col(DELIVERY_SEQ)
    block = F.struct(at["delivery"], at["file"], F.floor(at["row"] / block_rows).alias("rows"))
    used = sessions.where("customer_id is not null").withColumn("block", block).withColumn("mb", F.coalesce("data_used_mb", F.lit(0)).cast(MB))
    inside = Window.partitionBy("customer_id", "block").orderBy(DELIVERY_SEQ).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("customer_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = used.groupBy("customer_id", "block").agg(F.sum("mb").alias("in_block")).join(before, "customer_id", "left")
    carried = F.coalesce("mb", F.lit(0)) + F.coalesce(F.sum("in_block").over(earlier), F.lit(0))
    blocks = blocks.select("customer_id", "block", carried.alias("carried"))
    running = used.withColumn("inside", F.sum("mb").over(inside)).join(blocks, ["customer_id", "block"])
    past = running.withColumn("total_mb", (F.col("carried") + F.col("inside")).cast(MB)).where(F.col("total_mb") > mark)
    first = past.groupBy("customer_id").agg(F.min(F.struct(DELIVERY_SEQ, "session_id", "total_mb", "start_time")).alias("first"))
    return first.select("customer_id", "first.session_id", "first.total_mb", parse_wallclock("first.start_time").alias("start_time"))


class UsageAlerts:
    """Alerts for customers whose data use passes ``mark`` megabytes, stored by the batch that raises them.

    A batch that is repeated after a stop sees only earlier batches and replaces
    its own alerts, so none is lost or raised twice.
    """

    def __init__(self, root: str, mark: int = MISMATCH_MB_ABOVE):
        self.path = f"{root}/alerts"
        self.mark = mark
        self.ledger = FirstRowLedger(root, "session_id", {"mb": _used})

    def raise_new(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for sessions that were never seen before."""
        admitted, spark = self.ledger.admit(batch, batch_id), batch.sparkSession
        totals = spark.read.parquet(self.ledger.delta_path("mb")).where(F.col(BATCH) < batch_id)
        new = first_past_mark(admitted, totals.groupBy("customer_id").agg(F.sum("mb").alias("mb")), self.mark)
        if batch_id > 0:
            raised = spark.read.schema(f"{ALERT}, {BATCH} bigint").parquet(self.path).where(F.col(BATCH) < batch_id)
            new = new.join(raised, "customer_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def raised(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{ALERT}, {BATCH} bigint").parquet(self.path).drop(BATCH)
