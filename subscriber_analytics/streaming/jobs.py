"""Streaming versions of the load and the running customer metrics.

Each export is read with ``readStream`` as files arrive, in delivery order,
and processed per micro-batch by ``foreachBatch``. Progress lives in the
stream checkpoint; rows and per-batch aggregates live in a ledger keyed by
batch id (see :mod:`.ledger`), so a restart resumes without gaps or doubles.

Results do not depend on how the rows are cut into micro-batches: repeated
keys are resolved by delivery order, and totals are sums of per-batch deltas.
The file stream source takes new files oldest first, so deliveries are
expected to land in the export folder in delivery order (as files written one
after another do). Streams read Parquet exports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import SHUFFLE_PARTITIONS, shuffle_partitions
from ..functions import churn_label
from ..operators import merge
from ..operators.staging import parsed_times, staged_duration
from ..sources.exports import DELIVERY_SEQ, conform_schema, delivery_seq, fit_shuffles_to, table_path
from .alerts import UsageAlerts
from .ledger import FirstRowLedger, first_rows

MONEY_SUM = "decimal(20,2)"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_source_path(folder: str, table: str) -> str:
    """The export's files for a file stream.

    A folder is streamed as is. A single file is named through a glob that
    matches only itself (its last character in brackets), because the file
    stream source needs a folder or a pattern.
    """
    path = table_path(folder, table)
    if "://" not in path and os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def export_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    delivery: int = 0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of one export with declared types and delivery order."""
    reader = spark.readStream.schema(_file_schema(spark, folder, table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fit_shuffles_to(spark, table_path(folder, table))
    raw = reader.parquet(_stream_source_path(folder, table))
    return conform_schema(raw.withColumn(DELIVERY_SEQ, delivery_seq(delivery)), schemas.schema_of(table))


def _file_schema(spark: SparkSession, folder: str, table: str):
    return spark.read.parquet(table_path(folder, table)).schema


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_first_rows(stream: DataFrame, key: str, handler, checkpoint: str) -> None:
    """Hand each batch's rows with a key never seen before to ``handler``.

    Keys are kept on the executors' disks and, for restarts, in ``checkpoint``. They are
    dealt out once, when the stream first starts, to as many partitions as its files need.
    """
    conf = stream.sparkSession.conf
    conf.set(STATE_STORE, ON_DISK)
    named = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(max(int(named), shuffle_partitions(stream.sparkSession))))
    try:
        run_until_caught_up(first_rows(stream, key), handler, checkpoint, "update")
    finally:
        conf.set(SHUFFLE_PARTITIONS, named)


# --- per-batch deltas ------------------------------------------------------------


def usage_delta(admitted: DataFrame) -> DataFrame:
    facts = parsed_times(admitted).where(F.col("customer_id").isNotNull())
    return facts.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))).alias("mb"),
        F.sum(staged_duration()).alias("seconds"),
        F.count(F.lit(1)).alias("sessions"),
    )


def revenue_delta(admitted: DataFrame) -> DataFrame:
    return (
        admitted.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def hourly_delta(admitted: DataFrame) -> DataFrame:
    facts = parsed_times(admitted).where(F.col("start_time").isNotNull())
    return facts.groupBy(F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))).alias("mb"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sessions", "mb")


# --- jobs ----------------------------------------------------------------------


def landing_ingest(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the session export into landing: first row per session_id."""
    ledger = FirstRowLedger(f"{root}/landing_sessions", "session_id")
    stream = export_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=max_files_per_trigger)
    run_first_rows(stream, ledger.key, ledger.admit, f"{root}/checkpoints/landing_sessions")
    return ledger.rows(spark).select(*schemas.columns_of(schemas.SESSIONS))


def session_usage(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer usage kept current from the session stream."""
    ledger = FirstRowLedger(f"{root}/usage", "session_id", {"usage": usage_delta})
    stream = export_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=max_files_per_trigger)
    run_first_rows(stream, ledger.key, ledger.admit, f"{root}/checkpoints/usage")
    return current_usage(ledger.delta(spark, "usage"))


def current_usage(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("customer_id").agg(
        F.sum("mb").alias("mb"), F.sum("seconds").alias("seconds"), F.sum("sessions").alias("sessions")
    )
    return totals.select(
        "customer_id",
        F.col("mb").cast(MONEY_SUM).alias("total_data_used_mb"),
        (F.col("seconds") / F.col("sessions")).alias("avg_session_duration_sec"),
        F.col("sessions").cast("bigint").alias("total_sessions"),
    )


def billing_revenue(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running revenue per customer, each transaction counted once (first row)."""
    ledger = FirstRowLedger(f"{root}/revenue", "transaction_id", {"revenue": revenue_delta})
    stream = export_stream(spark, folder, schemas.BILLING, max_files_per_trigger=max_files_per_trigger)
    run_first_rows(stream, ledger.key, ledger.admit, f"{root}/checkpoints/revenue")
    return current_revenue(ledger.delta(spark, "revenue"))


def current_revenue(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions")
    )
    return totals.select(
        "customer_id",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.col("transactions").cast("bigint").alias("total_transactions"),
    )


def hourly_sessions(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions and volume per clock hour of start, late sessions in their own hour.

    Hour totals are sums of per-batch deltas, so a session arriving days after
    later-starting ones is still added to its own hour; nothing is dropped
    for lateness.
    """
    ledger = FirstRowLedger(f"{root}/hourly", "session_id", {"hourly": hourly_delta})
    stream = export_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=max_files_per_trigger)
    run_first_rows(stream, ledger.key, ledger.admit, f"{root}/checkpoints/hourly")
    return (
        ledger.delta(spark, "hourly")
        .groupBy("window_start", "window_end")
        .agg(F.sum("sessions").cast("bigint").alias("sessions"), F.sum("mb").cast(MONEY_SUM).alias("total_mb"))
    )


def usage_alerts(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per customer, raised by the session that takes its data use past the mark for heavy users."""
    alerts = UsageAlerts(f"{root}/usage_alerts")
    stream = export_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=max_files_per_trigger)
    run_first_rows(stream, "session_id", alerts.raise_new, f"{root}/checkpoints/usage_alerts")
    return alerts.raised(spark)


def billing_upsert(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge both billing deliveries, streamed, into month-partitioned staged billing."""
    path = f"{root}/stg_billing"

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge.merge_latest(batch.sparkSession, batch, path)

    first = export_stream(spark, folder, schemas.BILLING, 0, max_files_per_trigger)
    second = export_stream(spark, folder, schemas.BILLING_REDELIVERY, 1, max_files_per_trigger)
    run_until_caught_up(first.unionByName(second), handler, f"{root}/checkpoints/billing_upsert")
    return merge.read_staged_billing(spark, path).select(*merge.STAGED_COLUMNS)


def churn_flags(spark: SparkSession, folder: str, root: str, customers: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Churn-risk labels kept current from the session and billing streams."""
    sessions = FirstRowLedger(f"{root}/churn_sessions", "session_id", {"usage": usage_delta})
    billing = FirstRowLedger(f"{root}/churn_billing", "transaction_id", {"revenue": revenue_delta})
    run_first_rows(
        export_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=max_files_per_trigger),
        sessions.key,
        sessions.admit,
        f"{root}/checkpoints/churn_sessions",
    )
    run_first_rows(
        export_stream(spark, folder, schemas.BILLING, max_files_per_trigger=max_files_per_trigger),
        billing.key,
        billing.admit,
        f"{root}/checkpoints/churn_billing",
    )
    usage = current_usage(sessions.delta(spark, "usage")).select("customer_id", "total_sessions")
    revenue = current_revenue(billing.delta(spark, "revenue")).select("customer_id", "total_revenue")
    ids = customers.select("customer_id").distinct()
    joined = ids.join(usage, "customer_id", "left").join(revenue, "customer_id", "left")
    n = F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint")
    rev = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "customer_id",
        n.alias("total_sessions"),
        rev.alias("total_revenue"),
        churn_label(n, rev).alias("churn_risk"),
    )
