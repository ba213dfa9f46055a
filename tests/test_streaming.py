"""Streams: results equal the batch results, across stops, restarts and replays."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from subscriber_analytics.streaming import jobs as streams
from subscriber_analytics.streaming.alerts import first_past_mark

from .compare import assert_same, duck_rows, expected_sql, spark_rows


def split_export(src_folder: str, table: str, parts: int, dst: str) -> list[str]:
    """Cut one export into ``parts`` files, keeping delivery order."""
    t = pq.read_table(f"{src_folder}/{table}.parquet")
    n = t.num_rows
    staged = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{dst}/part-{i:05d}.parquet"
        pq.write_table(t.slice(lo, hi - lo), path)
        staged.append(path)
    return staged


def forget_last_commit(commits: str) -> None:
    """Remove the record of the last batch with its checksum, as if the stream had stopped before writing it."""
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")


def test_billing_upsert_stream_matches_batch_merge(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-stream-")
    folder = f"{root}/exports"
    for table, parts in (("src_billing_transactions", 3), ("src_billing_redelivery", 2)):
        os.makedirs(f"{folder}/{table}.parquet")
        split_export(sf001, table, parts, f"{folder}/{table}.parquet")
    got = streams.billing_upsert(spark, folder, f"{root}/out", max_files_per_trigger=1)
    assert_same(spark_rows(got), duck_rows(sf001, expected_sql("billing_upsert_latest")))


def test_alerts_do_not_depend_on_batches_or_stops(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-stream-")
    table_dir, hold = f"{root}/exports/src_network_sessions.parquet", f"{root}/held"
    os.makedirs(table_dir)
    os.makedirs(hold)
    for part in split_export(sf001, "src_network_sessions", 4, hold):
        os.rename(part, f"{table_dir}/{os.path.basename(part)}")
        got = streams.usage_alerts(spark, f"{root}/exports", f"{root}/out")
    forget_last_commit(f"{root}/out/checkpoints/usage_alerts/commits")
    got = streams.usage_alerts(spark, f"{root}/exports", f"{root}/out")
    assert_same(spark_rows(got), duck_rows(sf001, expected_sql("stream_usage_alerts")))


def test_busy_customer_passes_the_mark_once(spark):
    # Sessions made up for the test: one customer holds most rows and one session takes data back.
    order = F.struct(F.lit(0).alias("delivery"), F.lit("a").alias("file"), F.col("id").alias("row")).alias("delivery_seq")
    mb = F.when(F.col("id") == 40, -5).otherwise(1).alias("data_used_mb")
    rows = spark.range(1000).select(F.col("id").alias("session_id"), (F.col("id") % 10 == 0).cast("bigint").alias("customer_id"), mb, F.lit(None).cast("string").alias("start_time"), order)
    before = spark.createDataFrame([(1, Decimal(10))], "customer_id long, mb decimal(20,2)")
    for block in (7, 1 << 16):
        found = {r["customer_id"]: (r["session_id"], int(r["total_mb"])) for r in first_past_mark(rows, before, 30, block).collect()}
        assert found == {0: (34, 31), 1: (260, 31)}
