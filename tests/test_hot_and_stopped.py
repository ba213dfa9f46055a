"""Busy customers, sessions without length, stopped first writes, equal rows, line breaks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators import approx, merge, models, quality
from subscriber_analytics.operators.dedup import keep_first
from subscriber_analytics.sources.csv_files import read_csv_export, write_csv_export
from subscriber_analytics.sources.exports import DELIVERY_SEQ, read_export
from subscriber_analytics.sources.synthetic import inject_duplicates
from subscriber_analytics.streaming import jobs as streams


def test_anomalies_with_no_length_or_no_usual_rate(spark):
    start = dt.datetime(2026, 1, 1)
    usual = [(k, 1, start, 10, Decimal(10)) for k in range(6)] + [(10 + k, 2, start, 10, Decimal(0)) for k in range(6)]
    rows = [*usual, (100, 1, start, 0, Decimal(9000)), (101, 2, start, 10, Decimal(50)), (102, 1, start, 0, Decimal(1))]
    schema = "session_id long, customer_id long, start_time timestamp, session_duration_sec long, data_used_mb decimal(10,2)"
    found = {r["session_id"]: (r["expected_mb"], r["ratio"]) for r in models.usage_anomalies(spark.createDataFrame(rows, schema)).collect()}
    assert found == {100: (1.0, 9000.0), 101: (0.0, None)}


def test_orphans_of_a_busy_customer(spark):
    sessions = spark.range(5000).select(F.col("id").alias("session_id"), F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("customer_id"), F.lit(1).alias("data_used_mb"))
    found = quality.orphan_sessions(sessions, spark.createDataFrame([(1,), (9,)], "customer_id long"))
    assert found.count() == 499 and {r[0] for r in found.select("reason").distinct().collect()} == {"unknown_customer"}


def test_stream_restarts_after_a_stopped_first_write(spark, sf001, tmp_path):
    (tmp_path / "landing_sessions" / "rows" / "batch_id=0" / "_temporary").mkdir(parents=True)
    landed = [streams.landing_ingest(spark, sf001, str(tmp_path)).count() for _ in range(2)]
    assert landed == [read_export(spark, sf001, schemas.SESSIONS).select("session_id").distinct().count()] * 2


def test_merge_after_a_stopped_first_write(spark, sf001, tmp_path):
    (tmp_path / "staged" / "_temporary").mkdir(parents=True)
    delivery = read_export(spark, sf001, schemas.BILLING)
    merge.merge_latest(spark, delivery, f"{tmp_path}/staged")
    staged = merge.read_staged_billing(spark, f"{tmp_path}/staged")
    assert staged.count() == delivery.select("transaction_id").distinct().count()


def test_order_is_the_same_in_many_small_files(spark, sf001, tmp_path):
    read_export(spark, sf001, schemas.BILLING).orderBy(DELIVERY_SEQ).drop(DELIVERY_SEQ).coalesce(1).write.option(
        "maxRecordsPerFile", 100
    ).parquet(f"{tmp_path}/{schemas.BILLING}.parquet")
    one, many = (keep_first(read_export(spark, f, schemas.BILLING), "transaction_id").drop(DELIVERY_SEQ) for f in (sf001, str(tmp_path)))
    assert sorted(one.collect(), key=str) == sorted(many.collect(), key=str)


def test_equal_rows_gain_copies(spark):
    copied = inject_duplicates(spark.range(20_000).select(F.lit("same").alias("value")), 0.02).count() - 20_000
    assert 300 <= copied <= 500


def test_csv_keeps_line_breaks(spark, tmp_path):
    # Currencies with line breaks, made up for the test.
    rows = spark.createDataFrame([(1, 2, Decimal(3), "NG\nN", None), (2, 2, None, 'a "quoted"\r\nline', None)], schemas.BILLING_SCHEMA)
    write_csv_export(rows, f"{tmp_path}/csv")
    assert sorted(read_csv_export(spark, f"{tmp_path}/csv", schemas.BILLING_SCHEMA).collect()) == sorted(rows.collect())


def test_distinct_customers_at_small_and_large_counts(spark):
    counts = {1: 99, 2: 100, 3: 200_000}
    for month, n in counts.items():
        rows = spark.range(2 * n).select((F.col("id") % n).alias("customer_id"), F.lit(dt.datetime(2026, month, 1)).alias("start_time"))
        found = approx.distinct_customers_per_month(rows).first()["approx_customers"]
        assert found == n if n <= 100 else abs(found - n) < 0.03 * n
