"""Landing loads: constraint checks, conflict policies, idempotent merges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators import merge
from subscriber_analytics.plans import pipeline
from subscriber_analytics.sources.exports import read_export
from subscriber_analytics.sources.landing import (
    ConstraintViolation,
    LandingConflict,
    append_to_landing,
    read_landing,
)

from .compare import assert_same, duck_rows, expected_sql, spark_rows
from .exports import money, ts, write_exports


def test_default_policy_refuses_and_leaves_landing_unchanged(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-landing-")
    path = f"{root}/billing"
    pipeline.ingest_table(spark, sf001, schemas.BILLING, path)
    before = read_landing(spark, path, schemas.BILLING).count()
    with pytest.raises(LandingConflict):
        pipeline.ingest_table(spark, sf001, schemas.BILLING_REDELIVERY, path)
    assert read_landing(spark, path, schemas.BILLING).count() == before


def test_skip_policy_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-landing-")
    layout = pipeline.RunLayout(root)
    pipeline.ingest_sources(spark, sf001, layout)
    counts = [read_landing(spark, layout.landing(t), t).count() for t in (schemas.CUSTOMERS, schemas.SESSIONS)]
    pipeline.ingest_sources(spark, sf001, layout, on_conflict="skip")
    again = [read_landing(spark, layout.landing(t), t).count() for t in (schemas.CUSTOMERS, schemas.SESSIONS)]
    assert counts == again


def test_null_required_timestamp_refuses_load(spark):
    # Made-up rows; the second has no opening instant.
    folder = write_exports(
        {"src_customers": [(1, "a", None, None, ts("2024-01-01")), (2, "b", None, None, None)]}
    )
    with pytest.raises(ConstraintViolation):
        pipeline.ingest_table(spark, folder, schemas.CUSTOMERS, f"{folder}/landing")


def test_duplicate_keys_refused_by_generic_append(spark):
    rows = spark.createDataFrame([(1, 1, None, None, None)] * 2, schemas.BILLING_SCHEMA)
    with pytest.raises(ConstraintViolation):
        append_to_landing(spark, rows, tempfile.mkdtemp(prefix="run-") + "/t", schemas.BILLING)


def test_merge_is_idempotent_and_matches_expected_sql(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-merge-") + "/stg_billing"
    merge.merge_latest(spark, read_export(spark, sf001, schemas.BILLING), path)
    second = read_export(spark, sf001, schemas.BILLING_REDELIVERY, delivery=1)
    merge.merge_latest(spark, second, path)
    merge.merge_latest(spark, second, path)
    got = merge.read_staged_billing(spark, path).select(*merge.STAGED_COLUMNS)
    assert_same(spark_rows(got), duck_rows(sf001, expected_sql("billing_upsert_latest")))


def test_merge_moves_a_transaction_out_of_an_emptied_month(spark):
    # Made-up deliveries: transaction 1 is corrected into the next month.
    first = write_exports(
        {"src_billing_transactions": [(1, 7, money(5), "NGN", ts("2024-01-31 23:00:00")), (2, 7, money(1), "NGN", ts("2024-02-02"))]}
    )
    second = write_exports({"src_billing_redelivery": [(1, 7, money(6), "NGN", ts("2024-02-01 01:00:00"))]})
    path = tempfile.mkdtemp(prefix="run-merge-") + "/stg_billing"
    merge.merge_latest(spark, read_export(spark, first, schemas.BILLING), path)
    merge.merge_latest(spark, read_export(spark, second, schemas.BILLING_REDELIVERY, delivery=1), path)
    rows = merge.read_staged_billing(spark, path).select("transaction_id", F.col("amount").cast("string")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "6.00"), (2, "1.00")]


def test_month_partitions_prune_reads(spark, sf001):
    import datetime as dt

    from subscriber_analytics.plans import jobs

    path = tempfile.mkdtemp(prefix="run-months-") + "/stg_billing"
    merge.write_staged_billing(jobs.staged_billing(spark, sf001), path)
    one = merge.read_staged_billing(spark, path).where(F.col("month") == F.lit(dt.date(2025, 9, 1)))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    assert one.count() == jobs.staged_billing(spark, sf001).where(
        F.trunc(F.to_date("transaction_date"), "month") == F.lit(dt.date(2025, 9, 1))
    ).count()
