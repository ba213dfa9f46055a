"""Invariants between marts, and independence from how input is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from subscriber_analytics.operators import marts
from subscriber_analytics.plans import jobs


def test_mart_consistency_has_no_violations(spark, sf001):
    got = {r["check_name"]: r["violations"] for r in jobs.mart_consistency_check(spark, sf001).collect()}
    assert got == {"bucket_total": 0, "monthly_revenue": 0, "active_months": 0, "wide_rows": 0}


def test_fused_rollups_equal_single_marts(spark, sf001):
    billing = jobs.staged_billing(spark, sf001)
    sessions = jobs.staged_sessions(spark, sf001)
    fused = marts.billing_rollup(billing).select("customer_id", "total_revenue", "total_transactions", "arpu")
    single = marts.agg_user_revenue(billing).join(marts.agg_arpu(billing).select("customer_id", "arpu"), "customer_id")
    assert sorted(fused.collect()) == sorted(single.select(*fused.columns).collect())
    usage = marts.usage_rollup(sessions)
    single_usage = marts.agg_user_usage(sessions).join(
        marts.agg_session_distribution(jobs.bucketed_sessions(spark, sf001)), "customer_id"
    )
    assert sorted(usage.collect()) == sorted(single_usage.select(*usage.columns).collect())


def test_wide_table_one_row_per_customer(spark, sf001):
    wide = jobs.cleaned_wide(spark, sf001)
    assert wide.count() == wide.select("customer_id").distinct().count()
    assert wide.where(F.col("total_revenue").isNull() | F.col("arpu").isNull()).count() == 0


def test_keep_first_does_not_depend_on_splits(spark, sf001):
    before = sorted(jobs.dedup_keep_first(spark, sf001).collect())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        after = sorted(jobs.dedup_keep_first(spark, sf001).collect())
        latest = sorted(jobs.dedup_keep_latest(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert before == after
    assert latest == sorted(jobs.dedup_keep_latest(spark, sf001).collect())
