"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from subscriber_analytics.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    "cleaned_wide",
    "as_run_wide",
    "dedup_keep_first",
    "dedup_keep_latest",
    "monthly_revenue_by_country",
    "rolling_30_day_usage",
    "session_overlap_counts",
    "late_session_arrivals",
    "duplicate_summary",
    "orphan_sessions",
]


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_wide_scan_prunes_unused_columns(spark, sf001):
    text = plan_text(jobs.cleaned_wide(spark, sf001))
    billing_scans = [line for line in text.splitlines() if "src_billing_transactions" in line and "Scan" in line]
    assert billing_scans and all("currency" not in line for line in billing_scans)


@pytest.mark.parametrize("name", ["cleaned_wide", "dedup_keep_first", "rolling_30_day_usage", "session_overlap_counts"])
def test_no_single_partition_window_over_facts(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name", ["dedup_keep_first", "dedup_keep_latest"])
def test_dedup_limits_each_key_before_the_shuffle(spark, sf001, name):
    """A key repeated many times sends at most one row per map task."""
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from subscriber_analytics.sources.exports import read_export

    df = read_export(spark, sf001, "src_billing_transactions", with_order=False).where(
        F.col("customer_id") == 4100000001
    ).select("amount")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,4100000001)]" in text
    assert "ReadSchema: struct<customer_id:bigint,amount:decimal(10,2)>" in text
