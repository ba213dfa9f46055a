"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from subscriber_analytics.operators import approx
from subscriber_analytics.operators.dedup import drop_order
from subscriber_analytics.operators.staging import parsed_times
from subscriber_analytics.plans import jobs


def rank_ok(values: list, got, q: float, tol: float = 0.01) -> bool:
    """Some position of ``got`` in the sorted values is within tol*n of q*n."""
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_usage_quantiles_rank_error(spark, sf001):
    buckets = jobs.bucketed_sessions(spark, sf001)
    got = {r["session_type"]: r for r in approx.usage_quantiles(buckets).collect()}
    for kind, row in got.items():
        part = buckets.where(F.col("session_type") == kind)
        durations = sorted(r[0] for r in part.select("session_duration_sec").collect() if r[0] is not None)
        mbs = sorted(float(r[0]) for r in part.select("data_used_mb").collect())
        assert row["sessions"] == part.count()
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(durations, row[f"duration_{name}"], q)
            assert rank_ok(mbs, row[f"mb_{name}"], q)


def test_distinct_customers_within_three_percent(spark, sf001):
    sessions = parsed_times(drop_order(jobs.landed_sessions(spark, sf001)))
    got = {r["month"]: r["approx_customers"] for r in approx.distinct_customers_per_month(sessions).collect()}
    exact = {
        r["month"]: r["n"]
        for r in sessions.where("customer_id is not null and start_time is not null")
        .groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.03 * n


def test_heavy_hitters_exact_on_candidates(spark, sf001):
    sessions = drop_order(jobs.landed_sessions(spark, sf001)).where("customer_id is not null")
    n = sessions.count()
    counts = {r["customer_id"]: r["count"] for r in sessions.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["approx_sessions"] for r in approx.heavy_hitters(sessions).collect()}
    for cust, c in counts.items():
        if c >= 0.01 * n:
            assert cust in got
        if c < 0.009 * n:
            assert cust not in got
    for cust, c in got.items():
        assert abs(c - counts[cust]) <= 0.001 * n


def test_arpu_quartiles(spark, sf001):
    wide = jobs.cleaned_wide(spark, sf001)
    values = sorted(r[0] for r in wide.select("arpu").collect())
    row = approx.arpu_quantiles(wide).first()
    assert row["customers"] == len(values)
    for q, name in ((0.25, "arpu_p25"), (0.5, "arpu_p50"), (0.75, "arpu_p75")):
        assert rank_ok(values, row[name], q)
