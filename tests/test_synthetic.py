"""Stand-in exports follow the intended distributions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.sources import synthetic

AS_OF = dt.date(2026, 7, 1)
M, N = 100_000, 10_000


@pytest.fixture(scope="module")
def billing(spark):
    return synthetic.synth_billing(spark, M, N, AS_OF, seed=11).cache()


@pytest.fixture(scope="module")
def sessions(spark):
    return synthetic.synth_sessions(spark, M, N, AS_OF, seed=11).cache()


def test_billing_distribution(billing):
    total = billing.count()
    originals = billing.select("transaction_id").distinct().count()
    assert originals == M
    assert 0.015 * M <= total - M <= 0.025 * M
    stats = billing.dropDuplicates().agg(
        F.avg(F.col("amount").isNull().cast("double")).alias("null_share"),
        F.avg("amount").alias("mean"),
        F.min("customer_id").alias("lo"),
        F.max("customer_id").alias("hi"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    ).first()
    assert abs(stats["null_share"] - 0.03) <= 0.005
    assert abs(float(stats["mean"]) - 3800) <= 0.05 * 3800
    assert 1 <= stats["lo"] and stats["hi"] <= N
    assert dt.datetime(2025, 7, 1) <= stats["first"] and stats["last"] < dt.datetime(2026, 7, 1)
    shares = {r[0]: r[1] / total for r in billing.groupBy("currency").count().collect()}
    assert set(shares) == {"NGN", "ngn", "Naira", None}
    assert all(abs(s - 0.25) <= 0.02 for s in shares.values())
    busiest = billing.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    # The busiest id holds more than 100/n of the rows.
    assert busiest > total * 100 / N


def test_sessions_distribution(sessions):
    assert sessions.select("session_id").distinct().count() == M
    rows = sessions.dropDuplicates(["session_id"]).select(
        (F.unix_timestamp("end_time") - F.unix_timestamp("start_time")).alias("d"), "data_used_mb"
    )
    stats = rows.agg(
        F.avg((F.col("d") < 0).cast("double")).alias("inverted"),
        F.avg(F.col("data_used_mb").isNull().cast("double")).alias("null_mb"),
        F.min(F.when(F.col("d") > 0, F.col("d"))).alias("min_d"),
        F.max("d").alias("max_d"),
        F.avg(F.when(F.col("d") > 0, (F.col("d") <= 300).cast("double"))).alias("short_share"),
    ).first()
    assert 0.01 <= stats["inverted"] <= 0.03
    assert abs(stats["null_mb"] - 0.02) <= 0.005
    assert stats["min_d"] >= 10 and stats["max_d"] <= 7200
    assert abs(stats["short_share"] - 0.70) <= 0.02


def test_duplicates_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 20_000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    a = synthetic.inject_duplicates(df, 0.02, seed=3)
    b = synthetic.inject_duplicates(df.repartition(13), 0.02, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    extra = a.count() - df.count()
    assert 0.015 * 20_000 <= extra <= 0.025 * 20_000
    assert a.groupBy("id").count().agg(F.max("count")).first()[0] == 2


def test_inject_duplicates_job_on_the_session_export(spark, sf001):
    from subscriber_analytics.plans import jobs
    from subscriber_analytics.sources.exports import read_export

    raw = read_export(spark, sf001, "src_network_sessions", with_order=False)
    out = jobs.inject_duplicates(spark, sf001)
    n = raw.count()
    added = out.count() - n
    assert 0.015 * n <= added <= 0.025 * n
    cols = ["session_id", "customer_id", "start_time", "end_time", "data_used_mb"]
    before = raw.groupBy(*cols).count().withColumnRenamed("count", "b")
    after = out.groupBy(*cols).count().withColumnRenamed("count", "a")
    both = before.alias("x").join(after.alias("y"), [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in cols], "full")
    # Every output row is an input row, and no input row gains more than one copy per occurrence.
    assert both.where(F.col("x.b").isNull() | F.col("y.a").isNull()).count() == 0
    assert both.where(F.col("y.a") > 2 * F.col("x.b")).count() == 0
