"""Revenue forecast: better than repeating the last 30 days, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.forecast import revenue_forecast, revenue_panel
from subscriber_analytics.plans import jobs

from .conftest import data_dir
from .exports import ts, write_exports

AS_OF = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_month(spark, size):
    folder = f"{data_dir()}/{size}"
    scores = jobs.revenue_forecast_model(spark, folder)
    paid = jobs.staged_billing(spark, folder).withColumn("ago", F.unix_date(F.lit(AS_OF.date())) - F.unix_date(F.to_date("transaction_date")))
    actual = paid.groupBy("customer_id").agg(
        F.sum(F.when(F.col("ago").between(-29, 0), F.col("amount"))).cast("double").alias("actual"),
        F.sum(F.when(F.col("ago").between(1, 30), F.col("amount"))).cast("double").alias("last"),
    )
    rows = scores.join(actual, "customer_id", "left").fillna(0.0).toPandas()
    ours, plain = (((rows[c] - rows["actual"]) ** 2).sum() for c in ("revenue_forecast", "last"))
    best = rows.nlargest(len(rows) // 10, "revenue_forecast")["actual"].sum() / rows["actual"].sum()
    print("squared error against repeating last month", ours / plain, "share of the best tenth", best)
    assert len(rows) >= 1000 and (rows["revenue_forecast"] >= 0).all() and ours <= plain and best >= 0.35


def test_panel_by_hand(spark):
    customers = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 5, 20)), (3, AS_OF)], "customer_id long, created_at timestamp")
    paid = [(1, dt.datetime(2026, 5, 31), 5), (1, dt.datetime(2026, 5, 1), 7), (1, dt.datetime(2026, 4, 15), 11), (1, AS_OF, 100), (None, dt.datetime(2026, 5, 1), 9)]
    billing = spark.createDataFrame(paid, "customer_id long, transaction_date timestamp, amount int")
    rows = {(r["customer_id"], r["step"]): (r["label"], r["sum_30"], r["sum_90"], r["n_90"]) for r in revenue_panel(customers, billing, AS_OF, 2).collect()}
    assert rows == {(1, 0): (None, 5, 23, 3), (1, 1): (5, 18, 18, 2), (1, 2): (18, 0, 0, 0), (2, 0): (None, 0, 0, 0)}


def test_later_retries_change_no_score(spark, tmp_path):
    # Customers and payments made up for the test; every second payment is delivered again after the date of the scores.
    customers = [(k, f"n{k}", f"{k}@x", None, ts("2025-08-01T00:00:00")) for k in range(40)]
    paid = [(100 * k + m, k, Decimal(k * m), "NGN", ts(f"2026-0{m}-10T00:00:00")) for k in range(40) for m in range(1, 6)]
    later = [(t, k, a + 500, c, ts("2026-06-02T00:00:00")) for t, k, a, c, _ in paid[::2]]
    found = []
    for rows in (paid, paid + later):
        folder = write_exports({"src_customers": customers, "src_billing_transactions": rows})
        known = jobs.billing_known_by(spark, folder, AS_OF)
        scores = revenue_forecast(jobs.staged_customers(spark, folder), known, AS_OF, f"{tmp_path}/{len(rows)}")
        found.append({r[0]: r[1] for r in scores.collect()})
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == 40


def test_nothing_to_learn_from(spark, tmp_path):
    customers = spark.createDataFrame([(1, dt.datetime(2026, 5, 20)), (2, dt.datetime(2026, 5, 21))], "customer_id long, created_at timestamp")
    billing = spark.createDataFrame([(1, dt.datetime(2026, 5, 25), 8)], "customer_id long, transaction_date timestamp, amount int")
    assert {tuple(r) for r in revenue_forecast(customers, billing, AS_OF, f"{tmp_path}/model").collect()} == {(1, 8.0), (2, 0.0)}
