"""Hand-built exports with hand-worked answers, in both modes.

The names, emails and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from subscriber_analytics.operators import marts, reports
from subscriber_analytics.plans import jobs

from .exports import money, ts, write_exports

CUSTOMERS = [
    (1, "ada OBI", "Ada.Obi@Example.COM", None, ts("2023-01-01")),
    (2, "mary-jane o'neil", "mj@example.com", "Ghana", ts("2024-01-01")),
    (3, "chi eze", None, "Nigeria", ts("2023-12-31")),
    (1, "someone else", "x@example.com", "Togo", ts("2023-06-01")),
]
BILLING = [
    (10, 1, money(100), "ngn", ts("2023-12-05")),
    (10, 1, money(300), "Naira", ts("2023-12-06")),
    (11, 1, None, None, ts("2024-01-01")),
    (12, None, money(50), "usd", ts("2024-01-07")),
    (13, 99, money(70), "NGN", ts("2024-01-08")),
    (14, 2, None, " Nigerian Naira ", ts("2024-01-09")),
]


def _session(sid, cust, offset, mb):
    start = dt.datetime(2024, 1, 10)
    end = None if offset is None else (start + dt.timedelta(seconds=offset)).strftime("%Y-%m-%d %H:%M:%S")
    return (sid, cust, start.strftime("%Y-%m-%d %H:%M:%S"), end, money(mb))


SESSIONS = [
    _session(20, 1, 59, 10),
    _session(21, 1, 60, None),
    _session(22, 1, 299, 20),
    _session(23, 1, 300, 30),
    _session(24, 1, -30, 40),
    _session(25, 1, None, 20),
    _session(26, 2, 0, 10000.01),
    _session(27, None, 10, 1),
]


@pytest.fixture(scope="module")
def edge_folder():
    return write_exports(
        {
            "src_customers": CUSTOMERS,
            "src_billing_transactions": BILLING,
            "src_network_sessions": SESSIONS,
        }
    )


def by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_cleaned_wide_table(spark, edge_folder):
    wide = by_id(jobs.full_run_cleaned(spark, edge_folder))
    assert set(wide) == {1, 2, 3}
    c1, c2, c3 = wide[1], wide[2], wide[3]
    assert (c1["customer_name"], c1["email"], c1["country"]) == ("Ada Obi", "ada.obi@example.com", "Nigeria")
    assert (c2["customer_name"], c2["email"], c2["country"]) == ("Mary-Jane O'neil", "mj@example.com", "Ghana")
    assert (c3["customer_name"], c3["email"], c3["country"]) == ("Chi Eze", None, "Nigeria")
    assert (c1["total_revenue"], c1["total_transactions"], c1["arpu"]) == (Decimal("300.00"), 2, 150.0)
    assert (c2["total_revenue"], c2["total_transactions"], c2["arpu"]) == (Decimal("0.00"), 1, 0.0)
    assert (c3["total_revenue"], c3["total_transactions"], c3["arpu"]) == (Decimal("0.00"), 0, 0.0)
    assert (c1["total_data_used_mb"], c1["total_sessions"]) == (Decimal("120.00"), 6)
    assert c1["avg_session_duration_sec"] == pytest.approx(718 / 6)
    assert (c1["short_sessions"], c1["medium_sessions"], c1["long_sessions"]) == (2, 2, 2)
    assert c1["avg_data_per_session_mb"] == pytest.approx(20.0)
    assert (c2["total_data_used_mb"], c2["total_sessions"], c2["avg_session_duration_sec"]) == (
        Decimal("10000.01"),
        1,
        0.0,
    )
    assert (c2["short_sessions"], c2["medium_sessions"], c2["long_sessions"]) == (1, 0, 0)
    assert c3["avg_data_per_session_mb"] is None
    assert {r["customer_segment"] for r in wide.values()} == {"Low Value"}


def test_as_run_keeps_first_rows_unchanged(spark, edge_folder):
    wide = by_id(jobs.full_run_as_run(spark, edge_folder))
    c1 = wide[1]
    assert (c1["customer_name"], c1["email"], c1["country"]) == ("ada OBI", "Ada.Obi@Example.COM", None)
    assert (c1["total_revenue"], c1["arpu"]) == (Decimal("100.00"), 50.0)
    assert wide[2]["total_revenue"] == Decimal("0.00")
    assert (c1["short_sessions"], c1["medium_sessions"], c1["long_sessions"]) == (2, 2, 2)


def test_session_durations_and_types(spark, edge_folder):
    staged = {r["session_id"]: r["session_duration_sec"] for r in jobs.stg_sessions(spark, edge_folder).collect()}
    buckets = {r["session_id"]: (r["session_duration_sec"], r["session_type"]) for r in jobs.session_buckets(spark, edge_folder).collect()}
    assert staged == {20: 59, 21: 60, 22: 299, 23: 300, 24: 0, 25: 0, 26: 0, 27: 10}
    assert buckets == {
        20: (59, "short"),
        21: (60, "medium"),
        22: (299, "medium"),
        23: (300, "long"),
        24: (0, "short"),
        25: (None, "long"),
        26: (0, "short"),
        27: (10, "short"),
    }


def test_unknown_and_null_customers(spark, edge_folder):
    revenue = by_id(jobs.agg_user_revenue(spark, edge_folder))
    assert 99 in revenue and None not in revenue
    orphans = {r["transaction_id"]: r["reason"] for r in jobs.orphan_billing(spark, edge_folder).collect()}
    assert orphans == {12: "null_customer", 13: "unknown_customer"}
    landed = {r["transaction_id"]: r["currency"] for r in jobs.ingest_billing(spark, edge_folder).collect()}
    assert landed == {10: "NGN", 11: "NGN", 12: "USD", 13: "NGN", 14: "NGN"}


def test_reports(spark, edge_folder):
    wide = jobs.cleaned_wide(spark, edge_folder)
    churn = {r["customer_id"]: r["churn_risk"] for r in reports.churn_risk(wide).collect()}
    assert churn == {1: "Active", 2: "High Risk", 3: "High Risk"}
    customers = jobs.staged_customers(spark, edge_folder)
    grace = {r["customer_id"]: r["churn_risk"] for r in reports.churn_risk_grace(wide, customers, dt.date(2024, 1, 31)).collect()}
    assert grace == {1: "Active", 2: "Active", 3: "High Risk"}
    assert [r["customer_id"] for r in reports.revenue_usage_mismatch(wide).collect()] == [2]


def test_monthly_rows_and_active_months(spark, edge_folder):
    monthly = {(r["customer_id"], r["month"]): r["total_revenue"] for r in jobs.agg_monthly_revenue(spark, edge_folder).collect()}
    assert monthly[(1, dt.date(2023, 12, 1))] == Decimal("300.00")
    assert monthly[(1, dt.date(2024, 1, 1))] == Decimal("0.00")
    arpu = by_id(marts.agg_arpu(jobs.staged_billing(spark, edge_folder)))
    assert arpu[1]["active_months"] == 2


@pytest.mark.parametrize(
    "revenue,segment",
    [(1_000_000, "Low Value"), (1_000_000.01, "Mid Value"), (5_000_000, "Mid Value"), (5_000_000.01, "High Value")],
)
def test_segment_boundaries(spark, revenue, segment):
    from pyspark.sql import functions as F

    from subscriber_analytics.functions import value_segment

    df = spark.createDataFrame([(Decimal(str(revenue)),)], "r decimal(20,2)")
    assert df.select(value_segment(F.col("r"))).first()[0] == segment


@pytest.mark.parametrize(
    "sessions,revenue,label",
    [(5, 0, "Active"), (4, 1000, "Active"), (4, 999.99, "High Risk"), (0, 0, "High Risk")],
)
def test_churn_boundaries(spark, sessions, revenue, label):
    from pyspark.sql import functions as F

    from subscriber_analytics.functions import churn_label

    df = spark.createDataFrame([(sessions, Decimal(str(revenue)))], "s bigint, r decimal(20,2)")
    assert df.select(churn_label(F.col("s"), F.col("r"))).first()[0] == label


def test_mismatch_boundaries(spark):
    rows = [
        (1, "a", None, None, Decimal("10000.00"), Decimal("0.00"), 1, 0.0),
        (2, "b", None, None, Decimal("10000.01"), Decimal("500.00"), 1, 0.0),
        (3, "c", None, None, Decimal("10000.01"), Decimal("499.99"), 1, 0.0),
    ]
    wide = spark.createDataFrame(
        rows,
        "customer_id bigint, customer_name string, email string, country string, total_data_used_mb decimal(20,2), "
        "total_revenue decimal(20,2), total_sessions bigint, arpu double",
    )
    assert [r["customer_id"] for r in reports.revenue_usage_mismatch(wide).collect()] == [3]
