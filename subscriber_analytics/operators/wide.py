"""The wide customer table: one row per customer with every metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import value_segment
from .dedup import drop_order
from .marts import billing_rollup, usage_rollup

WIDE_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "country",
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "avg_session_duration_sec",
    "total_sessions",
    "arpu",
    "short_sessions",
    "medium_sessions",
    "long_sessions",
    "avg_data_per_session_mb",
    "customer_segment",
]


def wide_from_rollups(customers: DataFrame, billing: DataFrame, usage: DataFrame) -> DataFrame:
    """Left-join the per-customer rollups to the customers; missing metrics are 0.

    Both rollups hold one row per customer, so the joins never fan out and a
    hot customer is just one row on each side. AQE chooses broadcast or
    sort-merge from the measured sizes; nothing is forced, since every side
    grows with the number of customers.
    """
    c = drop_order(customers).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "email",
        "country",
    )
    joined = c.join(billing, "customer_id", "left").join(usage, "customer_id", "left")
    zero_money = F.lit(0).cast("decimal(20,2)")
    zero = F.lit(0).cast("bigint")
    revenue = F.coalesce(F.col("total_revenue"), zero_money)
    mb = F.coalesce(F.col("total_data_used_mb"), zero_money)
    sessions = F.coalesce(F.col("total_sessions"), zero)
    return joined.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        revenue.alias("total_revenue"),
        F.coalesce(F.col("total_transactions"), zero).alias("total_transactions"),
        mb.alias("total_data_used_mb"),
        F.coalesce(F.col("avg_session_duration_sec"), F.lit(0.0)).alias("avg_session_duration_sec"),
        sessions.alias("total_sessions"),
        F.coalesce(F.col("arpu"), F.lit(0.0)).alias("arpu"),
        F.coalesce(F.col("short_sessions"), zero).alias("short_sessions"),
        F.coalesce(F.col("medium_sessions"), zero).alias("medium_sessions"),
        F.coalesce(F.col("long_sessions"), zero).alias("long_sessions"),
        F.try_divide(mb.cast("double"), sessions.cast("double")).alias("avg_data_per_session_mb"),
        value_segment(revenue).alias("customer_segment"),
    )


def dw_user_analytics(customers: DataFrame, billing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Wide table from staged customers, staged billing and staged sessions."""
    return wide_from_rollups(customers, billing_rollup(billing), usage_rollup(sessions))
