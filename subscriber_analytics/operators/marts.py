"""Per-customer marts over staged billing and sessions.

Facts without a customer are dropped before each aggregate; facts of customer
ids that no account has are kept (they only disappear in the wide table).

The single-purpose marts (``agg_user_revenue`` ...) mirror the published
tables one to one. The wide table is built from two fused aggregates instead:
``billing_rollup`` (one scan of billing, months first, then customers) and
``usage_rollup`` (one scan of sessions for usage and the session mix). All
aggregates are partial (map-side) first, so a customer holding a large share
of the facts is combined inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_start, session_type
from ..functions.labels import MEDIUM_UP_TO_SEC, SHORT_BELOW_SEC
from .staging import bucket_duration, parsed_times, staged_duration

REVENUE = "decimal(20,2)"


def _attributed(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def agg_user_revenue(billing: DataFrame) -> DataFrame:
    return (
        _attributed(billing)
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.count("transaction_id").alias("total_transactions"),
        )
    )


def agg_monthly_revenue(billing: DataFrame) -> DataFrame:
    return (
        _attributed(billing)
        .groupBy("customer_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.count("transaction_id").alias("total_transactions"),
        )
    )


def arpu_from(total_revenue, active_months):
    """Revenue per active month as a double; null when there is no month."""
    return F.try_divide(total_revenue.cast("double"), active_months.cast("double"))


def agg_arpu(billing: DataFrame) -> DataFrame:
    monthly = agg_monthly_revenue(billing)
    return (
        monthly.groupBy("customer_id")
        .agg(
            F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
            F.count("month").alias("active_months"),
        )
        .withColumn("arpu", arpu_from(F.col("total_revenue"), F.col("active_months")))
    )


def billing_rollup(billing: DataFrame) -> DataFrame:
    """Revenue, transactions, active months and ARPU per customer in one pass.

    Rolls the monthly mart up, so the distinct-month count needs no extra
    shuffle of the raw facts.
    """
    monthly = agg_monthly_revenue(billing)
    return (
        monthly.groupBy("customer_id")
        .agg(
            F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
            F.sum("total_transactions").cast("bigint").alias("total_transactions"),
            F.count("month").alias("active_months"),
        )
        .withColumn("arpu", arpu_from(F.col("total_revenue"), F.col("active_months")))
    )


def agg_user_usage(sessions: DataFrame) -> DataFrame:
    facts = parsed_times(sessions).withColumn("_dur", staged_duration())
    return (
        _attributed(facts)
        .groupBy("customer_id")
        .agg(
            F.sum("data_used_mb").alias("total_data_used_mb"),
            F.avg("_dur").alias("avg_session_duration_sec"),
            F.count("session_id").alias("total_sessions"),
        )
    )


def _type_counts(type_col):
    return [
        F.count(F.when(type_col == t, 1)).alias(f"{t}_sessions")
        for t in ("short", "medium", "long")
    ]


def agg_session_distribution(buckets: DataFrame) -> DataFrame:
    return (
        _attributed(buckets)
        .groupBy("customer_id")
        .agg(*_type_counts(F.col("session_type")))
    )


def usage_rollup(sessions: DataFrame) -> DataFrame:
    """Usage and session mix per customer from one scan of sessions.

    The staged duration (0 for a null time) feeds the mean; the bucket
    duration (null for a null time, hence 'long') feeds the mix.
    """
    facts = parsed_times(sessions)
    kind = session_type(bucket_duration())
    return (
        _attributed(facts)
        .groupBy("customer_id")
        .agg(
            F.sum("data_used_mb").alias("total_data_used_mb"),
            F.avg(staged_duration()).alias("avg_session_duration_sec"),
            F.count("session_id").alias("total_sessions"),
            *_type_counts(kind),
        )
    )


__all__ = [
    "MEDIUM_UP_TO_SEC",
    "SHORT_BELOW_SEC",
    "agg_arpu",
    "agg_monthly_revenue",
    "agg_session_distribution",
    "agg_user_revenue",
    "agg_user_usage",
    "billing_rollup",
    "usage_rollup",
]


def usage_rollup_from_buckets(buckets: DataFrame) -> DataFrame:
    """Usage and session mix per customer from written session buckets.

    A bucket duration is null only when a time is null; the usage mean counts
    such a session as 0 seconds.
    """
    return (
        _attributed(buckets)
        .groupBy("customer_id")
        .agg(
            F.sum("data_used_mb").alias("total_data_used_mb"),
            F.avg(F.coalesce(F.col("session_duration_sec"), F.lit(0))).alias("avg_session_duration_sec"),
            F.count("session_id").alias("total_sessions"),
            *_type_counts(F.col("session_type")),
        )
    )
