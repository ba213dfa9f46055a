"""Landing and staging transformations of the three exports.

Landing keeps the first delivered row per key (billing with its currency
standardised). Staging cleans on top of that: names title-cased, emails
lower-cased, a missing country defaulted; billing keeps the latest version of
every transaction; session times are parsed and durations computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_wallclock, session_type, standardize_currency, title_case
from ..functions.time import whole_seconds_between
from .dedup import drop_order, keep_first, keep_latest

#: Country given to customers whose export leaves it empty.
DEFAULT_COUNTRY = "Nigeria"


# --- landing ---------------------------------------------------------------


def land_customers(raw: DataFrame) -> DataFrame:
    return keep_first(raw, "customer_id")


def land_billing(raw: DataFrame) -> DataFrame:
    first = keep_first(raw, "transaction_id")
    return first.withColumn("currency", standardize_currency("currency"))


def land_sessions(raw: DataFrame) -> DataFrame:
    return keep_first(raw, "session_id")


# --- staging ---------------------------------------------------------------


def stage_customers(landed: DataFrame) -> DataFrame:
    """Title-cased name, lower-cased email, null country as the default."""
    return drop_order(landed).select(
        "customer_id",
        title_case("name").alias("name"),
        F.lower("email").alias("email"),
        F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY)).alias("country"),
        "created_at",
    )


def latest_billing(raw: DataFrame) -> DataFrame:
    """The most recent version of every transaction, all columns unchanged."""
    return keep_latest(raw, "transaction_id", "transaction_date")


def stage_billing(raw: DataFrame) -> DataFrame:
    """Latest version per transaction, null amount as 0, currency dropped."""
    return drop_order(latest_billing(raw)).select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(10,2)")).alias("amount"),
        "transaction_date",
    )


def parsed_times(sessions: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse text session times in place; already parsed times pass through."""
    out = sessions
    for name in ("start_time", "end_time"):
        if dict(out.dtypes)[name] == "string":
            out = out.withColumn(name, parse_wallclock(name, lenient))
    return out


def staged_duration(start: str = "start_time", end: str = "end_time"):
    """Whole seconds when end is after start, else 0 (also 0 for a null time)."""
    s, e = F.col(start), F.col(end)
    return F.when(e > s, whole_seconds_between(s, e)).otherwise(F.lit(0).cast("bigint"))


def bucket_duration(start: str = "start_time", end: str = "end_time"):
    """Null for a null time, 0 when end is at or before start, else whole seconds."""
    s, e = F.col(start), F.col(end)
    return F.when(e <= s, F.lit(0).cast("bigint")).otherwise(whole_seconds_between(s, e))


def stage_sessions(landed: DataFrame, lenient: bool = False) -> DataFrame:
    """Parsed times, null megabytes as 0, duration in whole seconds."""
    parsed = parsed_times(drop_order(landed), lenient)
    return parsed.select(
        "session_id",
        "customer_id",
        F.coalesce(F.col("data_used_mb"), F.lit(0).cast("decimal(10,2)")).alias("data_used_mb"),
        "start_time",
        "end_time",
        staged_duration().alias("session_duration_sec"),
    )


def session_buckets(sessions: DataFrame, lenient: bool = False) -> DataFrame:
    """Every session labelled short, medium or long; null customers kept.

    The duration here is null when a time is null (so the session is 'long'),
    unlike the staged duration, which is 0 in that case.
    """
    parsed = parsed_times(drop_order(sessions), lenient)
    duration = bucket_duration()
    return parsed.select(
        "session_id",
        "customer_id",
        "data_used_mb",
        "start_time",
        "end_time",
        duration.alias("session_duration_sec"),
        session_type(duration).alias("session_type"),
    )
