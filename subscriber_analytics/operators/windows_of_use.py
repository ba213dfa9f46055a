"""Correction delays of billing, and usage by place and by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import month_start
from ..sources.exports import DELIVERY_SEQ


def total_mb() -> Column:
    return F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))).cast("decimal(20,2)")


def retry_delay(deliveries: DataFrame) -> DataFrame:
    """First and kept version of each transaction delivered more than once.

    The kept version has the latest date, ties going to the earliest delivered.
    Rows are first reduced to one per transaction and date, so copies never
    travel.
    """
    row = F.struct(DELIVERY_SEQ, "transaction_date", "customer_id", "amount", "currency")
    dated = deliveries.groupBy("transaction_id", "transaction_date").agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("row"))
    both = dated.groupBy("transaction_id").agg(
        F.sum("rows").alias("copies"), F.min("row").alias("first"), F.max_by("row", "transaction_date").alias("kept")
    )
    same = [F.col(f"first.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in ("customer_id", "amount", "currency")]
    first, kept = F.col("first.transaction_date"), F.col("kept.transaction_date")
    return both.where("copies > 1").select(
        "transaction_id",
        "copies",
        first.alias("first_date"),
        kept.alias("kept_date"),
        F.floor((F.unix_micros(kept) - F.unix_micros(first)) / 1_000_000).cast("bigint").alias("delay_sec"),
        (~(same[0] & same[1] & same[2])).alias("changed"),
    )


def usage_by_region_month(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """Sessions with parsed times, counted by month and the region of their cell site."""
    placed = sessions.where("start_time is not null").join(sites.select("session_id", "region"), "session_id", "left")
    return placed.groupBy(month_start(F.col("start_time")).alias("month"), "region").agg(
        F.count(F.lit(1)).alias("sessions"), total_mb().alias("total_mb"), F.count_distinct("customer_id").alias("customers")
    )


def daily_usage_percentiles(sessions: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact percentiles of each customer's daily megabytes.

    A customer has at most one value per calendar day, which bounds the sorted
    list that the percentiles are read from.
    """
    own = sessions.where("customer_id is not null and start_time is not null")
    days = own.groupBy("customer_id", F.to_date("start_time").alias("day")).agg(total_mb().alias("mb"))
    listed = days.groupBy("customer_id").agg(F.sort_array(F.collect_list("mb")).alias("mbs"))
    size = F.size("mbs")
    return listed.select(
        "customer_id",
        size.cast("bigint").alias("active_days"),
        *[F.element_at("mbs", F.ceil(size * p / 100).cast("int")).alias(f"mb_p{p}") for p in percents],
    )
