"""Sessions that the network recorded in pieces, joined back together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions import session_type
from .staging import parsed_times

#: A piece that starts at most this long after everything before it ended continues it.
GAP_SECONDS = 60
#: A customer's sessions are joined in blocks of an hour, so a busy customer is spread over many tasks.
BLOCK_MICROS = 3600 * 1_000_000


def stitched_sessions(landed_sessions: DataFrame, gap_seconds: int = GAP_SECONDS, block_micros: int = BLOCK_MICROS) -> DataFrame:
    """One row per run of a customer's sessions with no pause longer than ``gap_seconds``.

    Sessions without a customer or a start are left out. A session without an
    end, or that ends before it starts, ends at its start.

    Runs are first built inside each block of time. The latest end of all earlier
    blocks then tells which of a block's runs really begin there; the others
    belong to the last run that began before the block.
    """
    shared_dir(landed_sessions.sparkSession)
    gap = gap_seconds * 1_000_000
    timed = parsed_times(landed_sessions.where("customer_id is not null")).where("start_time is not null")
    start, end = F.unix_micros("start_time"), F.unix_micros(F.greatest("start_time", "end_time"))
    instants = timed.groupBy("customer_id", F.floor(start / block_micros).alias("block"), start.alias("start")).agg(
        F.max(end).alias("end"), F.count("*").alias("pieces"), F.sum(F.coalesce("data_used_mb", F.lit(0))).alias("mb")
    )
    inside = Window.partitionBy("customer_id", "block").orderBy("start")
    ended = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(ended.isNull() | (F.col("start") > ended + gap), F.col("start"))
    runs = instants.withColumn("begins", begins).withColumn("begin", F.max("begins").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    totals = [F.max("end").alias("end"), F.sum("pieces").alias("pieces"), F.sum("mb").alias("mb")]
    runs = runs.groupBy("customer_id", "block", "begin").agg(*totals).checkpoint(eager=True)

    earlier = Window.partitionBy("customer_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = runs.groupBy("customer_id", "block").agg(F.max("end").alias("end"), F.max("begin").alias("last"))
    blocks = blocks.withColumn("ended", F.max("end").over(earlier))
    fresh = F.col("ended").isNull() | (F.col("last") > F.col("ended") + gap)
    blocks = blocks.withColumn("open", F.max(F.when(fresh, F.col("last"))).over(earlier))
    placed = runs.join(blocks.select("customer_id", "block", "ended", "open"), ["customer_id", "block"])
    continued = F.col("begin") <= F.col("ended") + gap
    whole = placed.groupBy("customer_id", F.when(continued, F.col("open")).otherwise(F.col("begin")).alias("start")).agg(*totals)
    seconds = F.floor((F.col("end") - F.col("start")) / 1_000_000)
    return whole.select(
        "customer_id",
        F.timestamp_micros("start").alias("start_time"),
        F.timestamp_micros("end").alias("end_time"),
        "pieces",
        F.col("mb").cast("decimal(20,2)").alias("data_used_mb"),
        seconds.alias("duration_sec"),
        session_type(seconds).alias("session_type"),
    )
