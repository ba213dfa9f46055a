"""How many sessions are open at once on each cell site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import parsed_times

#: A site's instants are swept in blocks of an hour, so a busy site is spread over many tasks.
BLOCK_MICROS = 3600 * 1_000_000


def site_peak_load(landed_sessions: DataFrame, landed_sites: DataFrame, block_micros: int = BLOCK_MICROS) -> DataFrame:
    """Per site, its sessions, the most that were open at the same instant, and the first such instant.

    A session is open from its start up to, but not including, its end. Sessions
    without both times, that end before or when they start, or without a site are
    left out.

    Starts and ends are first summed up per instant. Inside each block of time a
    running sum gives the block's highest level and its whole change; the changes
    of earlier blocks lift it to the true level.
    """
    timed = parsed_times(landed_sessions.select("session_id", "start_time", "end_time")).where("end_time > start_time")
    sites = landed_sites.where("site_id is not null").select("session_id", "site_id")
    start = F.struct(F.unix_micros("start_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts"))
    end = F.struct(F.unix_micros("end_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts"))
    events = timed.join(sites, "session_id").select("site_id", F.explode(F.array(start, end)).alias("event")).select("site_id", "event.*")
    instants = events.groupBy("site_id", F.floor(F.col("at") / block_micros).alias("block"), "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    inside = Window.partitionBy("site_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = instants.withColumn("level", F.sum("change").over(inside))
    # The greatest level, and of equal ones the earliest.
    highest = F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("highest")
    blocks = levels.groupBy("site_id", "block").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"), highest)
    earlier = Window.partitionBy("site_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lifted = blocks.withColumn("level", F.col("highest.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    peak = F.max(F.struct("level", "highest.before")).alias("peak")
    return lifted.groupBy("site_id").agg(F.sum("starts").alias("sessions"), peak).select(
        "site_id", "sessions", F.col("peak.level").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )
