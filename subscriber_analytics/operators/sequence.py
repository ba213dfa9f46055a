"""Order-dependent session reports, computed without single-task windows.

Both reports need a running value over an ordered sequence: the greatest start
seen so far in delivery order, or how many of a customer's sessions started
before a given instant. A window over the whole sequence (or over one busy
customer) would put it in one task, so the sequence is cut into blocks:

1. a small table of per-block summaries (count, max) gives, with a window
   over blocks, the running value at the start of every block;
2. a window partitioned by block finishes the running value inside it.

Block windows are bounded by the block size, and the block table by the
number of blocks (delivery blocks, or hours a customer was active).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions import parse_wallclock
from ..functions.time import whole_seconds_between
from ..sources.exports import DELIVERY_SEQ

#: Rows of one delivery block for the running maximum over delivery order.
DELIVERY_BLOCK_ROWS = 1 << 20
#: Time block for per-customer overlap counting: one hour, in microseconds.
OVERLAP_BLOCK_MICROS = 3600 * 1_000_000


def late_session_arrivals(
    landed_sessions: DataFrame,
    late_after_sec: int = 3600,
    block_rows: int = DELIVERY_BLOCK_ROWS,
) -> DataFrame:
    """Sessions that arrive more than ``late_after_sec`` after a later-starting one.

    ``seen_before`` is the greatest start among sessions delivered earlier.
    The de-duplicated rows feed both the block maxima and the in-block
    window, so they are checkpointed once (reliably, in the shared folder)
    instead of being read and de-duplicated twice.
    """
    shared_dir(landed_sessions.sparkSession)
    seq = F.col(DELIVERY_SEQ)
    fields = [f.name for f in landed_sessions.schema[DELIVERY_SEQ].dataType.fields]
    # Blocks follow the order's own fields; a CSV order also has the split start.
    parts = [seq["delivery"].alias("d"), seq["file"].alias("f")]
    if "block" in fields:
        parts.append(seq["block"].alias("s"))
    block = F.struct(*parts, F.floor(seq["row"] / F.lit(block_rows)).alias("b"))
    rows = (
        landed_sessions.select(
            "session_id",
            parse_wallclock(F.col("start_time")).alias("start_time"),
            DELIVERY_SEQ,
        )
        .where(F.col("start_time").isNotNull())
        .withColumn("_block", block)
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_block").orderBy(DELIVERY_SEQ).rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("_inside", F.max("start_time").over(inside))
    blocks = rows.groupBy("_block").agg(F.max("start_time").alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_block", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    seen = running.join(carried, "_block")
    seen_before = F.greatest(F.col("_inside"), F.col("_carry"))
    late = seen.withColumn("seen_before", seen_before).where(
        F.unix_micros("seen_before") - F.unix_micros("start_time") > late_after_sec * 1_000_000
    )
    return late.select(
        "session_id",
        "start_time",
        "seen_before",
        whole_seconds_between(F.col("start_time"), F.col("seen_before")).alias("lateness_sec"),
    )


def _block_of(micros: Column, block_micros: int) -> Column:
    return F.floor(micros / F.lit(block_micros)).cast("bigint")


def session_overlap_counts(
    landed_sessions: DataFrame,
    block_micros: int = OVERLAP_BLOCK_MICROS,
) -> DataFrame:
    """Per customer, overlapping session pairs and sessions in at least one pair.

    Sort a customer's sessions by (start, session_id). For session i,
    ``rank_i`` counts sessions at or before it and ``C_i`` counts sessions that
    start strictly before its end; every later session that starts before i
    ends overlaps i, so i has ``C_i - rank_i`` partners after it. Summing over
    end events minus start events gives the unordered pairs without listing
    any. Session i is in a pair when the next session's start is before its
    end, or when the greatest end among earlier sessions is after its start.

    All of these are running values over start and end events ordered in
    time, computed per (customer, hour) block plus values carried from the
    neighbouring blocks, so the busiest customer is spread over its active
    hours. The valid sessions feed both the block summaries and the block
    windows, so they are checkpointed once rather than read and
    de-duplicated twice.
    """
    shared_dir(landed_sessions.sparkSession)
    s = landed_sessions.select(
        "session_id",
        "customer_id",
        F.unix_micros(parse_wallclock(F.col("start_time"))).alias("s"),
        F.unix_micros(parse_wallclock(F.col("end_time"))).alias("e"),
    ).where(
        F.col("customer_id").isNotNull()
        & F.col("s").isNotNull()
        & F.col("e").isNotNull()
        & (F.col("e") > F.col("s"))
    ).checkpoint(eager=True)
    # Every session gives a start event (kind 1) and an end event (kind 0),
    # emitted in one pass. At the same instant an end sorts first, so a
    # session starting exactly when another ends does not count.
    both = F.explode(
        F.array(
            F.struct(F.col("s").alias("t"), F.lit(1).alias("kind"), F.col("e").alias("end_of_start")),
            F.struct(F.col("e").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("end_of_start")),
        )
    )
    events = (
        s.select("customer_id", "session_id", both.alias("ev"))
        .select("customer_id", "session_id", "ev.t", "ev.kind", "ev.end_of_start")
        .withColumn("blk", _block_of(F.col("t"), block_micros))
    )
    start_time = F.when(F.col("kind") == 1, F.col("t"))
    ordered = Window.partitionBy("customer_id", "blk").orderBy("t", "kind", "session_id")
    # "Smallest start after this row" as a running minimum over the reversed
    # order: a frame reaching to the partition's end would be recomputed for
    # every row.
    reverse = Window.partitionBy("customer_id", "blk").orderBy(
        F.col("t").desc(), F.col("kind").desc(), F.col("session_id").desc()
    )
    running = (
        events.withColumn("_starts_so_far", F.sum("kind").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_prev_max_end", F.max("end_of_start").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next_start", F.min(start_time).over(reverse.rowsBetween(Window.unboundedPreceding, -1)))
    )
    # Block summaries: a partial aggregate leaves one row per block and task.
    blocks = events.groupBy("customer_id", "blk").agg(
        F.sum("kind").alias("_starts"),
        F.max("end_of_start").alias("_max_end"),
        F.min(start_time).alias("_first_start"),
    )
    by_block = Window.partitionBy("customer_id").orderBy("blk")
    by_block_reverse = Window.partitionBy("customer_id").orderBy(F.col("blk").desc())
    carried = blocks.select(
        "customer_id",
        "blk",
        F.coalesce(F.sum("_starts").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_starts_before"
        ),
        F.max("_max_end").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_end_before"),
        F.min("_first_start").over(by_block_reverse.rowsBetween(Window.unboundedPreceding, -1)).alias("_start_after"),
    )
    counted = running.join(carried, ["customer_id", "blk"])
    count = F.col("_starts_so_far") + F.col("_starts_before")
    earlier_end = F.greatest(F.col("_prev_max_end"), F.col("_end_before"))
    next_start = F.coalesce(F.col("_next_start"), F.col("_start_after"))
    in_pair = (next_start < F.col("end_of_start")) | (earlier_end > F.col("t"))
    return (
        counted.groupBy("customer_id")
        .agg(
            (F.sum(F.when(F.col("kind") == 0, count)) - F.sum(F.when(F.col("kind") == 1, count)))
            .cast("bigint")
            .alias("overlapping_pairs"),
            F.count(F.when((F.col("kind") == 1) & F.coalesce(in_pair, F.lit(False)), 1)).alias(
                "overlapping_sessions"
            ),
        )
        .where("overlapping_pairs > 0")
    )
