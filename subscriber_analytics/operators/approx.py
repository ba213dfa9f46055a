"""Approximate summaries with bounded memory per group.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``), whose
rank error is at most ``1 / accuracy`` of the group size. Distinct counts use
theta sketches, which are exact for small groups and take one pass.
Frequent customers come from a frequent-items summary (at most
``1 / support`` candidates per partition), then an exact recount of those
candidates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions import month_start

QUANTILE_ACCURACY = 10_000
#: A distinct-count sketch keeps 2**16 hashes: counts up to that are exact, larger
#: ones have a relative standard error of 0.4 percent.
SKETCH_BITS = 16


def usage_quantiles(buckets: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session type: exact count and approximate duration and megabyte quantiles."""
    p = list(probs)
    q = buckets.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("session_duration_sec", p, accuracy).alias("_d"),
        F.percentile_approx(F.col("data_used_mb").cast("double"), p, accuracy).alias("_m"),
    )
    names = [f"p{int(round(x * 100))}" for x in p]
    return q.select(
        "session_type",
        "sessions",
        *[F.col("_d")[i].cast("bigint").alias(f"duration_{n}") for i, n in enumerate(names)],
        *[F.col("_m")[i].cast("double").alias(f"mb_{n}") for i, n in enumerate(names)],
    )


def distinct_customers_per_month(sessions: DataFrame) -> DataFrame:
    """Per month: exact session count and an estimate of distinct customers."""
    rows = sessions.where(F.col("customer_id").isNotNull() & F.col("start_time").isNotNull())
    return rows.groupBy(month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", SKETCH_BITS)).cast("bigint").alias("approx_customers"),
    )


def arpu_quantiles(wide: DataFrame, probs=(0.25, 0.5, 0.75), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = wide.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("arpu", list(probs), accuracy).alias("_q"),
    )
    names = [f"arpu_p{int(round(x * 100))}" for x in probs]
    return q.select("customers", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(sessions: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Customers holding at least ``share`` of attributed sessions.

    A frequent-items pass with support ``share - slack`` returns a short
    candidate list that contains every customer above ``share``; only those
    candidates are then counted exactly, so the output is exact and no
    customer below the cut appears.
    """
    shared_dir(sessions.sparkSession)
    # Read three times (summary, total, recount), so cut the lineage once.
    rows = sessions.where(F.col("customer_id").isNotNull()).select("customer_id").checkpoint(eager=True)
    candidates = rows.freqItems(["customer_id"], support=share - slack).collect()[0][0]
    spark = sessions.sparkSession
    cand = spark.createDataFrame([(int(c),) for c in candidates], "customer_id bigint")
    total = rows.count()
    # The candidate list has at most 1 / support entries, so it is broadcast.
    counts = rows.join(F.broadcast(cand), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("approx_sessions")
    )
    return counts.where(F.col("approx_sessions") >= F.lit(total * share))
