"""Global positions in a total order without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Instead the rows are range-partitioned on the sort key (Spark samples
the boundaries, so a heavy value range is split across tasks), sorted within
each partition, numbered locally, and shifted by the row counts of all earlier
partitions. The offsets table has one row per partition, a bound known before
the job runs, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir


def dense_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Fix the range split: the boundary sample depends on upstream row order.
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (
        local.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mid", "_first", "_offset")
    )
