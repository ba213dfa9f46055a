"""What a load from CSV files did to the values of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas


def present(rows: DataFrame, table: str) -> DataFrame:
    """The rows with true for each value but the key, and null where it is missing: all that the report compares."""
    key = schemas.key_of(table)
    return rows.withColumns({c: F.when(F.col(c).isNotNull(), True) for c in schemas.columns_of(table) if c != key})


def missing_value_report(table: str, landed: DataFrame, read: DataFrame, exported: DataFrame) -> DataFrame:
    """Nulls, distinct values and values taken for missing in each column of a landed table.

    ``read`` holds the landed rows as read from the file and ``exported`` the same
    rows as they were before they were written to it, one per key. ``present`` of both is enough.
    """
    key, columns = schemas.key_of(table), schemas.columns_of(table)
    pairs = read.alias("read").join(exported.alias("exported"), key)
    lost = [F.count_if(F.col(f"read.{c}").isNull() & F.col(f"exported.{c}").isNotNull()).alias(c) for c in columns if c != key]
    taken = pairs.agg(*lost, F.lit(0).cast("bigint").alias(key))
    # A landed table has one row per key.
    counts = landed.agg(F.count("*").alias("rows"), *[F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), (F.count(c) if c == key else F.count_distinct(c)).alias("values")).alias(f"of_{c}") for c in columns])
    each = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows_landed"),
            F.col(c).alias("read_as_missing"),
            F.col(f"of_{c}.nulls").alias("nulls"),
            F.col(f"of_{c}.values").alias("distinct_values"),
        )
        for c in columns
    ]
    # One row on each side.
    return counts.join(taken, F.lit(True)).select(F.explode(F.array(*each)).alias("of")).select("of.*")
