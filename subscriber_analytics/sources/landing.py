"""Landing tables: append-only Parquet folders guarded by key constraints.

A landing table holds one row per primary key. Before anything is written the
incoming rows are checked (unique non-null keys, required timestamps present)
and compared with the keys already landed. The conflict policy decides what
happens to keys that are already there:

* ``error`` (default): refuse the whole append and leave the table unchanged;
* ``skip``: append only the new keys, so re-running a load after a stop
  finishes it without doubling anything.

Checks and append assume a single writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .exports import DELIVERY_SEQ


class ConstraintViolation(ValueError):
    """Incoming rows break a declared landing constraint."""


class LandingConflict(ValueError):
    """Incoming keys are already landed and the policy refuses the append."""


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """Violations per rule for one table: duplicate_key, null_key, null_required.

    One aggregation pass; rows are (table_name, rule, violations) and rules
    with no violation are listed with 0.
    """
    key = schemas.key_of(table)
    required = schemas.required_of(table)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_key"),
    ]
    if required:
        aggs.append(F.count(F.when(F.col(required).isNull(), 1)).alias("null_required"))
    totals = df.agg(*aggs)
    rules = [
        F.struct(F.lit("duplicate_key").alias("rule"), (F.col("rows") - F.col("keys")).alias("violations")),
        F.struct(F.lit("null_key").alias("rule"), F.col("null_key").alias("violations")),
    ]
    if required:
        rules.append(F.struct(F.lit("null_required").alias("rule"), F.col("null_required").alias("violations")))
    return totals.select(F.explode(F.array(*rules)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", F.col("r.violations").cast("bigint").alias("violations")
    )


def check_constraints(df: DataFrame, table: str) -> None:
    """Raise ConstraintViolation before writing when any rule is broken."""
    broken = constraint_violations(df, table).where("violations > 0").collect()
    if broken:
        detail = ", ".join(f"{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"{table}: {detail}")


def check_required(df: DataFrame, table: str) -> int:
    """Raise before writing when a key or a required timestamp is null.

    One scan of two columns and no shuffle; returns the row count. Rows
    reduced to one per key by keep-first need no uniqueness check, so loads
    use this cheaper check.
    """
    key = schemas.key_of(table)
    required = schemas.required_of(table)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_key")]
    if required:
        aggs.append(F.count(F.when(F.col(required).isNull(), 1)).alias("null_required"))
    counts = df.agg(*aggs).first().asDict()
    rows = counts.pop("rows")
    broken = {rule: n for rule, n in counts.items() if n}
    if broken:
        detail = ", ".join(f"{rule}={n}" for rule, n in broken.items())
        raise ConstraintViolation(f"{table}: {detail}")
    return rows


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_landing(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.schema(schemas.schema_of(table)).parquet(path)


def conflicting_keys(incoming: DataFrame, landed: DataFrame | None, key: str) -> DataFrame:
    """Incoming keys that are already landed, with their incoming row counts."""
    counts = incoming.groupBy(key).agg(F.count(F.lit(1)).alias("rows_in_delivery"))
    if landed is None:
        return counts.where(F.lit(False))
    return counts.join(landed.select(key).distinct(), key, "left_semi")


def append_to_landing(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    table: str,
    on_conflict: str = "error",
    checked: bool = False,
) -> DataFrame:
    """Append one-row-per-key ``rows`` to the landing table at ``path``.

    Returns the rows that were (or, with nothing new, would have been)
    appended. Raises before writing on a constraint violation, or on a
    conflict when ``on_conflict='error'``. ``checked=True`` means the caller
    has already validated the rows (see ``check_required``).
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    key = schemas.key_of(table)
    columns = schemas.columns_of(table)
    rows = rows.select(*columns)
    if not checked:
        check_constraints(rows, table)
    landed = read_landing(spark, path, table)
    if landed is not None:
        if on_conflict == "error":
            clash = rows.select(key).join(landed.select(key), key, "left_semi").limit(1).count()
            if clash:
                raise LandingConflict(f"{table}: keys already landed; append refused")
        else:
            rows = rows.join(landed.select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)
    return rows


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table (staging copies, marts): a rerun leaves one clean copy."""
    writer = df.drop(DELIVERY_SEQ) if DELIVERY_SEQ in df.columns else df
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
