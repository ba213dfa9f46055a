"""Keeping staged billing current as new deliveries arrive.

Staged billing is stored partitioned by calendar month of the transaction.
Merging a delivery rewrites only the months it touches: the months of the
incoming winners and the months of the versions they replace. They are published
together, so readers see the table before or after a merge, and a merge that
stopped halfway is simply run again.

The rule is the keep-latest rule: a transaction keeps its version with the
greatest date, and among equal dates the one delivered first. Staged rows
keep their delivery order (``delivery_seq``), so an incoming version replaces
a staged one only when it is later, or equally late and delivered earlier.
Merging the same rows twice therefore changes nothing, and deliveries may be
merged in any grouping.

Each merge also stores what it changed as signed rows: the replaced version of a
transaction counts -1 and the new one 1. Tables derived from billing can follow
without reading it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions import month_start
from ..sources import versions
from ..sources.exports import DELIVERY_SEQ
from .staging import latest_billing

STAGED_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date"]
PARTITION = "month"


def _stored(df: DataFrame) -> list[str]:
    return STAGED_COLUMNS + ([DELIVERY_SEQ] if DELIVERY_SEQ in df.columns else [])


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, month_start(F.col("transaction_date")))


def write_staged_billing(staged: DataFrame, path: str) -> None:
    """Write staged billing partitioned by month, replacing every partition."""
    rows = with_month(staged.select(*_stored(staged)))
    versions.publish(rows, path, versions.write_rows(rows, path, PARTITION), PARTITION)


def read_staged_billing(spark: SparkSession, path: str) -> DataFrame:
    return versions.read_version(spark, path)


def staged_from(delivery: DataFrame) -> DataFrame:
    """Latest version per transaction of raw rows, null amount as 0, order kept."""
    return latest_billing(delivery).select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(10,2)")).alias("amount"),
        "transaction_date",
        DELIVERY_SEQ,
    )


@dataclass(frozen=True)
class Merge:
    """What a delivery changes: all rows of the months in ``replaced``, and the signed ``changes``."""

    rows: DataFrame
    replaced: set[str]
    changes: DataFrame


def prepare_merge(spark: SparkSession, delivery: DataFrame, path: str) -> Merge | None:
    """Work out a merge without writing to the table; None if the delivery changes nothing."""
    shared_dir(spark)
    incoming = staged_from(delivery).checkpoint(eager=True)
    staged = read_staged_billing(spark, path)
    first, last = incoming.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    # Ids grow with time, so this bound lets the scan skip most of the table's older files.
    current = staged.where(F.col("transaction_id").between(first, last)).select("transaction_id", F.struct(staged.columns).alias("old"))
    compared = incoming.join(current, "transaction_id", "left")
    newer = F.col("transaction_date") > F.col("old.transaction_date")
    same_but_earlier = (F.col("transaction_date") == F.col("old.transaction_date")) & (F.col(DELIVERY_SEQ) < F.col(f"old.{DELIVERY_SEQ}"))
    winners = with_month(compared.where(F.isnull("old") | newer | same_but_earlier)).checkpoint(eager=True)
    counted = ["customer_id", PARTITION, "amount"]
    plus = F.struct(*counted, F.lit(1).alias("sign"))
    minus = F.when(F.isnotnull("old"), F.struct(*[F.col(f"old.{c}").alias(c) for c in counted], F.lit(-1).alias("sign")))
    changes = winners.select("transaction_id", F.explode(F.array_compact(F.array(minus, plus))).alias("row")).select("transaction_id", "row.*")
    touched = [r[PARTITION] for r in changes.select(PARTITION).distinct().collect()]  # calendar months
    if not touched:
        return None
    kept = staged.where(F.col(PARTITION).isin(touched)).join(winners, "transaction_id", "left_anti")
    rows = kept.unionByName(winners.select(kept.columns))
    return Merge(rows, {f"{PARTITION}={month.isoformat()}" for month in touched}, changes)


def merge_latest(spark: SparkSession, delivery: DataFrame, path: str) -> int:
    """Merge raw billing rows (with delivery order) into staged billing at ``path``.

    Creates the table on the first merge. Returns the number of the table's
    version, which stays as it was if the delivery changes nothing.
    """
    before = versions.latest(spark, path)
    if before is None:
        write_staged_billing(staged_from(delivery), path)
        return 1
    merge = prepare_merge(spark, delivery, path)
    if merge is None:
        return before.number
    folder = versions.write_rows(merge.rows, path, PARTITION)
    merge.changes.write.parquet(f"{path}/changes/{folder}")
    return versions.publish(merge.rows, path, folder, PARTITION, merge.replaced).number


def changes_after(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Signed rows of all merges after a version: ``customer_id``, ``month``, ``amount``, ``sign``."""
    folders = [f"{path}/changes/{v.folder}" for v in versions.published(spark, path, version)]
    return spark.read.parquet(*folders).select("customer_id", PARTITION, "amount", "sign")


def month_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per written month partition."""
    return read_staged_billing(spark, path).groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows"))
