"""The subscriber pipeline as Spark jobs.

Two modes:

* ``cleaned`` (default): staging cleans customers and sessions, and billing
  keeps the latest version of each transaction (retries replace earlier
  attempts) with null amounts as 0.
* ``as_run``: the landing tables (first row per key, currency standardised)
  are copied to staging unchanged and the marts are built on those copies.

Layout under a run folder ``root``: ``landing/<table>``, ``staging/<table>``
and ``marts/<table>``, all Parquet. Every fact table is scanned once per
build: the monthly revenue mart feeds the per-customer billing marts, and the
session buckets feed the usage and session-mix marts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import apply_analytics_conf
from ..operators import marts, staging
from ..operators.wide import wide_from_rollups
from ..sources.exports import Exports, read_export
from ..sources.landing import append_to_landing, check_required, overwrite_table, read_landing
from .concurrent import run_concurrently

MODES = ("cleaned", "as_run")

STAGING_TABLES = ["stg_customers", "stg_billing", "stg_sessions"]
MART_TABLES = [
    "agg_user_revenue",
    "agg_user_usage",
    "agg_monthly_revenue",
    "agg_arpu",
    "session_buckets",
    "agg_session_distribution",
    "dw_user_analytics",
]

_LANDERS = {
    schemas.CUSTOMERS: staging.land_customers,
    schemas.BILLING: staging.land_billing,
    schemas.BILLING_REDELIVERY: staging.land_billing,
    schemas.SESSIONS: staging.land_sessions,
}


@dataclass(frozen=True)
class RunLayout:
    root: str

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def staging(self, table: str) -> str:
        return f"{self.root}/staging/{table}"

    def mart(self, table: str) -> str:
        return f"{self.root}/marts/{table}"


def ingest_table(
    spark: SparkSession,
    export_folder: Exports,
    table: str,
    landing_path: str,
    on_conflict: str = "error",
) -> int:
    """Land one export: first row per key, currency standardised for billing.

    Returns the number of rows read. The raw rows are checked for null keys and null required timestamps
    first; keep-first then guarantees one row per key.
    """
    raw = read_export(spark, export_folder, table)
    rows_read = check_required(raw, table)
    landed = _LANDERS[table](raw)
    append_to_landing(spark, landed, landing_path, table, on_conflict, checked=True)
    return rows_read


def ingest_sources(
    spark: SparkSession,
    export_folder: Exports,
    layout: RunLayout,
    on_conflict: str = "error",
    tables: tuple[str, ...] = (schemas.CUSTOMERS, schemas.BILLING, schemas.SESSIONS),
) -> DataFrame:
    """Land the three exports and report rows read, loaded and dropped.

    ``rows_loaded`` is the landing table's row count afterwards, which is the
    number of distinct keys of the export: landing holds one row per key.
    """
    apply_analytics_conf(spark)

    def load(table: str) -> tuple:
        read = ingest_table(spark, export_folder, table, layout.landing(table), on_conflict)
        loaded = read_landing(spark, layout.landing(table), table).count()
        return (table, read, loaded, read - loaded)

    rows = run_concurrently([lambda t=t: load(t) for t in tables])
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, duplicates_dropped bigint"
    )


def stage_source_copies(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Replace the three staging tables with copies of the landing tables."""
    copies = {
        "stg_customers": schemas.CUSTOMERS,
        "stg_billing": schemas.BILLING,
        "stg_sessions": schemas.SESSIONS,
    }
    def copy(target: str, source: str) -> None:
        overwrite_table(read_landing(spark, layout.landing(source), source), layout.staging(target))

    run_concurrently([lambda t=t, s=s: copy(t, s) for t, s in copies.items()])
    return table_row_counts(spark, {t: layout.staging(t) for t in copies}, "rows_copied")


def stage_cleaned(spark: SparkSession, export_folder: Exports, layout: RunLayout) -> None:
    """Write cleaned staging tables.

    Customers and sessions are cleaned from landing. Billing is staged from
    the raw export, because landing keeps the first delivery of a
    transaction while staging must keep its latest retry.
    """
    customers = read_landing(spark, layout.landing(schemas.CUSTOMERS), schemas.CUSTOMERS)
    sessions = read_landing(spark, layout.landing(schemas.SESSIONS), schemas.SESSIONS)
    billing = read_export(spark, export_folder, schemas.BILLING)
    run_concurrently(
        [
            lambda: overwrite_table(staging.stage_customers(customers), layout.staging("stg_customers")),
            lambda: overwrite_table(staging.stage_billing(billing), layout.staging("stg_billing")),
            lambda: overwrite_table(staging.stage_sessions(sessions), layout.staging("stg_sessions")),
        ]
    )


def build_marts(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Build the six marts and the wide table from staging; report row counts.

    Billing is scanned once (into the monthly mart) and sessions once (into
    the session buckets); the per-customer marts are projections of two
    per-customer rollups of those, which are kept in memory (spilling to
    disk) while their marts and the wide table are written. The billing and
    session branches share nothing and run as concurrent jobs. Each table is
    replaced whole, so a rerun after a failure leaves the same tables as one
    clean run.
    """
    apply_analytics_conf(spark)
    billing, sessions, customers = (
        spark.read.parquet(layout.staging(name)) for name in ("stg_billing", "stg_sessions", "stg_customers")
    )

    def billing_branch() -> DataFrame:
        overwrite_table(marts.agg_monthly_revenue(billing), layout.mart("agg_monthly_revenue"))
        monthly = spark.read.parquet(layout.mart("agg_monthly_revenue"))
        per_customer = (
            monthly.groupBy("customer_id")
            .agg(
                F.sum("total_revenue").cast(marts.REVENUE).alias("total_revenue"),
                F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                F.count("month").alias("active_months"),
            )
            .withColumn("arpu", marts.arpu_from(F.col("total_revenue"), F.col("active_months")))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        overwrite_table(
            per_customer.select("customer_id", "total_revenue", "total_transactions"),
            layout.mart("agg_user_revenue"),
        )
        overwrite_table(
            per_customer.select("customer_id", "total_revenue", "active_months", "arpu"),
            layout.mart("agg_arpu"),
        )
        return per_customer

    def session_branch() -> DataFrame:
        overwrite_table(staging.session_buckets(sessions), layout.mart("session_buckets"))
        buckets = spark.read.parquet(layout.mart("session_buckets"))
        per_customer = marts.usage_rollup_from_buckets(buckets).persist(StorageLevel.MEMORY_AND_DISK)
        overwrite_table(
            per_customer.select("customer_id", "total_data_used_mb", "avg_session_duration_sec", "total_sessions"),
            layout.mart("agg_user_usage"),
        )
        overwrite_table(
            per_customer.select("customer_id", "short_sessions", "medium_sessions", "long_sessions"),
            layout.mart("agg_session_distribution"),
        )
        return per_customer

    billing_per_customer, usage = run_concurrently([billing_branch, session_branch])

    revenue = billing_per_customer.select("customer_id", "total_revenue", "total_transactions", "arpu")
    overwrite_table(wide_from_rollups(customers, revenue, usage), layout.mart("dw_user_analytics"))
    billing_per_customer.unpersist()
    usage.unpersist()
    return table_row_counts(spark, {t: layout.mart(t) for t in MART_TABLES}, "row_count")


def table_row_counts(spark: SparkSession, paths: dict[str, str], column: str) -> DataFrame:
    """Row count of each written table, counted in one job."""
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table_name")) for name, p in paths.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = {r["table_name"]: r["n"] for r in union.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(name, counted.get(name, 0)) for name in paths]
    return spark.createDataFrame(rows, f"table_name string, {column} bigint")


def name_tables(spark: SparkSession, layout: RunLayout, database: str) -> None:
    """Give the run's staging tables, marts and wide table their names in the catalog.

    A name that exists is pointed at the new run's files, so it never stands for a
    mix of two runs, and the earlier run's files stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    paths = {t: layout.staging(t) for t in STAGING_TABLES} | {t: layout.mart(t) for t in MART_TABLES}
    for table, path in paths.items():
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=path, source="parquet")


def full_run(
    spark: SparkSession,
    export_folder: Exports,
    layout: RunLayout,
    mode: str = "cleaned",
    on_conflict: str = "error",
) -> DataFrame:
    """Ingest, stage and build; returns the written wide customer table."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    ingest_sources(spark, export_folder, layout, on_conflict)
    if mode == "as_run":
        stage_source_copies(spark, layout)
    else:
        stage_cleaned(spark, export_folder, layout)
    build_marts(spark, layout)
    return spark.read.parquet(layout.mart("dw_user_analytics"))
