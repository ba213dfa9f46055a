"""Named jobs over an export folder.

Every function takes ``(spark, folder)`` where ``folder`` holds the raw
exports (``src_customers.parquet`` and so on) and returns a DataFrame. Jobs
that write tables do so under a fresh run folder inside the cluster's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import apply_analytics_conf, new_run_dir
from ..functions import parse_wallclock, standardize_currency
from ..operators import (
    approx,
    closures,
    forecast,
    label_history,
    marts,
    merge,
    models,
    persons,
    quality,
    reports,
    sequence,
    site_load,
    site_moves,
    staging,
    stitching,
    subscriber_base,
    trends,
    windows_of_use,
)
from ..operators.dedup import drop_order, keep_first
from ..operators.wide import dw_user_analytics as build_wide
from ..sources import synthetic
from ..sources.csv_files import read_csv_export, write_csv_export
from ..sources.exports import read_export
from ..sources.landing import constraint_violations as violations_of
from ..sources.landing import LandingConflict, append_to_landing, conflicting_keys, overwrite_table, read_landing
from ..streaming import jobs as streams
from . import pipeline, refresh

#: Catalog database that holds the tables by name.
DATABASE = "subscriber_analytics"
#: Reference date for the account-age reports: the end of the exported year.
REPORT_AS_OF = dt.date(2026, 7, 1)
REPORT_AS_OF_INSTANT = dt.datetime(2026, 7, 1)
#: From when on closures are observed; they end with the exported year.
CLOSURES_FROM = dt.datetime(2025, 7, 1)
#: Starts of the months at which the churn rule is tested against the closures that followed.
BACKTEST_DATES = [dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(7, 18)]
#: Date of the models' scores: the last month start with a whole horizon of exported facts after it.
MODEL_AS_OF = dt.datetime(2026, 6, 1)


def _start(spark: SparkSession, label: str) -> pipeline.RunLayout:
    apply_analytics_conf(spark)
    return pipeline.RunLayout(new_run_dir(spark, label))


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df, path)
    return spark.read.parquet(path)


# --- staged inputs shared by the reports -------------------------------------


def landed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers as landed: the first delivered row per customer_id."""
    return staging.land_customers(read_export(spark, folder, schemas.CUSTOMERS))


def landed_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billing as landed: the first delivered row per transaction_id, currency standardised."""
    return staging.land_billing(read_export(spark, folder, schemas.BILLING))


def landed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions as landed: the first delivered row per session_id, times still text."""
    return staging.land_sessions(read_export(spark, folder, schemas.SESSIONS))


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers: title-cased names, lower-cased emails, default country."""
    return staging.stage_customers(landed_customers(spark, folder))


def staged_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned billing: latest version per transaction, null amount as 0."""
    return staging.stage_billing(read_export(spark, folder, schemas.BILLING))


def staged_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sessions: parsed times, null megabytes as 0, whole-second durations."""
    return staging.stage_sessions(landed_sessions(spark, folder))


def bucketed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sessions labelled short, medium or long."""
    return staging.session_buckets(staged_sessions(spark, folder))


def cleaned_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide customer table in cleaned mode, computed without writing."""
    apply_analytics_conf(spark)
    return build_wide(
        staged_customers(spark, folder),
        staged_billing(spark, folder),
        staged_sessions(spark, folder),
    )


def as_run_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide customer table as the landing copies give it, without writing."""
    apply_analytics_conf(spark)
    return build_wide(
        drop_order(landed_customers(spark, folder)),
        drop_order(landed_billing(spark, folder)),
        drop_order(landed_sessions(spark, folder)),
    )


def billing_known_by(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """Staged billing as it stood at ``as_of``: a retry dated later has not yet replaced what came before it."""
    return staging.stage_billing(read_export(spark, folder, schemas.BILLING).where(F.col("transaction_date") < F.lit(as_of)))


def first_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Closures as delivered first for each customer, whatever their kind."""
    return drop_order(keep_first(read_export(spark, folder, schemas.CLOSURES), "customer_id"))


# --- full runs, ingest and staging --------------------------------------------


def full_run_as_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load, copy landing to staging unchanged, build marts and the wide table."""
    layout = _start(spark, "full-run-as-run")
    return pipeline.full_run(spark, folder, layout, mode="as_run")


def full_run_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Load, clean, keep the latest billing retry, build marts and the wide table."""
    layout = _start(spark, "full-run-cleaned")
    return pipeline.full_run(spark, folder, layout, mode="cleaned")


def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three exports (first row per key) and report rows read, loaded and dropped."""
    layout = _start(spark, "ingest")
    return pipeline.ingest_sources(spark, folder, layout)


def _ingest_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    layout = _start(spark, f"ingest-{table}")
    pipeline.ingest_table(spark, folder, table, layout.landing(table))
    return spark.read.parquet(layout.landing(table))


def ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the customer export, first row per customer_id, values unchanged."""
    return _ingest_one(spark, folder, schemas.CUSTOMERS)


def ingest_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the billing export, first row per transaction_id, currency standardised."""
    return _ingest_one(spark, folder, schemas.BILLING)


def ingest_network_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the session export in the declared column order, first row per session_id."""
    return _ingest_one(spark, folder, schemas.SESSIONS)


def stage_source_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the landing tables to staging, replacing it whole, and report rows copied."""
    layout = _start(spark, "stage-copies")
    pipeline.ingest_sources(spark, folder, layout)
    return pipeline.stage_source_copies(spark, layout)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six marts and the wide table from the staged copies; report row counts."""
    layout = _start(spark, "build-marts")
    pipeline.ingest_sources(spark, folder, layout)
    pipeline.stage_source_copies(spark, layout)
    return pipeline.build_marts(spark, layout)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The session export with the declared column order and types, matched by name."""
    apply_analytics_conf(spark)
    return read_export(spark, folder, schemas.SESSIONS, with_order=False)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared landing constraints in every raw export, per rule."""
    apply_analytics_conf(spark)
    tables = [schemas.CUSTOMERS, schemas.BILLING, schemas.BILLING_REDELIVERY, schemas.SESSIONS]
    out = None
    for table in tables:
        part = violations_of(read_export(spark, folder, table, with_order=False), table)
        out = part if out is None else out.unionByName(part)
    return out


def standardize_currency_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw currency spelling with its standardised code and row count."""
    apply_analytics_conf(spark)
    raw = read_export(spark, folder, schemas.BILLING, with_order=False)
    return raw.groupBy(F.col("currency").alias("raw_currency")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("raw_currency", standardize_currency("raw_currency").alias("currency"), "rows")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per customer: the first delivered."""
    apply_analytics_conf(spark)
    return drop_order(landed_customers(spark, folder))


def dedup_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every billing transaction (ties to the first delivered)."""
    apply_analytics_conf(spark)
    return drop_order(staging.latest_billing(read_export(spark, folder, schemas.BILLING)))


def stg_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return staged billing."""
    layout = _start(spark, "stg-billing")
    return _materialize(spark, staged_billing(spark, folder), layout.staging("stg_billing"))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return staged customers."""
    layout = _start(spark, "stg-customers")
    return _materialize(spark, staged_customers(spark, folder), layout.staging("stg_customers"))


def stg_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return staged sessions."""
    layout = _start(spark, "stg-sessions")
    return _materialize(spark, staged_sessions(spark, folder), layout.staging("stg_sessions"))


def session_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every session with its duration and type."""
    layout = _start(spark, "session-buckets")
    return _materialize(spark, bucketed_sessions(spark, folder), layout.mart("session_buckets"))


def agg_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return revenue and transaction count per customer."""
    layout = _start(spark, "agg-user-revenue")
    df = marts.agg_user_revenue(staged_billing(spark, folder))
    return _materialize(spark, df, layout.mart("agg_user_revenue"))


def agg_user_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return data volume, mean duration and session count per customer."""
    layout = _start(spark, "agg-user-usage")
    df = marts.agg_user_usage(staged_sessions(spark, folder))
    return _materialize(spark, df, layout.mart("agg_user_usage"))


def agg_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return revenue and transactions per customer and month."""
    layout = _start(spark, "agg-monthly-revenue")
    df = marts.agg_monthly_revenue(staged_billing(spark, folder))
    return _materialize(spark, df, layout.mart("agg_monthly_revenue"))


def agg_arpu(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return revenue per active month for every customer."""
    layout = _start(spark, "agg-arpu")
    df = marts.agg_arpu(staged_billing(spark, folder))
    return _materialize(spark, df, layout.mart("agg_arpu"))


def agg_session_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each customer's short, medium and long session counts."""
    layout = _start(spark, "agg-session-distribution")
    df = marts.agg_session_distribution(bucketed_sessions(spark, folder))
    return _materialize(spark, df, layout.mart("agg_session_distribution"))


def dw_user_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleaned wide customer table."""
    layout = _start(spark, "dw-user-analytics")
    return _materialize(spark, cleaned_wide(spark, folder), layout.mart("dw_user_analytics"))


# --- reports over the wide table -----------------------------------------------


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers(cleaned_wide(spark, folder))


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer labelled High, Mid or Low Value by revenue."""
    return reports.customer_segmentation(cleaned_wide(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer flagged High Risk or Active by sessions and revenue."""
    return reports.churn_risk(cleaned_wide(spark, folder))


def churn_risk_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk that never flags accounts 30 days old or younger."""
    wide = cleaned_wide(spark, folder)
    return reports.churn_risk_grace(wide, staged_customers(spark, folder), REPORT_AS_OF)


def revenue_usage_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy data users paying little, heaviest first."""
    return reports.revenue_usage_mismatch(cleaned_wide(spark, folder))


def data_usage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer ranked by data used, heaviest first."""
    return reports.data_usage_ranking(cleaned_wide(spark, folder))


def top_data_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who used the most data."""
    return reports.top_data_users(cleaned_wide(spark, folder))


def stored_table_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build and name all tables, then run the four customer reports on the stored wide table."""
    layout = _start(spark, "stored-tables")
    pipeline.full_run(spark, folder, layout)
    pipeline.name_tables(spark, layout, DATABASE)
    return reports.stored_reports(spark.table(f"{DATABASE}.dw_user_analytics"))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, revenue, mean ARPU and mean sessions per value segment."""
    return reports.segment_summary(cleaned_wide(spark, folder))


def churn_risk_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Churn-risk and active customers per staged country."""
    return reports.churn_risk_by_country(reports.churn_risk(cleaned_wide(spark, folder)))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of revenue held by the top 1%, 10% and 50% of customers."""
    return reports.revenue_concentration(cleaned_wide(spark, folder))




def churn_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the churn rule foretold the accounts that closed, at the start of each month."""
    apply_analytics_conf(spark)
    staged = (f(spark, folder) for f in (staged_customers, staged_sessions, staged_billing, first_closures))
    return closures.churn_rule_backtest(*staged, BACKTEST_DATES)


def closure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each open account closes within 30 days, by a model of observed closures."""
    layout = _start(spark, "closure-risk")
    sessions = read_export(spark, folder, schemas.SESSIONS).where(parse_wallclock("start_time") < F.lit(MODEL_AS_OF))
    used = staging.stage_sessions(staging.land_sessions(sessions))
    paid = billing_known_by(spark, folder, MODEL_AS_OF)
    return closures.closure_risk(staged_customers(spark, folder), used, paid, first_closures(spark, folder), MODEL_AS_OF, f"{layout.root}/model")


def site_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most sessions open at once on each cell site, and when."""
    apply_analytics_conf(spark)
    sites = keep_first(read_export(spark, folder, schemas.SITES), "session_id")
    return site_load.site_peak_load(landed_sessions(spark, folder), sites)


def site_movement_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How often customers move from one cell site to another between sessions."""
    apply_analytics_conf(spark)
    sites = keep_first(read_export(spark, folder, schemas.SITES), "session_id")
    return site_moves.site_movement_flows(landed_sessions(spark, folder), sites)


def subscriber_base_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts open, opened, closed and ported out in each month."""
    apply_analytics_conf(spark)
    return subscriber_base.base_movement(landed_customers(spark, folder), first_closures(spark, folder))


def account_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accounts still open at each age."""
    apply_analytics_conf(spark)
    return subscriber_base.survival_curve(landed_customers(spark, folder), first_closures(spark, folder), CLOSURES_FROM, REPORT_AS_OF_INSTANT)


# --- data quality ----------------------------------------------------------------

RAW_TABLES = [schemas.CUSTOMERS, schemas.BILLING, schemas.BILLING_REDELIVERY, schemas.SESSIONS]


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys, exact copies and conflicting keys per raw export."""
    apply_analytics_conf(spark)
    out = None
    for table in RAW_TABLES:
        raw = read_export(spark, folder, table, with_order=False)
        part = quality.duplicate_summary(raw, table, schemas.key_of(table))
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and distinct counts for every column of every raw export."""
    apply_analytics_conf(spark)
    out = None
    for table in RAW_TABLES:
        part = quality.column_profile(read_export(spark, folder, table, with_order=False), table)
        out = part if out is None else out.unionByName(part)
    return out


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers exported with differing attributes, and the version kept."""
    apply_analytics_conf(spark)
    return quality.customer_attribute_conflicts(read_export(spark, folder, schemas.CUSTOMERS))


def conflicting_billing_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions delivered with differing values, and whether keep-first agrees with keep-latest."""
    apply_analytics_conf(spark)
    return quality.conflicting_billing_retries(read_export(spark, folder, schemas.BILLING))


def _all_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, schemas.CUSTOMERS, with_order=False)


def orphan_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions of null or unknown customers."""
    apply_analytics_conf(spark)
    return quality.orphan_billing(staged_billing(spark, folder), _all_customers(spark, folder))


def orphan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sessions of null or unknown customers."""
    apply_analytics_conf(spark)
    return quality.orphan_sessions(drop_order(landed_sessions(spark, folder)), _all_customers(spark, folder))


def quarantine_invalid_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable and quarantined sessions in one pass; return the quarantine."""
    layout = _start(spark, "session-triage")
    tagged = quality.triage_sessions(drop_order(landed_sessions(spark, folder)), _all_customers(spark, folder))
    path = layout.staging("sessions_triaged")
    disposition = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    overwrite_table(tagged.withColumn("disposition", disposition), path, partition_by=["disposition"])
    return (
        spark.read.parquet(path)
        .where(F.col("disposition") == "quarantine")
        .select("session_id", "customer_id", "start_time", "end_time", "reason")
    )


def currency_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Landed amounts per standardised currency, showing that sums mix currencies."""
    apply_analytics_conf(spark)
    return quality.currency_revenue_mix(landed_billing(spark, folder))


def email_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per email domain, case-insensitively."""
    apply_analytics_conf(spark)
    return quality.email_domain_summary(landed_customers(spark, folder))


def late_session_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions delivered more than an hour after a later-starting session."""
    apply_analytics_conf(spark)
    return sequence.late_session_arrivals(landed_sessions(spark, folder))


def session_overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, overlapping session pairs and sessions in a pair."""
    apply_analytics_conf(spark)
    return sequence.session_overlap_counts(landed_sessions(spark, folder))


def mart_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned marts, then count customers that break each invariant."""
    layout = _start(spark, "mart-check")
    pipeline.full_run(spark, folder, layout, mode="cleaned")
    return consistency_checks(spark, layout)


def consistency_checks(spark: SparkSession, layout: pipeline.RunLayout) -> DataFrame:
    """Invariant violations between the written marts and the wide table."""

    def mart(name: str) -> DataFrame:
        return spark.read.parquet(layout.mart(name))

    usage, dist = mart("agg_user_usage"), mart("agg_session_distribution")
    bucket_total = usage.join(dist, "customer_id", "full").where(
        F.coalesce(F.col("short_sessions") + F.col("medium_sessions") + F.col("long_sessions"), F.lit(-1))
        != F.coalesce(F.col("total_sessions"), F.lit(-2))
    )
    monthly = mart("agg_monthly_revenue").groupBy("customer_id").agg(
        F.sum("total_revenue").alias("_m_rev"),
        F.sum("total_transactions").alias("_m_tx"),
        F.count(F.lit(1)).alias("_m_months"),
    )
    revenue = mart("agg_user_revenue")
    monthly_revenue = monthly.join(revenue, "customer_id", "full").where(
        ~F.col("_m_rev").eqNullSafe(F.col("total_revenue")) | ~F.col("_m_tx").eqNullSafe(F.col("total_transactions"))
    )
    active = monthly.join(mart("agg_arpu"), "customer_id", "full").where(
        ~F.col("_m_months").eqNullSafe(F.col("active_months"))
    )
    wide_counts = mart("dw_user_analytics").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    staged_ids = spark.read.parquet(layout.staging("stg_customers")).select("customer_id").distinct()
    wide_rows = staged_ids.join(wide_counts, "customer_id", "full").where(
        F.col("_n").isNull() | (F.col("_n") != 1)
    )
    checks = [
        ("bucket_total", bucket_total),
        ("monthly_revenue", monthly_revenue),
        ("active_months", active),
        ("wide_rows", wide_rows),
    ]
    out = None
    for name, bad in checks:
        part = bad.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), F.col("violations").cast("bigint")
        )
        out = part if out is None else out.unionByName(part)
    return out


# --- trends ----------------------------------------------------------------------


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Company revenue, transactions and paying customers per month."""
    apply_analytics_conf(spark)
    return trends.monthly_revenue_trend(staged_billing(spark, folder))


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of known customers per staged country."""
    apply_analytics_conf(spark)
    return trends.monthly_revenue_by_country(staged_billing(spark, folder), staged_customers(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active per month through sessions, billing, or either."""
    apply_analytics_conf(spark)
    sessions = staging.parsed_times(drop_order(landed_sessions(spark, folder)))
    latest = drop_order(staging.latest_billing(read_export(spark, folder, schemas.BILLING)))
    return trends.monthly_active_customers(sessions, latest)


def daily_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, megabytes and distinct customers per day."""
    apply_analytics_conf(spark)
    return trends.daily_usage_totals(staging.parsed_times(drop_order(landed_sessions(spark, folder))))


def hourly_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and megabytes per hour of day and session type."""
    apply_analytics_conf(spark)
    return trends.hourly_usage_profile(bucketed_sessions(spark, folder))


def session_type_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of short, medium and long sessions."""
    apply_analytics_conf(spark)
    return trends.session_type_share_by_month(bucketed_sessions(spark, folder))


def customer_account_age(spark: SparkSession, folder: str) -> DataFrame:
    """Account age in days at the report date, and whether still in grace."""
    apply_analytics_conf(spark)
    return trends.customer_account_age(drop_order(landed_customers(spark, folder)), REPORT_AS_OF)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per signup-month cohort and months since signup."""
    apply_analytics_conf(spark)
    return trends.cohort_revenue(drop_order(landed_customers(spark, folder)), staged_billing(spark, folder))


def arpu_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per paying customer by signup cohort and months since signup."""
    apply_analytics_conf(spark)
    return trends.arpu_by_cohort(drop_order(landed_customers(spark, folder)), staged_billing(spark, folder))


def revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer with the previous month and the running total."""
    apply_analytics_conf(spark)
    return trends.revenue_history(marts.agg_monthly_revenue(staged_billing(spark, folder)))


def rolling_30_day_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30-day sessions and megabytes for every active customer day."""
    apply_analytics_conf(spark)
    return trends.rolling_30_day_usage(staging.parsed_times(drop_order(landed_sessions(spark, folder))))


def monthly_engagement_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in each customer's session count."""
    apply_analytics_conf(spark)
    return trends.monthly_engagement_change(staging.parsed_times(drop_order(landed_sessions(spark, folder))))


def recent_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, megabytes and revenue in the last 30 days against the 30 before."""
    apply_analytics_conf(spark)
    return trends.recent_activity_trend(
        _all_customers(spark, folder),
        staging.parsed_times(drop_order(landed_sessions(spark, folder))),
        staged_billing(spark, folder),
        REPORT_AS_OF_INSTANT,
    )


def usage_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, megabytes and active customers per month and staged country."""
    apply_analytics_conf(spark)
    sessions = staging.parsed_times(drop_order(landed_sessions(spark, folder)))
    return trends.usage_by_country_month(sessions, staged_customers(spark, folder))


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each customer's last session and payment, with a recency band."""
    apply_analytics_conf(spark)
    return trends.customer_recency(
        drop_order(landed_customers(spark, folder)),
        staging.parsed_times(drop_order(landed_sessions(spark, folder))),
        staged_billing(spark, folder),
        REPORT_AS_OF_INSTANT,
    )


def monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active in a month and not the next, per month, with the churned share."""
    apply_analytics_conf(spark)
    sessions = staging.parsed_times(drop_order(landed_sessions(spark, folder)))
    return trends.monthly_churn(sessions, staged_billing(spark, folder))


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue customers of every month."""
    apply_analytics_conf(spark)
    return reports.top_per_month(marts.agg_monthly_revenue(staged_billing(spark, folder)))


def as_run_vs_cleaned_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose revenue, ARPU or identity differ between the two modes."""
    apply_analytics_conf(spark)
    return reports.mode_differences(as_run_wide(spark, folder), cleaned_wide(spark, folder))


# --- approximate summaries ----------------------------------------------------------


def usage_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration and megabyte percentiles per session type."""
    apply_analytics_conf(spark)
    return approx.usage_quantiles(bucketed_sessions(spark, folder))


def distinct_customers_per_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers with sessions per month."""
    apply_analytics_conf(spark)
    return approx.distinct_customers_per_month(staging.parsed_times(drop_order(landed_sessions(spark, folder))))


def arpu_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ARPU quartiles across customers."""
    return approx.arpu_quantiles(cleaned_wide(spark, folder))


def heavy_hitter_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of sessions, from a bounded-memory summary."""
    apply_analytics_conf(spark)
    return approx.heavy_hitters(drop_order(landed_sessions(spark, folder)))


# --- models ------------------------------------------------------------------------


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """One churn feature row per customer at the report date."""
    apply_analytics_conf(spark)
    return models.churn_features(
        drop_order(landed_customers(spark, folder)),
        staging.parsed_times(drop_order(landed_sessions(spark, folder))),
        staged_billing(spark, folder),
        REPORT_AS_OF_INSTANT,
    )


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability per customer from a model trained on the previous 30 days."""
    apply_analytics_conf(spark)
    scores, _ = models.churn_propensity(
        drop_order(landed_customers(spark, folder)),
        staging.parsed_times(drop_order(landed_sessions(spark, folder))),
        staged_billing(spark, folder),
        REPORT_AS_OF_INSTANT,
    )
    return scores


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped into value clusters by revenue, usage and session mix."""
    return models.value_clusters(cleaned_wide(spark, folder))


def session_usage_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose volume is far above their duration times the usual rate."""
    apply_analytics_conf(spark)
    return models.usage_anomalies(staged_sessions(spark, folder))


# --- loads, merges and files -------------------------------------------------------------


def append_conflict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Land the first billing delivery, then check the second before appending it.

    The append is tried with the default policy, which refuses it and leaves the
    landing table as it was when any id is already landed; the report lists
    those ids.
    """
    layout = _start(spark, "append-check")
    path = layout.landing(schemas.BILLING)
    pipeline.ingest_table(spark, folder, schemas.BILLING, path)
    second = read_export(spark, folder, schemas.BILLING_REDELIVERY)
    report = conflicting_keys(second, read_landing(spark, path, schemas.BILLING), "transaction_id")
    report = _materialize(spark, report, f"{layout.root}/reports/append_conflicts")
    with contextlib.suppress(LandingConflict):
        append_to_landing(spark, staging.land_billing(second), path, schemas.BILLING)
    return report


def incremental_billing_append(spark: SparkSession, folder: str) -> DataFrame:
    """Land the first billing delivery, then append only the new ids of the second."""
    layout = _start(spark, "billing-append")
    path = layout.landing(schemas.BILLING)
    pipeline.ingest_table(spark, folder, schemas.BILLING, path)
    second = staging.land_billing(read_export(spark, folder, schemas.BILLING_REDELIVERY, delivery=1))
    append_to_landing(spark, second, path, schemas.BILLING, on_conflict="skip")
    return read_landing(spark, path, schemas.BILLING)


def billing_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the first delivery, then merge the second into it by month partition."""
    layout = _start(spark, "billing-upsert")
    path = layout.staging("stg_billing")
    merge.merge_latest(spark, read_export(spark, folder, schemas.BILLING), path)
    second = read_export(spark, folder, schemas.BILLING_REDELIVERY, delivery=1)
    merge.merge_latest(spark, second, path)
    return merge.read_staged_billing(spark, path).select(*merge.STAGED_COLUMNS)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revenue marts from the first delivery, merge the second and list every month it restates."""
    layout = _start(spark, "mart-refresh")
    billing, tables = layout.staging("stg_billing"), f"{layout.root}/marts"
    merge.merge_latest(spark, read_export(spark, folder, schemas.BILLING), billing)
    usage = marts.usage_rollup(staged_sessions(spark, folder))
    refresh.build_revenue_marts(spark, billing, staged_customers(spark, folder), usage, tables)
    merge.merge_latest(spark, read_export(spark, folder, schemas.BILLING_REDELIVERY, delivery=1), billing)
    return refresh.refresh_revenue_marts(spark, billing, tables)


def billing_month_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged billing partitioned by month; return rows per month."""
    layout = _start(spark, "billing-by-month")
    path = layout.staging("stg_billing")
    merge.write_staged_billing(staged_billing(spark, folder), path)
    return merge.month_row_counts(spark, path)


def raw_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write billing as CSV and read it back by header without losing a value."""
    layout = _start(spark, "csv-roundtrip")
    path = f"{layout.root}/exports/{schemas.BILLING}.csv"
    write_csv_export(read_export(spark, folder, schemas.BILLING, with_order=False), path)
    return read_csv_export(spark, path, schemas.BILLING_SCHEMA)



# --- streams -------------------------------------------------------------------------


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sessions into landing, then restart from the checkpoint (adds nothing)."""
    layout = _start(spark, "stream-landing")
    streams.landing_ingest(spark, folder, layout.root)
    # A restart from the same checkpoint finds nothing new and adds nothing.
    return streams.landing_ingest(spark, folder, layout.root)


def stream_session_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer usage kept current from the session stream."""
    layout = _start(spark, "stream-usage")
    return streams.session_usage(spark, folder, layout.root)


def stream_billing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per customer from the billing stream, each id once."""
    layout = _start(spark, "stream-revenue")
    return streams.billing_revenue(spark, folder, layout.root)


def stream_hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly session counts and volume from the session stream, late rows included."""
    layout = _start(spark, "stream-hourly")
    return streams.hourly_sessions(spark, folder, layout.root)


def stream_usage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per customer, raised when its streamed sessions pass the mark for heavy users."""
    layout = _start(spark, "stream-alerts")
    return streams.usage_alerts(spark, folder, layout.root)


def stream_billing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Both billing deliveries streamed and merged into month-partitioned staged billing."""
    layout = _start(spark, "stream-upsert")
    return streams.billing_upsert(spark, folder, layout.root)


def stream_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Churn labels kept current from the session and billing streams."""
    layout = _start(spark, "stream-churn")
    customers = drop_order(landed_customers(spark, folder))
    return streams.churn_flags(spark, folder, layout.root, customers)


# --- stand-in data ---------------------------------------------------------------------

SYNTH_SEED = 42


def _distinct_keys(spark: SparkSession, folder: str, table: str) -> int:
    key = schemas.key_of(table)
    return read_export(spark, folder, table, with_order=False).agg(F.count_distinct(key)).first()[0]


def _written_csv(spark: SparkSession, df: DataFrame, label: str, schema) -> DataFrame:
    layout = _start(spark, label)
    path = f"{layout.root}/exports/{label}.csv"
    write_csv_export(df, path)
    return read_csv_export(spark, path, schema)


def synth_skewed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted draw of a customer id per session row of the export."""
    apply_analytics_conf(spark)
    _start(spark, "synth-ids")
    n = _distinct_keys(spark, folder, schemas.CUSTOMERS)
    draws = spark.range(read_export(spark, folder, schemas.SESSIONS, with_order=False).count()).toDF("draw_id")
    return synthetic.skewed_ids(spark, n, draws, "draw_id", SYNTH_SEED).select("draw_id", "customer_id")


def synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in customer export of the same size, written as CSV and read back."""
    apply_analytics_conf(spark)
    n = _distinct_keys(spark, folder, schemas.CUSTOMERS)
    df = synthetic.synth_customers(spark, n, REPORT_AS_OF, SYNTH_SEED)
    return _written_csv(spark, df, "synth-customers", schemas.CUSTOMERS_SCHEMA)


def synth_billing(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in billing export of the same size, written as CSV and read back."""
    apply_analytics_conf(spark)
    _start(spark, "synth-billing-work")
    m = _distinct_keys(spark, folder, schemas.BILLING)
    n = _distinct_keys(spark, folder, schemas.CUSTOMERS)
    df = synthetic.synth_billing(spark, m, n, REPORT_AS_OF, SYNTH_SEED)
    return _written_csv(spark, df, "synth-billing", schemas.BILLING_SCHEMA)


def synth_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in session export of the same size, written as CSV and read back."""
    apply_analytics_conf(spark)
    _start(spark, "synth-sessions-work")
    m = _distinct_keys(spark, folder, schemas.SESSIONS)
    n = _distinct_keys(spark, folder, schemas.CUSTOMERS)
    df = synthetic.synth_sessions(spark, m, n, REPORT_AS_OF, SYNTH_SEED)
    export_order = ["session_id", "customer_id", "start_time", "end_time", "data_used_mb"]
    out = _written_csv(spark, df.select(*export_order), "synth-sessions", schemas.SESSIONS_SCHEMA)
    return out.select(*export_order)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The session export plus exact copies of about 2% of its rows."""
    apply_analytics_conf(spark)
    raw = read_export(spark, folder, schemas.SESSIONS, with_order=False)
    export_order = ["session_id", "customer_id", "start_time", "end_time", "data_used_mb"]
    return synthetic.inject_duplicates(raw.select(*export_order), 0.02, SYNTH_SEED)


# --- correction delays, places and days --------------------------------------------------


def billing_retry_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Time between the first and the kept version of transactions delivered again."""
    apply_analytics_conf(spark)
    first, second = (read_export(spark, folder, t, delivery=k) for k, t in enumerate((schemas.BILLING, schemas.BILLING_REDELIVERY)))
    return windows_of_use.retry_delay(first.unionByName(second))


def usage_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, megabytes and active customers per month and network region."""
    apply_analytics_conf(spark)
    sites = keep_first(read_export(spark, folder, schemas.SITES), "session_id")
    return windows_of_use.usage_by_region_month(staging.parsed_times(drop_order(landed_sessions(spark, folder))), sites)


def usage_per_customer_day_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of each customer's daily megabytes, for per-customer thresholds."""
    apply_analytics_conf(spark)
    return windows_of_use.daily_usage_percentiles(staging.parsed_times(drop_order(landed_sessions(spark, folder))))


# --- customers behind the records ---------------------------------------------------------


def stitched_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that the network recorded in pieces, joined where the pause is at most a minute."""
    apply_analytics_conf(spark)
    return stitching.stitched_sessions(drop_order(landed_sessions(spark, folder)))


def customer_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's value segment and churn risk over time, one row per period without a change."""
    apply_analytics_conf(spark)
    return label_history.label_history(staged_customers(spark, folder), staged_sessions(spark, folder), staged_billing(spark, folder))


def person_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Value segment of every account and of the person who owns it, found by shared email addresses."""
    apply_analytics_conf(spark)
    raw = read_export(spark, folder, schemas.CUSTOMERS, with_order=False)
    return persons.person_value_segments(raw, staged_billing(spark, folder))


def revenue_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue expected from each customer in the next 30 days, by a model of what customers paid before."""
    layout = _start(spark, "revenue-forecast")
    known = billing_known_by(spark, folder, MODEL_AS_OF)
    return forecast.revenue_forecast(staged_customers(spark, folder), known, MODEL_AS_OF, f"{layout.root}/model")
