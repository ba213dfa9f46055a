"""Data-quality reports over the raw exports and the staged facts.

All of them are aggregations: repeated rows are first collapsed to distinct
versions with a count (a partial, map-side aggregate), then summarised per
key, so a key repeated many times costs one row per version after the first
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import email_domain, parse_wallclock
from ..sources.exports import DELIVERY_SEQ
from .skew import join_customers


def _versions(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per (key, distinct attribute values), with copies and first delivery."""
    aggs = [F.count(F.lit(1)).alias("_copies")]
    if DELIVERY_SEQ in df.columns:
        aggs.append(F.min(DELIVERY_SEQ).alias("_first_seq"))
    return df.groupBy(key, *attrs).agg(*aggs)


def duplicate_summary(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct keys, repeated rows, exact copies and conflicting keys."""
    cols = [c for c in df.columns if c != DELIVERY_SEQ]
    versions = _versions(df.select(*cols), key, [c for c in cols if c != key])
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    totals = per_key.agg(
        F.sum("copies").alias("rows"),
        F.count(key).alias("distinct_keys"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
        .cast("bigint")
        .alias("exact_copies"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    One aggregation for the whole table; Spark expands the distinct counts so
    each column is de-duplicated in its own partial aggregate.
    """
    cols = [c for c in df.columns if c != DELIVERY_SEQ]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
        aggs.append(F.count_distinct(c).alias(f"d_{c}"))
    totals = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("null_count"),
            F.col(f"d_{c}").alias("distinct_values"),
        )
        for c in cols
    ]
    return totals.select(F.col("_rows"), F.explode(F.array(*per_column)).alias("p")).select(
        F.lit(table).alias("table_name"),
        "p.column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("p.distinct_values").cast("bigint").alias("distinct_values"),
    )


def customer_attribute_conflicts(customers: DataFrame) -> DataFrame:
    """Accounts exported with different attributes, and the version the load keeps."""
    attrs = ["name", "email", "country", "created_at"]
    versions = _versions(customers, "customer_id", attrs)
    kept = F.min_by(F.struct("email", "country"), F.col("_first_seq"))
    return (
        versions.groupBy("customer_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            kept.alias("kept"),
        )
        .where("versions > 1")
        .select("customer_id", "rows", "versions", "kept.email", "kept.country")
        .withColumnRenamed("email", "kept_email")
        .withColumnRenamed("country", "kept_country")
    )


def conflicting_billing_retries(billing: DataFrame) -> DataFrame:
    """Transactions delivered with differing values.

    The first delivered row is also the keep-latest choice exactly when its
    date equals the greatest date of the transaction (it wins every tie).
    """
    attrs = ["customer_id", "amount", "currency", "transaction_date"]
    versions = _versions(billing, "transaction_id", attrs)
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.min_by("transaction_date", "_first_seq").alias("_first_row_date"),
        )
        .where("versions > 1")
        .select(
            "transaction_id",
            "copies",
            "versions",
            "first_date",
            "last_date",
            (F.col("_first_row_date") == F.col("last_date")).alias("first_wins"),
        )
    )


def known_ids(customers: DataFrame) -> DataFrame:
    """Distinct account numbers of the customer export."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def with_customer_check(facts: DataFrame, customers: DataFrame, fact_id: str) -> DataFrame:
    """Add ``_known``: true when the fact's customer_id is an account number."""
    ids = known_ids(customers).withColumn("_known", F.lit(True))
    return join_customers(facts, ids, fact_id).withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    )


def orphan_reason() -> F.Column:
    return (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(~F.col("_known"), "unknown_customer")
    )


def orphan_billing(staged_billing: DataFrame, customers: DataFrame) -> DataFrame:
    checked = with_customer_check(staged_billing, customers, "transaction_id")
    return checked.withColumn("reason", orphan_reason()).where("reason is not null").select(
        "transaction_id", "customer_id", "amount", "reason"
    )


def orphan_sessions(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    checked = with_customer_check(sessions, customers, "session_id")
    return checked.withColumn("reason", orphan_reason()).where("reason is not null").select(
        "session_id", "customer_id", "data_used_mb", "reason"
    )


def triage_sessions(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Tag every landed session with its quarantine reason (null when usable).

    The first matching reason applies: null customer, unknown customer, a
    missing time, then an end at or before the start.
    """
    checked = with_customer_check(sessions, customers, "session_id")
    start = parse_wallclock(F.col("start_time"))
    end = parse_wallclock(F.col("end_time"))
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(~F.col("_known"), "unknown_customer")
        .when(F.col("start_time").isNull() | F.col("end_time").isNull(), "missing_time")
        .when(end <= start, "end_not_after_start")
    )
    return checked.withColumn("reason", reason).drop("_known")


def currency_revenue_mix(landed_billing: DataFrame) -> DataFrame:
    """Landed amounts per standardised currency, with no conversion."""
    return landed_billing.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).alias("total_amount"),
    )


def email_domain_summary(customers: DataFrame) -> DataFrame:
    """Accounts per email domain (text after the last '@', lower-cased)."""
    return (
        customers.where(F.col("email").isNotNull() & F.col("email").contains("@"))
        .groupBy(email_domain("email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
