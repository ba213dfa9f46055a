"""Reports over the wide customer table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import churn_label, value_segment
from ..functions.labels import GRACE_DAYS, MISMATCH_MB_ABOVE, MISMATCH_REVENUE_BELOW
from .ranking import dense_position

IDENTITY = ["customer_id", "customer_name", "email", "country"]


def top_customers(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue customers; ties go to the smaller id."""
    return (
        wide.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        .limit(n)
        .select(*IDENTITY, "total_revenue", "total_transactions")
    )


def customer_segmentation(wide: DataFrame) -> DataFrame:
    return wide.select(
        *IDENTITY,
        "total_revenue",
        "total_transactions",
        "arpu",
        value_segment(F.col("total_revenue")).alias("customer_segment"),
    )


def churn_risk(wide: DataFrame) -> DataFrame:
    return wide.select(
        *IDENTITY,
        "total_revenue",
        "total_sessions",
        "arpu",
        churn_label(F.col("total_sessions"), F.col("total_revenue")).alias("churn_risk"),
    )


def account_age_days(created_at, as_of) -> F.Column:
    """Days from the UTC date of ``created_at`` to ``as_of``."""
    return F.date_diff(F.lit(as_of).cast("date"), F.to_date(created_at))


def churn_risk_grace(wide: DataFrame, customers: DataFrame, as_of, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Churn risk that never flags an account ``grace_days`` old or younger.

    The wide table has no signup instant, so it is joined back from the staged
    customers (one row per customer on both sides).
    """
    created = customers.select("customer_id", "created_at")
    old_enough = account_age_days(F.col("created_at"), as_of) > grace_days
    return wide.join(created, "customer_id", "left").select(
        *IDENTITY,
        "total_revenue",
        "total_sessions",
        "arpu",
        churn_label(F.col("total_sessions"), F.col("total_revenue"), old_enough).alias("churn_risk"),
    )


def revenue_usage_mismatch(wide: DataFrame) -> DataFrame:
    """Heavy data users who pay little, heaviest first (ties by id)."""
    return (
        wide.where(
            (F.col("total_data_used_mb") > MISMATCH_MB_ABOVE)
            & (F.col("total_revenue") < MISMATCH_REVENUE_BELOW)
        )
        .select(*IDENTITY, "total_data_used_mb", "total_revenue", "total_sessions", "arpu")
        .orderBy(F.col("total_data_used_mb").desc(), F.col("customer_id").asc())
    )


def data_usage_ranking(wide: DataFrame) -> DataFrame:
    """Every customer ranked 1..N by data used, heaviest first, ties by id."""
    ranked = dense_position(
        wide.select("customer_id", "total_data_used_mb"),
        [F.col("total_data_used_mb").desc(), F.col("customer_id").asc()],
        "usage_rank",
    )
    return ranked.select("usage_rank", "customer_id", "total_data_used_mb")


def top_data_users(wide: DataFrame, n: int = 10) -> DataFrame:
    return (
        wide.orderBy(F.col("total_data_used_mb").desc(), F.col("customer_id").asc())
        .limit(n)
        .select("customer_id", "customer_name", "total_data_used_mb", "total_sessions", "avg_data_per_session_mb")
    )


def segment_summary(wide: DataFrame) -> DataFrame:
    return wide.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("arpu").alias("avg_arpu"),
        F.avg("total_sessions").alias("avg_sessions"),
    )


def churn_risk_by_country(churn: DataFrame) -> DataFrame:
    return churn.groupBy("country", "churn_risk").agg(F.count(F.lit(1)).alias("customers"))


def revenue_concentration(wide: DataFrame, percents=(1, 10, 50)) -> DataFrame:
    """Share of all revenue held by the top 1%, 10% and 50% of customers.

    Customers are ranked once (distributed, see ``dense_position``; the
    ranked rows are checkpointed), the customer count is read from the ranks,
    and each cut is a conditional sum over them, so ties at a cut cannot
    change the share.
    """
    ranked = dense_position(
        wide.select("customer_id", "total_revenue"),
        [F.col("total_revenue").desc(), F.col("customer_id").asc()],
        "pos",
    )
    n = ranked.agg(F.max("pos")).first()[0] or 0
    cuts = {int(p): (int(p) * n + 99) // 100 for p in percents}
    sums = ranked.agg(
        F.sum("total_revenue").alias("all_revenue"),
        *[
            F.sum(F.when(F.col("pos") <= k, F.col("total_revenue"))).alias(f"held_{p}")
            for p, k in cuts.items()
        ],
    )
    total = F.when(F.col("all_revenue") != 0, F.col("all_revenue").cast("double"))
    rows = [
        F.struct(
            F.lit(p).cast("int").alias("top_percent"),
            F.lit(k).cast("bigint").alias("customers"),
            F.try_divide(F.coalesce(F.col(f"held_{p}"), F.lit(0)).cast("double"), total).alias(
                "revenue_share"
            ),
        )
        for p, k in cuts.items()
    ]
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_per_month(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers of every month (ties by smaller id).

    ``row_number() <= n`` becomes a group limit that Catalyst also applies
    before the shuffle, so each task sends at most ``n`` rows per month.
    """
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
    return (
        monthly.withColumn("revenue_rank", F.row_number().over(w))
        .where(F.col("revenue_rank") <= n)
        .select("month", "revenue_rank", "customer_id", "total_revenue")
    )


def mode_differences(as_run: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Customers whose revenue, ARPU or identity differs between the two modes."""
    a = as_run.select(
        "customer_id",
        F.col("total_revenue").alias("as_run_revenue"),
        F.col("arpu").alias("as_run_arpu"),
        F.col("customer_name").alias("_a_name"),
        F.col("email").alias("_a_email"),
        F.col("country").alias("_a_country"),
    )
    c = cleaned.select(
        "customer_id",
        F.col("total_revenue").alias("cleaned_revenue"),
        F.col("arpu").alias("cleaned_arpu"),
        F.col("customer_name").alias("_c_name"),
        F.col("email").alias("_c_email"),
        F.col("country").alias("_c_country"),
    )
    changed = ~(
        F.col("_a_name").eqNullSafe(F.col("_c_name"))
        & F.col("_a_email").eqNullSafe(F.col("_c_email"))
        & F.col("_a_country").eqNullSafe(F.col("_c_country"))
    )
    joined = a.join(c, "customer_id").withColumn("identity_changed", changed)
    differs = (
        ~F.col("as_run_revenue").eqNullSafe(F.col("cleaned_revenue"))
        | ~F.col("as_run_arpu").eqNullSafe(F.col("cleaned_arpu"))
        | F.col("identity_changed")
    )
    return joined.where(differs).select(
        "customer_id", "as_run_revenue", "cleaned_revenue", "as_run_arpu", "cleaned_arpu", "identity_changed"
    )


__all__ = [
    "mode_differences",
    "top_per_month",
    "GRACE_DAYS",
    "IDENTITY",
    "account_age_days",
    "churn_risk",
    "churn_risk_by_country",
    "churn_risk_grace",
    "customer_segmentation",
    "data_usage_ranking",
    "revenue_concentration",
    "revenue_usage_mismatch",
    "segment_summary",
    "top_customers",
    "top_data_users",
]


def stored_reports(wide: DataFrame) -> DataFrame:
    """The four customer reports in one table, from the stored wide table alone.

    ``place`` numbers the reports that have an order; ``label`` is the segment or
    churn risk of those that give one.
    """
    top, mismatch = top_customers(wide), revenue_usage_mismatch(wide)
    no_place, no_label = F.lit(None).cast("bigint").alias("place"), F.lit(None).cast("string").alias("label")
    ranked = {
        "top_customers": dense_position(top, [F.desc("total_revenue"), F.asc("customer_id")], "place"),
        "revenue_usage_mismatch": dense_position(mismatch, [F.desc("total_data_used_mb"), F.asc("customer_id")], "place"),
    }
    labelled = {
        "customer_segmentation": customer_segmentation(wide).withColumnRenamed("customer_segment", "label"),
        "churn_risk": churn_risk(wide).withColumnRenamed("churn_risk", "label"),
    }
    parts = [df.select(F.lit(name).alias("report"), "customer_id", "place", no_label) for name, df in ranked.items()]
    parts += [df.select(F.lit(name).alias("report"), "customer_id", no_place, "label") for name, df in labelled.items()]
    figures = wide.select("customer_id", "total_revenue", "total_data_used_mb", "total_sessions")
    return reduce(DataFrame.unionByName, parts).join(figures, "customer_id").select(
        "report", "customer_id", "place", "label", "total_revenue", "total_data_used_mb", "total_sessions"
    )
