"""Churn features, a trained churn model, value clusters and usage anomalies.

Features are per-customer aggregates joined on the customer list (one row
per customer on every side). Training and scoring use Spark ML, which runs
every iteration as a distributed pass over the feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions import churn_label, month_start
from ..functions.labels import GRACE_DAYS
from .skew import join_customers
from .trends import MONEY_SUM, recent_activity_trend

FEATURE_COLUMNS = [
    "account_age_days",
    "sessions_recent",
    "sessions_prior",
    "mb_recent",
    "mb_prior",
    "revenue_recent",
    "revenue_prior",
    "active_months",
    "avg_monthly_revenue",
    "last_month_sessions",
    "engagement_change",
    "days_since_last_session",
    "days_since_last_payment",
    "total_sessions",
    "total_revenue",
]


def churn_features(
    customers: DataFrame,
    sessions: DataFrame,
    staged_billing: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """One feature row per customer, using only facts before ``as_of``.

    Account age, 30-day recent and prior activity (trend), revenue history
    (active months, mean monthly revenue), engagement change between the last
    two calendar months before ``as_of``, recency of use and payment, and
    lifetime totals.
    """
    end = F.lit(as_of).cast("timestamp")
    as_of_date = F.lit(as_of.date()).cast("date")
    s = sessions.where(
        F.col("customer_id").isNotNull() & F.col("start_time").isNotNull() & (F.col("start_time") < end)
    )
    b = staged_billing.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < end))

    trend = recent_activity_trend(customers, s, b, as_of)
    last_month = F.add_months(F.trunc(as_of_date, "month"), -1)
    month_before = F.add_months(F.trunc(as_of_date, "month"), -2)
    s_month = month_start(F.col("start_time"))
    use = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.max("start_time").alias("_last_session"),
        F.count(F.when(s_month == last_month, 1)).alias("last_month_sessions"),
        F.count(F.when(s_month == month_before, 1)).alias("_month_before_sessions"),
    )
    pay = b.groupBy("customer_id").agg(
        F.sum("amount").alias("total_revenue"),
        F.count_distinct(month_start(F.col("transaction_date"))).alias("active_months"),
        F.max("transaction_date").alias("_last_payment"),
    )
    base = customers.select("customer_id", "created_at")
    zero = F.lit(0).cast(MONEY_SUM)
    out = base.join(trend, "customer_id", "left").join(use, "customer_id", "left").join(pay, "customer_id", "left")
    revenue = F.coalesce(F.col("total_revenue"), zero)
    months = F.coalesce(F.col("active_months"), F.lit(0))
    return out.select(
        "customer_id",
        F.date_diff(as_of_date, F.to_date("created_at")).alias("account_age_days"),
        "sessions_recent",
        "sessions_prior",
        "mb_recent",
        "mb_prior",
        "revenue_recent",
        "revenue_prior",
        months.cast("bigint").alias("active_months"),
        F.when(months > 0, revenue.cast("double") / months).otherwise(F.lit(0.0)).alias("avg_monthly_revenue"),
        F.coalesce(F.col("last_month_sessions"), F.lit(0)).cast("bigint").alias("last_month_sessions"),
        (
            F.coalesce(F.col("last_month_sessions"), F.lit(0))
            - F.coalesce(F.col("_month_before_sessions"), F.lit(0))
        ).cast("bigint").alias("engagement_change"),
        F.date_diff(as_of_date, F.to_date("_last_session")).alias("days_since_last_session"),
        F.date_diff(as_of_date, F.to_date("_last_payment")).alias("days_since_last_payment"),
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        revenue.cast(MONEY_SUM).alias("total_revenue"),
    )


def _numeric(features: DataFrame, never_seen_days: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns as doubles; recency of a customer never seen is large."""
    cols = [F.col(c) for c in keep]
    for c in FEATURE_COLUMNS:
        v = F.col(c).cast("double")
        if c.startswith("days_since"):
            v = F.coalesce(v, F.lit(float(never_seen_days)))
        cols.append(F.coalesce(v, F.lit(0.0)).alias(c))
    return features.select("customer_id", *cols)


def churn_training_set(
    customers: DataFrame,
    sessions: DataFrame,
    staged_billing: DataFrame,
    as_of: dt.datetime,
    horizon_days: int = 30,
) -> DataFrame:
    """Features as of ``as_of - horizon`` with the label 'no activity in the horizon'.

    Only accounts older than the grace period at the cutoff are labelled, so
    brand-new accounts do not teach the model that silence means churn.
    """
    cutoff = as_of - dt.timedelta(days=horizon_days)
    feats = churn_features(customers, sessions, staged_billing, cutoff)
    lo, hi = F.lit(cutoff).cast("timestamp"), F.lit(as_of).cast("timestamp")
    active = (
        sessions.where(F.col("customer_id").isNotNull() & (F.col("start_time") >= lo) & (F.col("start_time") < hi))
        .select("customer_id")
        .unionByName(
            staged_billing.where(
                F.col("customer_id").isNotNull() & (F.col("transaction_date") >= lo) & (F.col("transaction_date") < hi)
            ).select("customer_id")
        )
        .distinct()
        .withColumn("_active", F.lit(1.0))
    )
    labelled = feats.where(F.col("account_age_days") > GRACE_DAYS).join(active, "customer_id", "left")
    return labelled.withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active")


def churn_model_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[assembler, scaler, lr])


def churn_propensity(
    customers: DataFrame,
    sessions: DataFrame,
    staged_billing: DataFrame,
    as_of: dt.datetime,
    horizon_days: int = 30,
    train_fraction: float = 1.0,
) -> tuple[DataFrame, object]:
    """Train on the previous horizon and score every customer as of ``as_of``.

    Returns the scores (customer_id, churn_probability, churn_predicted,
    rule_churn_risk) and the fitted model. ``train_fraction`` below 1 keeps a
    hash-chosen share of customers out of training for evaluation.
    """
    never = 10 * 365
    shared_dir(customers.sparkSession)
    # Training and scoring read the same facts several times; cut the lineage once.
    customers = customers.select("customer_id", "created_at").checkpoint(eager=True)
    sessions = sessions.select("customer_id", "start_time", "data_used_mb").checkpoint(eager=True)
    staged_billing = staged_billing.select("customer_id", "amount", "transaction_date").checkpoint(eager=True)
    train = churn_training_set(customers, sessions, staged_billing, as_of, horizon_days)
    train = _numeric(train, never, keep=("label",))
    if train_fraction < 1.0:
        train = train.where(in_training_share(F.col("customer_id"), train_fraction))
    model = churn_model_pipeline().fit(train)
    current = churn_features(customers, sessions, staged_billing, as_of)
    scored = model.transform(_numeric(current, never))
    p1 = vector_to_array(F.col("probability"))[1]
    rule = churn_label(F.col("total_sessions"), F.col("total_revenue"))
    return (
        scored.select(
            "customer_id",
            p1.alias("churn_probability"),
            (p1 >= 0.5).alias("churn_predicted"),
            rule.alias("rule_churn_risk"),
        ),
        model,
    )


def in_training_share(customer_id, fraction: float):
    """Deterministic split by customer: a hash bucket below ``fraction`` trains."""
    bucket = F.pmod(F.xxhash64(customer_id), F.lit(10_000))
    return bucket < F.lit(int(fraction * 10_000))


def value_clusters(wide: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of customers by revenue, usage and session mix.

    Features are log-scaled totals and the short/medium/long shares,
    standardised. Clusters are renumbered by mean revenue, 1 = highest value.
    """
    sessions = F.col("total_sessions").cast("double")

    def share(c: str):
        return F.when(sessions > 0, F.col(c) / sessions).otherwise(F.lit(0.0))

    shared_dir(wide.sparkSession)
    # Scaling, clustering and scoring each read the features; the wide table is built once.
    feats = wide.select(
        "customer_id",
        "total_revenue",
        "total_data_used_mb",
        "total_sessions",
        F.log1p(F.col("total_revenue").cast("double")).alias("f_revenue"),
        F.log1p(F.col("total_data_used_mb").cast("double")).alias("f_usage"),
        F.log1p(sessions).alias("f_sessions"),
        share("short_sessions").alias("f_short"),
        share("medium_sessions").alias("f_medium"),
        share("long_sessions").alias("f_long"),
    ).checkpoint(eager=True)
    cols = ["f_revenue", "f_usage", "f_sessions", "f_short", "f_medium", "f_long"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
        ]
    )
    model = pipe.fit(feats)
    assigned = model.transform(feats)
    means = assigned.groupBy("_cluster").agg(F.avg(F.col("total_revenue").cast("double")).alias("_mean"))
    # One row per cluster (k rows), so the ordering window is tiny.
    ranks = means.withColumn("value_cluster", F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")))
    return assigned.join(F.broadcast(ranks.select("_cluster", "value_cluster")), "_cluster").select(
        "customer_id",
        F.col("value_cluster").cast("int").alias("value_cluster"),
        "total_revenue",
        "total_data_used_mb",
        "total_sessions",
    )


def usage_anomalies(
    staged_sessions: DataFrame,
    factor: float = 10.0,
    min_history: int = 5,
    min_mb: float = 1.0,
    accuracy: int = 1000,
) -> DataFrame:
    """Sessions whose volume is far above their duration times the usual rate.

    The usual rate (MB per second) is the customer's median rate when it has
    at least ``min_history`` timed sessions, else the median of all sessions.
    Medians come from mergeable quantile sketches, so a busy customer is
    summarised inside each task before the shuffle.

    A session of 0 seconds is expected to carry what one second does. Where the
    usual rate is 0, any volume above ``min_mb`` stands out and has no ratio.
    """
    shared_dir(staged_sessions.sparkSession)
    # Read three times (overall median, per-customer medians, scoring).
    sessions = staged_sessions.where(F.col("session_duration_sec") >= 0).checkpoint(eager=True)
    timed = sessions.where(F.col("session_duration_sec") > 0).withColumn(
        "_rate", F.col("data_used_mb").cast("double") / F.col("session_duration_sec")
    )
    overall = timed.agg(F.percentile_approx("_rate", 0.5, accuracy).alias("_global")).first()["_global"]
    per_customer = (
        timed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_rate", 0.5, accuracy).alias("_median"),
        )
        .where(F.col("_n") >= min_history)
    )
    rate = F.coalesce(F.col("_median"), F.lit(overall or 0.0))
    expected = F.greatest(F.col("session_duration_sec"), F.lit(1)) * rate
    scored = join_customers(sessions, per_customer, "session_id").withColumn("expected_mb", expected)
    used = F.col("data_used_mb").cast("double")
    return scored.where((used > F.lit(min_mb)) & (used > F.col("expected_mb") * F.lit(factor))).select(
        "session_id",
        "customer_id",
        "start_time",
        "session_duration_sec",
        "data_used_mb",
        F.col("expected_mb").cast("double").alias("expected_mb"),
        F.try_divide(used, F.col("expected_mb")).alias("ratio"),
    )


__all__ = [
    "FEATURE_COLUMNS",
    "churn_features",
    "churn_propensity",
    "churn_training_set",
    "in_training_share",
    "usage_anomalies",
    "value_clusters",
]
