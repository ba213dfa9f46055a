"""Calendar trends and per-customer histories.

Windows here always run over pre-aggregated rows (one per customer and day or
month), so a window partition is bounded by the number of days or months in
the data, not by how many facts a busy customer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start
from ..functions.labels import GRACE_DAYS

MONEY_SUM = "decimal(20,2)"


def _month_index(month: Column) -> Column:
    """Months since year 0, so adjacent calendar months differ by one."""
    return F.year(month) * 12 + F.month(month)


def monthly_revenue_trend(staged_billing: DataFrame) -> DataFrame:
    return staged_billing.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("paying_customers"),
    )


def customer_months(staged_billing: DataFrame) -> DataFrame:
    """Revenue and transactions per attributed customer and month (partial agg)."""
    return (
        staged_billing.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def monthly_revenue_by_country(staged_billing: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Revenue of known customers per month and staged country.

    Billing is reduced to one row per customer and month before the join, so
    the join sees each busy customer once per month.
    """
    per_customer = customer_months(staged_billing)
    countries = staged_customers.select("customer_id", "country")
    return (
        per_customer.join(countries, "customer_id")
        .groupBy("month", "country")
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def monthly_active_customers(sessions: DataFrame, staged_billing: DataFrame) -> DataFrame:
    """Distinct customers per month through sessions, billing, or either."""
    s = (
        sessions.where(F.col("customer_id").isNotNull() & F.col("start_time").isNotNull())
        .select(month_start(F.col("start_time")).alias("month"), "customer_id")
        .withColumn("_s", F.lit(1))
        .withColumn("_b", F.lit(0))
    )
    b = (
        staged_billing.where(F.col("customer_id").isNotNull())
        .select(month_start(F.col("transaction_date")).alias("month"), "customer_id")
        .withColumn("_s", F.lit(0))
        .withColumn("_b", F.lit(1))
    )
    pairs = s.unionByName(b).groupBy("month", "customer_id").agg(
        F.max("_s").alias("_s"), F.max("_b").alias("_b")
    )
    return pairs.groupBy("month").agg(
        F.sum("_s").cast("bigint").alias("session_customers"),
        F.sum("_b").cast("bigint").alias("paying_customers"),
        F.count(F.lit(1)).alias("active_customers"),
    )


def daily_usage_totals(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("data_used_mb"), F.lit(0).cast(MONEY_SUM)).alias("total_mb"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def hourly_usage_profile(buckets: DataFrame) -> DataFrame:
    return (
        buckets.where(F.col("start_time").isNotNull())
        .groupBy(F.hour("start_time").alias("hour"), "session_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))), F.lit(0))
            .cast(MONEY_SUM)
            .alias("total_mb"),
        )
    )


def session_type_share_by_month(buckets: DataFrame) -> DataFrame:
    counts = (
        buckets.where(F.col("start_time").isNotNull())
        .groupBy(month_start(F.col("start_time")).alias("month"), "session_type")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    month_total = F.sum("sessions").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("sessions") / month_total)


def customer_account_age(customers: DataFrame, as_of: dt.date, grace_days: int = GRACE_DAYS) -> DataFrame:
    signup = F.to_date("created_at")
    age = F.date_diff(F.lit(as_of).cast("date"), signup)
    return customers.select(
        "customer_id",
        signup.alias("signup_date"),
        age.cast("int").alias("account_age_days"),
        (age <= grace_days).alias("in_grace"),
    )


def cohort_revenue(customers: DataFrame, staged_billing: DataFrame) -> DataFrame:
    """Revenue by signup-month cohort and months since signup (known customers)."""
    cohorts = customers.select("customer_id", month_start(F.col("created_at")).alias("cohort_month"))
    per_customer = customer_months(staged_billing)
    since = _month_index(F.col("month")) - _month_index(F.col("cohort_month"))
    return (
        per_customer.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since_signup"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )


def arpu_by_cohort(customers: DataFrame, staged_billing: DataFrame) -> DataFrame:
    """Revenue per paying customer by signup-month cohort and months since signup.

    Shows whether newer cohorts pay less at the same account age. Built on
    the cohort revenue table (billing reduced per customer and month first).
    """
    cohorts = cohort_revenue(customers, staged_billing)
    return cohorts.select(
        "cohort_month",
        "months_since_signup",
        F.col("customers").alias("paying_customers"),
        "revenue",
        (F.col("revenue").cast("double") / F.col("customers")).alias("arpu"),
    )


def revenue_history(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month and the running total."""
    idx = _month_index(F.col("month"))
    by_customer = Window.partitionBy("customer_id").orderBy(idx)
    previous = F.sum("total_revenue").over(by_customer.rangeBetween(-1, -1))
    running = F.sum("total_revenue").over(by_customer.rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "customer_id",
        "month",
        "total_revenue",
        F.coalesce(previous, F.lit(0)).cast(MONEY_SUM).alias("previous_month_revenue"),
        running.cast("decimal(30,2)").alias("cumulative_revenue"),
    )


def _attributed_started(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("customer_id").isNotNull() & F.col("start_time").isNotNull())


def rolling_30_day_usage(sessions: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day sessions and megabytes for each active customer day."""
    daily = (
        _attributed_started(sessions)
        .groupBy("customer_id", F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))).alias("_mb"),
        )
    )
    trailing = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "customer_id",
        "day",
        F.sum("_n").over(trailing).cast("bigint").alias("sessions_30d"),
        F.sum("_mb").over(trailing).cast(MONEY_SUM).alias("mb_30d"),
    )


def monthly_engagement_change(sessions: DataFrame) -> DataFrame:
    monthly = (
        _attributed_started(sessions)
        .groupBy("customer_id", month_start(F.col("start_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    prev = F.sum("sessions").over(
        Window.partitionBy("customer_id").orderBy(_month_index(F.col("month"))).rangeBetween(-1, -1)
    )
    return (
        monthly.withColumn("previous_sessions", F.coalesce(prev, F.lit(0)).cast("bigint"))
        .withColumn("change", F.col("sessions") - F.col("previous_sessions"))
        .select("customer_id", "month", "sessions", "previous_sessions", "change")
    )


def recent_activity_trend(
    customers: DataFrame,
    sessions: DataFrame,
    staged_billing: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
) -> DataFrame:
    """Sessions, megabytes and revenue in the last ``days`` days against the ones before.

    Facts are reduced to one row per customer with conditional sums before
    they meet the customer list.
    """
    end = F.lit(as_of).cast("timestamp")
    mid = end - F.expr(f"INTERVAL {days} DAYS")
    begin = end - F.expr(f"INTERVAL {2 * days} DAYS")

    def window_flags(ts: Column):
        return (ts >= mid) & (ts < end), (ts >= begin) & (ts < mid)

    st = F.col("start_time")
    s_recent, s_prior = window_flags(st)
    mb = F.coalesce(F.col("data_used_mb"), F.lit(0))
    use = (
        sessions.where(F.col("customer_id").isNotNull() & (st >= begin) & (st < end))
        .groupBy("customer_id")
        .agg(
            F.count(F.when(s_recent, 1)).alias("sessions_recent"),
            F.count(F.when(s_prior, 1)).alias("sessions_prior"),
            F.sum(F.when(s_recent, mb)).alias("mb_recent"),
            F.sum(F.when(s_prior, mb)).alias("mb_prior"),
        )
    )
    td = F.col("transaction_date")
    b_recent, b_prior = window_flags(td)
    pay = (
        staged_billing.where(F.col("customer_id").isNotNull() & (td >= begin) & (td < end))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(b_recent, F.col("amount"))).alias("revenue_recent"),
            F.sum(F.when(b_prior, F.col("amount"))).alias("revenue_prior"),
        )
    )
    ids = customers.select("customer_id").distinct()
    zero = F.lit(0).cast(MONEY_SUM)
    return ids.join(use, "customer_id", "left").join(pay, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("sessions_recent"), F.lit(0)).cast("bigint").alias("sessions_recent"),
        F.coalesce(F.col("sessions_prior"), F.lit(0)).cast("bigint").alias("sessions_prior"),
        F.coalesce(F.col("mb_recent"), zero).cast(MONEY_SUM).alias("mb_recent"),
        F.coalesce(F.col("mb_prior"), zero).cast(MONEY_SUM).alias("mb_prior"),
        F.coalesce(F.col("revenue_recent"), zero).cast(MONEY_SUM).alias("revenue_recent"),
        F.coalesce(F.col("revenue_prior"), zero).cast(MONEY_SUM).alias("revenue_prior"),
    )


def usage_by_country_month(sessions: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Sessions, megabytes and active customers per month and staged country.

    Sessions are reduced to one row per customer and month before they meet
    the customer list; sessions of null or unknown customers are left out.
    """
    per_customer = (
        _attributed_started(sessions)
        .groupBy("customer_id", month_start(F.col("start_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.coalesce(F.col("data_used_mb"), F.lit(0))).alias("_mb"),
        )
    )
    countries = staged_customers.select("customer_id", "country")
    return (
        per_customer.join(countries, "customer_id")
        .groupBy("month", "country")
        .agg(
            F.sum("_n").cast("bigint").alias("sessions"),
            F.sum("_mb").cast(MONEY_SUM).alias("total_mb"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


#: Recency bands in days since the last activity: upper bounds and labels.
RECENCY_BANDS = [(7, "active_7d"), (30, "active_30d"), (90, "lapsing_90d")]


def customer_recency(
    customers: DataFrame,
    sessions: DataFrame,
    staged_billing: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Days since each customer's last session and last payment before ``as_of``.

    ``recency_band`` labels the most recent of the two: within 7 days, within
    30, within 90, else 'dormant' (also for customers with no activity).
    """
    end = F.lit(as_of).cast("timestamp")
    day = F.lit(as_of.date()).cast("date")
    last_session = (
        _attributed_started(sessions)
        .where(F.col("start_time") < end)
        .groupBy("customer_id")
        .agg(F.max("start_time").alias("_s"))
    )
    last_payment = (
        staged_billing.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < end))
        .groupBy("customer_id")
        .agg(F.max("transaction_date").alias("_p"))
    )
    out = (
        customers.select("customer_id")
        .join(last_session, "customer_id", "left")
        .join(last_payment, "customer_id", "left")
    )
    since_session = F.date_diff(day, F.to_date("_s"))
    since_payment = F.date_diff(day, F.to_date("_p"))
    latest = F.least(since_session, since_payment)
    band = F.lit("dormant")
    for bound, label in reversed(RECENCY_BANDS):
        band = F.when(latest <= bound, label).otherwise(band)
    return out.select(
        "customer_id",
        since_session.alias("days_since_session"),
        since_payment.alias("days_since_payment"),
        band.alias("recency_band"),
    )


def monthly_churn(sessions: DataFrame, staged_billing: DataFrame) -> DataFrame:
    """Observed churn: customers active in a month and not in the next one.

    A customer is active in a month with a session starting or a transaction
    dated in it. For every month before the last month of the data: active
    customers, how many are active again the next month (retained), how many
    are not (churned) and the churned share. The window runs over one row per
    customer and active month.
    """
    s = sessions.where(F.col("customer_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "customer_id", month_start(F.col("start_time")).alias("month")
    )
    b = staged_billing.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start(F.col("transaction_date")).alias("month")
    )
    active = s.unionByName(b).distinct()
    following = Window.partitionBy("customer_id").orderBy(_month_index(F.col("month"))).rangeBetween(1, 1)
    flagged = active.withColumn("_next", F.count(F.lit(1)).over(following))
    per_month = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_next") > 0, 1)).alias("retained"),
    )
    # One row per calendar month, so a single task finds the last one.
    last_month = F.max("month").over(Window.partitionBy())
    return per_month.withColumn("_last", last_month).where("month < _last").select(
        "month",
        "active_customers",
        "retained",
        (F.col("active_customers") - F.col("retained")).alias("churned"),
        ((F.col("active_customers") - F.col("retained")) / F.col("active_customers")).alias("churn_rate"),
    )
