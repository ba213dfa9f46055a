"""How the base of open accounts grows, shrinks and ages, from observed closures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import month_start

DAY_MICROS = 86_400 * 1_000_000


def base_movement(customers: DataFrame, closures: DataFrame) -> DataFrame:
    """Accounts open at the start of each month, opened, closed and ported out in it, and open at its end.

    Takes one row per customer and one closure per customer. A closure before the
    account's creation does not count, nor does one of an unknown account. Every
    month from the first creation to the last event has a row.
    """
    ported = F.coalesce(F.regexp_replace(F.lower("kind"), r"[\s-]", "") == "portout", F.lit(False))
    ends = closures.select("customer_id", "closed_at", ported.alias("ported"))
    accounts = customers.select("customer_id", "created_at").join(ends, "customer_id", "left")
    opened = F.struct(month_start("created_at").alias("month"), F.lit("opened").alias("event"))
    ended = F.when(
        F.col("closed_at") >= F.col("created_at"),
        F.struct(month_start("closed_at").alias("month"), F.when(F.col("ported"), "ported_out").otherwise("closed").alias("event")),
    )
    events = accounts.select(F.explode(F.array_compact(F.array(opened, ended))).alias("e")).select("e.*")
    kinds = ("opened", "closed", "ported_out")
    counts = events.groupBy("month").agg(*[F.count_if(F.col("event") == kind).alias(kind) for kind in kinds])
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    rows = months.join(counts, "month", "left").fillna(0, list(kinds))
    # One row per calendar month, so a single task carries the running sums.
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    lost = F.col("closed") + F.col("ported_out")
    rows = rows.withColumn("closing_base", F.sum(F.col("opened") - lost).over(to_date))
    rows = rows.withColumn("opening_base", F.col("closing_base") - F.col("opened") + lost)
    churn_rate = F.when(F.col("opening_base") > 0, lost.cast("double") / F.col("opening_base"))
    return rows.select("month", "opening_base", *kinds, "closing_base", churn_rate.alias("churn_rate"))


def survival_curve(customers: DataFrame, closures: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Share of accounts still open at each age in days, by the product-limit estimate.

    Closures are observed from ``start`` up to ``end``. An account counts at the
    ages at which it was watched: from its age at ``start`` to its closure or, if
    it stayed open, to ``end``. So neither young accounts nor those that closed
    unobserved bend the curve. One row per age at which an account closed.
    """
    begin, stop = (F.lit(t).cast("timestamp") for t in (start, end))
    accounts = customers.select("customer_id", "created_at").where(F.col("created_at") < stop)
    accounts = accounts.join(closures.select("customer_id", "closed_at"), "customer_id", "left")
    counted = F.when((F.col("closed_at") >= F.col("created_at")) & (F.col("closed_at") < stop), F.col("closed_at"))
    watched = accounts.select("created_at", counted.alias("closed_at"))
    watched = watched.where(F.col("closed_at").isNull() | (F.col("closed_at") >= begin))

    def age(moment: Column) -> Column:
        return F.floor((F.unix_micros(moment) - F.unix_micros("created_at")) / DAY_MICROS).cast("int")

    enters = F.struct(age(F.greatest(begin, "created_at")).alias("age_days"), F.lit(1).alias("entered"), F.lit(0).alias("left"), F.lit(0).alias("closed"))
    closes = F.col("closed_at").isNotNull().cast("int")
    leaves = F.struct(age(F.coalesce("closed_at", stop)).alias("age_days"), F.lit(0).alias("entered"), F.lit(1).alias("left"), closes.alias("closed"))
    ages = watched.select(F.explode(F.array(enters, leaves)).alias("e")).select("e.*")
    ages = ages.groupBy("age_days").agg(*[F.sum(c).alias(c) for c in ("entered", "left", "closed")])
    # One row per age in days, so a single task carries the running sums.
    younger = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("entered").over(younger) - F.sum("left").over(younger) + F.col("left")
    closing = ages.withColumn("at_risk", at_risk).where("closed > 0")
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(younger)
    return closing.select("age_days", "at_risk", "closed", survival.alias("survival"))
