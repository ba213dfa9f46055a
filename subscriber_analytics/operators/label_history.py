"""Dated history of the labels that every rebuild of the wide table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import churn_label, value_segment

MONEY = "decimal(20,2)"


def label_history(customers: DataFrame, sessions: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per customer and period in which neither value segment nor churn risk changes.

    Takes staged tables. A date's labels rest on all facts up to its end; the
    history begins with the account, and facts dated earlier count from then on.
    Facts are summed up per customer and day first, so the running sums see at
    most one row for each day of a customer.
    """
    nothing = [F.lit(0).cast(MONEY).alias("revenue"), F.lit(0).cast("bigint").alias("sessions")]
    paid = billing.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(F.sum("amount").cast(MONEY).alias("revenue"), nothing[1])
    used = sessions.where("start_time is not null").groupBy("customer_id", F.to_date("start_time").alias("day")).agg(nothing[0], F.count("*").alias("sessions"))
    opened = customers.select("customer_id", F.to_date("created_at").alias("opened"))
    facts = paid.unionByName(used).join(opened, "customer_id").withColumn("day", F.greatest("day", "opened")).drop("opened")
    days = facts.unionByName(opened.select("customer_id", F.col("opened").alias("day"), *nothing))
    days = days.groupBy("customer_id", "day").agg(F.sum("revenue").alias("revenue"), F.sum("sessions").alias("sessions"))

    by_day = Window.partitionBy("customer_id").orderBy("day")
    to_date = by_day.rowsBetween(Window.unboundedPreceding, 0)
    revenue, count = F.sum("revenue").over(to_date), F.sum("sessions").over(to_date)
    labels = days.select("customer_id", "day", value_segment(revenue).alias("customer_segment"), churn_label(count, revenue).alias("churn_risk"))
    both = F.struct("customer_segment", "churn_risk")
    changes = labels.withColumn("before", F.lag(both).over(by_day)).where(F.col("before").isNull() | (F.col("before") != both))
    return changes.select("customer_id", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), "customer_segment", "churn_risk")
