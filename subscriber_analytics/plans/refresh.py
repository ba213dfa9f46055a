"""Revenue marts and the wide customer table that follow billing without a rebuild.

A merge into staged billing leaves signed rows. Summed per customer and month they
give the months that a delivery restates, and only those are looked up in the
monthly mart. The restated months are stored first; then each table takes them
over in one step and notes which version of billing it reflects. A refresh that
was stopped goes on with the tables that are behind, and one without news changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import value_segment
from ..operators import marts, merge
from ..operators.wide import wide_from_rollups
from ..sources import versions

MONTHLY, REVENUE, ARPU, WIDE, RESTATED = "agg_monthly_revenue", "agg_user_revenue", "agg_arpu", "dw_user_analytics", "restated_months"
RESTATED_COLUMNS = ["customer_id", "month", "revenue_before", "revenue_after", "transactions_before", "transactions_after"]


def build_revenue_marts(spark: SparkSession, billing_path: str, customers: DataFrame, usage: DataFrame, root: str) -> None:
    """Build all tables from staged billing; ``usage`` has one row per customer."""
    version = versions.latest(spark, billing_path)
    monthly = marts.agg_monthly_revenue(versions.read_version(spark, billing_path, version))
    folder = versions.write_rows(monthly, f"{root}/{MONTHLY}", "month")
    versions.publish(monthly, f"{root}/{MONTHLY}", folder, "month", source=version.number)
    per_customer = versions.read_version(spark, f"{root}/{MONTHLY}").groupBy("customer_id").agg(
        F.sum("total_revenue").cast(marts.REVENUE).alias("total_revenue"),
        F.sum("total_transactions").alias("total_transactions"),
        F.count("month").alias("active_months"),
    )
    arpu = marts.arpu_from(F.col("total_revenue"), F.col("active_months")).alias("arpu")
    versions.replace_table(per_customer.drop("active_months"), f"{root}/{REVENUE}", version.number)
    versions.replace_table(per_customer.select("customer_id", "total_revenue", "active_months", arpu), f"{root}/{ARPU}", version.number)
    stored = versions.read_version(spark, f"{root}/{REVENUE}").join(versions.read_version(spark, f"{root}/{ARPU}").select("customer_id", "arpu"), "customer_id")
    versions.replace_table(wide_from_rollups(customers, stored, usage), f"{root}/{WIDE}", version.number)


def refresh_revenue_marts(spark: SparkSession, billing_path: str, root: str) -> DataFrame:
    """Bring all tables up to the newest version of staged billing.

    Returns the months per customer that this refresh restated, with revenue and
    transactions before and after.
    """
    pending = versions.latest(spark, f"{root}/{RESTATED}")
    if pending:  # a refresh may have stopped between two tables
        _follow(spark, root, versions.read_version(spark, f"{root}/{RESTATED}", pending), pending.source)
    newest = versions.latest(spark, billing_path).number
    seen = versions.latest(spark, f"{root}/{MONTHLY}").source
    if seen == newest:
        return spark.createDataFrame([], _restated_schema())
    restated = restated_months(versions.read_version(spark, f"{root}/{MONTHLY}"), merge.changes_after(spark, billing_path, seen))
    versions.replace_table(restated, f"{root}/{RESTATED}", newest)
    restated = versions.read_version(spark, f"{root}/{RESTATED}")
    _follow(spark, root, restated, newest)
    return restated


def _restated_schema() -> str:
    types = ["bigint", "date", marts.REVENUE, marts.REVENUE, "bigint", "bigint"]
    return ", ".join(f"{c} {t}" for c, t in zip(RESTATED_COLUMNS, types))


def restated_months(monthly: DataFrame, changes: DataFrame) -> DataFrame:
    """Months of customers whose revenue or number of transactions differs after signed ``changes``."""
    sums = changes.where("customer_id is not null").groupBy("customer_id", "month").agg(
        F.sum(F.col("amount") * F.col("sign")).cast(marts.REVENUE).alias("revenue"), F.sum("sign").alias("transactions")
    )
    sums = sums.where("revenue <> 0 or transactions <> 0").checkpoint(eager=True)
    months = [r["month"] for r in sums.select("month").distinct().collect()]  # calendar months, so only their partitions are read
    known = monthly.where(F.col("month").isin(months))
    before = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(marts.REVENUE)
    count = F.coalesce(F.col("total_transactions"), F.lit(0))
    found = sums.join(known, ["customer_id", "month"], "left")
    after = [(before + F.col("revenue")).cast(marts.REVENUE), count + F.col("transactions")]
    return found.select("customer_id", "month", before.alias("revenue_before"), after[0].alias("revenue_after"), count.alias("transactions_before"), after[1].alias("transactions_after"))


def _follow(spark: SparkSession, root: str, restated: DataFrame, source: int) -> None:
    """Let every table that is behind ``source`` take over the restated months, in the order in which they need each other."""
    for name, change in ((MONTHLY, _monthly), (REVENUE, _revenue), (ARPU, _arpu), (WIDE, _wide)):
        path = f"{root}/{name}"
        version = versions.latest(spark, path)
        if version.source >= source:
            continue
        now = versions.read_version(spark, path, version)
        if name == MONTHLY:
            months = [r["month"] for r in restated.select("month").distinct().collect()]
            rows = change(now.where(F.col("month").isin(months)), restated).select(now.columns)
            replaced = {f"month={m.isoformat()}" for m in months}
            versions.publish(rows, path, versions.write_rows(rows, path, "month"), "month", replaced, source)
        elif name == WIDE:
            revenue, arpu = (versions.read_version(spark, f"{root}/{t}") for t in (REVENUE, ARPU))
            versions.replace_table(change(now, restated, revenue, arpu).select(now.columns), path, source)
        else:
            versions.replace_table(change(now, restated).select(now.columns), path, source)


def _monthly(monthly: DataFrame, restated: DataFrame) -> DataFrame:
    new = restated.select("customer_id", "month", F.col("revenue_after").alias("total_revenue"), F.col("transactions_after").alias("total_transactions"))
    return monthly.join(restated, ["customer_id", "month"], "left_anti").unionByName(new.where("total_transactions > 0"))


def _differences(restated: DataFrame) -> DataFrame:
    months = (F.col("transactions_after") > 0).cast("int") - (F.col("transactions_before") > 0).cast("int")
    return restated.groupBy("customer_id").agg(
        F.sum(F.col("revenue_after") - F.col("revenue_before")).alias("revenue"),
        F.sum(F.col("transactions_after") - F.col("transactions_before")).alias("transactions"),
        F.sum(months).alias("months"),
    )


def _plus(old: str, change: str) -> Column:
    return F.coalesce(F.col(old), F.lit(0)) + F.coalesce(F.col(change), F.lit(0))


def _revenue(revenue: DataFrame, restated: DataFrame) -> DataFrame:
    found = revenue.join(_differences(restated), "customer_id", "full")
    found = found.withColumn("total_revenue", _plus("total_revenue", "revenue").cast(marts.REVENUE))
    return found.withColumn("total_transactions", _plus("total_transactions", "transactions")).where("total_transactions > 0")


def _arpu(arpu: DataFrame, restated: DataFrame) -> DataFrame:
    found = arpu.join(_differences(restated), "customer_id", "full")
    found = found.withColumn("total_revenue", _plus("total_revenue", "revenue").cast(marts.REVENUE))
    found = found.withColumn("active_months", _plus("active_months", "months")).where("active_months > 0")
    return found.withColumn("arpu", marts.arpu_from(F.col("total_revenue"), F.col("active_months")))


def _wide(wide: DataFrame, restated: DataFrame, revenue: DataFrame, arpu: DataFrame) -> DataFrame:
    """Take over the revenue figures of restated customers; usage and identity stay."""
    figures = ["total_revenue", "total_transactions", "arpu"]
    new = revenue.join(arpu.select("customer_id", "arpu"), "customer_id")
    new = restated.select("customer_id").distinct().join(new, "customer_id", "left").select("customer_id", F.struct(figures).alias("new"))
    types = dict(wide.dtypes)
    taken = {c: F.when(F.isnotnull("new"), F.coalesce(F.col(f"new.{c}"), F.lit(0))).otherwise(F.col(c)).cast(types[c]) for c in figures}
    return wide.join(new, "customer_id", "left").withColumns(taken).withColumn("customer_segment", value_segment(F.col("total_revenue")))
