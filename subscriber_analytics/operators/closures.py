"""Observed account closures: how well the churn rule foretold them, and a model that learns from them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions.labels import CHURN_REVENUE_BELOW, CHURN_SESSIONS_BELOW, GRACE_DAYS

#: Days from a date in which a closure counts as foretold.
HORIZON_DAYS = 30
#: Dates in the past that the model learns from, one horizon apart.
PANEL_DATES = 6
#: Days back over which use and payments are summed up.
RECENT_DAYS = (7, 30, 90)


def churn_rule_backtest(
    customers: DataFrame, sessions: DataFrame, billing: DataFrame, closures: DataFrame, dates: list[dt.date]
) -> DataFrame:
    """Precision and recall of the churn rule, with and without its grace period, at each of ``dates``.

    Takes staged customers, sessions and billing and one closure per customer. At
    a date the rule sees only what came before it; the accounts open then that
    close within ``HORIZON_DAYS`` should have been flagged. Each fact table is
    read once: a customer's totals at all dates are summed up side by side.
    """
    instants = [F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp") for d in dates]
    known = F.col("customer_id").isNotNull()
    used = sessions.where(known).groupBy("customer_id").agg(F.array(*[F.count_if(F.col("start_time") < t) for t in instants]).alias("sessions"))
    zero = F.lit(0).cast("decimal(20,2)")
    paid = [F.sum(F.when(F.col("transaction_date") < t, F.col("amount")).otherwise(F.lit(0).cast("decimal(10,2)"))) for t in instants]
    revenue = billing.where(known).groupBy("customer_id").agg(F.array(*paid).alias("revenue"))
    rows = customers.select("customer_id", "created_at").join(closures.select("customer_id", "closed_at"), "customer_id", "left")
    rows = rows.join(used, "customer_id", "left").join(revenue, "customer_id", "left")
    rows = rows.select("*", F.posexplode(F.array(*[F.struct(F.lit(d).alias("as_of"), t.alias("instant")) for d, t in zip(dates, instants)])).alias("k", "date"))
    at, closed_at = F.col("date.instant"), F.col("closed_at")
    open_then = (F.col("created_at") < at) & (closed_at.isNull() | (closed_at >= at))
    few = F.coalesce(F.get("sessions", F.col("k")), F.lit(0)) < CHURN_SESSIONS_BELOW
    risky = few & (F.coalesce(F.get("revenue", F.col("k")), zero) < CHURN_REVENUE_BELOW)
    old = F.date_diff(F.col("date.as_of"), F.to_date("created_at")) > GRACE_DAYS
    rules = F.array(F.struct(F.lit("simple").alias("rule"), risky.alias("flagged")), F.struct(F.lit("grace").alias("rule"), (risky & old).alias("flagged")))
    closes = F.coalesce(closed_at < at + F.expr(f"interval {HORIZON_DAYS} days"), F.lit(False)).alias("closes")
    judged = rows.where(open_then).select(F.explode(rules).alias("of"), "date.as_of", closes).select("of.*", "as_of", "closes")
    # A date before all accounts still gets its row.
    every = customers.sparkSession.createDataFrame([(r, d) for r in ("simple", "grace") for d in dates], "rule string, as_of date")
    counts = judged.groupBy("rule", "as_of").agg(
        F.count("*").alias("customers"),
        F.count_if("flagged").alias("flagged"),
        F.count_if("closes").alias("closed"),
        F.count_if(F.col("flagged") & F.col("closes")).alias("flagged_closed"),
    )
    result = every.join(counts, ["rule", "as_of"], "left").fillna(0)
    hits = F.col("flagged_closed").cast("double")
    return result.withColumn("precision", F.try_divide(hits, F.col("flagged"))).withColumn("recall", F.try_divide(hits, F.col("closed")))


def days_before(column: str, as_of: dt.datetime) -> Column:
    """Whole days from an instant to ``as_of``; 0 for the last 24 hours before it."""
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(column)
    return F.floor((micros - 1) / 86_400_000_000).cast("int")


def customer_panel(
    customers: DataFrame, sessions: DataFrame, billing: DataFrame, closures: DataFrame, as_of: dt.datetime, dates: int = PANEL_DATES
) -> DataFrame:
    """Accounts open at ``as_of`` (``step`` 0) and at earlier dates a horizon apart, with what was known then.

    ``label`` tells whether an account closed within the horizon; it is null at
    ``as_of``, whose horizon lies ahead. Nothing dated ``as_of`` or later is read.
    Facts are summed up per customer and day first, so a busy customer adds few
    rows to each date.
    """
    end = F.lit(as_of).cast("timestamp")

    def summed(facts: DataFrame, at: str, value: str, name: str) -> DataFrame:
        past = facts.where(F.col("customer_id").isNotNull() & (F.col(at) < end))
        days = past.groupBy("customer_id", days_before(at, as_of).alias("day")).agg(F.count("*").alias("n"), F.sum(value).cast("double").alias("sum"))
        last = F.least(F.lit(dates), F.floor(F.col("day") / HORIZON_DAYS).cast("int"))
        seen = days.withColumn("step", F.explode(F.sequence(F.lit(0), last))).withColumn("ago", F.col("day") - F.col("step") * HORIZON_DAYS)
        recent = [F.sum(F.when(F.col("ago") < d, F.col(c))).alias(f"{name}_{c}_{d}") for d in RECENT_DAYS for c in ("n", "sum")]
        return seen.groupBy("customer_id", "step").agg(F.min("ago").alias(f"{name}_ago"), F.sum("n").alias(f"{name}_all"), *recent)

    accounts = customers.where(F.col("created_at") < end).select("customer_id", days_before("created_at", as_of).alias("opened"))
    closed = closures.where(F.col("closed_at") < end).select("customer_id", days_before("closed_at", as_of).alias("closed"))
    rows = accounts.join(closed, "customer_id", "left").withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(dates))))
    start = F.col("step") * HORIZON_DAYS
    rows = rows.where((F.col("opened") >= start) & (F.isnull("closed") | (F.col("closed") < start)))
    closes = F.coalesce(F.col("closed") >= start - HORIZON_DAYS, F.lit(False)).cast("double")
    rows = rows.select("customer_id", "step", (F.col("opened") - start).alias("age"), F.when(F.col("step") > 0, closes).alias("label"))
    use = summed(sessions, "start_time", "data_used_mb", "use")
    pay = summed(billing, "transaction_date", "amount", "pay")
    joined = rows.join(use, ["customer_id", "step"], "left").join(pay, ["customer_id", "step"], "left")
    # Whoever was never seen was last seen before the account was opened.
    ago = {c: F.log1p(F.coalesce(F.col(c), F.col("age") + 1)) for c in ("use_ago", "pay_ago")}
    others = {c: F.log1p(F.coalesce(F.col(c), F.lit(0))) for c in joined.columns if c[:4] in ("use_", "pay_") and c not in ago}
    return joined.select("customer_id", "step", "label", F.log1p("age").alias("age"), *[v.alias(c) for c, v in (ago | others).items()])


def train_closure_model(panel: DataFrame, path: str) -> None:
    """Train on the past dates of a panel and store the model in a new folder."""
    features = [c for c in panel.columns if c not in ("customer_id", "step", "label")]
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]
    Pipeline(stages=stages).fit(panel.where("step > 0")).write().save(path)


def score_closures(panel: DataFrame, path: str) -> DataFrame:
    """Probability that each account open at the panel's date closes within the horizon, by a stored model."""
    scored = PipelineModel.load(path).transform(panel.where("step = 0"))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("closure_probability"))


def closure_risk(
    customers: DataFrame, sessions: DataFrame, billing: DataFrame, closures: DataFrame, as_of: dt.datetime, path: str
) -> DataFrame:
    """Train on closures observed before ``as_of``, store the model at ``path`` and score all open accounts.

    Where no account was open at any earlier date there is nothing to learn, and
    every probability is 0.
    """
    shared_dir(customers.sparkSession)
    panel = customer_panel(customers, sessions, billing, closures, as_of).checkpoint(eager=True)
    if panel.where("step > 0").isEmpty():
        return panel.where("step = 0").select("customer_id", F.lit(0.0).alias("closure_probability"))
    train_closure_model(panel, path)
    return score_closures(panel, path)
