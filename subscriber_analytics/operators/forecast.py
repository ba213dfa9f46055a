"""Forecast of what each customer will pay, by a model of what customers paid after earlier dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from .closures import days_before

#: Days from a date over which revenue is forecast.
HORIZON_DAYS = 30
#: Dates in the past that the model learns from, one horizon apart.
PANEL_DATES = 5
#: Days back over which payments are counted and summed up.
RECENT_DAYS = (30, 90, 180)


def revenue_panel(customers: DataFrame, billing: DataFrame, as_of: dt.datetime, dates: int = PANEL_DATES) -> DataFrame:
    """Customers at ``as_of`` (``step`` 0) and at earlier dates a horizon apart, with what they had paid by then.

    ``label`` is the revenue of the horizon that followed a date; it is null at
    ``as_of``. Payments are summed up per customer and day first, so a busy
    customer adds few rows to each date.
    """
    end = F.lit(as_of).cast("timestamp")
    past = billing.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < end))
    days = past.groupBy("customer_id", days_before("transaction_date", as_of).alias("day")).agg(F.count("*").alias("n"), F.sum("amount").cast("double").alias("sum"))
    # A payment is known at all dates after it and is part of what the date before it should foretell.
    last = F.least(F.lit(dates), F.floor(F.col("day") / HORIZON_DAYS).cast("int") + 1)
    seen = days.withColumn("step", F.explode(F.sequence(F.lit(0), last))).withColumn("ago", F.col("day") - F.col("step") * HORIZON_DAYS)
    recent = [F.sum(F.when(F.col("ago").between(0, d - 1), F.col(c))).alias(f"{c}_{d}") for d in RECENT_DAYS for c in ("n", "sum")]
    paid = seen.groupBy("customer_id", "step").agg(F.sum(F.when(F.col("ago") < 0, F.col("sum"))).alias("next"), *recent)
    accounts = customers.where(F.col("created_at") < end).select("customer_id", days_before("created_at", as_of).alias("opened"))
    rows = accounts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(dates)))).where(F.col("opened") >= F.col("step") * HORIZON_DAYS)
    joined = rows.drop("opened").join(paid, ["customer_id", "step"], "left").fillna(0.0)
    return joined.withColumn("label", F.when(F.col("step") > 0, F.col("next"))).drop("next")


def train_revenue_model(panel: DataFrame, path: str) -> None:
    """Train on the past dates of a panel and store the model in a new folder."""
    features = [c for c in panel.columns if c not in ("customer_id", "step", "label")]
    stages = [VectorAssembler(inputCols=features, outputCol="features"), LinearRegression(regParam=0.01, solver="normal")]
    Pipeline(stages=stages).fit(panel.where("step > 0")).write().save(path)


def score_revenue(panel: DataFrame, path: str) -> DataFrame:
    """Revenue expected from each customer in the horizon after the panel's date, by a stored model."""
    scored = PipelineModel.load(path).transform(panel.where("step = 0"))
    return scored.select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("revenue_forecast"))


def revenue_forecast(customers: DataFrame, billing: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Train on what was paid before ``as_of``, store the model at ``path`` and forecast every customer's next 30 days.

    Where no account existed at any earlier date there is nothing to learn, and
    everyone is expected to pay what they paid in the last 30 days.
    """
    shared_dir(customers.sparkSession)
    panel = revenue_panel(customers, billing, as_of).checkpoint(eager=True)
    if panel.where("step > 0").isEmpty():
        return panel.select("customer_id", F.greatest("sum_30", F.lit(0.0)).alias("revenue_forecast"))
    train_revenue_model(panel, path)
    return score_revenue(panel, path)
