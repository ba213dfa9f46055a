"""Learned and heuristic customer models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from subscriber_analytics.operators import models
from subscriber_analytics.operators.dedup import drop_order
from subscriber_analytics.operators.staging import parsed_times
from subscriber_analytics.plans import jobs

AS_OF = dt.datetime(2026, 7, 1)


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    customers = drop_order(jobs.landed_customers(spark, sf001))
    sessions = parsed_times(drop_order(jobs.landed_sessions(spark, sf001)))
    billing = jobs.staged_billing(spark, sf001)
    _, model = models.churn_propensity(customers, sessions, billing, AS_OF, train_fraction=0.7)
    labelled = models.churn_training_set(customers, sessions, billing, AS_OF)
    held_out = models._numeric(labelled, 3650, keep=("label",)).where(
        ~models.in_training_share(F.col("customer_id"), 0.7)
    )
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6
    assert scored.select(vector_to_array("probability")[1].alias("p")).where("p < 0 or p > 1").count() == 0


def test_value_clusters_ranked_by_revenue(spark, sf001):
    wide = jobs.cleaned_wide(spark, sf001)
    clusters = models.value_clusters(wide, k=4)
    assert clusters.count() == wide.count()
    means = {
        r["value_cluster"]: r["m"]
        for r in clusters.groupBy("value_cluster").agg(F.avg(F.col("total_revenue").cast("double")).alias("m")).collect()
    }
    ordered = [means[k] for k in sorted(means)]
    assert ordered == sorted(ordered, reverse=True)


def test_anomalies_flag_a_spike(spark):
    # Made-up sessions: one customer's usual rate, then one session at 50 times it.
    rows = [(i, 1, 100, Decimal("10.00")) for i in range(20)] + [(99, 1, 100, Decimal("500.00"))]
    sessions = spark.createDataFrame(rows, "session_id bigint, customer_id bigint, session_duration_sec bigint, data_used_mb decimal(10,2)")
    sessions = sessions.withColumn("start_time", F.lit(AS_OF).cast("timestamp"))
    flagged = [r["session_id"] for r in models.usage_anomalies(sessions).collect()]
    assert flagged == [99]


def test_churn_features_one_row_per_customer(spark, sf001):
    features = jobs.churn_features(spark, sf001)
    customers = jobs.dedup_keep_first(spark, sf001)
    assert features.count() == customers.count() == features.select("customer_id").distinct().count()
    never_null = [c for c in models.FEATURE_COLUMNS if not c.startswith("days_since")]
    nulls = features.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in never_null]).first()
    assert all(v == 0 for v in nulls.asDict().values())
    # Recent activity is bounded by lifetime activity.
    assert features.where(F.col("sessions_recent") > F.col("total_sessions")).count() == 0


def test_value_clusters_repeatable(spark, sf001):
    wide = jobs.cleaned_wide(spark, sf001).cache()
    first = {r["customer_id"]: r["value_cluster"] for r in models.value_clusters(wide, k=3, seed=5).collect()}
    again = {r["customer_id"]: r["value_cluster"] for r in models.value_clusters(wide, k=3, seed=5).collect()}
    wide.unpersist()
    assert first == again and set(first.values()) <= {1, 2, 3}


def test_value_clusters_build_the_wide_table_once(spark, sf001):
    wide = jobs.cleaned_wide(spark, sf001).limit(200).checkpoint()
    rows, read = wide.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    models.value_clusters(wide.mapInArrow(counted, wide.schema), k=2).collect()
    assert read.value == rows
