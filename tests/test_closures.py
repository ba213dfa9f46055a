"""Site load and closures: brute force, quality, and no look into the future."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.closures import closure_risk
from subscriber_analytics.operators.site_load import site_peak_load
from subscriber_analytics.plans import jobs

from .conftest import data_dir

AS_OF = dt.datetime(2026, 6, 1)


def test_peaks_equal_brute_force(spark):
    draw = random.Random(4)
    rows = []
    for k in range(400):
        start = draw.randint(0, 300)
        rows.append((k, k % 3, start, start + draw.randint(-2, 40)))
    base = dt.datetime(2026, 1, 1)

    def text(second):
        return str(base + dt.timedelta(seconds=second))

    sessions = spark.createDataFrame([(k, text(s), text(e)) for k, _, s, e in rows] + [(999, None, text(5))], "session_id long, start_time string, end_time string")
    sites = spark.createDataFrame([(k, site) for k, site, _, _ in rows] + [(999, 0)], "session_id long, site_id long")
    want = set()
    for site in range(3):
        own = [(s, e) for _, of, s, e in rows if of == site and e > s]
        level = {t: sum(s <= t < e for s, e in own) for t, _ in own}
        peak = max(level.values())
        want.add((site, len(own), peak, base + dt.timedelta(seconds=min(t for t, n in level.items() if n == peak))))
    for block in (7_000_000, 3_600_000_000):
        assert set(map(tuple, site_peak_load(sessions, sites, block).collect())) == want


def staged(spark, folder):
    return [f(spark, folder) for f in (jobs.staged_customers, jobs.staged_sessions, jobs.staged_billing, jobs.first_closures)]


def test_later_facts_change_no_score(spark, sf001, tmp_path):
    customers, sessions, billing, closures = staged(spark, sf001)
    one = {r[0]: r[1] for r in closure_risk(customers, sessions, billing, closures, AS_OF, f"{tmp_path}/one").collect()}
    past = [t.where(F.col(c) < F.lit(AS_OF)) for t, c in ((sessions, "start_time"), (billing, "transaction_date"), (closures, "closed_at"))]
    other = {r[0]: r[1] for r in closure_risk(customers, *past, AS_OF, f"{tmp_path}/other").collect()}
    assert one.keys() == other.keys() and all(other[k] == pytest.approx(p, abs=1e-6) for k, p in one.items())
    closed = {r[0] for r in past[2].select("customer_id").collect()}
    opened = {r[0] for r in customers.where(F.col("created_at") < F.lit(AS_OF)).select("customer_id").collect()}
    assert one.keys() == opened - closed and all(0 <= p <= 1 for p in one.values())


def test_closing_accounts_score_higher(spark):
    folder = f"{data_dir()}/sf0.1"
    scores = jobs.closure_risk_model(spark, folder)
    soon = jobs.first_closures(spark, folder).where(F.col("closed_at").between(F.lit(AS_OF), F.lit(AS_OF + dt.timedelta(days=30))))
    rows = scores.join(soon.withColumn("closes", F.lit(1)), "customer_id", "left").select("closure_probability", "closes").toPandas()
    ranks = rows["closure_probability"].rank()
    hits = rows["closes"] == 1
    n, m = hits.sum(), (~hits).sum()
    share = (ranks[hits].sum() - n * (n + 1) / 2) / (n * m)
    print("closing accounts", n, "pairs in order", share)
    assert n > 20 and share >= 0.6


def test_nothing_to_learn_from(spark, sf001, tmp_path):
    customers, sessions, billing, closures = staged(spark, sf001)
    new = customers.where(F.col("created_at") >= F.lit(AS_OF - dt.timedelta(days=20)))
    scores = closure_risk(new, sessions, billing, closures, AS_OF, f"{tmp_path}/none").collect()
    assert all(r["closure_probability"] == 0 for r in scores)
