from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators import quality

def _quarantined(sessions, customers):
    times = {"start_time": F.lit("2026-01-01 00:00:00"), "end_time": F.lit("2026-01-01 00:01:00")}
    return quality.triage_sessions(sessions.withColumns(times), customers).where("reason is not null")


CHECKS = {
    "orphan_billing": (quality.orphan_billing, "transaction_id bigint, customer_id bigint, amount decimal(10,2)"),
    "orphan_sessions": (quality.orphan_sessions, "session_id bigint, customer_id bigint, data_used_mb decimal(10,2)"),
    "quarantine_invalid_sessions": (_quarantined, "session_id bigint, customer_id bigint, start_time string"),
}


@pytest.mark.parametrize("name", CHECKS)
def test_account_numbers_never_pass_through_the_driver(spark, capsys, name):
    check, schema = CHECKS[name]
    facts = spark.createDataFrame([(1, 7, None), (2, 8, None), (3, None, None)], schema)
    checked = check(facts, spark.range(7, 8).toDF("customer_id"))
    checked.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r[facts.columns[0]], r["reason"]) for r in checked.collect()} == {(2, "unknown_customer"), (3, "null_customer")}
