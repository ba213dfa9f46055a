"""Every job with expected SQL returns exactly the SQL's rows.

Run on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from subscriber_analytics.plans import jobs

from .compare import SQL_DIR, assert_same, duck_rows, expected_sql, spark_rows

# Job function per query name where the two differ.
JOB_FOR = {"standardize_currency": jobs.standardize_currency_map}
ORDERED = {"revenue_usage_mismatch", "data_usage_ranking"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, folder_name):
    from .conftest import data_dir

    folder = f"{data_dir()}/{folder_name}"
    result = job(name)(spark, folder)
    assert_same(spark_rows(result), duck_rows(folder, expected_sql(name)), ordered=name in ORDERED)
