"""Revenue marts that follow a merge equal marts built anew."""

from __future__ import annotations

import pytest

from subscriber_analytics import schemas
from subscriber_analytics.operators import marts, merge
from subscriber_analytics.plans import jobs, refresh
from subscriber_analytics.sources import versions
from subscriber_analytics.sources.exports import read_export

from .conftest import data_dir

TABLES = [refresh.MONTHLY, refresh.REVENUE, refresh.ARPU, refresh.WIDE]


def rows(spark, root, name):
    table = versions.read_version(spark, f"{root}/{name}")
    return sorted(map(str, table.select(sorted(table.columns)).collect()))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_a_stopped_refresh_ends_as_a_rebuild(spark, tmp_path, monkeypatch, folder_name):
    folder, billing = f"{data_dir()}/{folder_name}", f"{tmp_path}/billing"
    customers, usage = jobs.staged_customers(spark, folder), marts.usage_rollup(jobs.staged_sessions(spark, folder))
    merge.merge_latest(spark, read_export(spark, folder, schemas.BILLING), billing)
    refresh.build_revenue_marts(spark, billing, customers, usage, f"{tmp_path}/followed")
    second = read_export(spark, folder, schemas.BILLING_REDELIVERY, delivery=1)
    assert merge.merge_latest(spark, second, billing) == 2
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "_arpu", None)  # stops the refresh after two of the four tables
        with pytest.raises(TypeError):
            refresh.refresh_revenue_marts(spark, billing, f"{tmp_path}/followed")
    assert refresh.refresh_revenue_marts(spark, billing, f"{tmp_path}/followed").count() == 0
    refresh.build_revenue_marts(spark, billing, customers, usage, f"{tmp_path}/rebuilt")
    for name in TABLES:
        assert rows(spark, f"{tmp_path}/followed", name) == rows(spark, f"{tmp_path}/rebuilt", name), name
    before = [versions.latest(spark, f"{tmp_path}/followed/{name}") for name in TABLES]
    assert merge.merge_latest(spark, second, billing) == 2
    assert refresh.refresh_revenue_marts(spark, billing, f"{tmp_path}/followed").count() == 0
    assert before == [versions.latest(spark, f"{tmp_path}/followed/{name}") for name in TABLES]


def test_readers_never_see_an_unfinished_write(spark, tmp_path):
    path, table = str(tmp_path / "table"), spark.createDataFrame([(1, "a"), (2, "b")], "value int, part string")
    versions.publish(table, path, versions.write_rows(table, path, "part"), "part")
    new = spark.createDataFrame([(3, "b"), (4, "c")], table.schema)
    folder = versions.write_rows(new, path, "part")
    assert sorted(versions.read_version(spark, path).collect()) == [(1, "a"), (2, "b")]
    versions.publish(new, path, folder, "part", {"part=a", "part=b"})
    assert sorted(versions.read_version(spark, path).collect()) == [(3, "b"), (4, "c")]
    assert versions.read_version(spark, path, versions.published(spark, path)[0]).count() == 2
