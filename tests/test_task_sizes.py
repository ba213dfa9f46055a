from __future__ import annotations

import os

from subscriber_analytics import config, schemas
from subscriber_analytics.config import apply_analytics_conf
from subscriber_analytics.sources.exports import read_export, table_path
from subscriber_analytics.streaming import jobs as streams

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_scans_are_split_small_unless_the_session_says_otherwise(spark):
    ours, theirs = spark.newSession(), spark.newSession()
    ours.conf.unset(SPLIT)
    theirs.conf.set(SPLIT, "4m")
    for session in (ours, theirs):
        apply_analytics_conf(session)
    assert (ours.conf.get(SPLIT), theirs.conf.get(SPLIT)) == ("16m", "4m")


def small_session(spark, monkeypatch, path: str, pieces: int):
    """A session with two shuffle partitions, where the table at ``path`` needs ``pieces``."""
    monkeypatch.setattr(config, "PARTITION_BYTES", -(-os.path.getsize(path) // pieces))
    session = spark.newSession()
    apply_analytics_conf(session)
    session.conf.set(config.SHUFFLE_PARTITIONS, "2")
    return session


def test_shuffles_of_a_large_table_start_with_more_partitions(spark, tiny, monkeypatch):
    session = small_session(spark, monkeypatch, table_path(tiny, schemas.SESSIONS), 5)
    read_export(session, tiny, schemas.SESSIONS)
    assert config.shuffle_partitions(session) == 5
    read_export(session, tiny, schemas.CUSTOMERS)
    assert config.shuffle_partitions(session) == 5


def test_keys_of_a_large_stream_are_dealt_to_more_partitions(spark, tiny, monkeypatch, tmp_path):
    session = small_session(spark, monkeypatch, table_path(tiny, schemas.SESSIONS), 5)
    landed = streams.landing_ingest(session, tiny, str(tmp_path))
    assert landed.count() == landed.select("session_id").distinct().count() > 0
    state = tmp_path / "checkpoints" / "landing_sessions" / "state" / "0"
    assert len([p for p in state.iterdir() if p.name.isdigit()]) == 5
    assert session.conf.get(config.SHUFFLE_PARTITIONS) == "2"
