"""Order-dependent reports against brute force on small made-up sessions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from subscriber_analytics.operators import ranking, sequence
from subscriber_analytics.operators.staging import land_sessions
from subscriber_analytics.sources.exports import read_export

from .exports import money, write_exports


def _fmt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def make_sessions(n=300, seed=5):
    """Random sessions made up for the test: three customers, ties, open and inverted ends."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for sid in range(1, n + 1):
        cust = rnd.choice([1, 1, 1, 2, 3, None])
        start = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        kind = rnd.random()
        if kind < 0.1:
            end = None
        elif kind < 0.2:
            end = start - dt.timedelta(seconds=rnd.randrange(0, 100))
        else:
            end = start + dt.timedelta(seconds=rnd.randrange(1, 5000), microseconds=rnd.randrange(0, 10**6))
        rows.append((sid, cust, _fmt(start), None if end is None else _fmt(end), money(1)))
    # Exact ties: one session starts exactly when another ends.
    rows.append((n + 1, 1, rows[0][3] or _fmt(base), _fmt(base + dt.timedelta(hours=7)), money(1)))
    rows.append((n + 2, 1, _fmt(base + dt.timedelta(hours=7)), _fmt(base + dt.timedelta(hours=8)), money(1)))
    rows.append((5, 1, _fmt(base), _fmt(base), money(9)))  # repeated key, dropped by keep-first
    return rows


def brute_overlaps(rows):
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    valid = [
        (sid, c, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e))
        for sid, c, s, e, _ in first.values()
        if c is not None and s and e and dt.datetime.fromisoformat(e) > dt.datetime.fromisoformat(s)
    ]
    out = {}
    for c in {v[1] for v in valid}:
        mine = [v for v in valid if v[1] == c]
        pairs = [(a, b) for a, b in itertools.combinations(mine, 2) if a[2] < b[3] and b[2] < a[3]]
        if pairs:
            out[c] = (len(pairs), len({x[0] for p in pairs for x in p}))
    return out


def test_overlaps_match_brute_force(spark):
    rows = make_sessions()
    folder = write_exports({"src_network_sessions": rows})
    landed = land_sessions(read_export(spark, folder, "src_network_sessions"))
    want = brute_overlaps(rows)
    for block in (sequence.OVERLAP_BLOCK_MICROS, 600 * 1_000_000, 7 * 1_000_000):
        got = {
            r["customer_id"]: (r["overlapping_pairs"], r["overlapping_sessions"])
            for r in sequence.session_overlap_counts(landed, block_micros=block).collect()
        }
        assert got == want, f"block {block}"


def test_late_arrivals_match_brute_force(spark):
    rows = make_sessions(400, seed=9)
    folder = write_exports({"src_network_sessions": rows})
    landed = land_sessions(read_export(spark, folder, "src_network_sessions"))
    first, seen, want = set(), None, {}
    for sid, _, s, _, _ in rows:
        if sid in first:
            continue
        first.add(sid)
        if s is None:
            continue
        t = dt.datetime.fromisoformat(s)
        if seen is not None and (seen - t).total_seconds() > 3600:
            want[sid] = int((seen - t).total_seconds())
        seen = t if seen is None else max(seen, t)
    for block in (sequence.DELIVERY_BLOCK_ROWS, 7):
        got = {r["session_id"]: r["lateness_sec"] for r in sequence.late_session_arrivals(landed, block_rows=block).collect()}
        assert got == want


def test_dense_position_matches_sorted_order(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice([0, 1, 2, 5, 9])) for i in range(500)]
    df = spark.createDataFrame(data, "id bigint, v int")
    from pyspark.sql import functions as F

    got = ranking.dense_position(df, [F.col("v").desc(), F.col("id").asc()], "pos", partitions=7)
    want = {row[0]: pos for pos, row in enumerate(sorted(data, key=lambda r: (-r[1], r[0])), start=1)}
    assert {r["id"]: r["pos"] for r in got.collect()} == want
