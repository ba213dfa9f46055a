"""Accounts linked in chains and sessions joined across blocks, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from subscriber_analytics.operators.persons import person_of_account
from subscriber_analytics.operators.stitching import stitched_sessions


def test_persons_equal_brute_force(spark):
    draw = random.Random(7)
    # Accounts and addresses made up for the test: a chain, a shared placeholder, blanks and random pairs.
    rows = [(k, f"chain{k // 2}@x") for k in range(60)] + [(k, f" Chain{(k + 1) // 2}@X ") for k in range(60)]
    rows += [(100 + k, "none@x") for k in range(50)] + [(200, None), (201, " "), (202, ""), (203, "")]
    rows += [(draw.randrange(300, 400), f"r{draw.randrange(90)}@x") for _ in range(120)]
    draw.shuffle(rows)
    root = {k: k for k, _ in rows}
    for _ in rows:
        by_email = {}
        for k, email in rows:
            if email and email.strip():
                by_email.setdefault(email.strip().lower(), []).append(root[k])
        changed = {k: min([root[k]] + [min(by_email[e.strip().lower()]) for i, e in rows if i == k and e and e.strip()]) for k in root}
        if changed == root:
            break
        root = changed
    found = person_of_account(spark.createDataFrame(rows, "customer_id long, email string"))
    assert {r[0]: r[1] for r in found.collect()} == root


def test_runs_of_sessions_equal_brute_force(spark):
    draw, base = random.Random(3), dt.datetime(2026, 1, 1)
    rows = [(k, k % 2, start, start + draw.choice([-5, 0, 3, 8, 90]), draw.choice([None, 2])) for k in range(500) for start in [draw.randrange(9000)]]
    want = set()
    for customer in range(2):
        runs = []
        for _, _, start, end, mb in sorted((r for r in rows if r[1] == customer), key=lambda r: r[2]):
            if not runs or start > runs[-1][1] + 10:
                runs.append([start, start, 0, 0])
            run = runs[-1]
            run[1], run[2], run[3] = max(run[1], start, end), run[2] + 1, run[3] + (mb or 0)
        want |= {(customer, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=e), n, mb, e - s) for s, e, n, mb in runs}

    def text(second):
        return str(base + dt.timedelta(seconds=second))

    data = [(k, c, text(s), text(e), mb) for k, c, s, e, mb in rows] + [(900, 1, None, text(5), 1), (901, None, text(1), text(5), 1)]
    sessions = spark.createDataFrame(data, "session_id long, customer_id long, start_time string, end_time string, data_used_mb int")
    for block in (11_000_000, 3_600_000_000):
        found = {(*r[:4], int(r[4]), r[5]) for r in stitched_sessions(sessions, 10, block).collect()}
        assert found == want
