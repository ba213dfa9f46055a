from __future__ import annotations

import numpy as np

from subscriber_analytics.llm import near_vectors
from subscriber_analytics.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int, bucket string, lead string"


def rows_of(vectors):
    return [(k, None if v is None else list(map(float, v)) if not isinstance(v, list) else v, label, "b", "l") for k, v, label in vectors]


def brute_force(vectors, cosine=0.93):
    links = {k: set() for k, _, _ in vectors}
    for k, v, a in vectors:
        for j, w, b in vectors:
            if j != k and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[k].add(j)
    lead = {k: k for k in links}
    for _ in links:
        for k, others in links.items():
            lead[k] = min([lead[k], *(lead[j] for j in others)])
    return {k: (len(links[k]), lead[k], lead[k] == k) for k in links}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CHUNK", 20)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 16))
    vectors = [(k, centres[k % 6] + draw.standard_normal(16) * 0.3 * (k % 4), k % 2) for k in range(220)]
    vectors += [(1000 + k, vectors[k][1] * (1 + k % 2), vectors[k][2]) for k in range(30)]
    result = near_vector_groups(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in result} == brute_force(vectors)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    odd = [(1, one, 1), (2, None, 1), (3, [0.0] * 3, 1), (4, [1.0, None, 3.0], 1), (5, [1.0, float("nan"), 3.0], 1)]
    odd += [(6, one, None), (7, one, None), (8, [1.0, 2.0], 1), (9, [], 1), (10, [float("inf"), 1.0, 1.0], 1), (11, one, 1), (11, one, 1)]
    result = sorted(tuple(r) for r in near_vector_groups(spark.createDataFrame(rows_of(odd), SCHEMA)).collect())
    alone = [(k, 0, k, True) for k in range(2, 11)]
    assert result == [(1, 2, 1, True), *alone, (11, 2, 1, False), (11, 2, 1, False)]
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
