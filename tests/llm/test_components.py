from __future__ import annotations

import random

from subscriber_analytics.llm.components import connected_components


def test_random_links_and_a_long_chain(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1060)]
    lead = {k: k for pair in links for k in pair}
    for _ in lead:
        for a, b in links:
            lead[a] = lead[b] = min(lead[a], lead[b])
    linked = {k for a, b in links if a != b for k in (a, b)}
    rows = spark.createDataFrame([*links, *links[:5], (None, 3)], "a long, b long")
    result = connected_components(rows).collect()
    assert len(result) == len(linked) and {r["id"]: r["component"] for r in result} == {k: lead[k] for k in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
