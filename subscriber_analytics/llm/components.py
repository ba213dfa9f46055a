"""Connected components of a link table, by alternating star contractions.

Every pass hangs the neighbours of each node on the smallest of them, once for
the larger neighbours and once for the smaller ones. The number of passes grows
with the logarithm of the longest chain, and no node list leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two integer columns ``a`` and ``b`` in any order; repeated
    links, self-links and links with a null end change nothing. Returns ``id``
    and ``component``, one row per id that has a link to another id. An empty
    link table gives an empty result.
    """
    edges = stored(_pairs(links))
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())


def _pairs(links: DataFrame) -> DataFrame:
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return links.where("a <> b").select(low.alias("low"), high.alias("high")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("high", "low")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = edges.toDF("node", "other").join(least, "node")
    return larger.select(F.col("least").alias("low"), F.col("other").alias("high")).where("low <> high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    smaller = edges.join(least, "high")
    hung = smaller.select(F.col("least").alias("low"), F.col("low").alias("high")).union(smaller.select("least", "high"))
    return hung.where("low <> high").distinct()
