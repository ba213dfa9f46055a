"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from .skew import join_customers


def smallest_linked(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id, given links that each point from an id to a smaller one.

    ``links`` has the columns ``id`` and ``to``. In every pass an id hangs itself and
    all it pointed to on the smallest of them, then follows that one's own link, so
    long chains halve. Returns ``id`` and ``root`` for every id that has a smaller one.
    """
    shared_dir(links.sparkSession)
    links = links.where("to < id").select("id", "to").distinct().checkpoint(eager=True)
    while True:
        least = links.groupBy("id").agg(F.min("to").alias("root")).checkpoint(eager=True)
        others = links.join(least, "id").where("to > root").select(F.col("to").alias("id"), F.col("root").alias("to"))
        above = least.toDF("to", "above")
        lifted = join_customers(least.withColumnRenamed("root", "to"), above, "id", on="to")
        if lifted.where("above is not null").isEmpty() and others.isEmpty():
            return least
        hung = lifted.select("id", F.coalesce("above", "to").alias("to"))
        kept = lifted.where("above is not null").select(F.col("to").alias("id"), F.col("above").alias("to"))
        links = hung.union(kept).union(others).distinct().checkpoint(eager=True)
