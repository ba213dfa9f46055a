"""Joining facts to per-customer rows when one customer holds a large share of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that every customer's facts are cut into; the customer side is repeated as often.
PIECES = 16


def join_customers(facts: DataFrame, customers: DataFrame, fact_id: str, on: str = "customer_id") -> DataFrame:
    """Left join on ``customer_id`` that deals each customer's facts out to several tasks.

    ``customers`` has one row per customer, or per value of the column that ``on``
    names. The piece of a fact follows from its own id, so a busy customer's facts
    never meet in one task. Both sides are shuffled: Spark estimates the customer side
    before it is repeated, and would send many times that size through the driver.
    """
    pieces = customers.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    cut = facts.withColumn("_piece", F.pmod(F.xxhash64(fact_id), F.lit(PIECES)).cast("int"))
    return cut.join(pieces.hint("merge"), [on, "_piece"], "left").drop("_piece")
