"""One row per key: keep the first delivered, or the latest version.

Both are a window per key. Catalyst turns ``row_number() == 1`` into a group
limit that also runs before the shuffle, so repeated keys are thinned out
map-side. Keys here are primary keys (transaction, session, account ids), so a
window partition holds only the copies of one key and never skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.exports import DELIVERY_SEQ


def keep_first(df: DataFrame, key: str, order: str = DELIVERY_SEQ) -> DataFrame:
    """The whole first row of every key in delivery order; later rows dropped."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keep_latest(df: DataFrame, key: str, ts: str, order: str = DELIVERY_SEQ) -> DataFrame:
    """Per key, the row with the greatest ``ts``; ties go to the earliest delivered."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(DELIVERY_SEQ) if DELIVERY_SEQ in df.columns else df
