"""Cutting lineage in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from subscriber_analytics.config import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
