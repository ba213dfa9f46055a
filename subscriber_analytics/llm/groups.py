"""Work on groups of rows in bounded pieces, with one Python call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(members: DataFrame, member: str, size: str, chunk: int) -> DataFrame:
    """Deal the members of large groups out to tiles so that every two of them meet.

    ``size`` names the column with the row count of a member's group. A group of
    up to ``2 * chunk`` rows is one tile. A larger one is cut into chunks by the
    member's hash, and each pair of chunks is a tile, named in column ``tile``.
    Two members of one chunk meet in several tiles; column ``counts`` is true in
    just one of them.
    """
    chunks = F.when(F.col(size) <= 2 * chunk, 2).otherwise(F.ceil(F.col(size) / chunk)).cast("long")
    own = F.pmod(F.xxhash64(member), F.col("chunks"))
    other = F.explode(F.expr("filter(sequence(0L, chunks - 1), c -> c <> own)"))
    tiles = members.withColumn("chunks", chunks).withColumn("own", own).withColumn("other", other)
    tile = F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")
    counts = F.col("other") == (F.col("own") + 1) % F.col("chunks")
    return tiles.withColumn("tile", tile).withColumn("counts", counts).drop("chunks", "other").withColumnRenamed("own", "chunk")


def in_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch], schema: str, least: int = 2
) -> DataFrame:
    """Call ``work`` with the rows of each group of ``keys`` (long columns) and join what it returns.

    Spark deals out and sorts the rows by key; a task holds one group at a time.
    Groups of fewer than ``least`` rows are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                now = tuple(values[a])
                if now != last and held:
                    yield from _called(work, held, least)
                    held = []
                last = now
                held.append(batch.slice(a, b - a))
        if held:
            yield from _called(work, held, least)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _called(work: Callable[[pa.Table], pa.RecordBatch], held: list[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    group = pa.Table.from_batches(held)
    if len(group) >= least:
        found = work(group)
        if len(found):
            yield found
