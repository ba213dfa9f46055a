"""Near-duplicate embeddings by a subspace pigeonhole join.

For unit vectors a least cosine is a most squared distance. Vectors are rotated
and cut into blocks, and the distance budget is shared out over the blocks: two
vectors within the whole budget are within the share in at least one block.

Each block is joined by range. Its first coordinate is cut into slabs as wide as
the share allows two partners to differ, so partners lie in the same or in
neighbouring slabs. Within a slab, vectors are compared in the block first; the
pairs left are confirmed by their cosine in double precision. A pair that
qualifies in several blocks counts in the first of them.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.components import connected_components
from subscriber_analytics.llm.groups import in_groups, in_tiles
from subscriber_analytics.llm.stored import stored

BLOCKS = 4
COSINE = 0.93
#: Two chunks of this many vectors meet in one task; so many are compared with all at a time.
CHUNK, STRIPE = 2000, 256
#: Room for rounding in distances.
SLACK = 1e-9


def near_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = COSINE,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (id = component_id).

    Vectors without a label, null, empty or zero vectors, and vectors with null,
    infinite or NaN parts link with nothing, nor do vectors of different
    lengths. A repeated row counts as another vector; different vectors under
    one id share their component. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & whole & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("class", F.when(usable & F.col("vec_id").isNotNull(), F.xxhash64("label", "vector")))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("lead"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = stored(classes)
    places = classes.mapInArrow(_placer(cosine), "class long, bucket long, block int, home boolean")
    sizes = places.groupBy("bucket").agg(F.count("*").alias("size"))
    tiles = in_tiles(places.join(sizes.where("size > 1"), "bucket"), "class", "size", CHUNK).drop("size")
    met = tiles.join(classes.drop("label"), "class")
    found = stored(in_groups(met, ["bucket", "tile"], _linker(cosine), "class long, lead long, links long, root long"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("lead").alias("a"), F.col("root").alias("b")))
    known = classes.select("class", "lead", "copies").join(links, "class", "left").join(groups, F.col("lead") == F.col("id"), "left")
    known = known.select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "lead").alias("reached"))
    component = F.coalesce("reached", "vec_id")
    return rows.join(known, "class", "left").select(
        F.col("vec_id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotated_blocks(unit: np.ndarray) -> list[np.ndarray]:
    """The vectors in a fixed random rotation, cut into blocks of coordinates."""
    size = unit.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return np.array_split(unit @ turn, min(BLOCKS, size), axis=1)


def budget(block: np.ndarray, size: int, cosine: float) -> float:
    """Share of the squared distance that a block of this width may use."""
    return (2 - 2 * cosine) * block.shape[1] / size + SLACK


def _placer(cosine: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(v) for v in batch.column("vector")], np.int64)
            labels = np.array([hash_label(x) for x in batch.column("label").to_pylist()], np.int64)
            keys = batch.column("class").to_numpy()
            for n in np.unique(size).tolist():
                at = np.flatnonzero(size == n)
                for b, block in enumerate(rotated_blocks(_unit(batch.column("vector").take(pa.array(at)).to_pylist()))):
                    slab = np.floor(block[:, 0] / np.sqrt(budget(block, n, cosine))).astype(np.int64)
                    for home in (True, False):
                        bucket = labels[at] ^ ((slab + (not home)) * 64 + b + n * (1 << 32))
                        rest = [pa.array(np.full(len(at), b, np.int32)), pa.array(np.full(len(at), home))]
                        yield pa.record_batch([pa.array(keys[at]), pa.array(bucket), *rest], ["class", "bucket", "block", "home"])

    return place


def hash_label(label: str) -> int:
    """A stable 63-bit number for a label."""
    return int.from_bytes(hashlib.blake2b(label.encode(), digest_size=8).digest(), "little") >> 1


def _linker(cosine: float):
    def link(group: pa.Table) -> pa.RecordBatch:
        unit = _unit(group.column("vector").to_pylist())
        n, block = len(unit), group.column("block")[0].as_py()
        home, counts = group.column("home").to_numpy(), group.column("counts").to_numpy()
        chunk, copies, lead = (group.column(c).to_numpy() for c in ("chunk", "copies", "lead"))
        parts = rotated_blocks(unit)[: block + 1]
        root, links = np.arange(n), np.zeros(n, np.int64)
        for a in range(0, n, STRIPE):
            rows = slice(a, min(n, a + STRIPE))
            near = [_squared_distance(p[rows], p) <= budget(p, unit.shape[1], cosine) for p in parts]
            new = near[-1] & (home[rows, None] | home) & ((chunk[rows, None] != chunk) | counts)
            for earlier in near[:-1]:
                new &= ~earlier
            new[np.arange(new.shape[0]), np.arange(a, a + new.shape[0])] = False
            if new.any():
                new &= unit[rows] @ unit.T >= cosine
                links[rows] = new @ copies
                for k in np.flatnonzero(links[rows]).tolist():
                    joined = np.unique(np.append(root[new[k]], root[a + k]))
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        found = np.flatnonzero(links)
        columns = [group.column("class").to_numpy()[found], lead[found], links[found], lead[root[found]]]
        return pa.record_batch([pa.array(c) for c in columns], ["class", "lead", "links", "root"])

    return link


def _squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
