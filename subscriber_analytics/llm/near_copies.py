"""Near-copies of documents by circulant MinHash.

Two permutations make every signature coordinate: the first scatters a
shingle's hash over a circle of positions, the second ranks the positions, and
coordinate k reads the ranks after turning the circle by k steps. The ranks of
one shingle for all coordinates are therefore neighbours in one table.

1. Each document becomes its distinct shingles; equal sets form a class, and
   one set per class goes on.
2. Coordinates are cut into bands. Sets that agree on a whole band share a
   bucket; buckets with the same members are looked at once.
3. Inside a bucket the full sets are compared, starting from one set and going
   on from every set it reaches, only against sets not yet reached. This finds
   the components of the bucket without listing its pairs. Large buckets are
   cut into chunks, and every two chunks meet in a task of their own.
4. Connected components over the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.components import connected_components
from subscriber_analytics.llm.groups import in_groups, in_tiles
from subscriber_analytics.llm.stored import stored
from subscriber_analytics.llm.words import hash_words, mix, shingles, slices, text_buffers

#: Most coordinates of a signature, and how often a pair just at the threshold may share no band.
COORDINATES, MISSED = 120, 1e-4
#: Positions on the circle that the second permutation ranks.
CIRCLE = 1 << 20
#: Most sets of one bucket that meet in one task: two chunks of this size.
CHUNK = 2000
#: Shingles of a set on average in such a chunk; buckets of longer sets are cut into smaller chunks.
MEAN_SHINGLES = 2000


def near_copy_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Links are confirmed with 100 * intersection >= percent * union on whole
    sets. Returns one row per input row: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (id = component_id).

    A text with fewer words than a shingle is one shingle; null, empty and
    blank texts have none and link with nothing. Rows that repeat an id count as
    one document: what either links to is reachable from both. A null id is
    never a group's smallest id while another member has one; alone it has a
    null component and is not kept. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(source.mapInArrow(_signer(words, *banding(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("lead"), F.first("bands").alias("bands"))
    )
    places = _shared_buckets(classes.where("lead is not null"))
    links = _links_in_buckets(source, places, words, percent)
    known = signed.where("n_shingles > 0").join(classes.drop("bands"), same_set)
    repeated = known.groupBy("doc_id").agg(F.min("lead").alias("a"), F.max("lead").alias("b")).where("a <> b")
    groups = connected_components(links.union(known.join(repeated, "doc_id").select("lead", "doc_id")))
    leads = classes.drop("bands").join(groups, F.col("lead") == F.col("id"), "left")
    leads = leads.select(*same_set, F.coalesce("component", "lead").alias("reached"))
    component = F.coalesce("reached", "doc_id")
    return signed.join(leads, same_set, "left").select(
        F.col("doc_id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and coordinates in each, for pairs that are ``percent`` alike.

    Long bands put fewer unlike sets in one bucket but need more bands to miss no
    pair; the longest that fit in ``COORDINATES`` are taken.
    """
    alike = min(max(percent, 1), 99) / 100
    bands = {rows: ceil(log(MISSED) / log1p(-(alike**rows))) for rows in range(1, 21)}
    rows = max((n for n in bands if n * bands[n] <= COORDINATES), default=1)
    return bands[rows], rows


def _permuted_ranks(coordinates: int = COORDINATES) -> np.ndarray:
    ranks = np.random.default_rng(20).permutation(CIRCLE).astype(np.uint32)
    ring = np.concatenate([ranks, ranks[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(hashes: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """All coordinates of one shingle set."""
    place = (mix(hashes) >> np.uint64(44)).astype(np.int64)
    least = np.full(turns.shape[1], CIRCLE, np.uint32)
    for k in range(0, len(place), 1024):
        np.minimum(least, turns[place[k : k + 1024]].min(axis=0), out=least)
    return least


def _signer(size: int, n_bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = _permuted_ranks(n_bands * rows)
        spread = np.random.default_rng(21).integers(1, 2**63, rows, np.uint64) | np.uint64(1)
        number = np.arange(1, n_bands + 1, dtype=np.uint64)
        for batch in slices(batches, "text"):
            data, bounds = text_buffers(batch.column("text"))
            found = hash_words(data, bounds)
            counts, sums, mixed = (np.zeros(len(batch), t) for t in (np.int64, np.uint64, np.uint64))
            bands = np.zeros((len(batch), n_bands), np.uint64)
            for i in range(len(batch)):
                own = shingles(found, i, size)
                counts[i] = len(own)
                if len(own):
                    sums[i], mixed[i] = own.sum(), mix(own ^ np.uint64(size)).sum()
                    bands[i] = mix(signature(own, turns).reshape(n_bands, rows).astype(np.uint64) @ spread + number)
            ends = np.arange(0, n_bands * len(batch) + 1, n_bands, dtype=np.int32)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(counts),
                    pa.array(sums.view(np.int64)),
                    pa.array(mixed.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sign


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Members (``lead``) of each bucket that no other bucket repeats, with the bucket's ``load``.

    The load is the number of sets or, if they are long, of sets of mean length that
    hold as many shingles. Buckets count as equal if their sizes and two 64-bit hashes of their members are.
    """
    members = classes.select("lead", "n_shingles", F.explode("bands").alias("bucket"))
    who = [F.bit_xor(F.xxhash64("lead", F.lit(k))).alias(f"who_{k}") for k in range(2)]
    load = F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / MEAN_SHINGLES)).alias("load")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), load, *who)
    single = sizes.where("size > 1").groupBy("size", "who_0", "who_1").agg(F.min(F.struct("bucket", "load")).alias("of"))
    return stored(members.drop("n_shingles").join(single.select("of.*"), "bucket").distinct())


def _links_in_buckets(source: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    wanted = places.select(F.col("lead").alias("doc_id")).distinct()
    sets = source.join(wanted, "doc_id", "left_semi").mapInArrow(_shingler(words), "lead long, shingles binary")
    tiles = in_tiles(places, "lead", "load", CHUNK).select("lead", "bucket", "tile")
    return in_groups(tiles.join(sets, "lead"), ["bucket", "tile"], _linker(percent), "a long, b long").distinct()


def _shingler(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = hash_words(*text_buffers(batch.column("text")))
            own = [shingles(found, i, size).tobytes() for i in range(len(batch))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(own, pa.binary())], ["lead", "shingles"])

    return cut


def _linker(percent: int):
    def link(group: pa.Table) -> pa.RecordBatch:
        ids = group.column("lead").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        found = list(linked(sets, percent))
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], ["a", "b"])

    return link


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that span the components of non-empty sets, by index.

    Each reached set is compared with all sets not reached so far, so groups of
    like sets shrink quickly instead of being compared pair by pair.
    """
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(code, np.cumsum(size)[:-1])
    mark = np.zeros(code.max() + 1, bool)
    left = np.arange(len(sets))
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            rest, starts = _joined(own, left, size)
        while waiting and len(left):
            one = waiting.pop()
            mark[own[one]] = True
            common = np.add.reduceat(mark[rest].astype(np.int64), starts)
            mark[own[one]] = False
            hit = 100 * common >= percent * (size[one] + size[left] - common)
            if hit.any():
                for other in left[hit]:
                    yield one, int(other)
                    waiting.append(int(other))
                left = left[~hit]
                rest, starts = _joined(own, left, size)
        waiting = []


def _joined(own: list[np.ndarray], chosen: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([own[k] for k in chosen]), np.concatenate([[0], np.cumsum(size[chosen])[:-1]])


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles, similarity 0.85 or more."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
