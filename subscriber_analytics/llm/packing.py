"""Packing documents into training sequences of even cost.

A sequence costs its tokens plus, for each piece in it, a share that grows with
the square of the piece's length, as attention inside a document does. Pieces
are dealt out longest first, each to the cheapest sequence that still has room;
a piece that does not fit is cut there and its rest is dealt out again.

Documents are packed where they are read: nothing is shuffled. Each task packs
bounded windows of documents, and every window fills its sequences exactly.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.token_ids import TokenIds, tokenizer_source
from subscriber_analytics.llm.words import slices

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Cost of attention for a token, for each token of its piece, in costs of a token alone.
ATTENTION_SHARE = 1 / 6144
#: Tokens that one packing window holds before its sequences are filled.
WINDOW_TOKENS = 1 << 22


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Cut every document's ids into pieces and place them in sequences.

    ``tokenizer`` is the content of a tokenizer file; ``capacity``, the tokens
    of a sequence, is a power of two. Returns one row per piece: the document's
    id, ``start`` (its ids before the piece), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset``. A window's last tokens go to sequences whose
    sizes are smaller powers of two, so no sequence needs padding.

    Null and empty texts are the end id alone. Rows that repeat an id are packed
    one by one. Extra columns are not read. An empty table has no pieces.
    """
    schema = f"`{id_column}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[int | None, np.ndarray]] = []
        tokens = 0
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            for k, doc in enumerate(batch.column("doc_id").to_pylist()):
                held.append((doc, ids[bounds[k] : bounds[k + 1]]))
            tokens += len(ids)
            if tokens >= WINDOW_TOKENS:
                rows, sequence = _window(held, capacity, sequence)
                yield _batch(rows, id_column)
                held, tokens = [], 0
        if held:
            yield _batch(_window(held, capacity, sequence)[0], id_column)

    return source.mapInArrow(pack, schema)


def _batch(rows: list[tuple], id_column: str) -> pa.RecordBatch:
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(values, pa.int64()) for values in zip(*rows)], names)


def _window(held: list[tuple[int | None, np.ndarray]], capacity: int, sequence: int) -> tuple[list[tuple], int]:
    rows = []
    places, used = balanced_places([len(ids) for _, ids in held], capacity)
    for k, start, length, place, offset in places:
        doc, ids = held[k]
        rows.append((doc, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence + place, offset))
    return rows, sequence + used


def balanced_places(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places (document, start, length, sequence, offset) of all pieces, and the sequences used.

    Sequences hold ``capacity`` tokens, but for at most one of each smaller
    power of two, which together take what is left over.
    """
    places, waiting, full = [], [], 0
    for k, length in enumerate(lengths):
        whole = length // capacity
        places += [(k, j * capacity, capacity, full + j, 0) for j in range(whole)]
        full += whole
        if length % capacity:
            waiting.append((-(length % capacity), k, whole * capacity))
    heapq.heapify(waiting)
    total = -sum(w[0] for w in waiting)
    room = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if total % capacity >> b & 1]
    size = list(room)
    cheapest = [(0.0, s) for s in range(len(room))]
    while waiting:
        length, k, start = heapq.heappop(waiting)
        cost, s = heapq.heappop(cheapest)
        taken = min(-length, room[s])
        places.append((k, start, taken, full + s, size[s] - room[s]))
        room[s] -= taken
        if room[s]:
            heapq.heappush(cheapest, (cost + taken + ATTENTION_SHARE * taken * taken, s))
        if taken < -length:
            heapq.heappush(waiting, (length + taken, k, start + taken))
    return places, full + len(room)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_source())
