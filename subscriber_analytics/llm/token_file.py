"""A corpus as token ids in files: ordered by document, compressed, readable by block.

The files are Parquet tables with one row per block. ``ids`` holds the block's
ids as written by the range coder; the other columns tell which documents it
holds and where they begin. Spark writes them with its commit protocol, so a
lost executor leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.config import new_run_dir
from subscriber_analytics.llm.id_coder import decode_block, encode_block
from subscriber_analytics.llm.token_ids import kept_encoder, tokenizer_source
from subscriber_analytics.llm.words import slices

END_OF_DOCUMENT = 2
#: A block ends with the document that brings it to this many ids; a document is never cut.
BLOCK_IDS = 1 << 21
SCHEMA = "part long, block long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"


def write_token_file(
    docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_OF_DOCUMENT
) -> None:
    """Encode all texts and write them in ascending order of their ids to a new folder.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` ends each
    document. Null and empty texts are the end id alone. Null ids come first and
    rows that repeat an id stand in the order of their texts. An empty table
    gives a folder without blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = kept_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, lengths, parts, held = [], [], [], 0
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            keys += batch.column("doc_id").to_pylist()
            lengths += np.diff(bounds).tolist()
            parts.append(ids)
            held += len(ids)
            if held >= BLOCK_IDS:
                yield _block(part, block, keys, lengths, parts)
                keys, lengths, parts, held, block = [], [], [], 0, block + 1
        if keys:
            yield _block(part, block, keys, lengths, parts)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def _block(part: int, block: int, keys: list, lengths: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
    data = encode_block(np.concatenate(parts))
    values = [part, block, sum(lengths), keys, lengths, data]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], ["part", "block", "n_ids", "doc_ids", "lengths", "ids"])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block fails the
    read.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("all"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("inside")).alias("start"))
    placed = blocks.drop("n_ids").join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "ids")
    return placed.mapInArrow(_decode, "doc_id long, start long, ids binary")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            ids = decode_block(batch.column("ids")[k].as_py()).astype("<u4")
            bounds = np.concatenate([[0], np.cumsum(batch.column("lengths")[k].values.to_numpy())])
            keys, start = batch.column("doc_ids")[k].values, batch.column("start")[k].as_py()
            for a in range(0, len(keys), 4096):
                part = bounds[a : a + 4097]
                data = ids[part[0] : part[-1]].tobytes()
                texts = pa.Array.from_buffers(
                    pa.binary(), len(part) - 1, [None, pa.py_buffer((4 * (part - part[0])).astype(np.int32)), pa.py_buffer(data)]
                )
                yield pa.record_batch([keys[a : a + 4096], pa.array(start + part[:-1]), texts], ["doc_id", "start", "ids"])


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file, read it back and describe each document's ids."""
    path = new_run_dir(spark, "tokens") + "/ids"
    write_token_file(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_source())
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
