"""Phrases whose words stand together far more often than chance, by dynamic itemset counting.

The texts are dealt out to shards, which are scanned in a cycle. At first only
words are counted. As soon as both parts of a longer phrase (all words but the
last, all but the first) have reached the threshold, the phrase itself is counted
from the next shard on, for one full cycle. So lengths are interleaved, and a long
phrase need not wait until all shorter ones are finished.

A phrase is known by a 64-bit hash that ends in its length. Counts travel as
packed arrays, cut into ranges of hashes. Phrases that have reached the threshold
are told to all tasks by a Bloom filter of fixed size. A phrase is counted in a
scan if both parts are in the present filter but were not both in the filter of
one cycle ago. A false hit only lets a phrase be counted that cannot become
frequent, and for one cycle like all others, so counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.config import new_run_dir
from subscriber_analytics.llm.groups import in_groups
from subscriber_analytics.llm.stored import stored
from subscriber_analytics.llm.words import hash_words, mix, slices, text_buffers

#: Least uses of a phrase, and most words in it.
LEAST_USES, LONGEST = 100, 5
#: Phrases reported for each language.
REPORTED = 2000
SHARDS = 3
#: Size of the Bloom filter: 2**21 blocks of 64 bits (16 MB). Up to about 20 million frequent
#: phrases few others pass; beyond that more phrases are counted in vain, and more bits help.
BLOCK_BITS = 21
#: Text that gives one range of hashes, and uses that a task gathers before it sends them.
RANGE_BYTES, GATHERED = 1 << 25, 1 << 22
NO_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(_BREAKS))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
#: What a row of counts is: still being counted, new in the filter, or finished.
OPEN, REACHED, DONE = range(3)
_NAMES = "phrase long, lang string, words string, firsts array<long>, rests array<long>"
_COUNTS = "range long, kind long, keys binary, uses binary, began binary"


def packed(values: np.ndarray) -> bytes:
    """64-bit integers with all lowest bytes first, then the next ones, and so on, which compresses well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _place(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block of the filter for each hash, and the bits that are set there."""
    mask = reduce(np.bitwise_or, (np.uint64(1) << (codes >> np.uint64(s) & np.uint64(63)) for s in (3, 9, 15, 21)))
    return (codes >> np.uint64(64 - BLOCK_BITS)).astype(np.int64), mask


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    block, mask = _place(codes)
    return bits[block] & mask == mask


class _Text:
    """Words of a batch of texts with the hashes of all phrases that begin at each."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, bounds = text_buffers(batch.column("text"))
        self.words = words = hash_words(self.data, bounds, separator=_ENDS_WORD)
        self.languages = batch.column("lang").to_pylist()
        seeds = {name: np.frombuffer(blake2b(name.encode(), digest_size=8).digest(), np.uint64)[0] for name in set(self.languages)}
        size = np.diff(words.first)
        self._seed = np.repeat(np.array([seeds[name] for name in self.languages], np.uint64), size)
        # Both terms only grow, so equal sums mean the same text and the same piece.
        ended = np.cumsum(_ENDS_PIECE[self.data])
        self._piece = np.repeat(np.arange(len(size)), size) + (ended[words.start] if len(words.start) else 0)

    def phrases(self, *filters: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each length: the phrases' hashes by first word, and whether their parts are in each filter.

        Stops at the length at which no phrase has its parts in the first filter.
        """
        words = self.words.hash
        codes = mix(words ^ self._seed) & ~np.uint64(7) | np.uint64(1)
        active = [np.ones(len(words), bool) for _ in filters]
        yield 1, codes, active
        for size in range(2, LONGEST + 1):
            if len(words) < size:
                return
            known = [a & _passes(bits, codes) for a, bits in zip(active, filters)]
            together = self._piece[: len(words) - size + 1] == self._piece[size - 1 :]
            active = [k[:-1] & k[1:] & together for k in known]
            if not active[0].any():
                return
            codes = mix(mix(codes[:-1]) + words[size - 1 :]) & ~np.uint64(7) | np.uint64(size)
            yield size, codes, active


def _counter(scan: int, ranges: int, filters):
    """Uses of every active phrase in a shard, one row per range of hashes."""
    edges = np.array([k * ((1 << 64) // ranges + 1) for k in range(1, ranges)], np.uint64)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, uses = np.unique(np.concatenate(held), return_counts=True)
        cuts = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
        return _rows([(k, OPEN, codes[a:b], uses[a:b], np.full(b - a, scan)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = filters.value
        held: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            for size, codes, (active, finished) in _Text(batch).phrases(now, before):
                if size > 1:
                    held.append(codes[active & ~finished])
                elif scan < SHARDS:
                    held.append(codes)
            if sum(map(len, held)) > GATHERED:
                yield send(held)
                held = []
        if sum(map(len, held)):
            yield send(held)

    return count


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
    columns.append(pa.array([packed(np.diff(r[2], prepend=np.uint64(0)).view(np.int64)) for r in rows], pa.binary()))
    columns.append(pa.array([packed(r[3]) for r in rows], pa.binary()))
    columns.append(pa.array([r[4].astype(np.uint8).tobytes() for r in rows], pa.binary()))
    return pa.record_batch(columns, ["range", "kind", "keys", "uses", "began"])


def _codes(keys: bytes) -> np.ndarray:
    return unpacked(keys).view(np.uint64).cumsum()


def _add_up(scan: int, least: int):
    """Add a scan's counts to those of earlier scans and tell apart what is open, newly frequent and finished."""

    def add(sent: pa.Table) -> pa.RecordBatch:
        codes = np.concatenate([_codes(k.as_py()) for k in sent.column("keys")])
        uses = np.concatenate([unpacked(u.as_py()) for u in sent.column("uses")])
        began = np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in sent.column("began")])
        order = np.argsort(codes, kind="stable")
        codes, uses, began = codes[order], uses[order], began[order]
        starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        earlier = np.add.reduceat(np.where(began < scan, uses, 0), starts)
        codes, total, began = codes[starts], np.add.reduceat(uses, starts), np.minimum.reduceat(began, starts)
        finished = began + SHARDS - 1 <= scan
        new = (total >= least) & (earlier < least) & (codes & np.uint64(7) < LONGEST)
        done = finished & (total >= least)
        place = sent.column("range")[0].as_py()
        rows = [(place, kind, codes[x], total[x], began[x]) for kind, x in ((OPEN, ~finished), (REACHED, new), (DONE, done)) if x.any()]
        return _rows(rows)

    return add


def _with_phrases(bits: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """A filter that lets more phrases pass; one row for each of its blocks reaches the driver at most."""
    block = F.shiftrightunsigned("phrase", 64 - BLOCK_BITS).alias("block")
    mask = reduce(lambda a, b: a.bitwiseOR(b), [F.expr(f"shiftleft(1L, cast(shiftright(phrase, {s}) & 63 as int))") for s in (3, 9, 15, 21)])
    changed = phrases.groupBy(block).agg(F.bit_or(mask).alias("mask")).toArrow()
    bits = bits.copy()
    bits[changed.column("block").to_numpy()] |= changed.column("mask").to_numpy().view(np.uint64)
    return bits


def frequent_phrases(texts: DataFrame, n_bytes: int, least: int) -> tuple[DataFrame, np.ndarray]:
    """Exact uses of all words and phrases with ``least`` uses or more, by hash, and the last filter.

    ``texts`` has ``lang``, ``text`` and ``shard``.
    """
    spark = texts.sparkSession
    ranges = n_bytes // RANGE_BYTES + 1
    filters = [np.zeros(1 << BLOCK_BITS, np.uint64)] * (SHARDS + 1)
    state = spark.createDataFrame([], _COUNTS)
    finished, scan, last = [], 0, -SHARDS
    while scan < SHARDS or scan <= last + SHARDS:
        shared = spark.sparkContext.broadcast((filters[-1], filters[-1 - SHARDS]))
        shard = texts.where(F.col("shard") == scan % SHARDS).select("lang", "text")
        counts = shard.mapInArrow(_counter(scan, ranges, shared), _COUNTS)
        added = stored(in_groups(state.union(counts), ["range"], _add_up(scan, least), _COUNTS, least=1))
        state = added.where(F.col("kind") == OPEN)
        finished.append(added.where(F.col("kind") == DONE))
        filters.append(_with_phrases(filters[-1], _listed(added.where(F.col("kind") == REACHED))))
        if (filters[-1] != filters[-2]).any():
            last = scan
        shared.destroy()
        filters, scan = filters[-1 - SHARDS :], scan + 1
    # What is still open began late, but all shards that its cycle covers have been scanned.
    return stored(_listed(reduce(DataFrame.union, [*finished, state])).where(F.col("uses") >= least)), filters[-1]


def _listed(counts: DataFrame) -> DataFrame:
    """One row for each phrase of packed counts."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, uses in zip(batch.column("keys"), batch.column("uses")):
                yield pa.record_batch([_codes(keys.as_py()).view(np.int64), unpacked(uses.as_py())], ["phrase", "uses"])

    return counts.mapInArrow(unpack, "phrase long, uses long")


def _namer(filters):
    """The words of phrases that pass the second filter, with the hashes of both sides of every cut."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted = filters.value
        for batch in slices(batches, "text"):
            text = _Text(batch)
            raw, words, of = text.data.tobytes().lower(), text.words, []
            start, end = words.start, words.start + words.length
            for size, codes, (active,) in text.phrases(known):
                of.append(codes)
                at = np.flatnonzero(active)
                at = at[_passes(wanted, codes[at])] if size > 1 else at[:0]
                phrase, first = np.unique(codes[at], return_index=True)
                if not len(phrase):
                    continue
                at = at[first]
                spelled = [b" ".join(raw[start[k + n] : end[k + n]] for n in range(size)).decode() for k in at.tolist()]
                document = np.searchsorted(words.first, at, "right") - 1
                firsts = np.stack([of[n - 1][at] for n in range(1, size)], 1).view(np.int64)
                rests = np.stack([of[size - n - 1][at + n] for n in range(1, size)], 1).view(np.int64)
                ends = pa.array(np.arange(0, len(at) * (size - 1) + 1, size - 1, dtype=np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (firsts, rests)]
                names = pa.array([text.languages[d] for d in document.tolist()])
                yield pa.record_batch([pa.array(phrase.view(np.int64)), names, pa.array(spelled), *lists], ["phrase", "lang", "words", "firsts", "rests"])

    return name


def _named(texts: DataFrame, frequent: DataFrame, known: np.ndarray, least: int) -> DataFrame:
    """Add language, words and parts to phrases of two words or more.

    A name is needed once, so few texts are read for it at first: so many that
    the rarest phrases stand there twice on average. What is left is looked for in
    four times as many other texts, and then in all the rest.
    """
    left, found = frequent.where("phrase & 7 > 1"), []
    places = 1 << 20
    place = F.pmod(F.xxhash64("text"), F.lit(places))
    edges = [0, min(places, 2 * places // least), min(places, 10 * places // least), places]
    for first, end in zip(edges, edges[1:]):
        wanted = _with_phrases(np.zeros_like(known), left)
        if not wanted.any():
            break
        filters = texts.sparkSession.sparkContext.broadcast((known, wanted))
        rows = texts.where((place >= first) & (place < end)).select("lang", "text").mapInArrow(_namer(filters), _NAMES)
        found.append(stored(rows.groupBy("phrase").agg(F.any_value(F.struct("lang", "words", "firsts", "rests")).alias("name")).join(left, "phrase")))
        left = stored(left.join(found[-1], "phrase", "left_anti"))
        filters.destroy()
    if not found:
        return texts.sparkSession.createDataFrame([], f"{_NAMES}, uses long")
    return reduce(DataFrame.union, found).select("phrase", "name.*", "uses")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least: int = LEAST_USES,
    reported: int = REPORTED,
) -> DataFrame:
    """The strongest phrases of two to five words in each language.

    Letters A-Z are lower-cased. Phrases do not reach over ``.,;:!?`` or a line
    break. A phrase with ``least`` uses or more is cut where its two sides
    predict it best: ``score`` is 1000 * a * n / (l * r), rounded down, with the
    uses a of the phrase, l and r of the sides and n of all words, at the cut where
    it is lowest (then the first). A phrase that only ever occurs inside one that is
    a word longer is left out.

    Returns ``lang``, ``rank`` (by score, uses and the phrase itself), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``. A null language is ``und``. Null and
    empty texts hold nothing; repeated rows count each time. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    rows = docs.select(language, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    path = new_run_dir(spark, "phrases") + "/texts"
    rows.withColumn("shard", F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(SHARDS))).write.partitionBy("shard").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    words = F.regexp_count("text", F.lit(_WORD)).cast("long")
    totals = stored(texts.groupBy("lang").agg(F.sum(words).alias("n"), F.sum(F.octet_length("text").cast("long")).alias("bytes")))
    frequent, known = frequent_phrases(texts, totals.agg(F.sum("bytes")).first()[0] or 0, least)
    named = _named(texts, frequent, known, least).join(totals.select("lang", "n"), "lang")
    sides = named.select("*", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "side")).drop("firsts", "rests")
    cuts = sides.join(frequent.toDF("first", "l"), F.col("side.firsts") == F.col("first"))
    cuts = stored(cuts.join(frequent.toDF("rest", "r"), F.col("side.rests") == F.col("rest")).drop("side"))
    longer = cuts.where("phrase & 7 > 2")
    whole = longer.where("cut = (phrase & 7) - 2 and uses >= l").select(F.col("first").alias("phrase"))
    whole = whole.union(longer.where("cut = 0 and uses >= r").select("rest")).distinct()
    score = F.expr("1000BD * cast(uses as decimal(15)) * cast(n as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    best = cuts.join(whole, "phrase", "left_anti").groupBy("phrase", "lang", "words", "uses", "n").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("uses"), "words")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    columns = [F.col("uses").alias("a"), "best.l", "best.r", "n", "best.score"]
    return ranked.select("lang", F.col("rank").cast("long"), F.col("words").alias("phrase"), *columns)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
