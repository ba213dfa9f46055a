"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over word positions: some positions count, the others
may hold any word. Masks of different shapes are hashed at every position of
the benchmark texts and of the documents. Equal hashes line a passage up with a
place in a document, and the passage is then compared there word by word, so
replaced words are tolerated.

Everything runs as DataFrame expressions: words are hashed once per text, seeds
are combined from these hashes as rows are generated, and only rows that hit a
benchmark seed carry a piece of the document on.

A document need not hold the whole passage: a long enough stretch of it counts,
also with a few words put in or left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positions that count in each seed: five words each. With every fifth word of
#: a passage replaced, some place of each mask still avoids all replaced words.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 6))
#: The same for passages of at most ``SHORT`` words, where two replaced words can stand
#: in every place of a longer mask: with a fifth replaced, one of these still fits.
SHORT_MASKS, SHORT = ((0, 1, 2, 3), (0, 1, 3, 4)), 15
#: Words of the shortest passage that has a seed.
SHORTEST = 6
SIMILARITY = 0.8
#: Words of the shortest stretch that tells a longer passage; a shorter passage must stand whole.
STRETCH = 13
#: Most words put in or left out, before or after a hit, across which the passage is followed.
SHIFT = 3
#: A benchmark with at most so many seeds is sent to every executor (under 100 bytes
#: a seed); a larger one is joined over a shuffle of the documents' seeds.
BROADCAST_SEEDS = 1_000_000
_WORD_BREAK = r"[^\p{L}\p{N}]+"


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it holds.

    Words are runs of letters and digits in lower case. A passage counts when the
    document holds a stretch of it, of 13 words or more or the whole of a shorter
    passage, with at least ``similarity`` of the words in the right places.
    Returns one row per pair: the document's id, the item's id, ``position``
    (word where the passage begins, or would begin if its first words are
    missing, so it can be negative; the best, then one with the first word, then the first), ``matched_words``
    (of the whole passage) and ``item_words``.

    Items of fewer than six words are too short to tell a passage by and match
    nothing, as do null texts and texts without words. Repeated rows give one
    pair. Empty tables give an empty result.
    """
    items = benchmark.select(F.col(item_column).alias("item"), _word_hashes(F.col(item_text_column)).alias("passage"))
    texts = docs.select(F.col(id_column).alias("doc"), _word_hashes(F.col(text_column)).alias("words"))
    short = F.size("passage") <= SHORT
    sized = (_seeds(items.where(own), "passage", masks) for own, masks in ((short & (F.size("passage") >= SHORTEST), SHORT_MASKS), (~short, MASKS)))
    known = reduce(DataFrame.unionByName, sized).select("seed", "item", F.col("at").alias("item_at"), F.size("passage").alias("size"))
    places = _seeds(texts, "words", MASKS + SHORT_MASKS)
    begin = F.col("at") - F.col("item_at")
    if known.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        met = places.join(F.broadcast(known), "seed").withColumn("position", begin)
    else:
        met = places.select("doc", "at", "seed").join(known, "seed")
        met = met.select("doc", "item", "size", begin.alias("position")).distinct()
        met = met.join(texts.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")))
    hits = met.select("doc", "item", "position", _part().alias("there"))
    hits = hits.distinct()  # different texts under one id are compared one by one
    hits = hits.join(items.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of")))
    opens = F.get("passage", F.lit(0)).eqNullSafe(F.get("there", F.lit(SHIFT))).alias("opens")
    compared = hits.select("doc", "item", "position", opens, _matches().alias("matches"))
    matched = F.aggregate("matches", F.lit(0), lambda n, x: n + x)
    close = compared.where(_has_stretch(similarity)).select(
        "doc", "item", "position", "opens", matched.alias("matched_words"), F.size("matches").alias("item_words")
    )
    best = close.groupBy("doc", "item").agg(
        F.max(F.struct("matched_words", "opens", (-F.col("position")).alias("before"), "item_words")).alias("best")
    )
    return best.select(
        F.col("doc").alias(id_column),
        F.col("item").alias(item_column),
        (-F.col("best.before")).alias("position"),
        "best.matched_words",
        "best.item_words",
    )


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), _WORD_BREAK), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _part() -> Column:
    """The document's words under a passage and ``SHIFT`` more on both sides; null before its first word."""
    begin = F.col("position") - SHIFT
    before = F.greatest(F.lit(0), -begin)
    inside = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("size") + 2 * SHIFT - before)
    return F.concat(F.array_repeat(F.lit(None).cast("long"), before), inside)


def _matches() -> Column:
    """1 for each word of ``passage`` that stands in ``there``, else 0.

    A word counts in its own place, and up to ``SHIFT`` places off together with
    a neighbour, as after a word that was put in or left out.
    """
    size = F.size("passage")

    def equal(shift: int) -> Column:
        under = F.slice("there", F.lit(SHIFT + shift + 1), size)
        return F.zip_with("passage", under, lambda a, b: a.eqNullSafe(b).cast("int"))

    found = equal(0)
    for shift in (s for s in range(-SHIFT, SHIFT + 1) if s):
        own = equal(shift)
        pairs = F.zip_with(own, F.concat(F.slice(own, F.lit(2), size), F.array(F.lit(0))), lambda a, b: a * b)
        either = F.zip_with(pairs, F.slice(F.concat(F.array(F.lit(0)), pairs), F.lit(1), size), lambda a, b: F.greatest(a, b))
        found = F.zip_with(found, either, lambda a, b: F.greatest(a, b))
    return found


def _has_stretch(similarity: float) -> Column:
    """Whether enough words match in some stretch of ``matches`` that is long enough.

    Each word adds to a sum that is not negative where the share is reached. The
    best stretch up to a word is its last ``STRETCH`` words and, if that adds to
    the sum, the best run before them.
    """
    size = F.size("matches")
    length = F.least(F.lit(STRETCH), size)
    share = round(1000 * similarity)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(None).cast("int"), length), F.col("matches")), F.lit(1), size)
    steps = F.zip_with("matches", leaving, lambda new, old: F.struct((1000 * new - share).alias("new"), (1000 * old - share).alias("old")))
    start = F.struct(*[F.lit(0).alias(n) for n in ("last", "before", "words")], F.lit(False).alias("found"))

    def step(state: Column, x: Column) -> Column:
        old = F.coalesce(x["old"], F.lit(0))
        last, before, words = state["last"] + x["new"] - old, F.greatest(F.lit(0), state["before"] + old), state["words"] + 1
        found = state["found"] | ((words >= length) & (last + before >= 0))
        return F.struct(last.alias("last"), before.alias("before"), words.alias("words"), found.alias("found"))

    return F.aggregate(steps, start, step, lambda state: state["found"])


def _seeds(texts: DataFrame, words: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per mask and place, with the hash of the words that count there."""
    size, shortest = F.size(words), min(mask[-1] for mask in masks) + 1
    starts = F.when(size >= shortest, F.sequence(F.lit(0), size - shortest))
    placed = texts.select("*", F.explode(starts).alias("at"))
    hashes = [
        F.when(F.col("at") + mask[-1] < size, F.xxhash64(F.lit(sum(1 << p for p in mask)), *[F.get(words, F.col("at") + p) for p in mask]))
        for mask in masks
    ]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
