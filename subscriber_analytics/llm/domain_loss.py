"""How much a text is like a target domain, by cross-entropy difference.

Two bigram models are counted: one on the target's documents, one on the whole
corpus. They share one vocabulary and one smoothing, so the difference between
their losses on a word tells the domains apart and not the models. A document's
score is the mean difference over its words; the lowest scores are the most like
the target. A document is left out of the models that score it, so belonging to
the target does not count, only likeness.

Every word and pair of neighbours of the corpus is counted, so the models grow with
it, and they stay spread over the cluster. Documents are dealt out to blocks. A
block sends its distinct words and pairs, cut into ranges; all blocks' counts of a
range are added up in one place, and each block gets the sums back in the order in
which it sent the keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.groups import in_groups
from subscriber_analytics.llm.words import Words, hash_words, mix, text_buffers

#: Words of a block on average. There are as many ranges of keys as blocks.
BLOCK_WORDS = 1 << 20
#: Share of the pair's frequency in a word's probability, where the word before is known.
PAIR_SHARE = 0.5
#: Share of words that a model has not seen, and the probability of each of them there.
NEW_SHARE, NEW_WORD = 0.05, 2.0**-20
#: Stands before the first word of a text.
_START = np.uint64(1)
_WORD = r"[^\x20\x09-\x0D]+"


def distinct_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block in ascending order, and the place of every use among them.

    Uses are all words, then all pairs of a word and the one before, then one
    start for each text with words.
    """
    before = np.empty_like(words.hash)
    before[1:] = words.hash[:-1]
    before[_openings(words)] = _START
    pair = mix(before * np.uint64(3) + words.hash)
    return np.unique(np.concatenate([words.hash, pair, before[_openings(words)]]), return_inverse=True)


def _openings(words: Words) -> np.ndarray:
    """First word of each text with words."""
    return words.first[:-1][np.diff(words.first) > 0]


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers with their lowest bytes first, then the next, and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _documents(block: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Ids and texts of a block's documents, and whether each belongs to the target."""
    names_target = block.column("names_target")
    documents, wanted = block.filter(pc.invert(names_target)), block.filter(names_target).column("doc_id")
    ids, texts = (pa.concat_arrays([pa.array([], t), *documents.column(c).chunks]) for c, t in (("doc_id", pa.int64()), ("text", pa.string())))
    return ids, texts, pc.is_in(ids, wanted.combine_chunks()).to_numpy(zero_copy_only=False)


def _counter(ranges: int):
    """Counts of one block's keys, one row per range: in all its documents and in those of the target."""
    width = (1 << 64) // ranges + 1
    edges = np.array([k * width for k in range(1, ranges)], np.uint64)

    def count(block: pa.Table) -> pa.RecordBatch:
        _, texts, flags = _documents(block)
        words = hash_words(*text_buffers(texts))
        distinct, place = distinct_keys(words)
        wanted = np.repeat(flags, np.diff(words.first))
        wanted = np.concatenate([wanted, wanted, wanted[_openings(words)]])
        corpus, target = (np.bincount(used, minlength=len(distinct)) for used in (place, place[wanted]))
        cuts = [0, *np.searchsorted(distinct, edges).tolist(), len(distinct)]
        filled = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        columns = [
            pa.array([block.column("block")[0].as_py()] * len(filled), pa.int64()),
            pa.array([k for k, _ in filled], pa.int64()),
            pa.array([_packed(np.diff(distinct[part], prepend=np.uint64(0))) for _, part in filled], pa.binary()),
            pa.array([_packed(corpus[part]) for _, part in filled], pa.binary()),
            pa.array([_packed(target[part]) for _, part in filled], pa.binary()),
        ]
        return pa.record_batch(columns, ["block", "range", "keys", "corpus", "target"])

    return count


def _add_up(sent: pa.Table) -> pa.RecordBatch:
    """Replace every block's counts of one range by the sums over all blocks."""
    keys = [_unpacked(k.as_py()).view(np.uint64).cumsum() for k in sent.column("keys")]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    columns = [sent.column("block").combine_chunks(), sent.column("range").combine_chunks()]
    for name in ("corpus", "target"):
        uses = np.concatenate([_unpacked(c.as_py()) for c in sent.column(name)])
        total = np.bincount(place, uses).astype(np.int64)
        columns.append(pa.array([_packed(part) for part in np.split(total[place], cuts)], pa.binary()))
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.concat_arrays(c.chunks) for c in columns], ["block", "range", "corpus", "target"])


def own_uses(words: Words, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """How often each word's own text holds the word, the word before and the pair.

    ``word`` and ``pair`` are the places of the words and pairs among a block's keys.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))

    def times(place: np.ndarray) -> np.ndarray:
        _, same, count = np.unique(text * (place.max(initial=0) + 1) + place, return_inverse=True, return_counts=True)
        return count[same]

    own = times(word)
    before = np.roll(own, 1)
    before[_openings(words)] = 1
    return np.stack([own, before, times(pair)])


def word_losses(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Loss of each word in nats under a model that has not seen the word's own text.

    ``uses`` holds the model's counts of the word, of the word before and of the
    pair, and ``total`` its number of words, all without that text. Shares do not
    depend on a model's size, so a small target is matched with a large corpus.
    """
    word, before, pair = uses
    alone = (1 - NEW_SHARE) * word / np.maximum(total, 1) + NEW_SHARE * NEW_WORD
    return -np.log(np.where(before > 0, PAIR_SHARE * pair / np.maximum(before, 1) + (1 - PAIR_SHARE) * alone, alone))


def domain_losses(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document against the documents whose ids are in ``target``.

    Returns one row per document: the id, ``n_words``, ``target_loss`` and
    ``corpus_loss`` (mean nats a word) and their difference ``score``. Texts
    that are null or without words have no words and null losses. Without any
    target document all words are equally unseen there. Repeated rows are
    counted and scored one by one.
    """
    wanted = target.select(F.col(id_column).cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
    sizes = rows.select("doc_id", n_words.alias("n_words")).join(wanted.withColumn("target", F.lit(True)), "doc_id", "left")
    sums = sizes.agg(F.sum("n_words"), F.sum(F.when(F.col("target"), F.col("n_words")))).first()
    totals = {"corpus": sums[0] or 0, "target": sums[1] or 0}
    blocks = totals["corpus"] // BLOCK_WORDS + 1
    # The target's ids travel as rows of their own to the block of their document, so texts are shuffled once.
    named = rows.withColumn("names_target", F.lit(False)).unionByName(wanted.withColumn("names_target", F.lit(True)), allowMissingColumns=True)
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(blocks))
    dealt = named.withColumn("block", block).repartition("block")
    sent = in_groups(dealt, ["block"], _counter(blocks), "block long, range long, keys binary, corpus binary, target binary", least=1)
    counts = in_groups(sent, ["range"], _add_up, "block long, range long, corpus binary, target binary", least=1)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        ids, texts, flags = _documents(block)
        words = hash_words(*text_buffers(texts))
        word, pair, opening = np.split(distinct_keys(words)[1], [len(words.hash), 2 * len(words.hash)])
        before = np.roll(word, 1)
        before[_openings(words)] = opening
        place, own = np.stack([word, before, pair]), own_uses(words, word, pair)
        counts, size = counts.sort_by("range"), np.diff(words.first)
        means = []
        for model, within in (("target", flags), ("corpus", np.ones_like(flags))):
            known = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, counts.column(model).to_pylist())])
            others = known[place] - own * np.repeat(within, size)
            sums = np.concatenate([[0], np.cumsum(word_losses(others, np.repeat(totals[model] - size * within, size)))])
            means.append(np.diff(sums[words.first]) / np.maximum(size, 1))
        columns = [pa.array(x, mask=size == 0) for x in (*means, means[0] - means[1])]
        return pa.table([ids, pa.array(size), *columns], names)

    names = [id_column, "n_words", "target_loss", "corpus_loss", "score"]
    schema = f"`{id_column}` long, n_words long, target_loss double, corpus_loss double, score double"
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def document_quality_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the documents labelled as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return domain_losses(docs, labels.where("quality = 1").select("doc_id"))
