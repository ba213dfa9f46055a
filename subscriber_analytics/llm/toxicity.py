"""Toxicity of texts by a weighted finite-state grammar over clauses.

A lexicon turns words into tags: insults with a weight, words of harm and
intent, people addressed or spoken of, negations and words that report speech.
Five small transducers then read a clause's tags side by side, each passing on
what the next needs: a negation reaches a few words ahead, reported speech the
rest of its clause, and insults and threats count less under either and more
with a target. A text's score adds up its matched clauses.

Insults are word beginnings learned from labelled documents, so inflected forms
match too; a short seed list serves where labels are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from subscriber_analytics.llm.stored import stored
from subscriber_analytics.llm.word_memory import WordMemory
from subscriber_analytics.llm.words import hash_words, slices, text_buffers

#: The fit reads about so many labelled documents of each class, or all if there are fewer.
SAMPLE_DOCUMENTS = 4000
#: Lengths of the word beginnings that are tried, and most of them that are compared.
SHORTEST_STEM, LONGEST_STEM, MOST_STEMS = 3, 12, 20_000
#: Least share of toxic documents with a stem, and least log-odds of an insult.
LEAST_SHARE, LEAST_ODDS = 0.03, 3.5
TOXIC = 0.7
#: Share of a match's weight that counts: matches in one text are not independent evidence.
EVIDENCE = 0.5

OTHER, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT = range(7)
#: Words of each tag in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron stupid loser scum trash worthless pathetic disgusting",
    HARM: "kill hurt beat burn shoot stab destroy töten umbringen schlagen tuer tuerai frapper matar pegar",
    INTENT: "will gonna going shall werde werden vais allons voy vamos",
    TARGET: "you your you're u he she they them du dich ihr euch tu toi vous tú usted ustedes",
    NEGATION: "not no never isn't aren't don't nicht kein keine niemals pas jamais nunca",
    REPORT: "said says called wrote quoted sagte sagt schrieb dit disait dijo dice",
}
SEED_WEIGHT, HARM_WEIGHT, TARGET_BONUS = 6.0, 6.0, 1.0
NEGATED, REPORTED = 0.2, 0.6
#: Words that a negation, a stated intent and a named target reach ahead.
REACH = 3


@dataclass
class Lexicon:
    """Insult stems with their weights, and the log-odds of a text without any match."""

    stems: dict[str, float]
    prior: float


def fit_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn insult stems from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    The stems' sample is bounded in each class and takes one of all equal texts,
    so copies do not lend weight to their words. The prior counts all labelled
    rows, so it does not depend on the sample's bound. Ids and hashes are joined
    to the labels; only the sample's texts are read, and no other text is
    shuffled. Null texts, other labels and labels without a document teach nothing.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    hashed = texts.select("doc_id", F.xxhash64("text").alias("content"))
    rows = stored(hashed.join(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")), "doc_id"))
    counts = rows.groupBy("toxic").agg(F.count("*").alias("rows"), F.count_distinct("content").alias("texts")).collect()
    rows_of, texts_of = ({r["toxic"]: r[c] for r in counts} for c in ("rows", "texts"))
    if len(rows_of) < 2:
        return Lexicon({}, -2.0)
    places = 1 << 30
    share = F.when(F.col("toxic") == 1, SAMPLE_DOCUMENTS / texts_of[1]).otherwise(SAMPLE_DOCUMENTS / texts_of[0])
    chosen = rows.where(F.pmod(F.xxhash64("content"), F.lit(places)) < share * places)
    chosen = chosen.groupBy("toxic", "content").agg(F.min("doc_id").alias("doc_id"))
    sample = texts.join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("content"))
    sample = stored(sample.dropDuplicates(["toxic", "content"]).select("toxic", "text"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    uses = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    lengths = F.explode(F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM))))
    stems = uses.where(F.length("word") >= SHORTEST_STEM).withColumn("n", lengths)
    stems = stems.groupBy(F.expr("substring(word, 1, n)").alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    frequent = stems.where(F.col("toxic") >= max(5, LEAST_SHARE * toxic)).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
    found = {r["stem"]: (r["toxic"], r["odds"]) for r in frequent.orderBy(F.desc("odds"), "stem").limit(MOST_STEMS).collect()}
    return Lexicon(_most_telling(found), float(np.log(rows_of[1] / rows_of[0])))


def _most_telling(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of stems that begin alike, the longest that covers nearly all uses."""
    narrowed = {s[:-1] for s, (uses, _) in found.items() if s[:-1] in found and uses >= 0.9 * found[s[:-1]][0]}
    kept: dict[str, float] = {}
    for stem in sorted(found.keys() - narrowed, key=len):
        if not any(stem[:k] in kept for k in range(SHORTEST_STEM, len(stem))):
            kept[stem] = found[stem][1]
    return kept


def tagger(lexicon: Lexicon) -> Callable[[list[str]], np.ndarray]:
    """Tag, weight and clause end (0 or 1) of each word."""
    listed = {w: tag for tag, words in WORDS.items() for w in words.split()}

    def tag(words: list[str]) -> np.ndarray:
        values = np.zeros((len(words), 3), np.float32)
        for k, word in enumerate(words):
            bare = word.lower().strip(".,;:!?\"“”«»()[]*#$%&")
            values[k, 2] = word[-1] in ".;:!?"
            weight = next((lexicon.stems[bare[:n]] for n in range(min(len(bare), LONGEST_STEM), 2, -1) if bare[:n] in lexicon.stems), 0)
            if weight:
                values[k, :2] = INSULT, weight
            elif bare in listed:
                values[k, :2] = listed[bare], SEED_WEIGHT if listed[bare] == INSULT else 0
        return values

    return tag


def clause_weight(tags: list[int], weights: list[float]) -> float:
    """Run the composed transducers over one clause.

    The state is what each one remembers: how far a negation, an intent and a
    target still reach, whether speech is reported, and what has matched.
    """
    negation = intent = target = 0
    reported, total = False, 0.0
    for tag, weight in zip(tags, weights):
        matched = weight if tag == INSULT else HARM_WEIGHT if tag == HARM and intent else 0.0
        if matched:
            factor = (NEGATED if negation else 1.0) * (REPORTED if reported else 1.0)
            total += factor * (matched + (TARGET_BONUS if target else 0.0))
        negation = REACH if tag == NEGATION else max(0, negation - 1)
        intent = REACH if tag == INTENT else max(0, intent - 1)
        target = REACH if tag == TARGET else max(0, target - 1)
        reported = reported or tag == REPORT
    return total


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the documents, in place of a column of this name.

    Null and empty texts, and texts without a matched clause, get the share of
    toxic documents that the lexicon was fitted on.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(tagger(lexicon))
        for batch in slices(batches, text_column):
            data, bounds = text_buffers(batch.column(text_column))
            words = hash_words(data, bounds)
            total = matched_weight(memory.values(data, words), words.first)
            value = 1 / (1 + np.exp(-np.minimum(lexicon.prior + EVIDENCE * total, 30)))
            yield pa.record_batch([*batch.columns, pa.array(value)], [*batch.schema.names, "toxicity"])

    kept = docs.drop("toxicity").withColumn(text_column, F.col(text_column).cast("string"))
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("toxicity", DoubleType())]))


def matched_weight(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the clause weights of each text; only clauses with an insult or harm are read."""
    total = np.zeros(len(first) - 1)
    hits = np.flatnonzero((values[:, 0] == INSULT) | (values[:, 0] == HARM))
    if not len(hits):
        return total
    text = np.searchsorted(first, hits, "right") - 1
    ends = np.flatnonzero(values[:, 2]) + 1
    after = np.searchsorted(ends, hits, "right")
    low = np.maximum(first[text], np.where(after > 0, ends[np.maximum(after, 1) - 1] if len(ends) else 0, 0))
    high = np.minimum(first[text + 1], np.append(ends, len(values))[after])
    for k, a, b in sorted(set(zip(text.tolist(), low.tolist(), high.tolist()))):
        clause = values[a:b]
        tagged = clause[:, 0].astype(int).tolist()
        total[k] += clause_weight(tagged, clause[:, 1].tolist())
    return total


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    lexicon = fit_lexicon(docs.where(~held_out), labels)
    found = score_toxicity(docs.withColumn("held_out", held_out), lexicon)
    score = F.col("toxicity")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"))
