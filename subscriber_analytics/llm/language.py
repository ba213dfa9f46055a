"""Language of a text from piece probabilities, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability. A
run of letters can be cut into pieces in many ways; its probability in a
language is the sum over all of them, which the forward algorithm finds letter
by letter. A text's languages are compared by the product over its runs.

Probabilities are fitted by expectation maximisation on the word counts of a
bounded sample of labelled documents. Scoring looks repeated words up by hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from subscriber_analytics.llm.hash_index import HashIndex
from subscriber_analytics.llm.word_memory import WordMemory
from subscriber_analytics.llm.words import hash_words, mix, slices, text_buffers

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: The fit learns the most frequent languages, at most so many, from about so many labelled
#: documents of each (or all if there are fewer) and their most frequent distinct words.
MOST_LANGUAGES, SAMPLE_DOCUMENTS, SAMPLE_WORDS = 500, 400, 10_000
ROUNDS = 3
LONGEST_PIECE = 10
#: Longer runs of letters are summed in parts of this length.
LONGEST_RUN = 30
UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+")


def public_pieces(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary, by default in TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY))
    found = (model.id_to_piece(k).lstrip("▁").lower() for k in range(model.get_piece_size()))
    return sorted({p for p in found if len(p) <= LONGEST_PIECE and _LETTERS.fullmatch(p)})


Pieces = list[tuple[int, int, np.ndarray, np.ndarray]]


class Segmenter:
    """Sums over the segmentations of words, for all languages at once.

    Row 0 of the probabilities stands for letters outside the vocabulary.
    """

    def __init__(self, pieces: list[str], probability: np.ndarray):
        self.probability = probability
        self._codes = np.random.default_rng(5).integers(1, 2**64, 1 << 16, np.uint64, endpoint=False)
        self._index = HashIndex(1 << 17)
        hashes = np.zeros(len(pieces), np.uint64)
        for rows, letters in self.by_length(pieces):
            hashes[rows] = self._prefix(letters)[:, -1]
        self._index.add(hashes)

    @staticmethod
    def _letters(word: str) -> list[int]:
        return [ord(c) & 0xFFFF for c in word]

    def _prefix(self, letters: np.ndarray) -> np.ndarray:
        total = np.zeros(len(letters), np.uint64)
        steps = []
        for k in range(letters.shape[1]):
            total = mix(total + self._codes[letters[:, k]])
            steps.append(total)
        return np.stack(steps, 1)

    def pieces_of(self, letters: np.ndarray) -> Pieces:
        """Possible pieces of words of one length: start, end, the words that have one there and its rows."""
        size, found = letters.shape[1], []
        for start in range(size):
            rows = self._index.find(self._prefix(letters[:, start : start + LONGEST_PIECE]).ravel()) + 1
            rows = rows.reshape(len(letters), -1)
            found.append((start, start + 1, np.arange(len(letters)), rows[:, 0]))
            for k in range(1, rows.shape[1]):
                if len(at := np.flatnonzero(rows[:, k])):
                    found.append((start, start + k + 1, at, rows[at, k]))
        return found

    def forward(self, letters: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Probability of each word up to each letter, summed over all ways to cut it."""
        total = np.zeros((letters.shape[1] + 1, len(letters), self.probability.shape[1]))
        total[0] = 1
        for start, end, at, rows in pieces:
            total[end, at] += total[start, at] * self.probability[rows]
        return total

    def log_probability(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language."""
        result = np.zeros((len(words), self.probability.shape[1]))
        for rows, letters in self.by_length(words):
            result[rows] = np.log(self.forward(letters, self.pieces_of(letters))[-1])
        return result

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(size).tolist():
            rows = np.flatnonzero(size == n)
            yield rows, np.array([self._letters(words[k]) for k in rows.tolist()])

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each vocabulary row in words seen ``counts`` times in each language."""
        uses = np.zeros_like(self.probability)
        for of_length, letters in self.by_length(words):
            pieces = self.pieces_of(letters)
            ahead = self.forward(letters, pieces)
            behind = np.zeros_like(ahead)
            behind[-1] = 1
            share = counts[of_length] / ahead[-1]
            for start, end, at, rows in reversed(pieces):
                ahead_of_rest = self.probability[rows] * behind[end, at]
                behind[start, at] += ahead_of_rest
                used = share[at] * ahead[start, at] * ahead_of_rest
                for k in range(uses.shape[1]):
                    uses[:, k] += np.bincount(rows, used[:, k], len(uses))
        return uses


def runs(text: str) -> list[str]:
    """Lower-case runs of letters, long ones in parts."""
    found = _LETTERS.findall(text.lower())
    return [r[k : k + LONGEST_RUN] for r in found for k in range(0, len(r), LONGEST_RUN)]


def fit_languages(labelled: DataFrame, pieces: list[str], id_column: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages and piece probabilities from documents with ``text`` and ``lang``.

    The sample of a language is the documents with the smallest hashed ids, up
    to the bounds at the top of this module. Long runs of letters are learned in
    the parts that they are scored in.
    """
    named = labelled.where("lang is not null and text is not null").select(F.col(id_column).alias("doc_id"), "lang", "text")
    sizes = named.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    places = 1 << 30
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(places)) < F.lit(SAMPLE_DOCUMENTS) / F.col("count") * places
    sample = named.join(F.broadcast(sizes), "lang").where(chosen)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{LONGEST_RUN}}})"))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= SAMPLE_WORDS).toPandas()
    languages = sorted(rows["lang"].unique())
    rows = rows[rows["word"].map(lambda w: bool(_LETTERS.fullmatch(w))).astype(bool)]
    table = rows.pivot_table(index="word", columns="lang", values="count", fill_value=0).reindex(columns=languages, fill_value=0)
    vocabulary = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(ROUNDS if len(table) else 0):
        uses = Segmenter(pieces, vocabulary).expected(table.index.tolist(), table.to_numpy(float)) + 0.01
        vocabulary = uses / uses.sum(axis=0)
    return languages, vocabulary


def detect_language(
    docs: DataFrame, languages: list[str], probability: np.ndarray, pieces: list[str], text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the documents, in place of columns of these names.

    The score is the share of the predicted language in the text's probability.
    A text that is null, empty or without letters, and any text when no language
    was learned, is ``und`` with score 0; ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast((pieces, probability))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(Segmenter(*model.value))
        for batch in slices(batches, text_column):
            best, score = scorer.best(batch.column(text_column))
            names = pa.array([UNDETERMINED if k < 0 else languages[k] for k in best.tolist()])
            yield pa.record_batch([*batch.columns, names, pa.array(score)], [*batch.schema.names, "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score").withColumn(text_column, F.col(text_column).cast("string"))
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return kept.mapInArrow(detect, schema)


class _Scorer:
    def __init__(self, segmenter: Segmenter):
        self._segmenter = segmenter
        self._memory = WordMemory(self._log_probability)

    def best(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, or -1, and its score."""
        data, bounds = text_buffers(column)
        words = hash_words(data, bounds)
        known = self._memory.values(data, words)
        sums = np.zeros((len(column), known.shape[1]))
        filled = np.flatnonzero(np.diff(words.first))
        if len(filled):
            sums[filled] = np.add.reduceat(known, words.first[filled], axis=0, dtype=np.float64)
        if sums.shape[1] == 1:
            return np.full(len(column), -1), np.zeros(len(column))
        best = np.where(sums[:, -1] > 0, sums[:, :-1].argmax(axis=1), -1)
        ratio = np.exp(sums[:, :-1] - sums[:, :-1].max(axis=1, keepdims=True))
        return best, np.where(best >= 0, 1 / ratio.sum(axis=1), 0.0)

    def _log_probability(self, words: list[str]) -> np.ndarray:
        """Sums over the letter runs of each word, and the number of its runs."""
        parts = [runs(w) for w in words]
        values = np.zeros((len(words), self._segmenter.probability.shape[1] + 1), np.float32)
        values[:, -1] = size = np.fromiter(map(len, parts), np.int64, len(parts))
        if size.any():
            found = self._segmenter.log_probability([p for own in parts for p in own])
            filled = np.flatnonzero(size)
            values[filled, :-1] = np.add.reduceat(found, (np.cumsum(size) - size)[filled], axis=0)
        return values


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    pieces = public_pieces()
    model = fit_languages(docs.where(~held_out), pieces)
    found = detect_language(docs.select("doc_id", held_out.alias("held_out"), "text"), *model, pieces)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
