"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage reads what the one before kept. All but the last return the columns
of ``documents``; the last returns the places of all tokens in sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.config import new_run_dir
from subscriber_analytics.llm.decontamination import contaminated_documents
from subscriber_analytics.llm.language import detect_language, fit_languages, public_pieces
from subscriber_analytics.llm.near_copies import near_copy_groups
from subscriber_analytics.llm.packing import pack_documents
from subscriber_analytics.llm.token_ids import tokenizer_source
from subscriber_analytics.llm.toxicity import TOXIC, fit_lexicon, score_toxicity

#: Least share of a text's probability that its language must have.
CLEAR_LANGUAGE = 0.5


def _kept(docs: DataFrame, scored: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` that meet a condition on the columns that ``scored`` adds.

    ``scored`` gets the documents with numbered columns and the name of the text
    column, so a column of the documents never clashes with one that it adds.
    """
    names = [f"column_{k}" for k in range(len(docs.columns))]
    found = scored(docs.toDF(*names), names[docs.columns.index("text")])
    return found.where(condition).select(names).toDF(*docs.columns)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language.

    Null and empty texts have no letters and go; repeated rows share their fate.
    Without any labelled document there is nothing to learn, and all stay.
    """
    pieces = public_pieces()
    languages, probability = fit_languages(docs, pieces)
    if not languages:
        return docs
    clear = f"lang_pred <> 'und' and lang_score >= {CLEAR_LANGUAGE}"
    return _kept(docs, lambda rows, text: detect_language(rows, languages, probability, pieces, text), clear)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar finds toxic; null and empty texts stay."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, lambda rows, text: score_toxicity(rows, lexicon, text), f"toxicity < {TOXIC}")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Rows that repeat an id are one document: the one whose text comes first by
    hash stays. Of rows without an id one of each text stays. Null and empty
    texts are like nothing and stay.
    """
    extra = near_copy_groups(docs).where("doc_id is not null and not kept").select("doc_id").distinct()
    rest = docs.join(extra, "doc_id", "left_anti").select(F.struct(docs.columns).alias("row"))
    content = F.xxhash64("row.text")
    one = rest.groupBy("row.doc_id", F.when(F.isnull("row.doc_id"), content)).agg(F.min_by("row", content).alias("row"))
    return one.select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    Every row is judged by its own text, also where an id is repeated or null.
    Null and empty texts hold no passage and stay.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("leaking"), "text")
    leaks = contaminated_documents(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "leaking").select("leaking").distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leaking"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences.

    A null or empty text is its end token alone; each repeated row is packed.
    """
    return pack_documents(docs, tokenizer_source())


STAGES = [
    ("language", keep_clear_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result once."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
