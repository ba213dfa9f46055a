from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import sentence

COLUMNS = "doc_id long, text string, lang string, lang_pred string, toxicity string"


def ids(rows):
    return sorted(r["doc_id"] for r in rows)


def tables(spark, folder, passage):
    """Labels and a benchmark passage, made up for the test."""
    labels = [(k, int(k % 2 == 0)) for k in range(100, 200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_its_documents(spark, tmp_path):
    folder, passage = str(tmp_path), sentence(900, 40)
    tables(spark, folder, passage)
    # Insults made up for the test.
    texts = {k: sentence(k, 30) + (". You scumbag idiot!" if k % 2 == 0 else ".") for k in range(100, 200)}
    texts |= {1: None, 2: "", 3: "12 34", 4: sentence(4, 60), 5: sentence(4, 60) + " more", 6: f"{sentence(6, 20)} {passage}"}
    docs = spark.createDataFrame([(k, t, "xx", f"own {k}", "own") for k, t in texts.items()], COLUMNS)
    clean = [k for k in texts if k < 100 or k % 2]
    stages = dict(corpus_pipeline.STAGES)
    want = {"language": [k for k in texts if k > 3], "toxicity": clean, "near copies": set(texts) - {5}, "benchmark leaks": set(texts) - {6}}
    for name, kept in want.items():
        rows = stages[name](spark, docs, folder)
        assert rows.columns == docs.columns
        found = rows.collect()
        assert ids(found) == sorted(kept), name
        assert all(r["lang_pred"] == f"own {r['doc_id']}" and r["toxicity"] == "own" for r in found)


def test_repeated_and_missing_ids(spark, tmp_path):
    folder, passage = str(tmp_path), sentence(900, 40)
    tables(spark, folder, passage)
    one, other = sentence(1, 30), sentence(2, 30)
    docs = spark.createDataFrame([(k, t, "xx", "", "") for k, t in [(1, one), (1, passage), (None, other), (None, passage), (None, other)]], COLUMNS)
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()]
    assert sorted(left, key=str) == sorted([(1, one), (None, other), (None, other)], key=str)
    left = [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()]
    assert sorted(left, key=str) == [1, None, None]


def test_run_packs_the_rest(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    assert packed.columns[:3] == ["doc_id", "start", "length"]
    assert 0.5 * documents.count() < packed.select("doc_id").distinct().count() < documents.count()
    assert packed.join(documents, "doc_id", "left_anti").count() == 0
