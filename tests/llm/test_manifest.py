"""Manifests against a plain construction in one process."""

from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest

from subscriber_analytics.llm.manifest import document_manifest, prove, write_manifest
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, rank string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for every first node the siblings of each level with None in its own place."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for k, place in enumerate(places):
            run = list(runs[place // 8])
            run[place % 8] = None
            paths[k].append(run)
        places = [place // 8 for place in places]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r)))
    trees = []
    for _, group in groupby(order, key=lambda r: r[2]):
        own = list(group)
        trees.append((own, *climb([leaf(*r) for r in own])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, paths), top in zip(trees, tops):
        for row, path in zip(own, paths):
            doc_id, text = row[:2]
            lowered = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0
            node = leaf(doc_id, lowered if changed else text, *row[2:])
            for run in path + top:
                node = digest("".join(x or node for x in run))
            siblings = "".join(x for run in path + top for x in run if x)
            found.append((doc_id, leaf(*row), subroot, root, digest(siblings), node, node == root))
    return found


def documents(rows, spark, folder):
    spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def row(k, lang):
    return (k, sentence(k, 5).title(), lang, "s", k)


@pytest.mark.parametrize(
    "rows",
    [
        [row(k, "en") for k in range(1, 74)] + [row(k, "de") for k in range(100, 109)] + [row(200, "fr"), row(201, None), row(202, "é"), row(203, "Z")],
        [row(k, "en") for k in range(8)],
        [row(7, "en")],
        [row(k, f"l{k % 11}") for k in range(40)],
        [(1, None, None, None, None), (2, "", "en", "", 0), (3, "Ä B", "en", None, 3), (None, "X", "en", "s", 1), (None, "Y", "en", "s", 1)]
        + [(4, "Same", "en", "s", 4)] * 20
        + [(4, "Other", "en", "s", 4), (5, "Long " * 50_000, "en", "s", 9)],
    ],
    ids=["several levels", "one run", "one leaf", "many groups", "odd rows"],
)
def test_equals_a_plain_tree(spark, tmp_path, rows):
    found = document_manifest(spark, documents(rows, spark, tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_a_few_requests_and_no_rows(spark, tmp_path):
    rows = spark.range(100).selectExpr("string(id % 3) AS group", "id AS key", "sha2(string(id), 256) AS leaf")
    manifest = write_manifest(rows, f"{tmp_path}/some")
    asked = prove(manifest, manifest.leaves.where("key in (5, 77)")).collect()
    everything = {r["key"]: r for r in prove(manifest, manifest.leaves).collect()}
    assert sorted(r["key"] for r in asked) == [5, 77] and all(everything[r["key"]] == r for r in asked)
    assert document_manifest(spark, documents([], spark, tmp_path)).collect() == []
