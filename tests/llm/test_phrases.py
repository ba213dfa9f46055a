"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from subscriber_analytics.llm import phrases
from subscriber_analytics.llm.phrases import collocations, document_collocations

SCHEMA = "doc_id long, text string, lang string, shard string, n string, phrase string"


def plain(rows, least, reported):
    """Everything counted in one process: (language, text) pairs."""
    uses, words = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            uses.update((lang or "und", tuple(own[k : k + n])) for n in range(1, 6) for k in range(len(own) - n + 1))
    frequent = {key: a for key, a in uses.items() if a >= least and len(key[1]) > 1}
    inside = set()
    for (lang, own), a in frequent.items():
        parts = {own[i:j] for i in range(len(own)) for j in range(i + 2, len(own) + 1) if j - i < len(own)}
        inside |= {(lang, part) for part in parts if a >= uses[lang, part]}
    found = []
    for lang in words:
        best = []
        for (of, own), a in frequent.items():
            if of == lang and (of, own) not in inside:
                sides = [(uses[of, own[:k]], uses[of, own[k:]]) for k in range(1, len(own))]
                score, _, (left, right) = min((1000 * a * words[of] // (x * y), k, (x, y)) for k, (x, y) in enumerate(sides))
                best.append((-score, -a, " ".join(own).encode(), left, right))
        for rank, (score, a, own, left, right) in enumerate(sorted(best)[:reported], 1):
            found.append((lang, rank, own.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def made_up(seed, size):
    """Words that often follow each other, with breaks between some."""
    draw, words = random.Random(seed), []
    while len(words) < size:
        words += draw.choice(["New York City hall", "new york", "in", "the", "é b c d e f g", "x x x x x x", "rare" + str(draw.randint(0, 99))]).split()
        words[-1] += draw.choice(["", "", "", ".", ",", "\n", "\t", "; "])
    return " ".join(words)


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(phrases, "GATHERED", 3000)
    rows = [(k, made_up(k, 60), ("en", "de", None)[k % 3]) for k in range(300)] + [(1, None, "en"), (2, "", "fr"), (3, " . ", "fr"), (3, "one", "fr")]
    rows += [(4, "word " * 40_000, "fr")] + [(5, "Once only here", "en")] * 30
    docs = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA)
    for least, reported in ((30, 2000), (7, 5)):
        found = sorted(map(tuple, collocations(docs, least=least, reported=reported).collect()))
        assert found == plain([(lang, text) for _, text, lang in rows], least, reported)
    assert collocations(docs.limit(0)).collect() == []


def test_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    found = sorted(map(tuple, document_collocations(spark, sf001).collect()))
    assert found == plain(map(tuple, rows), 100, 2000) != []


def test_packed_numbers():
    import numpy as np

    values = np.array([0, 1, -5, 1 << 62])
    assert phrases.unpacked(phrases.packed(values)) == pytest.approx(values, rel=0, abs=0)
