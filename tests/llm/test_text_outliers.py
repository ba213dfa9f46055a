"""Text statistics against a plain count, and outliers of made-up groups."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from subscriber_analytics.llm import text_outliers
from subscriber_analytics.llm.text_outliers import chi_square, chi_square_quantile, judge_texts, text_statistics
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, small string, groups string, kept string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "own", "own", "own", "own") for r in rows], SCHEMA)


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    phrases = Counter(zip(words, words[1:], words[2:]))
    covered = {k + n for k, p in enumerate(zip(words, words[1:], words[2:])) if phrases[p] > 1 for n in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark, odd_rows):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["a", "b", "é𝒳", " ", " ", "\n", "\t", "\v", "<", "|"], k=draw.randint(0, 90))) for _ in range(300)]
    texts += [t for _, t in odd_rows] + ["a a a a", "a b c a b c", "x y z\nx y z\n \n \n", "one two " * 3000]
    rows = [(k, t, "xx", None) for k, t in enumerate(texts)]
    for found in text_statistics(documents(spark, rows)).collect():
        assert tuple(found)[2:] == plain(texts[found["doc_id"]]), texts[found["doc_id"]][:80]


def test_outliers_of_their_group(spark, odd_rows):
    # In source b symbols are usual; elsewhere a text full of them stands out.
    def text(k, share):
        draw = random.Random(k)
        return " ".join(w + "#*" * (draw.random() < share) for w in sentence(k, 80).split())

    rows = [(k, text(k, 0), "en", "a") for k in range(1000, 1200)] + [(k, text(k, 0.5), "en", "b") for k in range(2000, 2200)]
    rows += [(k, text(k, 0.5), "en", "a") for k in range(3000, 3040)] + [(k, text(k, 0), None, "c") for k in range(4000, 4005)]
    rows += [(k, t, "xx", None) for k, t in odd_rows]
    found = judge_texts(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    wrong = {r["doc_id"] for r in found if not r["kept"] and not r["base_failed"]}
    assert wrong == set(range(3000, 3040))
    assert {r["doc_id"] for r in found if r["base_failed"]} == {None, 1, 2, 3, 4, 5, 8}
    assert judge_texts(documents(spark, [])).collect() == []


def test_estimates_resist_outliers(spark, monkeypatch):
    draw = np.random.default_rng(1)
    own = draw.multivariate_normal([1, 2, 3, 4], np.diag([1, 4, 9, 16]) + 0.5, 4000)
    far = draw.normal(40, 1, (800, 4))
    names = ["group", *[f"x_{k}" for k in text_outliers.SPREAD]]
    rows = spark.createDataFrame([(["g"], *map(float, x)) for x in [*own, *far]], names)
    found = text_outliers._centres(rows).first()
    centre = [found[f"m_{k}"] for k in text_outliers.SPREAD]
    assert np.allclose(centre, own.mean(axis=0), atol=0.5)
    root = np.array([[found[f"i_{a}_{b}"] if j <= i else 0 for j, b in enumerate(text_outliers.SPREAD)] for i, a in enumerate(text_outliers.SPREAD)])
    assert np.allclose(np.linalg.inv(root.T @ root), np.cov(own.T), rtol=0.25, atol=1.0)


def test_chi_square():
    assert chi_square(9.487729, 4) == pytest.approx(0.95) and chi_square_quantile(0.95, 6) == pytest.approx(12.591587)
