"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component long, position int, label string, words string, toxicity string"


def sentence(seed: int, size: int) -> str:
    """Made-up words in a fixed random order."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 6))) for _ in range(size))


@pytest.fixture(scope="session")
def table(spark):
    """A document table from (id, text) pairs, with extra columns whose names clash with working names."""

    def make(rows):
        return spark.createDataFrame([(k, t, "xx", 7, 1, "l", "w", "t") for k, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    long = sentence(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "one"), (5, "one"), (6, long), (7, long + " end"), (None, "one"), (8, "***")]
