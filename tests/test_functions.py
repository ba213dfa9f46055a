"""Column functions: currency standardisation, title case, session types."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subscriber_analytics.functions import session_type, standardize_currency, title_case

CASES = [
    (None, "NGN"),
    ("NGN", "NGN"),
    ("ngn", "NGN"),
    (" Nigerian Naira ", "NGN"),
    ("naira\t", "NGN"),
    ("NAIRA", "NGN"),
    ("usd", "USD"),
    ("  ", ""),
    ("", ""),
    ("Nigerian  Naira", "NIGERIAN  NAIRA"),
    ("\ngh s\r\n", "GH S"),
]


def test_currency_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "c string")
    got = [r[0] for r in df.select(standardize_currency("c")).collect()]
    assert got == [want for _, want in CASES]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="nNgGaAiIrR \t", max_size=12))
def test_currency_ignores_case_and_edge_space(spark, text):
    variants = [text, text.upper(), text.lower(), f" \t{text}\n "]
    df = spark.createDataFrame([(v,) for v in variants], "c string")
    got = {r[0] for r in df.select(standardize_currency("c")).collect()}
    assert len(got) == 1
    code = got.pop()
    assert code == code.upper()


@pytest.mark.parametrize(
    "name,want",
    [
        ("mary-jane o'neil", "Mary-Jane O'neil"),
        ("ada OBI", "Ada Obi"),
        ("  chi   eze ", "  Chi   Eze "),
        ("émile zola", "Émile Zola"),
        ("jean.paul(sartre)", "Jean.Paul(Sartre)"),
        ("a=b`c", "A=b`c"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, name, want):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(title_case("n")).first()[0] == want


def test_session_type_bounds(spark):
    df = spark.createDataFrame([(59,), (60,), (299,), (300,), (0,), (None,)], "d bigint")
    got = [r[0] for r in df.select(session_type(F.col("d"))).collect()]
    assert got == ["short", "medium", "medium", "long", "short", "long"]


def python_title(text: str, punctuation: str) -> str:
    out, new_word = [], True
    for ch in text:
        out.append(ch.upper() if new_word else ch.lower())
        new_word = ch in punctuation or ch in " \t\n\r\x0b\x0c  "
    return "".join(out)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZéÉøü -'=.`_(\t 1", max_size=14), min_size=1, max_size=8))
def test_title_case_matches_word_rule(spark, names):
    from subscriber_analytics.functions.text import WORD_BREAK_PUNCTUATION

    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == [python_title(n, WORD_BREAK_PUNCTUATION) for n in names]


def test_title_case_custom_breaks(spark):
    df = spark.createDataFrame([("mary-jane o'neil",)], "n string")
    assert df.select(title_case("n", punctuation="'")).first()[0] == "Mary-jane O'Neil"


def test_strict_and_lenient_time_parsing(spark):
    from subscriber_analytics.operators.staging import stage_sessions

    # Made-up session rows; the second start time is malformed on purpose.
    rows = [(1, 7, None, "2025-07-01 00:00:00", "2025-07-01 00:01:00.5"), (2, 7, None, "yesterday", "2025-07-01 00:01:00")]
    df = spark.createDataFrame(
        rows, "session_id bigint, customer_id bigint, data_used_mb decimal(10,2), start_time string, end_time string"
    )
    lenient = {r["session_id"]: r["session_duration_sec"] for r in stage_sessions(df, lenient=True).collect()}
    assert lenient == {1: 60, 2: 0}
    with pytest.raises(Exception):
        stage_sessions(df).collect()
