from __future__ import annotations

import itertools
import re

import numpy as np

from subscriber_analytics.llm import near_copies
from subscriber_analytics.llm.near_copies import near_copy_groups
from tests.llm.conftest import sentence


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {k: shingle_set(t, size) for k, t in rows}
    lead = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                lead[a] = lead[b] = min(lead[a], lead[b])
    return {k: (len(sets[k]), lead[k], lead[k] == k) for k in sets}


def edited(text, seed):
    words = text.split()
    for k in range(seed % 7):
        words[(seed * 31 + k * 17) % len(words)] = f"new{seed}x{k}"
    return " ".join(words)


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_groups_equal_brute_force(table):
    rows = [(100 * g + k, edited(sentence(g, 60 + 20 * g), k)) for g in range(6) for k in range(12)]
    assert found(near_copy_groups(table(rows), words=3, percent=85)) == brute_force(rows, 3, 85)


def test_pairs_at_the_threshold_are_not_missed(table):
    shared = [" ".join(f"{k}w{n}" for n in range(8)) for k in range(3000)]
    rows = [(2 * k + own, f"{text} {k}x{own}") for k, text in enumerate(shared) for own in (0, 1)]
    assert near_copy_groups(table(rows), words=1, percent=80).where("kept").count() == len(shared)


def test_large_buckets_are_cut_into_tiles(table, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 5)
    rows = [(k, edited(sentence(3, 90), k)) for k in range(60)]
    assert found(near_copy_groups(table(rows), words=3, percent=85)) == brute_force(rows, 3, 85)


def test_buckets_of_long_texts_are_cut_into_tiles(table, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 20)
    monkeypatch.setattr(near_copies, "MEAN_SHINGLES", 10)
    rows = [(k, edited(sentence(3, 90), k)) for k in range(30)]
    assert found(near_copy_groups(table(rows), words=3, percent=85)) == brute_force(rows, 3, 85)


def test_odd_rows(table, odd_rows):
    result = sorted((tuple(r) for r in near_copy_groups(table(odd_rows)).collect()), key=str)
    by_id = {r[0]: r[1:] for r in result}
    assert len(result) == len(odd_rows)
    assert by_id[1] == by_id[1] and by_id[1] == (0, 1, True) and by_id[2] == (0, 2, True) and by_id[3] == (0, 3, True)
    assert by_id[5] == (1, 4, False) and by_id[None] == (1, 4, False) and by_id[7][1] == 6


def test_rows_under_one_id_are_one_document(table):
    a, b = sentence(1, 50), sentence(2, 50)
    groups = found(near_copy_groups(table([(1, a), (2, a), (2, b), (3, b)])))
    assert {k: v[1] for k, v in groups.items()} == {1: 1, 2: 1, 3: 1}


def test_empty_table(table):
    assert near_copy_groups(table([])).collect() == []


def test_coordinates_are_turns_of_one_permutation():
    turns = near_copies._permuted_ranks()
    assert (turns[5, 1:] == turns[6, :-1]).all() and len(np.unique(turns[:, 0])) == near_copies.CIRCLE


def test_all_texts_under_one_id_are_linked(table):
    texts = {k: sentence(k, 40) for k in (501, 502, 503)}
    rows = [(9, t) for t in texts.values()] + [(100 + k, t + " more") for k, t in texts.items()]
    found = near_copy_groups(table(rows)).collect()
    assert {r["component_id"] for r in found} == {9}
