from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subscriber_analytics.llm.id_coder import decode_block, encode_block
from subscriber_analytics.llm.packing import balanced_places, pack_documents
from subscriber_analytics.llm.token_file import read_token_file, write_token_file
from subscriber_analytics.llm.token_ids import TokenIds, kept_encoder, tokenizer_source

# Made-up texts with marks, scripts and special strings that tokenizers treat in their own way.
ODD_TEXTS = ["", None, " \n", "Don't STOP, it's 12% of Ünï!", "ΑΣ ΣΑΣ. İx ẞß", "a b ́e é", "日本語 テキスト", "<|endoftext|> x<|startoftext|>", "x" * 3000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(tokenizer_source())
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_ids_equal_the_library(library):
    encoder = TokenIds(tokenizer_source())
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(ODD_TEXTS), 2)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library(t, 2) for t in ODD_TEXTS]


def test_a_word_is_encoded_once_whatever_its_case_and_marks(library):
    encoder = kept_encoder(tokenizer_source())
    assert kept_encoder(tokenizer_source()) is encoder
    encoder.encode(pa.array(["quizzically , . ( ) ;"]))
    known = encoder._index.count
    texts = ["Quizzically, QUIZZICALLY. (quizzically) quizzically;"]
    ids, _ = encoder.encode(pa.array(texts), 2)
    assert ids.tolist() == library(texts[0], 2) and encoder._index.count == known


@pytest.mark.parametrize("first, second", [("<|startoftext|>.a", "<|STARTOFTEXT|>.a"), ("j\u030c, é.", "J\u030c, É."), ("aσ.b 1.2.3", "AΣ.B ×.2 ü.3")])
def test_runs_that_differ_in_case_only(library, first, second):
    encoder = TokenIds(tokenizer_source())
    for text in (first, second, first):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == library(text, 2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_ids_of_any_text(library, texts):
    ids, bounds = TokenIds(tokenizer_source()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library(t, 0)[:-1] for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**21 - 1), max_size=400), st.integers(1, 30))
def test_coder_round_trip(ids, times):
    block = np.array(ids * times, np.uint32)
    assert (decode_block(encode_block(block)) == block).all()


def test_coder_shrinks_repeats_and_finds_damage():
    block = np.tile(np.random.default_rng(1).integers(0, 49408, 900), 200).astype(np.uint32)
    data = encode_block(block)
    assert len(data) < len(block)
    damaged = bytearray(data)
    damaged[-5] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        decode_block(bytes(damaged))


def test_token_file_round_trip(spark, table, library, tmp_path):
    rows = [(9 - k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    write_token_file(table(rows), f"{tmp_path}/ids", tokenizer_source())
    got = sorted(read_token_file(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    want = [(k, library(t, 2)) for k, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0, *(len(i) for _, i in want[:-1])]).tolist()
    write_token_file(table([]), f"{tmp_path}/none", tokenizer_source())
    assert read_token_file(spark, f"{tmp_path}/none").collect() == []


def test_places_fill_sequences_and_even_their_cost():
    lengths = np.random.default_rng(2).integers(1, 3000, 3000).tolist()
    places, used = balanced_places(lengths, 2048)
    size, cost, pieces = np.zeros(used, int), np.zeros(used), {}
    for doc, start, length, sequence, offset in sorted(places, key=lambda p: (p[3], p[4])):
        assert offset == size[sequence]
        size[sequence] += length
        cost[sequence] += length**2
        pieces.setdefault(doc, []).append((start, length))
    assert all(sorted(p)[0][0] == 0 and sum(n for _, n in p) == lengths[d] for d, p in pieces.items())
    assert len(pieces) == len(lengths) and all(s & (s - 1) == 0 for s in size.tolist()) and (size < 2048).sum() <= 11


def test_packing_keeps_every_id_once(table, library):
    rows = [(k, t) for k, t in enumerate([*ODD_TEXTS, "word " * 5000])]
    pieces = pack_documents(table(rows), tokenizer_source()).toPandas()
    for k, text in rows:
        own, ids = pieces[pieces["doc_id"] == k].sort_values("start"), np.array(library(text, 1), "<u4")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[a : a + n]) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert pack_documents(table([]), tokenizer_source()).collect() == []


def test_tokenizer_is_the_public_file():
    assert json.loads(tokenizer_source())["model"]["type"] == "BPE"
