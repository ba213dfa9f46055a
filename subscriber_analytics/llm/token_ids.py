"""Token ids of whole texts from a public tokenizer, a batch of texts at a time.

The word tokenizer drops white space and never joins pieces across it, nor
letters with the marks beside them, so the ids of a text are those of such runs one
after another. Each run is encoded with the tokenizers library once and then
looked up by its hash.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from subscriber_analytics.llm.hash_index import HashIndex
from subscriber_analytics.llm.words import hash_words, text_buffers

WORD_TOKENIZER = "word_bpe_49k.json"
#: Runs that are remembered before the memory is emptied.
REMEMBERED = 2_000_000
#: Letters without context-dependent case.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Bytes between which a run is cut: 1 for ASCII letters and digits, 2 for marks that no token rule joins to them, 4 for parts of other letters.
_SIDE = np.zeros(256, np.uint8)
_SIDE[[b for b in range(128) if chr(b).isalnum()]] = 1
_SIDE[list(b".,!?;:()%$#*&")] = 2
_SIDE[128:] = 4


def _byte_letters() -> dict[int, str]:
    """The tokenizer's letter for each UTF-8 byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    letter = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(256)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the word tokenizer in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer file's content, read by the driver so that executors need no copy."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


class TokenIds:
    """Encodes batches; keep one for a task so that repeated runs cost a lookup."""

    def __init__(self, source: str):
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenize = self._tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex(1 << 20)
        self._start, self._length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.uint32), 0

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text in them.

        ``end_id`` is appended to each text. A null text is empty.
        """
        data, bounds = text_buffers(column)
        raw = data.tobytes()
        # Special tokens, and letters that combine with an accent, depend on their case.
        words = hash_words(data, np.concatenate([bounds, _cuts(data)]), fold_case=b"<|" not in raw and b"\xcc" not in raw)
        if self._index.count > REMEMBERED:
            self._forget()
        rows = self._index.find(words.hash)
        if (missing := rows < 0).any():
            fresh, at = np.unique(words.hash[missing], return_index=True)
            at = np.flatnonzero(missing)[at]
            self._learn(fresh, [raw[a:b].decode() for a, b in zip(words.start[at].tolist(), (words.start + words.length)[at].tolist())])
            rows[missing] = self._index.find(words.hash[missing])
        length = self._length[rows]
        ends = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(self._start[rows] - ends[:-1], length)
        at += np.arange(ends[-1])
        ids = self._ids.take(at)
        text_bounds = ends[words.first[: len(bounds)]]
        if end_id is not None:
            ids = np.insert(ids, text_bounds[1:], end_id)
            text_bounds = text_bounds + np.arange(len(text_bounds))
        return ids, text_bounds

    def _learn(self, hashes: np.ndarray, runs: list[str]) -> None:
        plain, tokenize = _PLAIN.fullmatch, self._tokenize
        split = [
            [t.id for t in tokenize(run.lower().translate(_BYTE_LETTERS))] if plain(run) else self._tokenizer.encode(run, add_special_tokens=False).ids
            for run in runs
        ]
        length = np.fromiter(map(len, split), np.int64, len(split))
        rows = self._index.add(hashes)
        top, total = int(rows[-1]) + 1, int(length.sum())
        self._start, self._length = _grown(self._start, top), _grown(self._length, top)
        self._ids = _grown(self._ids, self._used + total)
        self._start[rows] = self._used + np.cumsum(length) - length
        self._length[rows] = length
        self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(split), np.uint32, total)
        self._used += total


@lru_cache(maxsize=1)
def kept_encoder(source: str) -> TokenIds:
    """An encoder that later tasks of the same Python worker go on using, with all runs it knows."""
    return TokenIds(source)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions between a letter or digit and a mark; the tokenizer never joins the two."""
    side = _SIDE[data]
    pair = side[1:] + side[:-1]
    after = np.flatnonzero((pair == 6) & (side[1:] == 2)) + 1
    after = after[after > 1]
    latin = (data[after - 2] == 0xC3) & (data[after - 1] != 0x97) & (data[after - 1] != 0xB7)
    return np.concatenate([np.flatnonzero(pair == 3) + 1, after[latin]])


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    wider = np.zeros(2 * size, values.dtype)
    wider[: len(values)] = values
    return wider
