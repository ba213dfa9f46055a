"""Values of words that are worked out once per task and then looked up by hash."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from subscriber_analytics.llm.hash_index import HashIndex
from subscriber_analytics.llm.words import Words

#: Distinct words that are remembered before the memory is emptied.
REMEMBERED = 1_000_000


class WordMemory:
    """Rows of numbers for words; ``value_of`` gives them for a list of new words."""

    def __init__(self, value_of: Callable[[list[str]], np.ndarray]):
        self._value_of = value_of
        self._index = HashIndex(1 << 16)
        self._values: np.ndarray | None = None

    def values(self, data: np.ndarray, words: Words) -> np.ndarray:
        """One row for every word of a batch, whose text bytes are ``data``."""
        if self._index.count > REMEMBERED:
            self._index, self._values = HashIndex(1 << 16), None
        rows = self._index.find(words.hash)
        missing = np.flatnonzero(rows < 0)
        if len(missing) or self._values is None:
            fresh, at = np.unique(words.hash[missing], return_index=True)
            at = missing[at]
            raw, ends = data.tobytes(), words.start + words.length
            new = self._value_of([raw[a:b].decode() for a, b in zip(words.start[at].tolist(), ends[at].tolist())])
            if self._values is None:
                self._values = np.zeros((1 << 16, new.shape[1]), new.dtype)
            added = self._index.add(fresh)
            while len(self._values) < self._index.count:
                self._values = np.concatenate([self._values, np.zeros_like(self._values)])
            self._values[added] = new
            rows[missing] = self._index.find(words.hash[missing])
        return self._values[rows]
