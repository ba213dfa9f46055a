"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Operators that compare or count words work on these
hashes inside Arrow batches, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LETTER_VALUE = np.random.default_rng(2**31 - 1).integers(1, 2**64, 256, np.uint64, endpoint=False)
_FOLDED_VALUE = _LETTER_VALUE.copy()
_FOLDED_VALUE[65:91] = _LETTER_VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SEGMENT_BYTES = 1 << 19
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of a batch: byte start, byte length and hash of each, in text order.

    ``first[i]`` is the index of the first word of text i; ``first`` has one
    entry more than there are texts.
    """

    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of an Arrow string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True, separator: np.ndarray = _SEPARATOR) -> Words:
    """Split every text of a batch into words and hash them.

    With ``fold_case`` the letters A-Z hash like a-z. Equal words have equal
    hashes wherever they stand. ``separator`` tells for each byte whether it ends
    a word.
    """
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    inside = ~separator[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    values = _FOLDED_VALUE if fold_case else _LETTER_VALUE
    hashes = np.empty(len(start), np.uint64)
    w = 0
    while w < len(start):
        stop = max(w + 1, int(np.searchsorted(end, start[w] + _SEGMENT_BYTES, "right")))
        low, high = int(start[w]), int(end[stop - 1])
        up, down = _power("up", _BASE, high - low + 1), _power("down", _BASE_INVERSE, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = start[w:stop] - low, end[w:stop] - low
        hashes[w:stop] = (sums[b] - sums[a]) * down[a]
        w = stop
    length = end - start
    return Words(start, length, mix(hashes + length.astype(np.uint64)), np.searchsorted(start, bounds))


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, _SEGMENT_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= _SEGMENT_BYTES + 1:
            _powers[name] = table
    return table


def shingles(words: Words, i: int, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in text i.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    h = words.hash[words.first[i] : words.first[i + 1]]
    if not len(h):
        return h
    size = min(size, len(h))
    runs = h[: len(h) - size + 1].copy()
    for k in range(1, size):
        runs = mix(runs) + h[k : len(h) - size + 1 + k]
    return np.unique(mix(runs))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        _, bounds = text_buffers(batch.column(column))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
