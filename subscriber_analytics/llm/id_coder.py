"""Adaptive range coder for blocks of token ids.

Three predictors guess every id: the id that last followed the two ids before
it, the one that last followed the id before it, and the ids' frequencies so
far. Each guess gets a share of the coding range by how often guesses as sure as
it have been right, and the id is coded in the share of the first that holds it.

A block is coded in many lanes at once. All lanes share the predictors, which
learn from a whole step of lanes before the next step, so coder and decoder work
on arrays. A block starts with empty predictors and carries checksums, so it can
be read without any other block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
HEADER = struct.Struct("<4sIIIII")
MOST_LANES, LEAST_STEPS = 8192, 64
#: Bits of the whole coding range that predictors share, and of the frequencies' own scale.
RANGE_BITS, SCALE_BITS = 28, 22
PAIR_BITS = 20
SURE_BITS = 3
SURENESS = 1 << SURE_BITS
#: Steps after which frequencies and shares are worked out anew.
REFRESH = 16
_WORD = np.uint64(32)
_FULL_WORD = np.uint64(1 << 32)


class Predictors:
    """What both directions know before each step."""

    def __init__(self, alphabet: int, lanes: int):
        # Each entry is a guessed id times SURENESS plus how sure it is.
        self.pair, self.last = np.zeros(1 << PAIR_BITS, np.int32), np.zeros(alphabet, np.int32)
        self.seen = np.zeros(alphabet, np.int64)
        self.right = np.zeros((2, SURENESS, 2))
        self.right[..., 0] = 1
        self.right[..., 1] = 0.2
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step, self._recent = 0, []
        self._refresh()

    def _refresh(self) -> None:
        if self._recent:
            ids, *guesses = (np.concatenate(part) for part in zip(*self._recent))
            self.seen += np.bincount(ids, minlength=len(self.seen))
            for k, guess in enumerate(guesses):
                self.right[k] += np.bincount(guess, minlength=2 * SURENESS).reshape(-1, 2)
        self._recent = []
        spare = (1 << SCALE_BITS) - len(self.seen)
        width = 1 + self.seen * spare // max(1, int(self.seen.sum()))
        self.bounds = np.concatenate([[0], np.cumsum(width)])
        self.bounds[-1] = 1 << SCALE_BITS
        chance = self.right[..., 1] / self.right.sum(axis=2)
        self.share = (chance * [[0.75], [0.23]] * (1 << RANGE_BITS)).astype(np.int64) + 1

    def guess(self) -> None:
        """Guesses and range shares for the next id of every lane."""
        self._slot = (self.one * 40503 + self.two * 69069) & ((1 << PAIR_BITS) - 1)
        self._of_pair, self._of_last = self.pair[self._slot], self.last[self.one]
        self.by_pair, self._pair_sure = self._of_pair >> SURE_BITS, self._of_pair & (SURENESS - 1)
        self.by_last, self._last_sure = self._of_last >> SURE_BITS, self._of_last & (SURENESS - 1)
        self.pair_share = self.share[0][self._pair_sure]
        self.last_share = self.share[1][self._last_sure]
        self.guessed = self.pair_share + self.last_share
        self.rest = (1 << RANGE_BITS) - self.guessed

    def learn(self, ids: np.ndarray) -> None:
        pair_hit, last_hit = ids == self.by_pair, ids == self.by_last
        self._recent.append((ids, self._pair_sure * 2 + pair_hit, self._last_sure * 2 + (last_hit & ~pair_hit)))
        for table, at, entry, sure, hit in (
            (self.pair, self._slot, self._of_pair, self._pair_sure, pair_hit),
            (self.last, self.one, self._of_last, self._last_sure, last_hit),
        ):
            missed = np.where(sure > 1, entry - sure + (sure >> 1), ids * SURENESS)
            table[at] = np.where(hit, entry + (sure < SURENESS - 1), missed)
        self.two, self.one = self.one, ids
        self.step += 1
        if self.step % REFRESH == 0 or self.step & (self.step - 1) == 0:
            self._refresh()


def _narrowed(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the larger part of ranges that cross a word boundary, so that a word can leave."""
    cut = ((low + span - np.uint64(1)) >> _WORD) << _WORD
    crossing = cut > low
    below = np.where(crossing, cut - low, span)
    above = span - below
    upper = above > below
    return np.where(upper, cut, low), np.where(upper, above, below)


def _lanes(size: int) -> tuple[int, int]:
    lanes = max(1, min(MOST_LANES, size // LEAST_STEPS))
    return lanes, -(-size // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Code a block of ids below 2**21; an empty block is its header."""
    lanes, steps = _lanes(len(ids))
    alphabet = int(ids.max()) + 1 if len(ids) else 0
    lengths, stream = b"", b""
    if len(ids):
        table = np.zeros(lanes * steps, np.int64)
        table[: len(ids)] = ids
        table = np.ascontiguousarray(table.reshape(lanes, steps).T)
        model = Predictors(alphabet, lanes)
        low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
        words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int32)
        for now in table:
            model.guess()
            start = model.guessed + ((model.bounds[now] * model.rest) >> SCALE_BITS)
            size = model.guessed + ((model.bounds[now + 1] * model.rest) >> SCALE_BITS) - start
            hit = now == model.by_last
            start, size = np.where(hit, model.pair_share, start), np.where(hit, model.last_share, size)
            hit = now == model.by_pair
            start, size = np.where(hit, 0, start), np.where(hit, model.pair_share, size)
            unit = span >> np.uint64(RANGE_BITS)
            low += start.astype(np.uint64) * unit
            span = size.astype(np.uint64) * unit
            if len(full := np.flatnonzero(span < _FULL_WORD)):
                a, b = _narrowed(low[full], span[full])
                words[full, used[full]] = a >> _WORD
                used[full] += 1
                low[full], span[full] = a << _WORD, b << _WORD
            model.learn(now)
        for part in (low >> _WORD, low & np.uint64(0xFFFFFFFF)):
            words[np.arange(lanes), used] = part
            used += 1
        lengths = used.astype("<u4").tobytes()
        stream = words[np.arange(words.shape[1]) < used[:, None]].astype("<u4").tobytes()
    body = lengths + stream
    return HEADER.pack(MAGIC, len(ids), lanes, alphabet, zlib.crc32(ids.astype("<u4")), zlib.crc32(body)) + body


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; a ValueError if a checksum differs."""
    magic, size, lanes, alphabet, ids_sum, body_sum = HEADER.unpack_from(data)
    body = memoryview(data)[HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != body_sum:
        raise ValueError("damaged block of token ids")
    if not size:
        return np.zeros(0, np.uint32)
    lengths = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.append(np.frombuffer(body, "<u4", offset=4 * lanes), np.zeros(2, np.uint32)).astype(np.uint64)
    steps = -(-size // lanes)
    at = np.cumsum(lengths) - lengths
    model = Predictors(alphabet, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = words[at] << _WORD | words[at + 1]
    at += 2
    table = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        model.guess()
        unit = span >> np.uint64(RANGE_BITS)
        value = np.minimum((code - low) // unit, np.uint64((1 << RANGE_BITS) - 1)).astype(np.int64)
        by_pair = value < model.pair_share
        now = np.where(by_pair, model.by_pair, model.by_last).astype(np.int64)
        start, size_ = np.where(by_pair, 0, model.pair_share), np.where(by_pair, model.pair_share, model.last_share)
        if len(rare := np.flatnonzero(value >= model.guessed)):
            guessed, rest = model.guessed[rare], model.rest[rare]
            scaled = (((value[rare] - guessed + 1) << SCALE_BITS) - 1) // rest
            found = np.searchsorted(model.bounds, scaled, "right") - 1
            low_end = (model.bounds[found] * rest) >> SCALE_BITS
            now[rare], start[rare] = found, guessed + low_end
            size_[rare] = ((model.bounds[found + 1] * rest) >> SCALE_BITS) - low_end
        low += start.astype(np.uint64) * unit
        span = size_.astype(np.uint64) * unit
        if len(full := np.flatnonzero(span < _FULL_WORD)):
            a, b = _narrowed(low[full], span[full])
            low[full], span[full] = a << _WORD, b << _WORD
            code[full] = code[full] << _WORD | words[at[full]]
            at[full] += 1
        model.learn(now)
        table[step] = now
    ids = table.T.ravel()[:size].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4")) != ids_sum:
        raise ValueError("damaged block of token ids")
    return ids
