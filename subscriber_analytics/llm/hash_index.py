"""A map from non-zero 64-bit hashes to row numbers that looks up whole arrays at once."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Numbers hashes in the order they are added, by open addressing."""

    def __init__(self, size: int = 1 << 16):
        self.count = 0
        self._keys = np.zeros(size, np.uint64)
        self._rows = np.zeros(size, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row number of each hash, -1 where it is missing."""
        mask = np.uint64(len(self._keys) - 1)
        place = (hashes & mask).astype(np.int64)
        key = self._keys[place]
        found = np.where(key == hashes, self._rows[place], -1)
        open_ = np.flatnonzero((key != hashes) & (key != 0))
        while len(open_):
            at = (place[open_] + 1) & int(mask)
            place[open_] = at
            key = self._keys[at]
            same = key == hashes[open_]
            found[open_[same]] = self._rows[at[same]]
            open_ = open_[~same & (key != 0)]
        return found

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add distinct hashes that are not in the map yet; returns their row numbers."""
        rows = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        if 2 * self.count > len(self._keys):
            used = self._keys != 0
            old, old_rows = self._keys[used], self._rows[used]
            size = len(self._keys)
            while 2 * self.count > size:
                size *= 4
            self._keys, self._rows = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._place(old, old_rows)
        self._place(hashes, rows)
        return rows

    def _place(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        mask = len(self._keys) - 1
        place = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self._keys[place] == 0
            self._keys[place[free]] = hashes[free]
            set_ = free & (self._keys[place] == hashes)
            self._rows[place[set_]] = rows[set_]
            left = ~set_
            hashes, rows, place = hashes[left], rows[left], (place[left] + 1) & mask
