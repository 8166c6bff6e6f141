"""A cuckoo filter: a compact set of hashed keys that supports deletion."""

from __future__ import annotations

import numpy as np

from .word_arrays import mix

SLOTS = 4
MAX_LOAD = 0.9
_MAX_KICKS = 500


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit keys in buckets of four.

    A key lies in one of two buckets. A key that was inserted is always found; others are
    found by mistake about once in 8,000 tries. Only delete keys that were inserted.
    """

    def __init__(self, cells: np.ndarray, spilled: list[int] | None = None):
        self.cells, self.spilled = cells, spilled or []

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for a number of keys."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / SLOTS / MAX_LOAD + 1))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @property
    def room(self) -> int:
        """Keys that the filter takes before it should be made anew."""
        return int(self.cells.size * MAX_LOAD)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1  # zero marks a free slot
        first = (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, first, first ^ self._shift(prints)

    def _shift(self, prints: np.ndarray) -> np.ndarray:
        return (mix(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        prints, first, second = self._places(keys)
        for mark, a, b in zip(prints.tolist(), first.tolist(), second.tolist()):
            at = a if (self.cells[a] == 0).any() else b
            for kick in range(_MAX_KICKS):
                free = np.flatnonzero(self.cells[at] == 0)
                if len(free):
                    self.cells[at, free[0]] = mark
                    break
                slot = (mark + kick) % SLOTS
                mark, self.cells[at, slot] = int(self.cells[at, slot]), mark
                at ^= int(self._shift(np.array([mark], np.uint16))[0])
            else:
                self.spilled.append(mark)

    def delete(self, keys: np.ndarray) -> None:
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for at in places:
                found = np.flatnonzero(self.cells[at] == mark)
                if len(found):
                    self.cells[at, found[0]] = 0
                    break
            else:
                self.spilled.remove(mark)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        wanted = prints[:, None]
        found = (self.cells[first] == wanted).any(axis=1) | (self.cells[second] == wanted).any(axis=1)
        return found | np.isin(prints, np.array(self.spilled, np.uint16)) if self.spilled else found

    def to_bytes(self) -> bytes:
        return len(self.cells).to_bytes(8, "little") + self.cells.tobytes() + np.array(self.spilled, np.uint16).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets = int.from_bytes(data[:8], "little")
        values = np.frombuffer(data, np.uint16, offset=8)
        return cls(values[: buckets * SLOTS].reshape(buckets, SLOTS).copy(), values[buckets * SLOTS :].tolist())
