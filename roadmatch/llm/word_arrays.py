"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a number modulo 2^64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base)
        known[0] = 1
        _powers[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, all UTF-8 bytes, and where each text starts in them.

    The starts have one entry more than the slice has texts. Null texts count as empty.
    """
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        data = b"".join([x.as_buffer() for x in column.slice(first, last - first)])
        yield first, np.frombuffer(data, np.uint8), np.concatenate([[0], ends[first:last] - before])
        first = last


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words before each text.

    Words are the longest runs without space, tab, line feed, vertical tab, form feed or
    carriage return, and never run on into the next text.
    """
    white = _WHITE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = white[:-1]
    cut[starts] = True
    begin = np.flatnonzero(cut[:-1] & ~white)
    cut[:-1] = white
    cut[starts] = True
    end = np.flatnonzero(cut[1:] & ~white) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of words with A-Z in lower case."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * powers(_STEP, len(data)), out=total[1:])
    return mix((total[end] - total[begin]) * powers(_INVERSE, len(data) + 1)[begin])


def hash_word(word: str) -> int:
    """The hash of one word, as ``word_hashes`` gives it."""
    data = np.frombuffer(word.encode("utf-8"), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, k: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the k-word shingles of each text.

    A text with fewer words has one shingle, the whole sequence; a text without words has none.
    """
    rolled = np.zeros(max(0, len(hashes) - k + 1), np.uint64)
    weights = powers(_STEP, k + 1)[1:]
    for i in range(k):
        rolled += hashes[i : i + len(rolled)] * weights[i]
    rolled = mix(rolled + np.uint64(k))
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = last - first
        if n >= k:
            own = np.sort(rolled[first : last - k + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            out.append(mix(np.array([(hashes[first:last] * weights[:n]).sum() + np.uint64(n)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
