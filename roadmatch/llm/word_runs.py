"""Periodic runs of words: passages that repeat themselves without a break.

A run with period q is a stretch of words in which each word equals the one q places before it,
with no smaller period, that can't be extended on either side. Runs are found with a suffix
automaton whose suffix links form a link-cut tree:

1. Every state on the path from a state to the root holds the place where its strings occurred
   last. Stretches of the path with the same place are kept as one segment.
2. Reading the next word gives the path of the new prefix that place. Each segment that is
   recoloured tells the last place of its strings: if that is no further back than its longest
   string, the word ends a square, and the distance is its smallest period.
3. The square is extended on both sides to a run.

A run at least four times as long as its period holds each of its three-word sequences three times.
So a text is first cut at the words that no such sequence covers, and most texts have nothing left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import map_texts
from .word_arrays import mix, text_slices, word_hashes, words

#: A run has at least this many words, and at least this many times its period.
MIN_WORDS = 6
MIN_REPEATS = 4

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class SuffixPaths:
    """The suffix automaton of a word sequence, with the last occurrence of the strings on each suffix path.

    States are numbered from 1, the root; 0 stands for none. The states of one path segment are a splay
    tree ordered by depth, whose root holds the segment's last occurrence.
    """

    def __init__(self, sequence: list):
        self.size, self.parent, self.prefixes = [0, 0], [0, 0], []
        follow: list[dict] = [{}, {}]
        size, link = self.size, self.parent
        last = 1
        for word in sequence:
            new = len(size)
            size.append(size[last] + 1)
            link.append(1)
            follow.append({})
            state, last = last, new
            while state and word not in follow[state]:
                follow[state][word] = new
                state = link[state]
            if state:
                target = follow[state][word]
                if size[target] != size[state] + 1:  # only its shorter strings end here too: split them off
                    whole, target = target, len(size)
                    size.append(size[state] + 1)
                    link.append(link[whole])
                    follow.append(follow[whole].copy())
                    link[whole] = target
                    while state and follow[state].get(word) == whole:
                        follow[state][word] = target
                        state = link[state]
                link[new] = target
            self.prefixes.append(new)
        self.upper, self.lower, self.place = ([0] * len(size) for _ in range(3))

    def _rotate(self, x: int) -> None:
        """Lift a state over its parent in the splay tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        y = parent[x]
        z = parent[y]
        if upper[z] == y:
            upper[z] = x
        elif lower[z] == y:
            lower[z] = x
        if upper[y] == x:
            inner = upper[y] = lower[x]
            lower[x] = y
        else:
            inner = lower[y] = upper[x]
            upper[x] = y
        if inner:
            parent[inner] = y
        parent[y], parent[x] = x, z

    def _splay(self, x: int) -> None:
        """Make a state the root of its segment's splay tree."""
        parent, upper, lower, rotate = self.parent, self.upper, self.lower, self._rotate
        top = x
        while (y := parent[x]) and (upper[y] == x or lower[y] == x):
            z = parent[y]
            if z and (upper[z] == y or lower[z] == y):
                rotate(y if (upper[y] == x) == (upper[z] == y) else x)
                top = z
            else:
                top = y
            rotate(x)
        self.place[x] = self.place[top]

    def read(self, end: int) -> list[tuple[int, int]]:
        """Read word number ``end`` (from 1): the last end and longest string of each segment on its path."""
        parent, lower, place, size = self.parent, self.lower, self.place, self.size
        seen = []
        state, below = self.prefixes[end - 1], 0
        while state:
            self._splay(state)
            if place[state]:
                seen.append((place[state], size[state]))
            if lower[state]:
                place[lower[state]] = place[state]
            lower[state] = below
            below, state = state, parent[state]
        place[below] = end
        return seen


def runs_of(sequence: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start and period."""
    paths = SuffixPaths(sequence)
    reach: dict[int, int] = {}  # end of the last run found for each period
    found = []
    for end in range(1, len(sequence) + 1):
        for before, longest in paths.read(end):
            period = end - before
            if period > longest or end <= reach.get(period, 0):
                continue
            stop = end
            while stop < len(sequence) and sequence[stop] == sequence[stop - period]:
                stop += 1
            reach[period] = stop
            start = before - longest
            if stop - start >= max(min_words, min_repeats * period):
                found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word + 1 of each stretch in which every three words in a row occur three times in their text.

    Different sequences may be taken for equal, so a stretch can be too long, never too short.
    """
    n = len(hashes) - 2
    if n < MIN_WORDS - 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    grams = mix(hashes[:n] + mix(hashes[1 : n + 1] + mix(hashes[2:] + owner[2:])))
    buckets = (grams >> np.uint64(64 - max(10, int(8 * n).bit_length()))).astype(np.int64)
    often = (np.bincount(buckets)[buckets] >= 3) & (owner[:n] == owner[2:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    first, last = edges[::2], edges[1::2] + 2
    long = last - first >= MIN_WORDS
    return first[long], last[long]


def collapse(parts: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run only repeats: all of it after its first period."""
    keep = bytearray(b"\1") * len(parts)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return [x for x, kept in zip(parts, keep) if kept]


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of at least six words and four periods in every whole text, without a shuffle.

    Words are the longest parts without white space (space, tab, line feed, vertical tab, form feed,
    carriage return) and are compared exactly. Returns ``doc_id``, ``runs`` (start as word number from 0,
    length and period in words; by start and period) and ``collapsed``: the words joined by single
    spaces, without the repetitions that runs hold after their first period.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows and null keys stay;
    other columns are ignored; an empty table gives no rows. A text of any length is searched whole,
    in memory that grows with its repetitive part only.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_slices(batch.column(1)):
                begin, end, bounds = words(data, starts)
                texts = memoryview(data)
                n = len(starts) - 1
                found: list[list] = [[] for _ in range(n)]
                split: dict[int, list[bytes]] = {}
                for low, high in zip(*repetitive_stretches(word_hashes(data, begin, end), bounds)):
                    i = int(np.searchsorted(bounds, low, "right")) - 1
                    if i not in split:
                        split[i] = bytes(texts[starts[i] : starts[i + 1]]).split()
                    low, high = int(low - bounds[i]), int(high - bounds[i])
                    found[i] += [(low + start, length, period) for start, length, period in runs_of(split[i][low:high])]
                collapsed = [
                    b" ".join(collapse(split[i], found[i]) if found[i] else bytes(texts[starts[i] : starts[i + 1]]).split())
                    for i in range(n)
                ]
                runs = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
                columns = [batch.column(0).slice(first, n), pa.array(runs, _SCHEMA.field(1).type)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(collapsed, pa.binary()).cast(pa.string())], schema=_SCHEMA)

    return map_texts(docs, doc_id, text, f"doc_id long, runs {_RUNS}, collapsed string", search)


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period; a document without
    runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = word_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
