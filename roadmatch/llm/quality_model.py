"""A quality classifier: gradient-boosted trees over histograms of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .quality_rules import STOP_WORDS
from .word_arrays import hash_word, shingle_hashes, text_slices, word_hashes, words

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
#: A document with at least this score is taken for a good one.
THRESHOLD = 0.3


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


#: Bytes whose share in a text is one of its statistics.
BYTE_CLASSES = {
    "symbols": _bytes("#*$%&|<>~^=_{}[]\\/@"),
    "shouts": _bytes("!?"),
    "stops": _bytes(".,;:"),
    "digits": _bytes("0123456789"),
    "capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "small": _bytes("abcdefghijklmnopqrstuvwxyz"),
    "lines": _bytes("\n"),
    "others": (np.arange(256) >= 0x80).astype(np.uint8),
}


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different hashes between each two bounds, by the upper 44 bits of the hashes."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort(owner << np.uint64(44) | values >> np.uint64(20))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(bounds) - 1)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text; null texts count as empty."""
    stop_words = np.array([hash_word(x) for x in dict.fromkeys(STOP_WORDS)], np.uint64)
    out = []
    for _, data, starts in text_slices(column):
        begin, end, bounds = words(data, starts)
        hashes = word_hashes(data, begin, end)
        n_bytes, n_words = np.diff(starts), np.diff(bounds)
        per_byte, per_word = 1 / np.maximum(n_bytes, 1), 1 / np.maximum(n_words, 1)
        repeated = np.zeros(len(hashes), bool)
        repeated[1:] = hashes[1:] == hashes[:-1]
        repeated[bounds[:-1][n_words > 0]] = False
        length = end - begin
        windows = np.array([len(x) for x in shingle_hashes(hashes, bounds)])
        out.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    sums(length, bounds) * per_word,
                    np.sqrt(np.maximum(0, sums(length**2, bounds) * per_word - (sums(length, bounds) * per_word) ** 2)),
                    sums(length == 1, bounds) * per_word,
                    sums(repeated, bounds) * per_word,
                    distinct(hashes, bounds) * per_word,
                    windows / np.maximum(n_words - 4, 1),
                    sums(np.isin(hashes, stop_words), bounds) * per_word,
                    *[sums(table[data], starts) * per_byte for table in BYTE_CLASSES.values()],
                ]
            )
        )
    return np.concatenate(out) if out else np.zeros((0, 8 + len(BYTE_CLASSES)))


class Trees(NamedTuple):
    """Complete binary trees of one depth, one row each: tested features, thresholds and leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 10) -> Trees:
    """Boost trees on the logistic loss, splitting by histograms over quantile bins.

    Without rows the score is a half; where only one label occurs, it is near that label.
    """
    p = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(p / (1 - p))), 2**depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(base, features[:0], thresholds[:0], leaves[:0])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            own = node - first
            best = np.full(width, 1e-6)
            for f, e in enumerate(edges):
                at, shape = own * bins + binned[:, f], (width, bins)
                sum_of = lambda w: np.bincount(at, w, width * bins).reshape(shape).cumsum(axis=1)
                g, h, n = sum_of(slope), sum_of(curve), sum_of(None)
                gain = lambda g, h: g**2 / (h + 1)
                value = gain(g, h) + gain(g[:, -1:] - g, h[:, -1:] - h) - gain(g[:, -1:], h[:, -1:])
                value[(n < least) | (n[:, -1:] - n < least)] = 0
                value = value[:, : len(e)]
                if not len(e):
                    continue
                cut = value.argmax(axis=1)
                found = value[np.arange(width), cut]
                for i in np.flatnonzero(found > best):
                    best[i], features[t, first + i], thresholds[t, first + i] = found[i], f, e[cut[i]]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += leaves[t, leaf]
    return Trees(base, features, thresholds, leaves)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, label: str = "quality") -> Trees:
    """Fit the classifier on at most ``rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and a column ``label`` of 0 and 1; rows with nulls are left out.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("doc_id", F.lit("training")), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select("text", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(statistics(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["statistics", "label"])

    known = texts.mapInArrow(describe, "statistics array<double>, label int").toPandas()
    known = known.iloc[sorted(range(len(known)), key=lambda i: (known["label"][i], *known["statistics"][i]))]  # any order of tasks gives one model
    x = np.array(known["statistics"].tolist(), float).reshape(len(known), 8 + len(BYTE_CLASSES))
    return fit_trees(x, known["label"].to_numpy(float))


def quality_score(model: Trees, text: Column) -> Column:
    """Score of each text from 0 to 1, higher where label 1 is likelier; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(model.scores(statistics(column)))

    return score(text.cast("string"))


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fold from 0 for each document, fixed by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_likely_good(docs: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier takes for good ones, with their columns as they were.

    It is fitted on the labelled documents of ``known``. That should be a table from which
    nothing was dropped for its quality: a model that hardly sees bad documents keeps them.
    """
    return docs.filter(quality_score(fit_quality(known, labels), F.col("text")) >= THRESHOLD)
