"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .quality_model import fold_of
from .word_arrays import text_slices

#: Length of the random vectors.
DIMENSIONS = 1024
#: Letters in one bound vector.
GRAM = 3
#: Symbols that letters are told apart by: 0 between words, a-z, and the rest for all other letters.
SYMBOLS = 64
#: Documents of each language that its prototype is bundled from, about.
TRAINING_ROWS = 3000
#: The answer for texts without a letter.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def symbols_of_letters() -> np.ndarray:
    """Symbol of each code point of the basic plane, by its lower-case form; 0 if it is no letter."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        if (c := chr(code)).isalpha():
            low = ord(c.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """A random vector of 1 and -1 for each symbol, the same in every process."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """N-gram vectors: the product of their letters' vectors, each permuted by its place."""
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        out *= np.roll(letter_vectors(), place, axis=1)[grams // SYMBOLS**place % SYMBOLS]
    return out.astype(np.float32)


def profiles(column: pa.Array) -> np.ndarray:
    """Bundled n-gram vectors of each text, scaled to length 1; zeros for a text without a letter."""
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    table = symbols_of_letters()
    for first, data, starts in text_slices(column):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        letters = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 0).astype(np.int64)
        for code in np.unique(codes[codes >= len(table)]).tolist():
            if chr(code).isalpha():
                letters[codes == code] = 27 + code % (SYMBOLS - 27)
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
        # one gap between words, and one at both ends of each text
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
        kept = letters > 0
        kept[1:] |= (letters[:-1] > 0) & (owner[1:] == owner[:-1])
        letters, owner = letters[kept], owner[kept]
        if not len(letters):
            continue
        grams = np.zeros(len(letters), np.int64)
        for place in range(GRAM):  # letters of the text before count as gaps
            shifted = np.zeros(len(letters), np.int64)
            shifted[place:] = np.where(owner[place:] == owner[: len(owner) - place], letters[: len(letters) - place], 0)
            grams += shifted * SYMBOLS**place
        number = np.bincount(grams, minlength=SYMBOLS**GRAM)
        number[0] = 0
        seen = np.flatnonzero(number)
        place = np.full(SYMBOLS**GRAM, -1)
        place[seen] = np.arange(len(seen))
        vectors, at = gram_vectors(seen), place[grams]
        for low in range(0, len(starts) - 1, 256):
            own = slice(*np.searchsorted(owner, [low, low + 256]))
            n = min(256, len(starts) - 1 - low)
            counted = (owner[own] - low)[at[own] >= 0] * len(seen) + at[own][at[own] >= 0]
            counts = np.bincount(counted, minlength=n * len(seen)).reshape(n, len(seen)).astype(np.float32)
            out[first + low : first + low + n] = counts @ vectors
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A prototype for each value of ``lang``: the bundle of the profiles of its documents.

    About ``rows`` documents of each language are drawn by a hash of their ids; those without
    a language or a text are left out.
    """
    spark = docs.sparkSession
    known = docs.select(F.col("doc_id"), F.col("lang"), F.col("text").cast("string").alias("text")).dropna(subset=["lang", "text"])
    share = {r["lang"]: min(1.0, rows / r["count"]) for r in docs.dropna(subset=["lang"]).groupBy("lang").count().collect()}
    if not share:
        return {}
    shares = F.broadcast(spark.createDataFrame(sorted(share.items()), "lang string, share double"))  # a row for each language
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(shares, "lang").filter(drawn < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            own, langs = profiles(batch.column(1)), np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + own[langs == lang].sum(axis=0, dtype=np.float64)
        vectors = pa.array([v.tobytes() for v in total.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), vectors], ["lang", "total"])

    out: dict[str, np.ndarray] = {}
    parts = sample.mapInArrow(bundle, "lang string, total binary").collect()
    for r in sorted(parts, key=lambda r: (r["lang"], bytes(r["total"]))):
        out[r["lang"]] = out.get(r["lang"], 0) + np.frombuffer(r["total"])
    return {k: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for k, v in out.items()}


def language_of(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """A struct of the likeliest language of each text, ``lang``, and the cosine with its prototype, ``score``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if there
    are no prototypes.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            own = profiles(column)
            known = own.any(axis=1) & bool(names)
            cosines = own @ matrix.T if names else np.zeros((len(own), 1), np.float32)
            best = cosines.argmax(axis=1)
            langs = [names[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known.tolist())]
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], ["lang", "score"])

    return predict(text.cast("string"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    prototypes = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(prototypes, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
