"""Quality rules for documents: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Punctuation that can stand at either end of a word.
PUNCTUATION = ".,;:!?'\"()[]{}-…–—¿¡«»‹›„“”‚‘’"
WINDOW = 5

#: Very common short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was for on are with as be at by this from or have an "
    "der die das und ist in den von zu mit sich des auf für im dem nicht ein eine "
    "le la les de des et en un une du est que dans qui pour pas sur au "
    "el los las y que en un una por con no se su para es del al"
).split()


class Rule(NamedTuple):
    """``low <= count / per <= high``; a missing bound doesn't limit, a ratio per nothing passes.

    Without ``per`` the count itself is compared.
    """

    count: str
    per: str | None
    low: float | None
    high: float | None


#: Every rule must hold for a document to be kept.
RULES = (
    Rule("word_chars", "n_words", 2.0, 25.0),
    Rule("n_symbols", "n_words", None, 0.1),
    Rule("n_exclamations", "n_words", None, 0.3),
    Rule("n_stop_words", None, 1, None),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, whatever the number of times that body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text: its longest runs without white space."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds at least twice.

    Windows are compared by 64-bit hashes. Only texts with a repeated window sort theirs.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def places(ordered: Column) -> Column:
        same = lambda x, i: x["h"] == F.get(ordered, i)["h"]
        found = F.filter(ordered, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(ordered, places), covered)).otherwise(0)

    last = F.size(words) - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(last > 0, let(windows, count)).otherwise(0)


def text_counts(text: Column) -> Column:
    """The counts that rules refer to, as one struct of a text that isn't null.

    ``n_stop_words`` counts different stop words, in any case and with punctuation around them:
    in a short text, the only one may begin or end a sentence.
    """
    stops = F.array(*[F.lit(x) for x in dict.fromkeys(STOP_WORDS)])
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.char_length(F.array_join(w, "")).alias("chars"),
            repeated_words(w).alias("repeated"),
            F.size(F.array_intersect(F.transform(w, lambda x: F.lower(F.btrim(x, F.lit(PUNCTUATION)))), stops)).alias("stops"),
        ),
    )
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    values = lambda w, x: {
        "n_words": w["n"],
        "word_chars": w["chars"],
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": w["stops"],
        "n_lines": x["n"],
        "n_dup_lines": x["n"] - x["distinct"],
        "n_repeat_words": w["repeated"],
    }
    return let(of_words, lambda w: let(of_lines, lambda x: F.struct(*[v.cast("long").alias(k) for k, v in values(w, x).items()])))


def passes(rule: Rule, counts: Column) -> Column:
    """Whether a document's counts keep within a rule."""
    count, per = counts[rule.count], counts[rule.per] if rule.per else F.lit(1)
    bounds = [F.lit(True)]
    if rule.low is not None:
        bounds.append(count >= rule.low * per)
    if rule.high is not None:
        bounds.append(count <= rule.high * per)
    return F.when(per == 0, True).otherwise(reduce(and_, bounds))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column ``into``: the counts of each text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words or with more than a fifth of their
    words in repeated windows. ``kept`` also asks for every rule. Null texts count as empty,
    so they fail; repeated rows are judged alike; a column that is named like ``into`` is
    replaced; an empty table gives no rows.
    """
    counts = text_counts(F.coalesce(F.col(text).cast("string"), F.lit("")))

    def verdict(c: Column) -> Column:
        failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
        names = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words"]
        return F.struct(
            *[c[n].alias(n) for n in names],
            failed.alias("base_failed"),
            (~failed & reduce(and_, [passes(r, c) for r in rules])).alias("kept"),
        )

    return docs.withColumn(into, let(counts, verdict))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that the quality rules keep, with their columns as they were."""
    judged = judge_quality(docs, into="_quality")
    return judged.filter(F.col("_quality")["kept"]).select(*[judged[f"`{c}`"] for c in docs.columns])
