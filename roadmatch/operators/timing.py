"""Timing statistics per series: the two first (warm) samples dropped, population moments.

The first two samples of every series are found with ``row_number() <= 2``,
which Spark limits per partition before the shuffle; everything else is a
partial aggregate, so a series holding most rows costs no single large task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAT_COLUMNS = ["mean_gt2", "std_gt2", "mean", "std", "min", "max", "n"]


def _null_safe_on(key: list[str], a: DataFrame, b: DataFrame) -> Column:
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in key])


def series_stats(rows: DataFrame, key: list[str], order: str, value: str) -> DataFrame:
    """Per series ``key``: mean/std after the first two samples by ``order``, then mean, std, min, max, n.

    ``order`` must be unique across rows. Means and deviations are population
    statistics; the trimmed ones are null for two or fewer samples.
    """
    w = Window.partitionBy(*key).orderBy(order)
    warm = rows.select(order, F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= 2).select(order)
    rest = rows.join(warm, order, "left_anti")
    all_s = rows.groupBy(*key).agg(
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.count(F.lit(1)).alias("n"),
    )
    rest_s = rest.groupBy(*key).agg(F.avg(value).alias("mean_gt2"), F.stddev_pop(value).alias("std_gt2"))
    j = all_s.join(rest_s, _null_safe_on(key, all_s, rest_s), "left")
    return j.select(*[all_s[k] for k in key], *[F.col(c) for c in STAT_COLUMNS])


def format_stat(c: Column) -> Column:
    """Width 8, three decimals, halves up; ``NaN`` right-aligned for a missing value."""
    return F.when(c.isNull(), F.lit("     NaN")).otherwise(F.format_string("%8.3f", c.cast("double")))


def pad_right(text: Column, width: Column) -> Column:
    """Pad with spaces on the right to ``width``; longer text is kept whole."""
    return F.rpad(text, F.greatest(F.length(text), width), " ")


def pad_left(text: Column, width: int) -> Column:
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def report_lines(stats: DataFrame, group: list[str], key_text: Column) -> DataFrame:
    """Aligned report lines: key text padded to the group's longest, then the seven statistics."""
    keyed = stats.withColumn("_key", key_text)
    widths = keyed.groupBy(*group).agg(F.max(F.length("_key")).alias("_w"))
    j = keyed.join(widths, group)
    cells = [F.concat(F.lit(", "), format_stat(F.col(c))) for c in STAT_COLUMNS]
    line = F.concat(pad_right(F.col("_key"), F.col("_w")), *cells)
    return j.select(*group, line.alias("line"))


def header_line(prefix: str) -> str:
    """Report header: prefix, ``action`` and the statistic names padded to nine."""
    names = ["mean>2", "std>2", "mean", "std", "min", "max", "count"]
    return prefix + ",action," + ",".join(n.rjust(9) for n in names)


def stats_report(samples: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Report lines for samples of one group: ``line`` per key, sorted by the caller.

    ``samples``: one row per sample with a series ``key``, a unique ``order``
    and a ``value``; keys are padded to the longest key.
    """
    stats = series_stats(samples, [key], order, value).withColumn("_group", F.lit(0))
    return report_lines(stats, ["_group"], F.col(key)).select("line")
