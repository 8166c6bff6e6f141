"""Streaming timing statistics, kept current per micro-batch.

The state is one row per series: moments of all samples (count, mean, sum of
squared deviations, min, max), the two samples with the smallest log line, and
moments of the remaining samples. A batch contributes partial moments computed
by Spark aggregates; merging uses the parallel update of mean and squared
deviations, so no series is ever gathered in one place. Samples pushed out of
the first two by an earlier line join the remaining moments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.timing import STAT_COLUMNS
from ..session import artefact_path, source_name
from ..sources import run_log as log_source
from ..sources.tables import table_path
from .common import batch_path, latest_batch, read_stream, run_until_drained

KEY = log_source.STAT_KEY
MOMENTS = ["n", "mean", "m2"]


def _combine(a: str, b: str, out: str) -> list[Column]:
    """Parallel merge of moments ``{a}_n, {a}_mean, {a}_m2`` and the same of ``b``."""
    na, ma, qa = (F.coalesce(F.col(f"{a}_{x}"), F.lit(0.0 if x != "n" else 0)) for x in MOMENTS)
    nb, mb, qb = (F.coalesce(F.col(f"{b}_{x}"), F.lit(0.0 if x != "n" else 0)) for x in MOMENTS)
    n = na + nb
    delta = mb - ma
    safe_n = F.when(n == 0, F.lit(1)).otherwise(n)
    mean = F.when(n == 0, F.lit(None).cast("double")).otherwise(ma + delta * nb / safe_n)
    m2 = F.when(n == 0, F.lit(None).cast("double")).otherwise(qa + qb + delta * delta * na * nb / safe_n)
    return [n.cast("long").alias(f"{out}_n"), mean.alias(f"{out}_mean"), m2.alias(f"{out}_m2")]


def _moments(df: DataFrame, prefix: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.avg("seconds").alias(f"{prefix}_mean"),
        (F.var_pop("seconds") * F.count(F.lit(1))).alias(f"{prefix}_m2"),
    ]


def _on(key: list[str], a: DataFrame, b: DataFrame) -> Column:
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in key])


def batch_partials(timings: DataFrame) -> DataFrame:
    """Per series of one batch: moments, min, max, two first samples, moments of the rest."""
    w = Window.partitionBy(*KEY).orderBy("log_line")
    first2 = timings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    heads = first2.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("log_line", "seconds"))).alias("b_first"))
    rest = timings.join(first2.select("log_line"), "log_line", "left_anti")
    rest_m = rest.groupBy(*KEY).agg(*_moments(rest, "br"))
    all_m = timings.groupBy(*KEY).agg(*_moments(timings, "ba"), F.min("seconds").alias("b_min"), F.max("seconds").alias("b_max"))
    j = all_m.join(heads, _on(KEY, all_m, heads)).select(*[all_m[k] for k in KEY], *[c for c in all_m.columns if c not in KEY], "b_first")
    j2 = j.join(rest_m, _on(KEY, j, rest_m), "left").select(
        *[j[k] for k in KEY], *[c for c in j.columns if c not in KEY], "br_n", "br_mean", "br_m2"
    )
    return j2


def merge_state(state: DataFrame, partial: DataFrame) -> DataFrame:
    """New state from the previous state and one batch's partials (full outer join on the series)."""
    j = state.join(partial, _on(KEY, state, partial), "full_outer")
    key_cols = [F.coalesce(state[k], partial[k]).alias(k) for k in KEY]
    empty = F.array().cast("array<struct<log_line:bigint,seconds:double>>")
    cands = F.array_sort(F.concat(F.coalesce(F.col("s_first"), empty), F.coalesce(F.col("b_first"), empty)))
    merged = j.select(
        *key_cols,
        *_combine("s", "ba", "s"),
        F.least("s_min", "b_min").alias("s_min"),
        F.greatest("s_max", "b_max").alias("s_max"),
        F.slice(cands, 1, 2).alias("s_first"),
        F.slice(cands, 3, 4).alias("_evicted"),
        *[F.col(c) for c in ["r_n", "r_mean", "r_m2", "br_n", "br_mean", "br_m2"]],
    )
    merged = merged.select("*", *_combine("r", "br", "t"))
    # Add the evicted samples (at most two) one by one to the remaining moments.
    start = F.struct(
        F.col("t_n").cast("double").alias("n"), F.coalesce("t_mean", F.lit(0.0)).alias("mean"),
        F.coalesce("t_m2", F.lit(0.0)).alias("m2"),
    )

    def add(acc, s):
        n = acc["n"] + 1
        delta = s["seconds"] - acc["mean"]
        mean = acc["mean"] + delta / n
        return F.struct(n.alias("n"), mean.alias("mean"), (acc["m2"] + delta * (s["seconds"] - mean)).alias("m2"))

    rest = F.aggregate(F.col("_evicted"), start, add)
    return merged.select(
        *KEY, "s_n", "s_mean", "s_m2", "s_min", "s_max", "s_first",
        rest["n"].cast("long").alias("r_n"),
        F.when(rest["n"] > 0, rest["mean"]).alias("r_mean"),
        F.when(rest["n"] > 0, rest["m2"]).alias("r_m2"),
    )



def _empty_state(spark: SparkSession, timings_schema: StructType) -> DataFrame:
    fields = {f.name: f.dataType.simpleString() for f in timings_schema.fields}
    ddl = ", ".join(f"{k} {fields[k]}" for k in KEY) + (
        ", s_n bigint, s_mean double, s_m2 double, s_min double, s_max double, "
        "s_first array<struct<log_line:bigint,seconds:double>>, r_n bigint, r_mean double, r_m2 double"
    )
    return spark.createDataFrame([], ddl)


def write_stats_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    timings = log_source.timing_rows(batch)
    empty = _empty_state(spark, timings.schema)
    state = latest_batch(spark, f"{out_dir}/state", empty.schema, before=batch_id)
    state = state.select(*empty.columns) if state.columns else empty
    new_state = merge_state(state, batch_partials(timings))
    new_state.write.mode("overwrite").parquet(batch_path(f"{out_dir}/state", batch_id))


def stats_from_state(state: DataFrame) -> DataFrame:
    """Statistics rows of a state, in the batch statistics' shape."""
    return state.select(
        *KEY,
        F.when(F.col("r_n") > 0, F.col("r_mean")).alias("mean_gt2"),
        F.when(F.col("r_n") > 0, F.sqrt(F.greatest(F.col("r_m2"), F.lit(0.0)) / F.col("r_n"))).alias("std_gt2"),
        F.col("s_mean").alias("mean"),
        F.sqrt(F.greatest(F.col("s_m2"), F.lit(0.0)) / F.col("s_n")).alias("std"),
        F.col("s_min").alias("min"),
        F.col("s_max").alias("max"),
        F.col("s_n").alias("n"),
    ).select(*KEY, *STAT_COLUMNS)


def stream_timing_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over every log file present at ``source``; return the current statistics."""
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(lambda df, bid: write_stats_batch(df, bid, out_dir)), checkpoint)
    sample = log_source.timing_rows(spark.read.parquet(source).limit(0))
    empty = _empty_state(spark, sample.schema)
    state = latest_batch(spark, f"{out_dir}/state", empty.schema)
    return stats_from_state(state.select(*empty.columns) if state.columns else empty)


def timing_stats_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Timing statistics kept current while result lines arrive as a stream."""
    out_dir = out_dir or artefact_path(spark, "stream", "timing", source_name(data_dir))
    return stream_timing_stats(spark, table_path(data_dir, "run_log"), f"{out_dir}/table", f"{out_dir}/checkpoint")
