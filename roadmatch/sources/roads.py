"""Road line ingest: geometry text to vertex arrays, with a quarantine.

Every raw row ends in exactly one of two outputs: the clean roads (two or more
parsed vertices) or the rejects with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import (
    explode_segments,
    planar_length,
    segment_length_m,
    vertex_bounds,
    with_vertices,
)
from ..functions.units import PER_DEGREE_M
from .tables import read_table

CLEAN_COLUMNS = [
    "road_id", "name", "fclass", "region_id", "n_vertices", "length_m",
    "min_x", "min_y", "max_x", "max_y",
]


def parse_roads(roads: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Add ``reject_reason`` (null when usable) and ``vertices`` to raw road rows."""
    return with_vertices(roads, wkt)


def _with_measures(parsed: DataFrame) -> DataFrame:
    b = vertex_bounds(F.col("vertices"))
    return parsed.select(
        "*",
        F.size("vertices").cast("int").alias("n_vertices"),
        (planar_length(F.col("vertices")) * F.lit(PER_DEGREE_M)).alias("length_m"),
        *[v.alias(k) for k, v in b.items()],
    )


def clean_roads(roads: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Usable roads with their vertex array, size, planar length in metres and bounds.

    All input columns are kept (``wkt`` included), so attribute columns travel along.
    """
    parsed = parse_roads(roads, wkt).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return _with_measures(parsed)


def road_rejects(roads: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Rows whose geometry can not be used: ``road_id, reason, wkt``."""
    parsed = parse_roads(roads, wkt).where(F.col("reject_reason").isNotNull())
    return parsed.select("road_id", F.col("reject_reason").alias("reason"), F.col(wkt).alias("wkt"))


def road_segments(clean: DataFrame) -> DataFrame:
    """Consecutive vertex pairs of clean roads with planar length in metres."""
    seg = explode_segments(clean, keep=["road_id"])
    return seg.withColumn("len_m", segment_length_m())


def read_clean_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean roads straight from the raw ``road_lines`` table of a data folder."""
    return clean_roads(read_table(spark, data_dir, "road_lines"))


def ingest_road_lines(roads: DataFrame, out_dir: str) -> DataFrame:
    """Write clean roads (with vertex arrays) and the quarantine in one pass.

    Layout: ``<out_dir>/status=clean`` and ``<out_dir>/status=rejected``.
    Returns one row of counts: read, kept, rejected.
    """
    parsed = _with_measures(parse_roads(roads))
    status = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = roads.sparkSession.read.parquet(out_dir)
    return written.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count(F.when(F.col("status") == "clean", 1)).alias("n_kept"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"),
    )


def read_ingested_roads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean roads written by :func:`ingest_road_lines` (partition pruning on ``status``)."""
    return spark.read.parquet(out_dir).where(F.col("status") == "clean").drop("status", "reject_reason")


def read_ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(out_dir).where(F.col("status") == "rejected")
    return df.select("road_id", F.col("reject_reason").alias("reason"), "wkt")
