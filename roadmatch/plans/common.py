"""Shared inputs of the jobs: clean roads, clean fixes, segments and the exact match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.geometry import explode_segments
from ..operators.distance_join import distance_join, points_near_roads, tiled_pairs
from ..sources.fixes import read_clean_fixes
from ..sources.roads import read_clean_roads, road_segments
from ..sources.tables import read_table

DEFAULT_RADIUS_M = 10.0
DEFAULT_INTERVAL_M = 10.0


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_roads(spark, data_dir)


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_fixes(spark, data_dir)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_regions")


def match_pairs(clean_fixes: DataFrame, clean_roads: DataFrame, radius_m: float, tile_m: float | None = None) -> DataFrame:
    """Exact (fix, road) pairs within ``radius_m``: ``fix_id, road_id, dist_m``."""
    return distance_join(
        clean_fixes.select("fix_id", "lon", "lat"),
        road_segments(clean_roads),
        radius_m,
        tile_m,
        point_id="fix_id",
        x="lon",
        y="lat",
    )


def pairs_in_tiles(clean_fixes: DataFrame, clean_roads: DataFrame, radius_m: float, fix: tuple[str, ...] = ("fix_id",),
                   road: tuple[str, ...] = ("road_id",)) -> DataFrame:
    """The pairs of :func:`match_pairs` with ``_tile`` and further columns of the fix and the road.

    All pairs of a fix are in one tile, so they group by ``_tile`` and ``fix_id`` without a shuffle.
    """
    segments = explode_segments(clean_roads, keep=list(road))
    return tiled_pairs(clean_fixes, segments, radius_m, x="lon", y="lat", point=fix, road=road)


def fixes_near_roads(clean_fixes: DataFrame, clean_roads: DataFrame, radius_m: float, near: bool = True) -> DataFrame:
    """Fixes with a road within ``radius_m``, or those without one."""
    return points_near_roads(clean_fixes, road_segments(clean_roads), radius_m, "lon", "lat", near)
