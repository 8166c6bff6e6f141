"""Fix ingest outputs and fix reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.units import east, north
from ..session import fresh_path
from ..sources import fixes as fix_source
from ..sources.sql import CLEAN_FIXES_CTE, with_ctes
from ..sources.tables import read_table
from . import common


def gps_fixes_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per distinct fix id with a usable position.

    Writes ``fixes``, the clean fixes and the quarantine by ``status``, and ``counts``, copies
    removed among them, below ``out_dir``.
    """
    out_dir = out_dir or fresh_path(spark, "fix_ingest")
    fixes, regions = read_table(spark, data_dir, "gps_fixes"), common.regions(spark, data_dir)
    common.written(fix_source.ingest_gps_fixes(fixes, regions, f"{out_dir}/fixes"), f"{out_dir}/counts")
    clean = spark.read.parquet(f"{out_dir}/fixes").where(F.col("status") == "clean")
    return clean.select(*fix_source.FIX_COLUMNS)


def gps_fix_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes whose position can not be used, with the first failing check."""
    return fix_source.fix_rejects(read_table(spark, data_dir, "gps_fixes"), read_table(spark, data_dir, "road_regions"))


def compass_shift_fixes(spark: SparkSession, data_dir: str, east_m: float = 0.0, north_m: float = 0.0) -> DataFrame:
    """Clean fixes shifted by a calibration offset in metres east and north."""
    fx = common.fixes(spark, data_dir)
    return fx.select("fix_id", east("lon", float(east_m)).alias("lon"), north("lat", float(north_m)).alias("lat"))


def tile_fix_counts(spark: SparkSession, data_dir: str, tile_m: float = 100.0) -> DataFrame:
    """Fixes and devices per square tile of ``tile_m`` metres: the density and skew report."""
    fx = common.fixes(spark, data_dir)
    t = F.lit(float(tile_m))
    tiles = fx.select(
        F.floor(F.col("lon") * F.lit(100000.0) / t).alias("tx"),
        F.floor(F.col("lat") * F.lit(100000.0) / t).alias("ty"),
        "device_id",
    )
    return tiles.groupBy("tx", "ty").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("device_id").alias("n_devices")
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the raw tables.
GPS_FIXES_CLEAN_SQL = with_ctes(CLEAN_FIXES_CTE) + """
select fix_id, device_id, recorded_at, received_at, lon, lat, accuracy_m, speed_kmh, heading_deg, provider
from clean_fixes
"""

GPS_FIX_REJECTS_SQL = with_ctes(CLEAN_FIXES_CTE) + """
select fix_id, device_id, reason from fix_classified where reason is not null
"""

COMPASS_SHIFT_FIXES_SQL = with_ctes(CLEAN_FIXES_CTE) + """
select fix_id, lon + 0e0 * 0.00001e0 as lon, lat + 0e0 * 0.00001e0 as lat from clean_fixes
"""

TILE_FIX_COUNTS_SQL = with_ctes(CLEAN_FIXES_CTE) + """
select floor(lon * 100000e0 / 100e0)::bigint as tx, floor(lat * 100000e0 / 100e0)::bigint as ty,
  count(*) as n_fixes, count(distinct device_id) as n_devices
from clean_fixes group by 1, 2
"""
