"""Fix-to-road matching jobs built on the tiled distance join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geometry import explode_segments
from ..operators.distance_join import distance_join_as_of
from ..operators.nearest import nearest_roads
from ..session import fresh_path
from ..sources.edits import edited_road_lines, road_versions
from ..sources.regions import region_of, with_boxes
from ..sources.roads import clean_roads, road_segments
from ..sources.sql import CLEAN_FIXES_CTE, MATCH_PAIRS_CTE, PARSED_ROADS_CTE, with_ctes
from ..sources.tables import read_table
from . import common
from .common import DEFAULT_RADIUS_M, fixes_near_roads, match_pairs, pairs_in_tiles


def match_fixes_to_roads(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M,
                         tile_m: float | None = None, out: str | None = None) -> DataFrame:
    """Every (fix, road) pair within ``radius_m`` metres, with the distance in metres, written as a table at ``out``."""
    pairs = match_pairs(common.fixes(spark, data_dir), common.roads(spark, data_dir), radius_m, tile_m)
    return common.written(pairs, out or fresh_path(spark, "fix_road_pairs"))


def roads_per_fix_from_pairs(pairs: DataFrame) -> DataFrame:
    """One row per fix from pairs that carry their tile."""
    g = pairs.groupBy("_tile", "fix_id").agg(
        F.sort_array(F.collect_set("road_id")).alias("road_ids"),
        F.min(F.struct("dist_m", "road_id")).alias("nearest"),
    )
    return g.select(
        "fix_id",
        F.size("road_ids").cast("int").alias("n_roads"),
        "road_ids",
        F.col("nearest.road_id").alias("nearest_road_id"),
        F.col("nearest.dist_m").alias("nearest_dist_m"),
    )


def roads_per_fix(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per matched fix: the sorted set of roads within the radius, its size and the nearest road.

    A fix only has the roads of its neighbourhood, so each group is small.
    """
    return roads_per_fix_from_pairs(pairs_in_tiles(common.fixes(spark, data_dir), common.roads(spark, data_dir), radius_m))


def k_nearest_roads(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest roads of every clean fix, however far away: ``fix_id, rank, road_id, dist_m``."""
    fx = common.fixes(spark, data_dir).select("fix_id", "lon", "lat")
    return nearest_roads(fx, road_segments(common.roads(spark, data_dir)), k, point_id="fix_id", x="lon", y="lat")


def matched_fixes(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Clean fixes with at least one road within the radius (semi join)."""
    fx = common.fixes(spark, data_dir).select("fix_id", "device_id", "lon", "lat")
    return fixes_near_roads(fx, common.roads(spark, data_dir), radius_m).select("fix_id", "device_id")


def unmatched_fixes(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Clean fixes with no road within the radius (anti join): the off-road fixes."""
    fx = common.fixes(spark, data_dir).select("fix_id", "device_id", "lon", "lat")
    return fixes_near_roads(fx, common.roads(spark, data_dir), radius_m, near=False)


def match_counts(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """One row of run counts: fixes, roads, pairs, matched fixes, matched roads.

    Pairs are counted by road before any shuffle, and each fix counts with the first of its roads.
    """
    fx = common.fixes(spark, data_dir)
    rd = common.roads(spark, data_dir)
    pairs = pairs_in_tiles(fx, rd, radius_m)
    of_fix = pairs.groupBy("_tile", "fix_id").agg(F.collect_list("road_id").alias("road_ids"))
    by_road = of_fix.select(F.posexplode("road_ids").alias("place", "road_id")).groupBy("road_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count(F.when(F.col("place") == 0, 1)).alias("n_fixes")
    )
    n_fixes = fx.agg(F.count(F.lit(1)).alias("n_fixes"))
    n_roads = rd.agg(F.count(F.lit(1)).alias("n_roads"))
    p = by_road.agg(
        F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.sum("n_fixes"), F.lit(0)).alias("n_matched_fixes"),
        F.count("road_id").alias("n_matched_roads"),
    )
    return n_fixes.crossJoin(n_roads).crossJoin(p).select(
        F.lit(float(radius_m)).alias("radius_m"), "n_fixes", "n_roads", "n_pairs", "n_matched_fixes", "n_matched_roads"
    )


def fixes_per_road(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Road usage: distinct fixes and devices within the radius per road, with first and last time.

    The pairs carry the device and the time of the fix, and are counted by road and device before they are shuffled.
    """
    rd = common.roads(spark, data_dir)
    pairs = pairs_in_tiles(common.fixes(spark, data_dir), rd, radius_m, fix=("fix_id", "device_id", "recorded_at"))
    first, last = F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at")
    of_device = pairs.groupBy("road_id", "device_id").agg(F.count(F.lit(1)).alias("n"), first, last)
    usage = of_device.groupBy("road_id").agg(
        F.sum("n").alias("n_fixes"),
        F.count("device_id").alias("n_devices"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    j = rd.select("road_id", "fclass").join(usage, "road_id", "left")
    return j.select(
        "road_id",
        "fclass",
        F.coalesce("n_fixes", F.lit(0)).alias("n_fixes"),
        F.coalesce("n_devices", F.lit(0)).alias("n_devices"),
        "first_at",
        "last_at",
    )


def road_speed_profile(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Observed speed per road and UTC hour of day, from the fixes whose nearest road it is within the radius.

    Fixes without a usable speed (null, NaN or negative) are left out. The median is the lower one and exact: it is
    read off the running count of each speed, so the speeds of a busy road never gather in one place.
    """
    speed = F.col("speed_kmh") + F.lit(0.0)
    hour = F.pmod(F.floor(F.unix_micros("recorded_at") / F.lit(3600000000)), F.lit(24)).cast("int")
    fx = common.fixes(spark, data_dir).where(speed.isNotNull() & ~F.isnan(speed) & (speed >= 0))
    fx = fx.select("fix_id", "device_id", hour.alias("hour"), speed.alias("kmh"), "lon", "lat")
    of_fix = ("fix_id", "device_id", "hour", "kmh")
    pairs = pairs_in_tiles(fx, common.roads(spark, data_dir), radius_m, fix=of_fix)
    seen = pairs.groupBy("_tile", *of_fix).agg(F.min(F.struct("dist_m", "road_id")).alias("nearest"))
    seen = seen.select(F.col("nearest.road_id").alias("road_id"), "hour", "device_id", "kmh")
    totals = seen.groupBy("road_id", "hour").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("device_id").alias("n_devices"), F.avg("kmh").alias("mean_kmh")
    )
    speeds = seen.groupBy("road_id", "hour", "kmh").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy("road_id", "hour").orderBy("kmh").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.expr("(n_fixes + 1) div 2")
    ranked = speeds.withColumn("up_to", F.sum("n").over(up_to)).join(totals, ["road_id", "hour"])
    median = ranked.where((F.col("up_to") >= middle) & (F.col("up_to") - F.col("n") < middle))
    return median.select("road_id", "hour", "n_fixes", "n_devices", "mean_kmh", F.col("kmh").alias("median_kmh"))


def match_fixes_as_of(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (fix, road) pair within the radius on the road network as it stood when the fix was recorded.

    ``edit_id`` tells the edit behind that state of the road, null for the road as exported.
    """
    versions = clean_roads(road_versions(read_table(spark, data_dir, "road_lines"), read_table(spark, data_dir, "road_edits")))
    segments = explode_segments(versions, keep=["road_id", "edit_id", "valid_from", "valid_to"])
    fx = common.fixes(spark, data_dir).select("fix_id", "lon", "lat", "recorded_at")
    return distance_join_as_of(fx, segments, radius_m, "recorded_at", point_id="fix_id", x="lon", y="lat")


REGION_PAIRS = "fix_id long, road_id long, dist_m double, region_id long"


def match_fixes_by_region(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M, region_id: int | None = None,
                          out: str | None = None) -> DataFrame:
    """The exact match kept by the region of the road, and read back whole or for one region.

    The table at ``out`` has a folder for each region, with files from all tasks that matched fixes to its roads.
    """
    out = out or fresh_path(spark, "region_pairs")
    pairs = pairs_in_tiles(common.fixes(spark, data_dir), common.roads(spark, data_dir), radius_m, road=("road_id", "region_id"))
    pairs.drop("_tile").write.partitionBy("region_id").parquet(out)
    return region_pairs(spark, out, region_id)


def region_pairs(spark: SparkSession, table: str, region_id: int | None = None) -> DataFrame:
    """Pairs of a table written by :func:`match_fixes_by_region`; given a region, only its folder is read."""
    pairs = spark.read.schema(REGION_PAIRS).parquet(table).select("region_id", "fix_id", "road_id", "dist_m")
    return pairs if region_id is None else pairs.where(F.col("region_id") == region_id)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def _matched_flag(fx: DataFrame, roads: DataFrame, radius_m: float) -> DataFrame:
    matched = fixes_near_roads(fx.select("fix_id", "lon", "lat"), roads, radius_m).select("fix_id", F.lit(1).alias("_m"))
    return fx.join(matched, "fix_id", "left").withColumn("matched", F.coalesce("_m", F.lit(0))).drop("_m")


def device_match_rate(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per device and UTC day: clean fixes, matched fixes and their share.

    Partial aggregation keeps the busiest device cheap before the shuffle.
    """
    fx = common.fixes(spark, data_dir)
    flagged = _matched_flag(fx.select("fix_id", "device_id", "recorded_at", "lon", "lat"), common.roads(spark, data_dir), radius_m)
    g = flagged.groupBy("device_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"), F.sum("matched").cast("long").alias("n_matched")
    )
    return g.withColumn("match_share", F.col("n_matched") / F.col("n_fixes"))


def region_match_summary(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per extract region: roads, road length, fixes inside its box and how many matched."""
    reg = common.regions(spark, data_dir)
    fx = common.fixes(spark, data_dir)
    rd = common.roads(spark, data_dir)
    road_stats = rd.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_roads"), (F.sum("length_m") / 1000.0).alias("length_km")
    )
    flagged = _matched_flag(fx.select("fix_id", "lon", "lat"), rd, radius_m)
    fix_stats = (
        with_boxes(flagged, reg, "lon", "lat")
        .withColumn("region_id", region_of(F.col("boxes"), F.col("lon"), F.col("lat")))
        .where(F.col("region_id").isNotNull())
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("n_fixes"), F.sum("matched").cast("long").alias("n_matched"))
    )
    j = reg.select("region_id", "code").join(road_stats, "region_id", "left").join(fix_stats, "region_id", "left")
    return j.select(
        "region_id",
        "code",
        F.coalesce("n_roads", F.lit(0)).cast("long").alias("n_roads"),
        F.coalesce("length_km", F.lit(0.0)).alias("length_km"),
        F.coalesce("n_fixes", F.lit(0)).cast("long").alias("n_fixes"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
    )


def edited_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean roads after the change feed is applied (parsed and validated again)."""
    merged = edited_road_lines(read_table(spark, data_dir, "road_lines"), read_table(spark, data_dir, "road_edits"))
    return clean_roads(merged)


def rematch_after_edits(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Fixes whose set of matched roads changes once the road edits are applied."""
    fx = common.fixes(spark, data_dir)
    before = pairs_in_tiles(fx, common.roads(spark, data_dir), radius_m)
    after = pairs_in_tiles(fx, edited_roads(spark, data_dir), radius_m)
    b = before.groupBy("_tile", "fix_id").agg(F.sort_array(F.collect_set("road_id")).alias("before_ids"))
    a = after.groupBy("_tile", "fix_id").agg(F.sort_array(F.collect_set("road_id")).alias("after_ids"))
    empty = F.array().cast("array<bigint>")
    j = b.drop("_tile").join(a.drop("_tile"), "fix_id", "full_outer").select(
        "fix_id",
        F.coalesce("before_ids", empty).alias("before_ids"),
        F.coalesce("after_ids", empty).alias("after_ids"),
    )
    return j.where(F.col("before_ids") != F.col("after_ids"))


# Reference SQL (DuckDB) for the jobs above at the default radius of 10 m.
_MATCH = with_ctes(PARSED_ROADS_CTE, CLEAN_FIXES_CTE, MATCH_PAIRS_CTE)

MATCH_FIXES_TO_ROADS_SQL = _MATCH + "select fix_id, road_id, dist_m from match_pairs"

ROADS_PER_FIX_SQL = _MATCH + """
select fix_id, count(*)::integer as n_roads, list_sort(list(road_id)) as road_ids,
  first(road_id order by dist_m, road_id) as nearest_road_id, min(dist_m) as nearest_dist_m
from match_pairs group by fix_id
"""

MATCHED_FIXES_SQL = _MATCH + """
select fix_id, device_id from clean_fixes where fix_id in (select fix_id from match_pairs)
"""

UNMATCHED_FIXES_SQL = _MATCH + """
select fix_id, device_id, lon, lat from clean_fixes where fix_id not in (select fix_id from match_pairs)
"""

MATCH_COUNTS_SQL = _MATCH + """
select 10e0 as radius_m, (select count(*) from clean_fixes) as n_fixes, (select count(*) from clean_roads) as n_roads,
  (select count(*) from match_pairs) as n_pairs, (select count(distinct fix_id) from match_pairs) as n_matched_fixes,
  (select count(distinct road_id) from match_pairs) as n_matched_roads
"""

FIXES_PER_ROAD_SQL = _MATCH + """
select r.road_id, r.fclass, count(distinct h.fix_id) as n_fixes, count(distinct h.device_id) as n_devices,
  min(h.recorded_at) as first_at, max(h.recorded_at) as last_at
from clean_roads r left join (
  select p.road_id, p.fix_id, f.device_id, f.recorded_at from match_pairs p join clean_fixes f using (fix_id)
) h on h.road_id = r.road_id
group by r.road_id, r.fclass
"""

DEVICE_MATCH_RATE_SQL = _MATCH + """
select device_id, (date '1970-01-01' + (epoch_us(recorded_at) // 86400000000)::integer) as day,
  count(*) as n_fixes, count(m.fix_id) as n_matched, count(m.fix_id) / count(*) as match_share
from clean_fixes f left join (select distinct fix_id from match_pairs) m using (fix_id)
group by 1, 2
"""

REGION_MATCH_SUMMARY_SQL = _MATCH + """
select r.region_id, r.code,
  coalesce((select count(*) from clean_roads c where c.region_id = r.region_id), 0) as n_roads,
  coalesce((select sum(length_m) / 1000e0 from clean_roads c where c.region_id = r.region_id), 0) as length_km,
  (select count(*) from clean_fixes f where f.lon >= r.min_x and f.lon < r.max_x
     and f.lat >= r.min_y and f.lat < r.max_y) as n_fixes,
  (select count(*) from clean_fixes f where f.lon >= r.min_x and f.lon < r.max_x
     and f.lat >= r.min_y and f.lat < r.max_y and f.fix_id in (select fix_id from match_pairs)) as n_matched
from road_regions r
"""
