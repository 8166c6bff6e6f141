"""Road ingest outputs and road network reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_name
from ..session import fresh_path
from ..sources import roads as road_source
from ..sources.sql import CLEAN_FIXES_CTE, PARSED_ROADS_CTE, with_ctes
from ..sources.tables import read_table
from . import common


def road_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per usable road line with its size, length and bounds.

    Writes ``roads``, the clean roads with their vertices and the quarantine by ``status``, and
    ``counts`` of rows read, kept and rejected below ``out_dir``.
    """
    out_dir = out_dir or fresh_path(spark, "road_ingest")
    common.written(road_source.ingest_road_lines(read_table(spark, data_dir, "road_lines"), f"{out_dir}/roads"), f"{out_dir}/counts")
    return road_source.read_ingested_roads(spark, f"{out_dir}/roads").select(*road_source.CLEAN_COLUMNS)


def road_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road lines whose geometry can not be used, with the first reason that applies."""
    return road_source.road_rejects(read_table(spark, data_dir, "road_lines"))


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive vertex pairs of every clean road: the scan unit of joins and mesh builds."""
    return road_source.road_segments(common.roads(spark, data_dir)).select(
        "road_id", "seq", "x1", "y1", "x2", "y2", "len_m"
    )


def road_bounds_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract region: count and bounds of its clean roads and how many leave its box."""
    reg = common.regions(spark, data_dir)
    box = reg.select(
        "region_id", F.col("min_x").alias("rx0"), F.col("min_y").alias("ry0"),
        F.col("max_x").alias("rx1"), F.col("max_y").alias("ry1"),
    )
    rd = common.roads(spark, data_dir).select("road_id", "region_id", "min_x", "min_y", "max_x", "max_y")
    j = rd.join(box, "region_id", "left")
    outside = (
        (F.col("min_x") < F.col("rx0")) | (F.col("max_x") > F.col("rx1"))
        | (F.col("min_y") < F.col("ry0")) | (F.col("max_y") > F.col("ry1"))
    )
    g = j.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_roads"),
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
        F.count(F.when(outside, 1)).alias("n_outside"),
    )
    out = reg.select("region_id").join(g, "region_id", "left")
    return out.select(
        "region_id",
        F.coalesce("n_roads", F.lit(0)).cast("long").alias("n_roads"),
        "min_x", "min_y", "max_x", "max_y",
        F.coalesce("n_outside", F.lit(0)).cast("long").alias("n_outside"),
    )


def street_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road lines grouped into streets by cleaned name: lines, spelling variants, length.

    Raw names are aggregated first, so the name cleaning runs once per distinct name.
    """
    rd = common.roads(spark, data_dir).where(F.col("name").isNotNull())
    raw = rd.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.sum("length_m").alias("len_m"))
    cleaned = raw.withColumn("street", clean_name(F.col("name"))).where(F.col("street") != "")
    g = cleaned.groupBy("street").agg(
        F.sum("n").cast("long").alias("n_roads"),
        F.count(F.lit(1)).cast("int").alias("n_variants"),
        (F.sum("len_m") / 1000.0).alias("length_km"),
    )
    return g


def road_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network length per road class in kilometres, with road counts and mean length."""
    rd = common.roads(spark, data_dir)
    return rd.groupBy("fclass").agg(
        F.count(F.lit(1)).alias("n_roads"),
        (F.sum("length_m") / 1000.0).alias("length_km"),
        F.avg("length_m").alias("mean_m"),
    )


def geometry_key(vertices: F.Column) -> F.Column:
    """Vertex list with x and y only, the identity of a road geometry."""
    return F.transform(vertices, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))


def duplicate_road_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of roads carrying the same vertex list under different ids."""
    rd = common.roads(spark, data_dir).select("road_id", "name", geometry_key(F.col("vertices")).alias("geom"))
    g = rd.groupBy("geom").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("road_id")).alias("road_ids"),
        F.count("name").alias("n_named"),
        F.min("name").alias("name_lo"),
        F.max("name").alias("name_hi"),
    )
    return g.where(F.col("n") >= 2).select(
        F.col("road_ids")[0].alias("first_road_id"),
        F.col("n").cast("int").alias("n_roads"),
        "road_ids",
        ((F.col("n_named") == F.col("n")) & (F.col("name_lo") == F.col("name_hi"))).alias("same_name"),
    )


def distinct_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads and fixes counted with and without duplicate geometries."""
    rd = common.roads(spark, data_dir)
    fx = common.fixes(spark, data_dir)
    r = rd.agg(
        F.count(F.lit(1)).alias("n_roads"),
        F.countDistinct(geometry_key(F.col("vertices"))).alias("n_distinct_roads"),
    )
    f = fx.agg(F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("lon", "lat").alias("n_distinct_positions"))
    return r.crossJoin(f)


def first_vertices(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` vertices of every clean road, flattened."""
    rd = common.roads(spark, data_dir)
    e = rd.select("road_id", F.posexplode(F.slice("vertices", 1, int(n))).alias("seq", "v"))
    return e.select("road_id", F.col("seq").cast("int").alias("seq"), F.col("v.x").alias("x"), F.col("v.y").alias("y"))


def dataset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and count of the clean roads and of the clean fixes, one pass each."""
    rd = common.roads(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
    )
    fx = common.fixes(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lon").alias("min_x"), F.min("lat").alias("min_y"),
        F.max("lon").alias("max_x"), F.max("lat").alias("max_y"),
    )
    return rd.select(F.lit("roads").alias("dataset"), "*").unionByName(fx.select(F.lit("fixes").alias("dataset"), "*"))


# Reference SQL (DuckDB) for the jobs above, over views named after the raw tables.
ROAD_LINES_INGEST_SQL = with_ctes(PARSED_ROADS_CTE) + """
select road_id, name, fclass, region_id, n_vertices, length_m, min_x, min_y, max_x, max_y from clean_roads
"""

ROAD_INGEST_REJECTS_SQL = with_ctes(PARSED_ROADS_CTE) + """
select road_id, reason, wkt from road_parsed where reason is not null
"""

ROAD_SEGMENTS_SQL = with_ctes(PARSED_ROADS_CTE) + """
select road_id, seq, x1, y1, x2, y2, sqrt((x2-x1)*(x2-x1)+(y2-y1)*(y2-y1)) * 100000e0 as len_m from road_segs
"""

ROAD_LENGTH_BY_CLASS_SQL = with_ctes(PARSED_ROADS_CTE) + """
select fclass, count(*) as n_roads, sum(length_m) / 1000e0 as length_km, avg(length_m) as mean_m
from clean_roads group by fclass
"""

ROAD_BOUNDS_BY_REGION_SQL = with_ctes(PARSED_ROADS_CTE) + """
select r.region_id, count(c.road_id) as n_roads,
  min(c.min_x) as min_x, min(c.min_y) as min_y, max(c.max_x) as max_x, max(c.max_y) as max_y,
  count(case when c.min_x < r.min_x or c.max_x > r.max_x or c.min_y < r.min_y or c.max_y > r.max_y then 1 end)
    as n_outside
from road_regions r left join clean_roads c on c.region_id = r.region_id
group by r.region_id
"""

FIRST_VERTICES_SQL = with_ctes(PARSED_ROADS_CTE) + """
select road_id, 0 as seq, xs[1] as x, ys[1] as y from clean_roads
"""

DUPLICATE_ROAD_GEOMETRIES_SQL = with_ctes(PARSED_ROADS_CTE) + """
select min(road_id) as first_road_id, count(*)::integer as n_roads, list_sort(list(road_id)) as road_ids,
  (count(name) = count(*) and min(name) = max(name)) as same_name
from clean_roads group by xs, ys having count(*) >= 2
"""

DISTINCT_GEOMETRIES_SQL = with_ctes(PARSED_ROADS_CTE, CLEAN_FIXES_CTE) + """
select (select count(*) from clean_roads) as n_roads,
  (select count(*) from (select distinct xs, ys from clean_roads)) as n_distinct_roads,
  (select count(*) from clean_fixes) as n_fixes,
  (select count(*) from (select distinct lon, lat from clean_fixes)) as n_distinct_positions
"""

DATASET_BOUNDS_SQL = with_ctes(PARSED_ROADS_CTE, CLEAN_FIXES_CTE) + """
select 'roads' as dataset, count(*) as n, min(min_x) as min_x, min(min_y) as min_y, max(max_x) as max_x,
  max(max_y) as max_y from clean_roads
union all
select 'fixes', count(*), min(lon), min(lat), max(lon), max(lat) from clean_fixes
"""
