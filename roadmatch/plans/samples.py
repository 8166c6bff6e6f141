"""Benchmark inputs: seeded road samples and synthetic noisy GPS points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import noisy_points, sample_by_key, sample_wanted
from ..session import artefact_path, source_name
from . import common
from .road_reports import geometry_key

DEFAULT_SEED = 13
# Added to the seed when roads are drawn for points, so that the draw isn't that of the road sample.
POINT_DRAW = 1_000_003
# Share of all roads kept by the preparation job: 100,000 of 265,000.
PREPARE_ROAD_FRACTION = 100000 / 265000


def roads_for_points(roads: DataFrame, n_points: int, per_road: int, seed: int) -> DataFrame:
    """A sample of roads to take ``n_points`` from, drawn apart from any road sample of the same seed."""
    n_roads = -(-int(n_points) // max(int(per_road), 1))
    return sample_wanted(roads, "road_id", n_roads, seed + POINT_DRAW)


def sample_road_rows(roads: DataFrame, n_wanted: int, seed: int) -> DataFrame:
    return sample_wanted(roads, "road_id", n_wanted, seed)


def sample_roads(spark: SparkSession, data_dir: str, n_wanted: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of about ``n_wanted`` clean roads (all roads if ``n_wanted <= 0``)."""
    return sample_road_rows(common.roads(spark, data_dir), n_wanted, seed).select("road_id", "n_vertices")


def points_from_roads(roads: DataFrame, per_road: int, conf95_m: float, seed: int) -> DataFrame:
    """First ``per_road`` vertices of each road plus Gaussian noise: ``point_id, road_id, seq, px, py``."""
    v = roads.select("road_id", F.posexplode(F.slice("vertices", 1, int(per_road))).alias("seq", "v"))
    v = v.select("road_id", F.col("seq").cast("int").alias("seq"), F.col("v.x").alias("x"), F.col("v.y").alias("y"))
    p = noisy_points(v, conf95_m, seed, ["road_id", "seq"])
    pid = F.col("road_id") * F.lit(int(per_road)) + F.col("seq")
    return p.select(pid.alias("point_id"), "road_id", "seq", "px", "py")


def sample_gps_points(spark: SparkSession, data_dir: str, n_points: int = 1000, per_road: int = 1,
                      conf95_m: float = 1.96, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic noisy GPS points from the first vertices of sampled roads."""
    picked = roads_for_points(common.roads(spark, data_dir), n_points, per_road, seed)
    return points_from_roads(picked, per_road, conf95_m, seed)


def _write_unless_present(df: DataFrame, path: str) -> None:
    df.write.mode("ignore").parquet(path)


def prepare_samples(spark: SparkSession, data_dir: str, road_fraction: float = PREPARE_ROAD_FRACTION,
                    n_points: int = 1000, per_road: int = 1, conf95_m: float = 1.96,
                    seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Write a road sample and points made from it unless present, read both back, count.

    Existing outputs are reused as they are; the points are drawn from the
    stored road sample, not from all roads.
    """
    out = out or artefact_path(
        spark, "samples", source_name(data_dir),
        f"fraction={road_fraction:.6f}", f"points={n_points}", f"per_road={per_road}",
        f"conf95={conf95_m:g}", f"seed={seed}",
    )
    roads = common.roads(spark, data_dir).select("road_id", "vertices", "n_vertices")
    _write_unless_present(sample_by_key(roads, "road_id", min(1.0, float(road_fraction)), seed), f"{out}/roads")
    stored_roads = spark.read.parquet(f"{out}/roads")
    picked = roads_for_points(stored_roads, n_points, per_road, seed)
    _write_unless_present(points_from_roads(picked, per_road, conf95_m, seed), f"{out}/points")
    r = spark.read.parquet(f"{out}/roads").agg(
        F.count(F.lit(1)).alias("n_roads"), F.countDistinct(geometry_key(F.col("vertices"))).alias("n_distinct_roads")
    )
    p = spark.read.parquet(f"{out}/points").agg(
        F.count(F.lit(1)).alias("n_points"), F.countDistinct("px", "py").alias("n_distinct_points")
    )
    return r.crossJoin(p).select("n_roads", "n_points", "n_distinct_roads", "n_distinct_points")
