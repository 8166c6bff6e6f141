"""Road mesh: a regular grid whose cells hold the roads within one interval.

Building is one distributed job: each segment emits only the grid points of
its own capsule (cost follows road length, not area) that pass the exact
distance, worked out for whole columns of segments at once, and a group by cell
key gives the lookup table. A lookup is an equi-join of snapped points against
that table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import grid
from ..functions.geometry import segment_distances
from ..functions.units import PER_DEGREE_M
from .distance_join import COVER_EPS, spread_segments

CONFIG_COLUMNS = ["interval_m", "min_x", "min_y", "max_x", "max_y", "width", "height", "n_grid_points"]
VERSION_SCHEMA = "number long, folder string"


def mesh_config(roads: DataFrame, interval_m: float) -> DataFrame:
    """One row: road bounds widened by one interval, grid width/height and point count.

    ``roads`` carries per-road bounds ``min_x, min_y, max_x, max_y``.
    """
    i = F.lit(float(interval_m) / 100000.0)
    b = roads.agg(
        F.min("min_x").alias("bx0"), F.min("min_y").alias("by0"),
        F.max("max_x").alias("bx1"), F.max("max_y").alias("by1"),
    )
    w = b.select(
        F.lit(float(interval_m)).alias("interval_m"),
        (F.col("bx0") - i).alias("min_x"),
        (F.col("by0") - i).alias("min_y"),
        (F.col("bx1") + i).alias("max_x"),
        (F.col("by1") + i).alias("max_y"),
    )
    return w.select(
        "*",
        grid.grid_extent(F.col("min_x"), F.col("max_x"), i).alias("width"),
        grid.grid_extent(F.col("min_y"), F.col("max_y"), i).alias("height"),
    ).withColumn("n_grid_points", F.col("width").cast("long") * F.col("height").cast("long"))


def grid_points(config: DataFrame) -> DataFrame:
    """Every grid point of a config: ``gx, gy, x, y, cell_key``.

    Generated by ``spark.range`` over the point count, so the rows are
    distributed from the start; use coarse intervals for large extents.
    """
    c = config.first()
    spark = config.sparkSession
    height = int(c["height"])
    i = float(c["interval_m"]) / 100000.0
    ids = spark.range(0, int(c["n_grid_points"]))
    gx = F.floor(F.col("id") / F.lit(height)).cast("int")
    gy = (F.col("id") % F.lit(height)).cast("int")
    pts = ids.select(gx.alias("gx"), gy.alias("gy"))
    return pts.select(
        "gx",
        "gy",
        grid.grid_coordinate(F.col("gx"), F.lit(c["min_x"]), F.lit(i)).alias("x"),
        grid.grid_coordinate(F.col("gy"), F.lit(c["min_y"]), F.lit(i)).alias("y"),
        grid.cell_key(F.col("gx"), F.col("gy")).alias("cell_key"),
    )


def snap_points(points: DataFrame, config: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``gx, gy, cell_key, snap_x, snap_y``: the nearest grid point of each point.

    The one-row config is joined as a broadcast (its size is one row by construction).
    """
    cfg = config.select(
        F.col("min_x").alias("_mx"), F.col("min_y").alias("_my"), (F.col("interval_m") / 100000.0).alias("_i")
    )
    j = points.crossJoin(F.broadcast(cfg))
    gx = grid.nearest_index(F.col(x), F.col("_mx"), F.col("_i"))
    gy = grid.nearest_index(F.col(y), F.col("_my"), F.col("_i"))
    j = j.withColumn("gx", gx.cast("int")).withColumn("gy", gy.cast("int"))
    return j.select(
        *points.columns,
        "gx",
        "gy",
        grid.cell_key(F.col("gx"), F.col("gy")).alias("cell_key"),
        grid.grid_coordinate(F.col("gx"), F.col("_mx"), F.col("_i")).alias("snap_x"),
        grid.grid_coordinate(F.col("gy"), F.col("_my"), F.col("_i")).alias("snap_y"),
    )


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every whole number of the ranges ``first .. last``, and the place of its range."""
    n = np.maximum(last - first + 1, 0)
    place = np.repeat(np.arange(len(n)), n)
    return place, np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n) + first[place]


def cells_of_segments(interval_m: float, min_x: float, min_y: float, width: int, height: int) -> Callable[..., Column]:
    """A function of the columns ``x1, y1, x2, y2``: keys of the grid points within one interval of the segment.

    Whole columns of segments are worked on at once: first the grid columns that a segment reaches, in each
    the rows that its part there can reach, then the exact distance.
    """
    r = interval_m / 100000.0
    reach = r + COVER_EPS

    def cells(x1: pa.Array, y1: pa.Array, x2: pa.Array, y2: pa.Array) -> pa.Array:
        x1, y1, x2, y2 = (v.to_numpy(zero_copy_only=False) for v in (x1, y1, x2, y2))

        def near(lo, hi, start, size):
            first = np.maximum(np.ceil((lo - reach - start) / r).astype(np.int64), 0)
            return first, np.minimum(np.floor((hi + reach - start) / r).astype(np.int64), size - 1)

        low, high = np.minimum(x1, x2), np.maximum(x1, x2)
        seg, gx = _spans(*near(low, high, min_x, width))
        px, ax, ay, bx, by = min_x + gx * r, x1[seg], y1[seg], x2[seg], y2[seg]
        dx, steep = bx - ax, bx == ax
        slope = (by - ay) / np.where(steep, 1.0, dx)
        ends = [ay + (np.clip(px + side, low[seg], high[seg]) - ax) * slope for side in (-reach, reach)]
        bottom, top = np.minimum(ay, by), np.maximum(ay, by)
        y_lo = np.where(steep, bottom, np.maximum(np.minimum(*ends), bottom))
        y_hi = np.where(steep, top, np.minimum(np.maximum(*ends), top))
        column, gy = _spans(*near(y_lo, y_hi, min_y, height))
        seg, gx, px, py = seg[column], gx[column], px[column], min_y + gy * r
        kept = segment_distances(px, py, x1[seg], y1[seg], x2[seg], y2[seg]) * PER_DEGREE_M <= interval_m
        ends = np.concatenate([[0], np.cumsum(np.bincount(seg[kept], minlength=len(x1)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gx[kept] * grid.KEY_SHIFT + gy[kept], pa.int64()))

    return F.arrow_udf(cells, "array<bigint>")


def cover_candidates(segments: DataFrame, config: DataFrame) -> DataFrame:
    """(grid point, road) pairs within one interval, one row per segment that reaches it."""
    c = config.first()
    if c["min_x"] is None:  # no roads, so no grid
        return segments.sparkSession.createDataFrame([], "cell_key long, gx int, gy int, road_id long")
    cells = cells_of_segments(c["interval_m"], c["min_x"], c["min_y"], c["width"], c["height"])("x1", "y1", "x2", "y2")
    near = spread_segments(segments.select("road_id", "x1", "y1", "x2", "y2")).select("road_id", F.explode(cells).alias("cell_key"))
    return near.select("cell_key", grid.key_gx("cell_key").alias("gx"), grid.key_gy("cell_key").alias("gy"), "road_id")


def dense_candidates(segments: DataFrame, config: DataFrame, tile_m: float | None = None) -> DataFrame:
    """The same pairs by joining every grid point of the config against the roads.

    Cost follows the grid area; kept for small extents and as a check of the cover build.
    """
    from .distance_join import distance_join

    interval_m = float(config.first()["interval_m"])
    pts = grid_points(config)
    pairs = distance_join(pts, segments, interval_m, tile_m, point_id="cell_key", x="x", y="y")
    return pairs.select(
        "cell_key", grid.key_gx(F.col("cell_key")).alias("gx"), grid.key_gy(F.col("cell_key")).alias("gy"), "road_id"
    )


def mesh_cells(candidates: DataFrame) -> DataFrame:
    """One row per (cell, road): ``cell_key, gx, gy, road_id``."""
    return candidates.groupBy("cell_key", "road_id").agg(F.first("gx").alias("gx"), F.first("gy").alias("gy")).select(
        "cell_key", "gx", "gy", "road_id"
    )


def group_cells(candidates: DataFrame) -> DataFrame:
    """One row per non-empty cell: ``cell_key, n_roads, road_ids`` (ascending, distinct).

    A cell holds only the roads within one interval, so each group is small.
    """
    g = candidates.groupBy("cell_key").agg(F.sort_array(F.collect_set("road_id")).alias("road_ids"))
    return g.select("cell_key", F.size("road_ids").cast("int").alias("n_roads"), "road_ids")


def cells_of_points(snapped: DataFrame, cells: DataFrame) -> DataFrame:
    """The cells that hold a snapped point. If the points are few and held in memory, the mesh is filtered where it is read."""
    return cells.join(snapped.select("cell_key"), "cell_key", "left_semi")


def lookup(snapped: DataFrame, cells: DataFrame, keep: list[str]) -> DataFrame:
    """Left join of snapped points with the grouped mesh; absent cells give an empty set.

    The mesh can be far larger than the points, so it is merged with them in order instead of being held in memory.
    """
    j = snapped.select(*keep, "cell_key").join(cells.select("cell_key", "road_ids").hint("merge"), "cell_key", "left")
    ids = F.coalesce(F.col("road_ids"), F.array().cast("array<bigint>"))
    return j.select(*keep, "cell_key", F.size(ids).cast("int").alias("n_roads"), ids.alias("road_ids"))


def mesh_size(cells: DataFrame) -> DataFrame:
    return cells.agg(F.count(F.lit(1)).alias("n_cells"))


def mesh_stats(cells: DataFrame) -> DataFrame:
    """Histogram: cells per number of roads, ascending."""
    h = cells.groupBy(F.col("n_roads").alias("roads_per_cell")).agg(F.count(F.lit(1)).alias("n_cells"))
    return h.select(F.col("roads_per_cell").cast("int"), "n_cells").orderBy("roads_per_cell")


def mesh_stats_text(stats: DataFrame) -> DataFrame:
    """The one-line statistics text; the histogram has one row per distinct size, so it is small."""
    pairs = F.sort_array(F.collect_list(F.struct("roads_per_cell", "n_cells")))
    return stats.agg(
        F.concat(
            F.lit("count_distinct="),
            F.count(F.lit(1)).cast("string"),
            F.lit(", pointsCount->roadsMapped="),
            F.array_join(
                F.transform(
                    pairs,
                    lambda p: F.concat(F.lit("("), p["roads_per_cell"].cast("string"), F.lit(","),
                                       p["n_cells"].cast("string"), F.lit(")")),
                ),
                ",",
            ),
        ).alias("stats")
    )


def road_shapes(roads: DataFrame) -> DataFrame:
    """``road_id`` and a hash of its vertices, by which a stored mesh knows the roads that it was built from."""
    return roads.select("road_id", F.xxhash64("vertices").alias("shape"))


def save_mesh(cells: DataFrame, config: DataFrame, dictionary: DataFrame, path: str, shapes: DataFrame | None = None) -> None:
    """Write a new version of a mesh artefact, then make it the one that is loaded.

    A version has ``cells/`` (each file sorted by key), ``config/``, ``road_ids/`` and, for a mesh that is
    to be refreshed later, ``shapes/``. Its number is added to ``versions/`` last, so a write that
    stops midway leaves the old version in use, and readers of the old one keep their files.
    """
    number = (_newest_version(cells.sparkSession, path) or (0, ""))[0] + 1
    folder = f"version-{number}-{uuid.uuid4().hex}"
    cells.sortWithinPartitions("cell_key").write.parquet(f"{path}/{folder}/cells")
    config.coalesce(1).write.parquet(f"{path}/{folder}/config")
    dictionary.write.parquet(f"{path}/{folder}/road_ids")
    if shapes is not None:
        shapes.write.parquet(f"{path}/{folder}/shapes")
    made = cells.sparkSession.createDataFrame([(number, folder)], VERSION_SCHEMA)
    made.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _newest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = versions.agg(F.max(F.struct("number", "folder")).alias("newest")).first()
    return row.newest and tuple(row.newest)


def _loaded(spark: SparkSession, path: str, *parts: str) -> list[DataFrame]:
    version = _newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no mesh is stored at {path}")
    return [spark.read.parquet(f"{path}/{version[1]}/{part}") for part in parts]


def load_mesh(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the newest version of a mesh artefact: ``(cells, config, road_ids)``."""
    return tuple(_loaded(spark, path, "cells", "config", "road_ids"))


def load_shapes(spark: SparkSession, path: str) -> DataFrame:
    """The roads that the newest version of a mesh was built from: ``road_id, shape``."""
    return _loaded(spark, path, "shapes")[0]


def mesh_exists(spark: SparkSession, path: str) -> bool:
    """True when a whole version of the artefact is stored."""
    return _newest_version(spark, path) is not None
