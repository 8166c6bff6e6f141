"""Distance join of points against road segments.

Spark can not plan a distance predicate as anything but a nested loop, so the
join is rewritten as an equi-join on tile keys followed by an exact refine:

* every point gets the one tile that contains it;
* every segment is repeated for each tile its radius-wide capsule touches,
  clipping the y-range per tile column so long diagonal segments emit only
  the tiles along their path;
* tiles join on one 64-bit key; a bounding box test and the exact distance
  follow in the same stage;
* the minimum over the segments of a road gives one row per (point, road).

A point lies in exactly one tile and a segment meets a tile at most once, so
no pair is produced twice by the tiling itself. All pairs of a point are made
where its tile is, so grouping them with the tile as first key needs no shuffle:
only points and segments move, however many pairs they make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import segment_distance
from ..functions.units import METRE, PER_DEGREE_M

# Widening, in coordinate units, of every cover range so that rounding at a
# tile edge can never drop a candidate (the exact distance test follows).
COVER_EPS = 1e-9
KEY_SHIFT = 4294967296


def default_tile_m(radius_m: float) -> float:
    """Tile side in metres: a few radii, never below 50 m."""
    return max(4.0 * float(radius_m), 50.0)


def tile_key(tx: Column, ty: Column) -> Column:
    return tx.cast("long") * F.lit(KEY_SHIFT) + ty.cast("long")


def point_tile(x: Column, y: Column, tile: float) -> Column:
    return tile_key(F.floor(x / F.lit(tile)), F.floor(y / F.lit(tile)))


def _clipped_y_range(x_lo: Column, x_hi: Column) -> tuple[Column, Column]:
    """y-range of the segment part with x in ``[x_lo, x_hi]`` (columns x1..y2 in scope)."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    dx = x2 - x1
    slope = (y2 - y1) / F.when(dx == 0, F.lit(1.0)).otherwise(dx)
    ya = y1 + (x_lo - x1) * slope
    yb = y1 + (x_hi - x1) * slope
    seg_lo, seg_hi = F.least(y1, y2), F.greatest(y1, y2)
    lo = F.when(dx == 0, seg_lo).otherwise(F.greatest(F.least(ya, yb), seg_lo))
    hi = F.when(dx == 0, seg_hi).otherwise(F.least(F.greatest(ya, yb), seg_hi))
    return lo, hi


def spread_segments(segments: DataFrame) -> DataFrame:
    """Hash-spread segments over the shuffle partitions before they fan out.

    A segment row is small but becomes several tile or grid rows, so a file
    split of road lines would leave one task with all of its fan-out. Hashing
    on the road and the start vertex spreads even the segments of one long
    road, and is deterministic when a lost task is recomputed.
    """
    n = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return segments.repartition(n, "road_id", "x1", "y1")


def fanned_out(df: DataFrame) -> DataFrame:
    """Mark a join side made by exploding rows as a shuffled hash-join build side.

    Catalyst sizes an ``explode`` like its input, so a side that is many times
    larger than its source file could be picked for a broadcast from that
    estimate. The hint keeps such sides in a shuffle join; AQE still splits
    skewed partitions.
    """
    return df.hint("shuffle_hash")


def segment_tiles(segments: DataFrame, radius: float, tile: float) -> DataFrame:
    """Repeat each segment for every tile of side ``tile`` within ``radius`` of it.

    Adds ``_tile`` (packed key); all coordinates are in coordinate units.
    """
    r, t, eps = F.lit(radius), F.lit(tile), F.lit(COVER_EPS)
    xa, xb = F.least("x1", "x2"), F.greatest("x1", "x2")
    cols = segments.columns
    by_col = segments.select(
        *cols,
        F.explode(F.sequence(F.floor((xa - r - eps) / t), F.floor((xb + r + eps) / t))).alias("_tx"),
    )
    lo = F.greatest(xa, F.col("_tx") * t - r - eps)
    hi = F.least(xb, (F.col("_tx") + 1) * t + r + eps)
    y_lo, y_hi = _clipped_y_range(lo, hi)
    by_tile = by_col.select(
        *cols,
        "_tx",
        F.explode(F.sequence(F.floor((y_lo - r - eps) / t), F.floor((y_hi + r + eps) / t))).alias("_ty"),
    )
    return by_tile.select(*cols, tile_key(F.col("_tx"), F.col("_ty")).alias("_tile"))


def _within(x: str, y: str, radius: float, radius_m: float) -> tuple[Column, Column]:
    """Distance in metres of a point to a segment, and whether it is within the radius (boxes are compared first)."""
    r = F.lit(radius)
    px, py = F.col(x), F.col(y)
    in_box = (
        (px >= F.least("x1", "x2") - r)
        & (px <= F.greatest("x1", "x2") + r)
        & (py >= F.least("y1", "y2") - r)
        & (py <= F.greatest("y1", "y2") + r)
    )
    dist_m = segment_distance(px, py, F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")) * F.lit(PER_DEGREE_M)
    return dist_m, in_box & (dist_m <= F.lit(float(radius_m)))


def _refine(candidates: DataFrame, x: str, y: str, radius: float, radius_m: float, keys: list[str]) -> DataFrame:
    """The least distance within the radius for each value of ``keys``."""
    dist_m, near = _within(x, y, radius, radius_m)
    return candidates.where(near).select(*keys, dist_m.alias("dist_m")).groupBy(*keys).agg(F.min("dist_m").alias("dist_m"))


def _tiled_sides(points: DataFrame, segments: DataFrame, radius_m: float, tile_m: float | None, x: str, y: str) -> tuple[DataFrame, DataFrame]:
    """Points and segments with the key of their tiles."""
    tile = float(tile_m or default_tile_m(radius_m)) * METRE
    p = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("_tile", point_tile(F.col(x), F.col(y), tile))
    return p, fanned_out(segment_tiles(spread_segments(segments), float(radius_m) * METRE, tile))


def tiled_pairs(points: DataFrame, segments: DataFrame, radius_m: float, tile_m: float | None = None, x: str = "px", y: str = "py",
                point: tuple[str, ...] = ("point_id",), road: tuple[str, ...] = ("road_id",)) -> DataFrame:
    """The pairs of :func:`distance_join` where they are made: ``_tile``, the columns ``point`` and ``road``, ``dist_m``.

    ``point`` and ``road`` name the id and any other columns that the pairs are to carry. Grouping by ``_tile`` and
    the point's id needs no shuffle.
    """
    p, s = _tiled_sides(points.select(*point, x, y), segments.select(*road, "x1", "y1", "x2", "y2"), radius_m, tile_m, x, y)
    return _refine(p.join(s, "_tile"), x, y, float(radius_m) * METRE, radius_m, ["_tile", *point, *road])


def distance_join(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float,
    tile_m: float | None = None,
    point_id: str = "point_id",
    x: str = "px",
    y: str = "py",
) -> DataFrame:
    """All (point, road) pairs with planar distance at most ``radius_m`` (boundary included).

    ``points``: ``point_id, x, y``, each id at one position; ``segments``: ``road_id, x1, y1, x2, y2``.
    Returns ``point_id, road_id, dist_m``, the least distance over the road's segments.
    """
    return tiled_pairs(points, segments, radius_m, tile_m, x, y, (point_id,)).drop("_tile")


def points_near_roads(points: DataFrame, segments: DataFrame, radius_m: float, x: str = "px", y: str = "py",
                      near: bool = True) -> DataFrame:
    """Points with a road within ``radius_m``, or those without one. No pairs are made: one road near a point settles it."""
    p, s = _tiled_sides(points, segments.select("x1", "y1", "x2", "y2"), radius_m, None, x, y)
    p, s = p.alias("p"), s.alias("s")
    _, within = _within(x, y, float(radius_m) * METRE, radius_m)
    return p.join(s, (F.col("p._tile") == F.col("s._tile")) & within, "left_semi" if near else "left_anti").drop("_tile")


def distance_join_as_of(points: DataFrame, segments: DataFrame, radius_m: float, at: str, point_id: str = "point_id",
                        x: str = "px", y: str = "py") -> DataFrame:
    """All (point, road) pairs within ``radius_m`` at the time of the point.

    ``segments`` has in addition ``edit_id``, ``valid_from`` and ``valid_to``: a segment counts for points with
    ``valid_from <= at < valid_to``; null bounds are open. Of each road one state at most may hold at a time.
    Returns ``point_id, road_id, edit_id, dist_m``. Times are compared before any distance, in the tile join.
    """
    p = points.select(point_id, x, y, F.col(at).alias("_at"))
    columns = ["road_id", "edit_id", "valid_from", "valid_to", "x1", "y1", "x2", "y2"]
    p, s = _tiled_sides(p, segments.select(*columns), radius_m, None, x, y)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_at"))
    lasting = F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))
    keys = ["_tile", point_id, "road_id", "edit_id"]
    return _refine(p.join(s, "_tile").where(begun & lasting), x, y, float(radius_m) * METRE, radius_m, keys).drop("_tile")


def keyed_distance_join(points: DataFrame, segments: DataFrame, radius_m: float, point_id: str, x: str, y: str,
                        keys: tuple[str, ...] = ("_tile",)) -> DataFrame:
    """Join points and segments that already carry tile keys from any tiling; a point has one key."""
    near = points.join(fanned_out(segments), list(keys))
    return _refine(near, x, y, float(radius_m) * METRE, radius_m, [*keys, point_id, "road_id"]).drop(*keys)


def nested_loop_distance_join(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float,
    point_id: str = "point_id",
    x: str = "px",
    y: str = "py",
) -> DataFrame:
    """The same pairs by testing every point against every segment.

    Quadratic: a baseline and a brute-force check for small inputs only.
    """
    radius = float(radius_m) * METRE
    p = points.select(point_id, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = segments.select("road_id", "x1", "y1", "x2", "y2")
    return _refine(p.crossJoin(s), x, y, radius, radius_m, [point_id, "road_id"])
