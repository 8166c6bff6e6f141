"""Which extract regions a position lies in, by an equality join on coarse cells.

Every region box is repeated for the one-degree cells that it touches, and a point looks only
at the boxes of its own cell. Spark broadcasts the cells while they are small and shuffles
them else, so any number of regions works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def boxes_by_cell(regions: DataFrame, margin: float = 0.0) -> DataFrame:
    """Per one-degree cell ``_cx, _cy``: ``boxes``, the region boxes widened by ``margin`` that touch it."""
    m = F.lit(float(margin))
    box = regions.select(
        "region_id",
        (F.col("min_x") - m).alias("x0"), (F.col("min_y") - m).alias("y0"),
        (F.col("max_x") + m).alias("x1"), (F.col("max_y") + m).alias("y1"),
    )

    def cells(low: str, high: str, end: float) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(low, F.lit(-end))), F.floor(F.least(high, F.lit(end)))))

    on_map = (F.greatest("x0", F.lit(-180.0)) <= F.least("x1", F.lit(180.0))) & (
        F.greatest("y0", F.lit(-90.0)) <= F.least("y1", F.lit(90.0))
    )
    columns = box.where(on_map).withColumn("_cx", cells("x0", "x1", 180.0))
    return columns.withColumn("_cy", cells("y0", "y1", 90.0)).groupBy("_cx", "_cy").agg(
        F.collect_set(F.struct("region_id", "x0", "y0", "x1", "y1")).alias("boxes")
    )


def with_boxes(points: DataFrame, regions: DataFrame, x: str, y: str, margin: float = 0.0) -> DataFrame:
    """Points with ``boxes``: the region boxes near them, null where there are none."""
    placed = points.withColumn("_cx", F.floor(x)).withColumn("_cy", F.floor(y))
    return placed.join(boxes_by_cell(regions, margin), ["_cx", "_cy"], "left").drop("_cx", "_cy")


def in_any_box(boxes: Column, x: Column, y: Column) -> Column:
    """True when the point lies in one of the boxes, their edges included."""
    inside = F.exists(boxes, lambda b: x.between(b["x0"], b["x1"]) & y.between(b["y0"], b["y1"]))
    return F.coalesce(inside, F.lit(False))


def region_of(boxes: Column, x: Column, y: Column) -> Column:
    """Smallest id of the regions whose half-open box ``min <= v < max`` holds the point, else null."""
    held = F.filter(boxes, lambda b: (x >= b["x0"]) & (x < b["x1"]) & (y >= b["y0"]) & (y < b["y1"]))
    return F.array_min(F.transform(held, lambda b: b["region_id"]))
