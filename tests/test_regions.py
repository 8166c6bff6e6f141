"""Region boxes: any number of them, their edges, and overlaps."""

from pyspark.sql import functions as F

from roadmatch.sources.regions import in_any_box, region_of, with_boxes

BOXES = "region_id long, min_x double, min_y double, max_x double, max_y double"


def test_a_thousand_regions_equal_direct_comparison(spark):
    rows = [(i, -170.0 + i * 0.3, -80.0 + (i % 37) * 4.0, -169.2 + i * 0.3, -77.5 + (i % 37) * 4.0) for i in range(1000)]
    points = [(i, -180.0 + (i * 7919 % 3600) / 10, -90.0 + (i * 104729 % 1800) / 10) for i in range(2000)]
    points += [(5000, None, 1.0), (5001, -170.0, -80.0), (5002, -169.2, -77.5)]
    near = with_boxes(spark.createDataFrame(points, "id long, x double, y double"), spark.createDataFrame(rows, BOXES), "x", "y", 0.05)
    got = {r.id: r.inside for r in near.select("id", in_any_box(F.col("boxes"), F.col("x"), F.col("y")).alias("inside")).collect()}
    expected = {i: x is not None and any(a - 0.05 <= x <= c + 0.05 and b - 0.05 <= y <= d + 0.05 for _, a, b, c, d in rows)
                for i, x, y in points}
    assert got == expected
    assert sum(got.values()) > 20


def test_half_open_boxes_and_smallest_id(spark):
    regions = spark.createDataFrame([(2, 0.0, 0.0, 2.0, 2.0), (1, 1.0, 1.0, 3.0, 3.0), (9, None, 0.0, 1.0, 1.0)], BOXES)
    points = spark.createDataFrame([(0, 0.0, 0.0), (1, 1.5, 1.5), (2, 3.0, 3.0), (3, 2.0, 0.5)], "id long, x double, y double")
    near = with_boxes(points, regions, "x", "y")
    got = {r.id: r.region for r in near.select("id", region_of(F.col("boxes"), F.col("x"), F.col("y")).alias("region")).collect()}
    assert got == {0: 2, 1: 1, 2: None, 3: None}
