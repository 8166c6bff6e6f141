"""Distance join: the one-road fixture, boundary cases, tilings and partitioning."""

import contextlib
import io

import pytest

from roadmatch.functions.geometry import explode_segments
from roadmatch.operators.distance_join import distance_join, nested_loop_distance_join

M = 0.00001
AX, AY = 50.0540, 19.9354


def _road(spark, rows):
    df = spark.createDataFrame(rows, "road_id bigint, vertices array<struct<x:double,y:double>>")
    return explode_segments(df, keep=["road_id"])


@pytest.fixture()
def one_road(spark):
    # 100 m north of the anchor, the anchor, 100 m east of it.
    return _road(spark, [(1, [(AX, AY + 100 * M), (AX, AY), (AX + 100 * M, AY)])])


def _points(spark, offsets):
    rows = [(i, AX + e * M, AY + n * M) for i, (e, n) in enumerate(offsets)]
    return spark.createDataFrame(rows, "point_id bigint, px double, py double")


HITS = [(0, 0), (0, -0.999)]
MISSES = [(0, -2), (0, -1.1), (-1.1, 0), (2, 2), (102, 0)]


@pytest.mark.parametrize("join", ["tiled", "nested"])
def test_one_road_matches(spark, one_road, join):
    pts = _points(spark, HITS + MISSES)
    fn = distance_join if join == "tiled" else nested_loop_distance_join
    got = {r.point_id for r in fn(pts, one_road, 1.0).collect()}
    assert got == {0, 1}


def test_boundary_and_degenerate_segments(spark):
    # A zero-length segment (repeated vertex) and a single point road act as points.
    seg = _road(spark, [(1, [(AX, AY), (AX, AY)]), (2, [(AX, AY), (AX, AY), (AX + 10 * M, AY)])])
    pts = _points(spark, [(0, 0.5), (0, 1.5), (5, 0), (10.5, 0)])
    got = {(r.point_id, r.road_id) for r in distance_join(pts, seg, 1.0).collect()}
    assert got == {(0, 1), (0, 2), (2, 2), (3, 2)}


def test_tiled_equals_nested_loop_on_real_rows(spark, small_dir):
    from roadmatch.plans import common
    from roadmatch.sources.roads import road_segments

    fx = common.fixes(spark, small_dir).select("fix_id", "lon", "lat")
    seg = road_segments(common.roads(spark, small_dir))
    kw = dict(point_id="fix_id", x="lon", y="lat")
    tiled = {tuple(r) for r in distance_join(fx, seg, 10.0, **kw).collect()}
    small_tiles = {tuple(r) for r in distance_join(fx, seg, 10.0, tile_m=12.0, **kw).collect()}
    nested = {tuple(r) for r in nested_loop_distance_join(fx, seg, 10.0, **kw).collect()}
    assert tiled == nested == small_tiles
    assert len(tiled) > 100


def test_result_independent_of_partitioning(spark, small_dir):
    from roadmatch.plans import common
    from roadmatch.sources.roads import road_segments

    fx = common.fixes(spark, small_dir).select("fix_id", "lon", "lat")
    seg = road_segments(common.roads(spark, small_dir))
    kw = dict(point_id="fix_id", x="lon", y="lat")
    results = [
        sorted(tuple(r) for r in distance_join(fx.repartition(n), seg.repartition(n), 10.0, **kw).collect())
        for n in (1, 7, 64)
    ]
    assert results[0] == results[1] == results[2]


def test_tiled_plan_has_no_nested_loop(spark, one_road):
    pts = _points(spark, HITS)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        distance_join(pts, one_road, 1.0).explain()
    plan = out.getvalue()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
