"""Nearest roads, matches as of a time and by region, road speeds, and what a mesh refresh does, worked out by hand."""

import math
import random

import pytest
from roadmatch.plans import matching, mesh_jobs

from .worlds import edit, fix, road, write_world

SEGMENTS = "road_id long, x1 double, y1 double, x2 double, y2 double"


def _distance_m(px, py, x1, y1, x2, y2):
    length = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = 0 if not length else min(1, max(0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / length))
    return math.hypot(x1 + t * (x2 - x1) - px, y1 + t * (y2 - y1) - py) * 100000


def test_matches_follow_a_road_that_moves_goes_and_comes_back(spark, scratch):
    here, there = "LINESTRING (1 1, 1.001 1)", "LINESTRING (1 2, 1.001 2)"
    write_world(
        spark, scratch, [road(7, here), road(8, here), road(9, "LINESTRING (1 1)")],
        [fix(10 * h + place, 1.0005, 1.0 + place, hours=h) for h in range(6) for place in (0, 1)],
        [edit(4, 7, 4, here), edit(1, 7, 1, there), edit(3, 7, 3), edit(2, 7, 3, there), edit(5, 8, 9), edit(6, 7, 2, "LINESTRING (oops")],
    )
    got = {(r.fix_id, r.road_id): r.edit_id for r in matching.match_fixes_as_of(spark, scratch).collect()}
    assert got == {(10 * h, 8): None for h in range(6)} | {(0, 7): None, (11, 7): 1, (21, 7): 1, (40, 7): 4, (50, 7): 4}


def test_one_region_is_answered_from_its_own_folder(spark, scratch):
    roads = [road(1, "LINESTRING (1 1, 1.001 1)", 1), road(2, "LINESTRING (1 1, 1.001 1)", 2)]
    write_world(spark, scratch, roads, [fix(1, 1.0005, 1.0), fix(2, 1.0005, 1.00005), fix(3, 1.5, 1.0)])
    every = matching.match_fixes_by_region(spark, scratch, out=f"{scratch}/pairs")
    assert sorted(tuple(r)[:3] for r in every.collect()) == [(1, 1, 1), (1, 2, 1), (2, 1, 2), (2, 2, 2)]
    one = matching.region_pairs(spark, f"{scratch}/pairs", 2)
    assert sorted((r.region_id, r.fix_id) for r in one.collect()) == [(2, 1), (2, 2)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region_id" in plan
    assert {f.rsplit("/", 2)[-2] for f in one.inputFiles()} >= {"region_id=2"}
    assert matching.region_pairs(spark, f"{scratch}/pairs", 3).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_speeds_of_a_road_by_utc_hour(spark, scratch, zone):
    roads = [road(1, "LINESTRING (1 1, 1.001 1)"), road(2, "LINESTRING (1 1.00005, 1.001 1.00005)")]
    speeds = [(0.1, 30.0), (0.2, 50.0), (0.3, 40.0), (0.4, 0.0), (0.5, None), (0.6, -1.0), (0.7, math.nan), (1.5, 80.0)]
    fixes = [fix(i, 1.0005, 1.00001, h, kmh, device=i % 2) for i, (h, kmh) in enumerate(speeds)]
    write_world(spark, scratch, roads, [*fixes, fixes[0][:3] + (fixes[0][3].replace(hour=23),) + fixes[0][4:]])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(tuple(r) for r in matching.road_speed_profile(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    hour = spark.read.parquet(f"{scratch}/gps_fixes.parquet").selectExpr("unix_seconds(recorded_at) div 3600 % 24 h").first().h
    assert got == [(1, hour, 4, 2, 30.0, 30.0), (1, hour + 1, 1, 1, 80.0, 80.0)]


def test_refresh_statistics_add_up(spark, scratch):
    far = [road(1, "LINESTRING (1 1, 1 1)"), road(2, "LINESTRING (1.01 1.01, 1.01 1.01)")]
    middle = road(3, "LINESTRING (1.005 1.005, 1.005 1.005)")
    write_world(spark, f"{scratch}/a", [*far, middle], edits=[edit(1, 3, 0, "LINESTRING (1.00505 1.005, 1.00505 1.005)"), edit(2, 1, 0, far[0][-1])])
    r = mesh_jobs.mesh_refresh_stats(spark, f"{scratch}/a").first()
    assert not r.grid_moved and r.n_copied > 0 and r.n_rebuilt + r.n_dropped > 0
    assert r.n_old == r.n_copied + r.n_rebuilt + r.n_dropped and r.n_new == r.n_copied + r.n_rebuilt + r.n_added
    write_world(spark, f"{scratch}/b", [*far, middle])
    r = mesh_jobs.mesh_refresh_stats(spark, f"{scratch}/b").first()
    assert (r.n_copied, r.n_rebuilt, r.n_dropped, r.n_added) == (r.n_old, 0, 0, 0)
    write_world(spark, f"{scratch}/c", [*far, middle], edits=[edit(1, 1, 0)])
    r = mesh_jobs.mesh_refresh_stats(spark, f"{scratch}/c").first()
    assert r.grid_moved and (r.n_copied, r.n_rebuilt, r.n_dropped, r.n_added) == (0, 0, r.n_old, r.n_new)


def test_refresh_starts_from_the_stored_mesh(spark, scratch, monkeypatch):
    far = [road(1, "LINESTRING (1 1, 1 1)"), road(2, "LINESTRING (1.01 1.01, 1.01 1.01)")]
    middle = road(3, "LINESTRING (1.005 1.005, 1.005 1.005)")
    write_world(spark, f"{scratch}/d", [*far, middle], edits=[edit(1, 3, 0, "LINESTRING (1.00505 1.005, 1.00505 1.005)")])
    built = []
    candidates = mesh_jobs._candidates
    monkeypatch.setattr(mesh_jobs, "_candidates", lambda *a: built.append(a) or candidates(*a))
    r = mesh_jobs.mesh_refresh_stats(spark, f"{scratch}/d").first()
    assert len(built) == 1 and r.n_rebuilt > 0 and r.n_dropped > 0 and r.n_added > 0
