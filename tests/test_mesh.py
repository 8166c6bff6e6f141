"""Mesh: the two-road fixture with hits, misses, statistics and storage; the accuracy law."""

import math

import pytest
from pyspark.sql import functions as F

from roadmatch.functions import grid
from roadmatch.functions.geometry import explode_segments
from roadmatch.operators import mesh
from roadmatch.plans import common, mesh_jobs
from roadmatch.plans.matching import edited_roads

M = 0.00001
AX, AY = 50.0540, 19.9354


@pytest.fixture()
def two_roads(spark):
    # "vavel": 50 m north -> anchor -> 100 m east; "kopec": 50 m south -> anchor -> 100 m west.
    rows = [
        (0, "vavel", [(AX, AY + 50 * M), (AX, AY), (AX + 100 * M, AY)]),
        (1, "kopec", [(AX, AY - 50 * M), (AX, AY), (AX - 100 * M, AY)]),
    ]
    roads = spark.createDataFrame(rows, "road_id bigint, name string, vertices array<struct<x:double,y:double>>")
    xs = F.transform("vertices", lambda p: p["x"])
    ys = F.transform("vertices", lambda p: p["y"])
    return roads.select(
        "*", F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def _build(roads, strategy):
    cfg = mesh.mesh_config(roads, 1.0)
    seg = explode_segments(roads, keep=["road_id"])
    cand = mesh.cover_candidates(seg, cfg) if strategy == "cover" else mesh.dense_candidates(seg, cfg)
    return mesh.group_cells(cand), cfg


def test_envelope_is_bounds_widened_by_one_interval(two_roads):
    c = mesh.mesh_config(two_roads, 1.0).first()
    assert math.isclose(c.min_x, AX - 101 * M, abs_tol=1e-12)
    assert math.isclose(c.max_x, AX + 101 * M, abs_tol=1e-12)
    assert math.isclose(c.min_y, AY - 51 * M, abs_tol=1e-12)
    assert math.isclose(c.max_y, AY + 51 * M, abs_tol=1e-12)


HITS = {
    (0, 0): {"vavel", "kopec"},
    (0.25, 0.25): {"vavel", "kopec"},
    (100.25, 0): {"vavel"},
    (0, 50.25): {"vavel"},
    (0, -0.25): {"vavel", "kopec"},
    (-0.25, 0): {"vavel", "kopec"},
    (102, 0): set(),
    (2, 2): set(),
    (0, 52): set(),
}


@pytest.mark.parametrize("strategy", ["cover", "dense"])
def test_lookups_hit_and_miss(spark, two_roads, strategy):
    cells, cfg = _build(two_roads, strategy)
    offsets = list(HITS)
    pts = spark.createDataFrame(
        [(i, AX + e * M, AY + n * M) for i, (e, n) in enumerate(offsets)], "pid bigint, px double, py double"
    )
    found = mesh.lookup(mesh.snap_points(pts, cfg, "px", "py"), cells, ["pid"])
    names = dict(two_roads.select("road_id", "name").collect())
    got = {r.pid: {names[i] for i in r.road_ids} for r in found.collect()}
    for i, off in enumerate(offsets):
        assert got[i] == HITS[off], off


def test_cover_and_dense_builds_agree(two_roads):
    cover, _ = _build(two_roads, "cover")
    dense, _ = _build(two_roads, "dense")
    a = sorted((r.cell_key, tuple(r.road_ids)) for r in cover.collect())
    b = sorted((r.cell_key, tuple(r.road_ids)) for r in dense.collect())
    assert a == b
    stats = {r.roads_per_cell: r.n_cells for r in mesh.mesh_stats(cover).collect()}
    assert stats == {1: 597, 2: 4}
    text = mesh.mesh_stats_text(mesh.mesh_stats(cover)).first().stats
    assert text == "count_distinct=2, pointsCount->roadsMapped=(1,597),(2,4)"


def test_save_and_load_keep_stats(spark, two_roads, scratch):
    cells, cfg = _build(two_roads, "cover")
    dictionary = spark.createDataFrame([(0, "kopec", 1), (1, "vavel", 1)], "name_id int, name string, n_roads long")
    path = f"{scratch}/mesh"
    assert not mesh.mesh_exists(spark, path)
    mesh.save_mesh(cells, cfg, dictionary, path)
    assert mesh.mesh_exists(spark, path)
    loaded, lcfg, ldict = mesh.load_mesh(spark, path)
    assert mesh.mesh_stats(loaded).collect() == mesh.mesh_stats(cells).collect()
    assert lcfg.first().asDict() == cfg.first().asDict()
    assert ldict.count() == 2


def test_stopped_overwrite_leaves_the_old_mesh(spark, two_roads, scratch):
    cells, cfg = _build(two_roads, "cover")
    dictionary = spark.createDataFrame([(0, "kopec", 1)], "name_id int, name string, n_roads long")
    path = f"{scratch}/mesh"
    mesh.save_mesh(cells, cfg, dictionary, path)
    broken = dictionary.withColumn("n_roads", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        mesh.save_mesh(cells.limit(1), cfg, broken, path)
    assert mesh.load_mesh(spark, path)[0].count() == cells.count()
    mesh.save_mesh(cells.limit(1), cfg, dictionary, path)
    assert mesh.load_mesh(spark, path)[0].count() == 1


def test_store_skips_overwrites_and_sees_refreshed_roads(spark, small_dir, scratch):
    path = f"{scratch}/mesh"
    raw = mesh_jobs.mesh_store(spark, small_dir, path=path)
    plain = _cells(raw)
    assert not mesh_jobs.build_and_save_mesh(common.roads(spark, small_dir).limit(5), 10.0, path)
    refreshed = _cells(mesh_jobs.mesh_refresh_after_edits(spark, small_dir, path=path))
    edited = edited_roads(spark, small_dir)
    scratch_build = mesh_jobs._candidates(edited, 10.0)[0]
    assert refreshed == _cells(mesh.group_cells(scratch_build)) != plain
    assert _cells(mesh_jobs.mesh_store(spark, small_dir, path=path)) == refreshed
    assert _cells(raw) == plain  # a reader of the old version keeps its files
    mesh_jobs.refresh_mesh(common.roads(spark, small_dir), 10.0, path)  # the edits taken back
    assert _cells(mesh_jobs.mesh_store(spark, small_dir, path=path)) == plain
    assert _cells(mesh_jobs.mesh_store(spark, small_dir, path=path, overwrite=True)) == plain


def test_key_round_trip_with_negative_indices(spark):
    rows = [(gx, gy) for gx in (-3, -1, 0, 1, 70000) for gy in (-5, -1, 0, 2, 40000)]
    df = spark.createDataFrame(rows, "gx int, gy int").withColumn("k", grid.cell_key(F.col("gx"), F.col("gy")))
    back = df.select("gx", "gy", grid.key_gx(F.col("k")).alias("bx"), grid.key_gy(F.col("k")).alias("by")).collect()
    assert all(r.gx == r.bx and r.gy == r.by for r in back)


def test_rounding_halves_up_below_zero(spark):
    v = spark.createDataFrame([(-0.5,), (2.5,), (-1.5,), (0.49,)], "v double")
    got = [r[0] for r in v.select(grid.nearest_index(F.col("v"), F.lit(0.0), F.lit(1.0))).collect()]
    assert got == [0, 3, -1, 0]


def test_snap_is_idempotent(spark, small_dir):
    from roadmatch.plans import common, mesh_jobs

    cfg = mesh.mesh_config(common.roads(spark, small_dir), 10.0)
    snapped = mesh_jobs.fix_cells(spark, small_dir)
    again = mesh.snap_points(snapped.select("fix_id", "snap_x", "snap_y"), cfg, "snap_x", "snap_y")
    j = snapped.alias("a").join(again.alias("b"), "fix_id")
    assert j.where(F.col("a.cell_key") != F.col("b.cell_key")).count() == 0


def test_mesh_accuracy_law(spark, small_dir):
    from roadmatch.plans import mesh_jobs

    r = mesh_jobs.mesh_vs_exact(spark, small_dir).first()
    assert r.n_guaranteed_missing == 0 and r.n_excess == 0
    assert r.n_both + r.n_exact_only == r.n_exact and r.n_both + r.n_mesh_only == r.n_mesh


def _with_bounds(roads):
    xs = F.transform("vertices", lambda p: p["x"])
    ys = F.transform("vertices", lambda p: p["y"])
    return roads.select(
        "*", F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def _cells(df):
    return sorted((r["cell_key"], r["n_roads"], tuple(r["road_ids"])) for r in df.collect())


def test_patched_cells_equal_a_rebuild_on_the_same_grid(spark):
    from roadmatch.plans.mesh_jobs import patched_cells

    schema = "road_id bigint, vertices array<struct<x:double,y:double>>"
    frame = [(9, [(AX - 200 * M, AY - 200 * M), (AX + 200 * M, AY + 200 * M)])]
    before = _with_bounds(spark.createDataFrame(frame + [
        (0, [(AX, AY), (AX + 100 * M, AY)]),                      # kept as it is
        (1, [(AX, AY + 20 * M), (AX + 80 * M, AY + 20 * M)]),      # moved below
        (2, [(AX - 50 * M, AY), (AX - 50 * M, AY + 60 * M)]),      # deleted
    ], schema))
    after = _with_bounds(spark.createDataFrame(frame + [
        (0, [(AX, AY), (AX + 100 * M, AY)]),
        (1, [(AX, AY - 30 * M), (AX + 80 * M, AY - 30 * M)]),
        (3, [(AX + 10 * M, AY + 40 * M), (AX + 10 * M, AY + 90 * M)]),  # added
    ], schema))
    cfg = mesh.mesh_config(before, 10.0)
    assert tuple(cfg.first()) == tuple(mesh.mesh_config(after, 10.0).first())
    stored = mesh.group_cells(mesh.cover_candidates(explode_segments(before, keep=["road_id"]), cfg))
    rebuilt = mesh.group_cells(mesh.cover_candidates(explode_segments(after, keep=["road_id"]), cfg))
    old, new = mesh.road_shapes(before).withColumnRenamed("shape", "old"), mesh.road_shapes(after)
    changed = old.join(new, "road_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("shape"))).select("road_id")
    got = patched_cells(stored, changed, after, cfg)
    assert _cells(got) == _cells(rebuilt)
    assert all(2 not in ids for _, _, ids in _cells(got))


def test_refresh_after_edits_equals_a_build_on_edited_roads(spark, small_dir):
    from roadmatch.plans import mesh_jobs
    from roadmatch.plans.matching import edited_roads

    got = mesh_jobs.mesh_refresh_after_edits(spark, small_dir)
    cand, _ = mesh_jobs._candidates(edited_roads(spark, small_dir), 10.0)
    assert _cells(got) == _cells(mesh.group_cells(cand))
