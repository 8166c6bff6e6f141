"""Road, fix, edit and log ingest rules on small rows built here, odd rows included."""

import datetime as dt

from roadmatch.sources import fixes, roads

ROAD_SCHEMA = "road_id bigint, name string, fclass string, region_id bigint, wkt string"


def test_geometry_text_variants(spark):
    rows = [
        (1, "A", "x", 1, "LINESTRING (1 2, 3 4)"),
        (2, "A", "x", 1, "  linestring(1 2,3 4,3 4)  "),
        (3, None, "x", 1, "LINESTRING Z (1 2 9, 3 4 9)"),
        (4, None, "x", 1, "LINESTRING (1 2)"),
        (5, None, "x", 1, "LINESTRING EMPTY"),
        (6, None, "x", 1, None),
        (7, None, "x", 1, "   "),
        (8, None, "x", 1, "LINESTRING (1 2, 3"),
        (9, None, "x", 1, "LINESTRING (1 2, 3 abc)"),
        (10, None, "x", 1, "linestring z empty"),
        (11, None, "x", 1, "LINESTRING\t(1e0 2.5,\n-3 .4)"),
    ]
    df = spark.createDataFrame(rows, ROAD_SCHEMA)
    clean = {r.road_id: r for r in roads.clean_roads(df).collect()}
    rejects = {r.road_id: r.reason for r in roads.road_rejects(df).collect()}
    assert set(clean) == {1, 2, 3, 11}
    assert rejects == {4: "short", 5: "empty", 6: "null", 7: "null", 8: "unparseable", 9: "unparseable", 10: "empty"}
    assert clean[2].n_vertices == 3 and abs(clean[2].length_m - clean[1].length_m) < 1e-9
    assert [(v.x, v.y) for v in clean[3].vertices] == [(1.0, 2.0), (3.0, 4.0)]
    assert [(v.x, v.y) for v in clean[11].vertices] == [(1.0, 2.5), (-3.0, 0.4)]
    segs = roads.road_segments(roads.clean_roads(df)).where("road_id = 2").orderBy("seq").collect()
    assert [s.seq for s in segs] == [0, 1] and segs[1].len_m == 0.0


def test_ingest_job_writes_both_outputs(spark, scratch):
    rows = [(1, "A", "x", 1, "LINESTRING (1 2, 3 4)"), (2, None, "x", 1, None)]
    counts = roads.ingest_road_lines(spark.createDataFrame(rows, ROAD_SCHEMA), f"{scratch}/roads").first()
    assert (counts.n_read, counts.n_kept, counts.n_rejected) == (2, 1, 1)
    assert roads.read_ingested_roads(spark, f"{scratch}/roads").first().road_id == 1
    assert roads.read_ingested_rejects(spark, f"{scratch}/roads").first().reason == "null"


FIX_SCHEMA = (
    "fix_id bigint, device_id bigint, recorded_at timestamp, received_at timestamp, lon double, lat double, "
    "accuracy_m double, speed_kmh double, heading_deg int, provider string"
)


def test_fix_cleaning(spark):
    t0 = dt.datetime(2026, 3, 2, 1, 0, 0)
    later = t0 + dt.timedelta(hours=2)
    regions = spark.createDataFrame([(1, 14.0, 49.0, 16.0, 51.0)], "region_id bigint, min_x double, min_y double, max_x double, max_y double")
    rows = [
        (1, 7, t0, later, 15.0, 50.0, 3.0, None, None, " GPS"),
        (1, 7, t0, t0, 15.1, 50.0, 3.0, None, None, "gps"),  # earliest copy wins
        (2, 7, t0, t0, None, 50.0, 3.0, None, None, "gps"),
        (3, 7, t0, t0, 190.0, 50.0, 3.0, None, None, "gps"),
        (4, 7, t0, t0, 0.0, 0.0, 3.0, None, None, "gps"),
        (5, 7, t0, t0, 50.0, 15.0, 3.0, None, None, "gps"),
        (6, 7, t0, t0, 16.04, 51.04, 3.0, None, None, "fused"),
    ]
    df = spark.createDataFrame(rows, FIX_SCHEMA)
    clean = {r.fix_id: r for r in fixes.clean_fixes(df, regions).collect()}
    rejects = {r.fix_id: r.reason for r in fixes.fix_rejects(df, regions).collect()}
    assert set(clean) == {1, 6} and clean[1].lon == 15.1 and clean[1].provider == "gps"
    assert rejects == {2: "missing", 3: "out_of_range", 4: "off_extent", 5: "off_extent"}


EDIT_SCHEMA = "edit_id bigint, road_id bigint, op string, edited_at timestamp, editor string, name string, fclass string, maxspeed int, wkt string"
LINE_SCHEMA = (
    "road_id bigint, code int, fclass string, name string, ref string, oneway string, maxspeed int, layer int, "
    "bridge string, tunnel string, region_id bigint, wkt string"
)


def test_a_filter_on_roads_does_not_parse_their_text_again(spark, small_dir):
    segments = roads.road_segments(roads.read_clean_roads(spark, small_dir))
    plan = segments._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_numbers_of_geometry_text(spark):
    rows = [(1, "LINESTRING (+1 -2., .5 1e400)"), (2, "LINESTRING (1 2, +-3 4)"), (3, "LINESTRING (1 2,\v3\v4 5 )"), (4, "LINESTRING (1 2, 3 4,)")]
    found = roads.parse_roads(spark.createDataFrame(rows, "road_id long, wkt string")).collect()
    read = {r.road_id: r.vertices and [tuple(v) for v in r.vertices] for r in found}
    assert read == {1: [(1.0, -2.0), (0.5, float("inf"))], 2: None, 3: [(1.0, 2.0), (3.0, 4.0)], 4: None}
