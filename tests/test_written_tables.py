"""Tables and quarantines that jobs write, and the layout of the timing report."""

import os
from roadmatch.plans import fix_reports, matching, mesh_jobs, road_reports
from roadmatch.sources.tables import read_table


def test_ingests_write_clean_rows_quarantine_and_counts(spark, medium_dir, scratch):
    roads = road_reports.road_lines_ingest(spark, medium_dir, f"{scratch}/r")
    c = spark.read.parquet(f"{scratch}/r/counts").first()
    assert c.n_kept == roads.count() and c.n_rejected == road_reports.road_ingest_rejects(spark, medium_dir).count() > 0
    assert c.n_read == read_table(spark, medium_dir, "road_lines").count() == c.n_kept + c.n_rejected
    fixes = fix_reports.gps_fixes_clean(spark, medium_dir, f"{scratch}/f")
    c = spark.read.parquet(f"{scratch}/f/counts").first()
    raw = read_table(spark, medium_dir, "gps_fixes")
    assert c.n_kept == fixes.count() and c.n_rejected == fix_reports.gps_fix_rejects(spark, medium_dir).count() > 0
    assert c.n_copies_removed == raw.count() - raw.select("fix_id").distinct().count() > 0


def test_results_are_read_back_from_their_tables(spark, small_dir, scratch):
    pairs = matching.match_fixes_to_roads(spark, small_dir, out=f"{scratch}/pairs")
    assert spark.read.parquet(f"{scratch}/pairs").count() == pairs.count() > 0
    cells = mesh_jobs.mesh_cells(spark, small_dir, out=f"{scratch}/cells")
    assert spark.read.parquet(f"{scratch}/cells").count() == cells.count() > 0
