"""Joins shuffle only points and segments, not the far more numerous pairs, and a mesh is stored as it is grouped."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from roadmatch.plans import common, matching, mesh_jobs


def shuffle_keys(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)#", plan)


@pytest.mark.parametrize("job", [
    matching.roads_per_fix, matching.matched_fixes, matching.unmatched_fixes, matching.fixes_per_road, matching.match_fixes_as_of,
])
def test_pairs_of_a_fix_are_grouped_where_they_are_made(spark, small_dir, job):
    keys = shuffle_keys(job(spark, small_dir))
    assert keys.count("_tile") == 2
    # the one shuffle by fix removes copies of fixes, before the join
    assert keys.count("fix_id") == 1


def test_saving_a_mesh_shuffles_no_grouped_cells(spark, small_dir, scratch, monkeypatch):
    ranged = []
    plain = DataFrame.repartitionByRange
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda df, *keys: ranged.append(keys) or plain(df, *keys))
    mesh_jobs.build_and_save_mesh(common.roads(spark, small_dir), 10.0, f"{scratch}/mesh")
    assert ("cell_key",) not in ranged


def test_a_mesh_larger_than_memory_can_be_looked_up(spark, small_dir):
    found = mesh_jobs.mesh_lookup(spark, small_dir)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_mesh_and_exact_match_are_compared_without_moving_pairs(spark, small_dir):
    plan = mesh_jobs.mesh_vs_exact(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell_key#" in plan
    assert not re.search(r"hashpartitioning\(fix_id#\w+, road_id#", plan)
