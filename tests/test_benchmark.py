"""Benchmark jobs write result-log lines that the log parser and statistics read back."""

from pyspark.sql.classic.dataframe import DataFrame

from roadmatch.operators import mesh
from roadmatch.plans import benchmark


def test_lookup_of_few_points_leaves_the_mesh_in_place(spark, scratch):
    cells = spark.range(1000).selectExpr("id as cell_key", "1 as n_roads", "array(id) as road_ids")
    cells.write.parquet(f"{scratch}/cells")
    cells = spark.read.parquet(f"{scratch}/cells")
    points = spark.createDataFrame([(1, 5), (2, 5), (3, 2000)], "fix_id long, cell_key long").persist()
    assert points.count() == 3
    near = mesh.cells_of_points(points, cells)
    assert "Exchange hashpartitioning" not in near._jdf.queryExecution().executedPlan().toString()
    found = mesh.lookup(points, near, ["fix_id"]).select("fix_id", "road_ids").collect()
    points.unpersist()
    assert sorted(map(tuple, found)) == [(1, [5]), (2, [5]), (3, [])]


def test_mesh_benchmark_holds_no_mesh_in_memory(spark, small_dir, monkeypatch):
    held = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    benchmark.mesh_benchmark(spark, small_dir, road_count=50, point_count=20, interval_m=20.0, iterations=1)
    assert held and not any("road_ids" in columns for columns in held)
