"""Benchmark jobs: one warm-up and five timed runs of a distance join or a mesh lookup.

Each step ends in a Spark action and is timed on the driver; the result is a
DataFrame of result-log lines in the format :mod:`roadmatch.sources.run_log`
parses, so the statistics jobs read benchmark output directly. Inputs are
sampled from the clean roads (``road_count <= 0`` keeps all) and synthetic
points are drawn from the first vertices of sampled roads with Gaussian noise.
Cached inputs are released after every run.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mesh
from ..operators.distance_join import (
    default_tile_m,
    keyed_distance_join,
    nested_loop_distance_join,
    point_tile,
    segment_tiles,
)
from ..operators.tiling import adaptive_distance_join
from ..functions.units import METRE
from ..session import fresh_path
from ..sources.roads import road_segments
from . import common
from .mesh_jobs import build_and_save_mesh, mesh_artefact_path, parsed_once
from .samples import DEFAULT_SEED, points_from_roads, roads_for_points, sample_road_rows

LOG_SCHEMA = "log_line bigint, file_path string, line string"


class RunLog:
    """Collects timing and count lines of one benchmark run."""

    def __init__(self, test_name: str, params: list[str]):
        self.test_name = test_name
        self.params = params
        self.exec_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
        self.lines: list[str] = []

    @staticmethod
    def _now() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    def timing(self, run_name: str, iteration: int, seconds: float, action: str) -> None:
        fields = [self._now(), "INFO ", self.exec_id, self.test_name, *self.params, run_name, str(iteration),
                  f"{seconds:10.3f}", action]
        self.lines.append(",".join(fields))

    def count(self, kind: str, n: int) -> None:
        self.lines.append(f"{self._now()},INFO ,details,counts in {kind}: {int(n)}")

    def frame(self, spark: SparkSession) -> DataFrame:
        path = f"results/{self.test_name}/results.csv"
        return spark.createDataFrame([(i + 1, path, ln) for i, ln in enumerate(self.lines)], LOG_SCHEMA)


def _timed(fn):
    t = time.perf_counter()
    out = fn()
    return out, time.perf_counter() - t


def _thousands(n: int) -> str:
    return repr(float(n) / 1000.0)


def _inputs(spark: SparkSession, data_dir: str, road_count: int, point_count: int, seed: int):
    """Roads and points of a run; both are written as tables first, so that no timed step parses the roads again."""
    roads = parsed_once(common.roads(spark, data_dir))
    picked = sample_road_rows(roads, road_count, seed) if road_count > 0 else roads
    points = points_from_roads(roads_for_points(roads, point_count, 1, seed), 1, 1.96, seed)
    return picked, common.written(points, fresh_path(spark, "benchmark_points"))


def join_benchmark(spark: SparkSession, data_dir: str, road_count: int = 0, point_count: int = 8000,
                   with_index: bool = True, grid_type: str = "fixed", radius_m: float = 1.0,
                   road_partitions: int = 0, iterations: int = 5, seed: int = DEFAULT_SEED,
                   test_name: str = "join_benchmark") -> DataFrame:
    """Distance-join benchmark: with an index the join runs on a tiling, without on all pairs."""
    roads, points = _inputs(spark, data_dir, road_count, point_count, seed)
    n_roads, n_points = roads.count(), points.count()
    cores = spark.sparkContext.defaultParallelism
    index_type = "TILE" if with_index else "NONE"
    log = RunLog(test_name, [_thousands(n_roads), _thousands(n_points), str(with_index).lower(), "false", "0",
                             str(cores), str(road_partitions), index_type, grid_type.upper()])
    pts = points.select("point_id", "px", "py")
    segs = road_segments(roads).select("road_id", "x1", "y1", "x2", "y2")
    if road_partitions > 0:
        segs = segs.repartition(road_partitions)
    tile = default_tile_m(radius_m) * METRE
    for run_name, n_iter in ((f"join{'-WARMUP'}", 1), ("join", iterations)):
        for it in range(1, n_iter + 1):
            t0 = time.perf_counter()
            held = []
            if with_index and grid_type == "fixed":
                p = pts.withColumn("_tile", point_tile(F.col("px"), F.col("py"), tile))
                _, s1 = _timed(lambda: p.persist().count())
                log.timing(run_name, it, s1, "a.point spatial partitioning")
                s = segment_tiles(segs, radius_m * METRE, tile)
                _, s2 = _timed(lambda: s.persist().count())
                log.timing(run_name, it, s2, "b.graph spatial partitioning")
                pi, si = p.repartition("_tile"), s.repartition("_tile")
                _, s3 = _timed(lambda: (pi.persist().count(), si.persist().count()))
                log.timing(run_name, it, s3, "c.creating index")
                held += [p, s, pi, si]
                join = keyed_distance_join(pi, si, radius_m, "point_id", "px", "py")
            else:
                _, s1 = _timed(lambda: pts.persist().count())
                log.timing(run_name, it, s1, "a.point spatial partitioning")
                _, s2 = _timed(lambda: segs.persist().count())
                log.timing(run_name, it, s2, "b.graph spatial partitioning")
                held += [pts, segs]
                if with_index:
                    join = adaptive_distance_join(pts, segs, radius_m, strategy=grid_type.lower())
                else:
                    join = nested_loop_distance_join(pts, segs, radius_m)
            n_pts, s4 = _timed(lambda: pts.persist().count())
            log.timing(run_name, it, s4, "d.point persist")
            n_graph, s5 = _timed(lambda: segs.persist().count())
            log.timing(run_name, it, s5, "e.graph persist")
            log.count("points", n_pts)
            log.count("graph", n_graph)
            n_join, s6 = _timed(lambda: join.select("point_id").distinct().count())
            log.count("join", n_join)
            log.timing(run_name, it, s6, "z.LOOKUP")
            log.timing(run_name, it, time.perf_counter() - t0, "z.---TOTAL")
            for h in held + [pts, segs]:
                h.unpersist()
    return log.frame(spark)


def mesh_benchmark(spark: SparkSession, data_dir: str, road_count: int = 0, point_count: int = 8000,
                   interval_m: float = 10.0, iterations: int = 5, seed: int = DEFAULT_SEED,
                   test_name: str = "mesh_benchmark") -> DataFrame:
    """Mesh benchmark: build the mesh if its artefact is missing, then time loads and lookups.

    A load reads every cell, but holds none: a mesh can be far larger than the memory of the executors.
    """
    roads, points = _inputs(spark, data_dir, road_count, point_count, seed)
    n_roads, n_points = roads.count(), points.count()
    cores = spark.sparkContext.defaultParallelism
    log = RunLog(test_name, [_thousands(n_roads), _thousands(n_points), "false", "true", f"{interval_m:g}",
                             str(cores), "0", "NONE", "MESH"])
    path = mesh_artefact_path(spark, data_dir, interval_m, roads=road_count, seed=seed)
    fixes_like = points.select(F.col("point_id").alias("fix_id"), F.col("px").alias("lon"), F.col("py").alias("lat"))
    for run_name, n_iter in (("mesh-WARMUP", 1), ("mesh", iterations)):
        for it in range(1, n_iter + 1):
            t0 = time.perf_counter()
            _, s1 = _timed(lambda: build_and_save_mesh(roads, interval_m, path))
            log.timing(run_name, it, s1, "a.create mesh")
            (cells, cfg, _), s2 = _timed(lambda: mesh.load_mesh(spark, path))
            _, s2b = _timed(lambda: cells.write.format("noop").mode("overwrite").save())
            log.timing(run_name, it, s2 + s2b, "b.load mesh")
            snapped = mesh.snap_points(fixes_like, cfg, "lon", "lat").persist()
            _, s3 = _timed(lambda: snapped.count())
            log.timing(run_name, it, s3, "c.prepare points")
            found = mesh.lookup(snapped, mesh.cells_of_points(snapped, cells), ["fix_id"])
            _, s4 = _timed(lambda: found.where(F.col("n_roads") > 0).count())
            log.timing(run_name, it, s4, "z.LOOKUP")
            log.timing(run_name, it, time.perf_counter() - t0, "z.---TOTAL")
            snapped.unpersist()
    return log.frame(spark)
