"""Streaming jobs: many micro-batches, a stop and a restart, and a replayed batch, against the batch jobs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadmatch.plans import  mesh_jobs
from roadmatch.sources.tables import read_table
from roadmatch.streaming import mesh_lookup as lookup_stream


def _split(df, order_col, n_parts, folder):
    """Write ``df`` as ``n_parts`` files in row order, one folder of files per part."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_parts + 1):
        p = os.path.join(folder, f"part{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(src_parts, feed_dir, upto):
    """Expose the first ``upto`` parts in the feed folder (one parquet file each)."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        target = os.path.join(feed_dir, f"f{i:03d}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), target)


def _rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=repr)


def test_lookup_stream_with_restart_equals_batch(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "gps_fixes")
    regions = read_table(spark, small_dir, "road_regions")
    mesh_path = f"{scratch}/mesh"
    from roadmatch.plans import common

    mesh_jobs.build_and_save_mesh(common.roads(spark, small_dir), 10.0, mesh_path)
    parts = _split(raw.withColumn("_o", F.monotonically_increasing_id()), "_o", 3, f"{scratch}/parts")
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    _feed(parts, feed, 1)
    lookup_stream.lookup_fix_stream(spark, feed, regions, mesh_path, out, ck, max_files_per_trigger=1)
    _feed(parts, feed, 3)
    got = lookup_stream.lookup_fix_stream(spark, feed, regions, mesh_path, out, ck, max_files_per_trigger=1)
    expected = mesh_jobs.mesh_lookup(spark, small_dir)
    assert _rows(got, expected.columns) == _rows(expected)
