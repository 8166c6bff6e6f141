"""Operators without SQL form, checked against brute force on rows built here."""

import random

import pytest
from pyspark.sql import functions as F
from roadmatch.operators.sampling import sample_by_key, sample_wanted, uniform


def test_sample_is_partition_independent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "road_id")
    a = {r.road_id for r in sample_by_key(df.repartition(1), "road_id", 0.3, 7).collect()}
    b = {r.road_id for r in sample_by_key(df.repartition(13), "road_id", 0.3, 7).collect()}
    assert a == b
    n, p = 20000, 0.3
    assert abs(len(a) - n * p) <= 5 * (n * p * (1 - p)) ** 0.5
    c = {r.road_id for r in sample_by_key(df, "road_id", 0.3, 8).collect()}
    assert a != c


def test_sample_wanted_bounds(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "road_id")
    assert sample_wanted(df, "road_id", 0, 3).count() == 5000
    assert sample_wanted(df, "road_id", 10**9, 3).count() == 5000
    k = sample_wanted(df, "road_id", 1000, 3).count()
    assert abs(k - 1000) <= 5 * (5000 * 0.2 * 0.8) ** 0.5


def test_uniform_in_unit_interval(spark):
    r = spark.range(0, 10000).select(uniform(1, "id").alias("u")).agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= r[0] and r[1] < 1 and abs(r[2] - 0.5) < 0.02


def _points(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:  # a hot corner holding a third of the points
            rows.append((i, 16.6 + rnd.random() * 0.001, 51.8 + rnd.random() * 0.001))
        else:
            rows.append((i, 14 + rnd.random() * 8, 49 + rnd.random() * 4))
    rows.append((n, 16.6, 51.8))
    rows.append((n + 1, 16.6, 51.8))  # repeated position
    return spark.createDataFrame(rows, "pid long, px double, py double"), rows


def _kdb_brute(rows, capacity, max_depth):
    out = {}

    def split(path, pts, depth):
        if len(pts) <= capacity or depth >= max_depth:
            out[path] = pts
            return
        axis = 1 if depth % 2 == 0 else 2
        vals = sorted(p[axis] for p in pts)
        m = vals[(len(vals) - 1) // 2]
        left = [p for p in pts if p[axis] <= m]
        right = [p for p in pts if p[axis] > m]
        if not right:
            out[path] = pts
            return
        split(path + "L", left, depth + 1)
        split(path + "R", right, depth + 1)

    split("", rows, 0)
    return {k: len(v) for k, v in out.items()}
