"""Sizes of samples, and the folders that artefacts of different sources go to."""

from pyspark.sql import functions as F

from roadmatch.plans import samples
from roadmatch.session import source_name


def test_fewer_points_than_a_road_gives(spark, small_dir):
    assert samples.sample_gps_points(spark, small_dir, n_points=2, per_road=5).count() < 50


def test_points_are_drawn_apart_from_the_stored_roads(spark, medium_dir, scratch):
    wanted = 300
    first = samples.prepare_samples(spark, medium_dir, n_points=wanted, out=f"{scratch}/samples").first()
    assert abs(first["n_points"] - wanted) < 6 * wanted**0.5
    assert samples.prepare_samples(spark, medium_dir, n_points=wanted, out=f"{scratch}/samples").first() == first


def test_noise_has_the_stated_spread(spark):
    vertices = spark.range(20_000).select(F.col("id").alias("road_id"), F.lit(0).alias("seq"), F.lit(1.0).alias("x"), F.lit(2.0).alias("y"))
    noisy = samples.noisy_points(vertices, 1.96, 13, ["road_id", "seq"])
    r = noisy.agg(F.avg(F.col("px") - 1), F.stddev("px"), F.avg(F.col("py") - 2), F.stddev("py")).first()
    assert max(abs(r[0]), abs(r[2])) < 5e-7 and all(0.95e-5 < s < 1.05e-5 for s in (r[1], r[3]))


def test_sources_do_not_share_a_folder():
    assert source_name("/data/a_b") != source_name("/data/a/b")
    assert source_name("/data/a/") == source_name("/data/a")
