"""Unit conversions and coordinate shifts."""

from pyspark.sql import functions as F

from roadmatch.functions import units


def test_unit_identities(spark):
    r = spark.range(1).select(
        units.metres(F.lit(1.0)).alias("m1"),
        units.metres(F.lit(2.0)).alias("m2"),
        units.kilometres(F.lit(1.0)).alias("km1"),
        units.metres(F.lit(0.1)).alias("m01"),
        units.to_metres(F.lit(0.00001)).alias("back"),
        units.to_kilometres(F.lit(0.01)).alias("back_km"),
    ).first()
    assert r.m1 == units.METRE
    assert r.m2 == 2 * r.m1
    assert abs(r.km1 - 1000 * r.m1) < 1e-15
    assert abs(r.m01 - 0.1 * r.m1) < 1e-18
    assert abs(r.back - 1.0) < 1e-12
    assert abs(r.back_km - 1.0) < 1e-12


def test_shifts_and_compass(spark):
    x0, y0 = 50.0540, 19.9354
    sx, sy = units.shift(F.lit(x0), F.lit(y0), 1.0, 1.0)
    r = spark.range(1).select(
        sx.alias("sx"), sy.alias("sy"),
        units.west(F.lit(x0), 1000.0).alias("w"), units.east(F.lit(x0), 1000.0).alias("e"),
        units.north(F.lit(y0), 1000.0).alias("n"), units.south(F.lit(y0), 1000.0).alias("s"),
    ).first()
    assert abs(r.sx - (x0 + 0.00001)) < 1e-12 and abs(r.sy - (y0 + 0.00001)) < 1e-12
    assert abs(r.w - (x0 - 0.01)) < 1e-12 and abs(r.e - (x0 + 0.01)) < 1e-12
    assert abs(r.n - (y0 + 0.01)) < 1e-12 and abs(r.s - (y0 - 0.01)) < 1e-12
