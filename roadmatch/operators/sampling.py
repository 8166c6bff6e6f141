"""Seeded sampling and noise that do not depend on partitioning or row order.

Each row's uniform draw is a hash of the seed and the row's key, so a row's
membership never depends on other rows, and any engine with the same hash
gives the same sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.units import METRE

_MANTISSA = 9007199254740992.0  # 2^53: doubles in [0, 1) with full precision


def uniform(seed: int, *keys) -> Column:
    """A uniform draw in ``[0, 1)`` from the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(9007199254740991)).cast("double") / F.lit(_MANTISSA)


def gaussian(seed: int, *keys) -> Column:
    """A standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, F.lit(1), *keys)  # (0, 1]: log is finite
    u2 = uniform(seed, F.lit(2), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def fraction_for(n_wanted: Column, n_total: Column) -> Column:
    """Sampling fraction ``min(1, wanted / total)``; ``wanted <= 0`` means everything."""
    return (
        F.when(n_wanted <= 0, F.lit(1.0))
        .when(n_total <= 0, F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), n_wanted.cast("double") / n_total.cast("double")))
    )


def sample_by_key(df: DataFrame, key: str, fraction: Column | float, seed: int) -> DataFrame:
    """Rows whose keyed draw falls below ``fraction``, without replacement."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return df.where(uniform(seed, key) < frac)


def sample_wanted(df: DataFrame, key: str, n_wanted: int, seed: int) -> DataFrame:
    """About ``n_wanted`` rows: fraction from a one-row count joined as a broadcast."""
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    frac = fraction_for(F.lit(int(n_wanted)), F.col("_n"))
    j = df.crossJoin(F.broadcast(total))
    return j.where(uniform(seed, key) < frac).drop("_n")


def noisy_points(vertices: DataFrame, conf95_m: float, seed: int, key: list[str]) -> DataFrame:
    """Add Gaussian noise to ``x, y``: standard deviation ``conf95_m / 1.96`` metres per axis."""
    sigma = float(conf95_m) / 1.96 * METRE
    return vertices.withColumn("px", F.col("x") + gaussian(seed, F.lit(10), *key) * F.lit(sigma)).withColumn(
        "py", F.col("y") + gaussian(seed, F.lit(20), *key) * F.lit(sigma)
    )
