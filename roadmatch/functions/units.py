"""Planar units: 1 metre is 0.00001 coordinate units on both axes.

Distances are planar Euclidean in degrees; the factor is a deliberate
approximation that the matching jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinate units per metre, and metres per coordinate unit.
METRE = 0.00001
PER_DEGREE_M = 100000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def metres(c) -> Column:
    """Metres to coordinate units."""
    return _col(c) * F.lit(METRE)


def kilometres(c) -> Column:
    """Kilometres to coordinate units."""
    return _col(c) * F.lit(METRE) * F.lit(1000.0)


def to_metres(c) -> Column:
    """Coordinate units to metres."""
    return _col(c) * F.lit(PER_DEGREE_M)


def to_kilometres(c) -> Column:
    """Coordinate units to kilometres (a kilometre is a thousand metres)."""
    return _col(c) * F.lit(PER_DEGREE_M) / F.lit(1000.0)


def shift(x, y, dx_m=0.0, dy_m=0.0) -> tuple[Column, Column]:
    """Shift a coordinate by metres along x and y."""
    return _col(x) + metres(dx_m), _col(y) + metres(dy_m)


def east(x, m) -> Column:
    return _col(x) + metres(m)


def west(x, m) -> Column:
    return _col(x) - metres(m)


def north(y, m) -> Column:
    return _col(y) + metres(m)


def south(y, m) -> Column:
    return _col(y) - metres(m)
