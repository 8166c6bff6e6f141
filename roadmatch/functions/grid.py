"""Mesh grid arithmetic as column expressions.

A mesh grid is defined by its widened bounds and an interval ``i`` in
coordinate units: grid point ``(gx, gy)`` lies at ``(min_x + gx*i, min_y + gy*i)``.
A cell key packs the indices into one 64-bit integer, ``gx * 2^32 + gy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SHIFT = 4294967296  # 2^32: the factor that packs gx above gy in a cell key


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def nearest_index(v, lo, interval) -> Column:
    """Index of the nearest grid line: halves round up, also below zero."""
    return F.floor((_c(v) - _c(lo)) / _c(interval) + F.lit(0.5))


def cell_key(gx, gy) -> Column:
    """Pack two grid indices into one 64-bit key (a negative gy borrows from gx)."""
    return _c(gx).cast("long") * F.lit(KEY_SHIFT) + _c(gy).cast("long")


def key_gy(key) -> Column:
    """Inverse of :func:`cell_key` for the y index (signed 32-bit)."""
    k = _c(key)
    return (F.pmod(k + F.lit(2147483648), F.lit(KEY_SHIFT)) - F.lit(2147483648)).cast("int")


def key_gx(key) -> Column:
    """Inverse of :func:`cell_key` for the x index."""
    k = _c(key)
    return F.shiftright(k - key_gy(k).cast("long"), 32).cast("int")


def grid_coordinate(index, lo, interval) -> Column:
    """Coordinate of a grid index."""
    return _c(lo) + _c(index) * _c(interval)


def grid_extent(lo, hi, interval) -> Column:
    """Number of grid lines covering ``[lo, hi]``: ``ceil((hi-lo)/i) + 1``."""
    return (F.ceil((_c(hi) - _c(lo)) / _c(interval)) + F.lit(1)).cast("int")
