"""Geometry as plain columns: line-string text parsing, segments, distances.

A road is an ``ARRAY<STRUCT<x DOUBLE, y DOUBLE>>`` of vertices. Vertex lists are
parsed for whole columns of texts at once; the rest is built-in column expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .units import PER_DEGREE_M

# One ordinate of a vertex: optional sign, digits with optional fraction, optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One vertex: two or three ordinates separated by white space; the third is ignored. A line end may follow.
VERTEX_PATTERN = rf"^[\t-\r ]*(?P<x>{NUMBER})[\t-\r ]+(?P<y>{NUMBER})(?:[\t-\r ]+{NUMBER})?[\t-\r ]*[\x{{85}}\x{{2028}}\x{{2029}}]?$"
# A line string: keyword in any case, optional Z marker, vertex list in brackets.
LINE_PATTERN = r"(?is)^LINESTRING\s*(?:Z\s*)?\((.*)\)$"
# The empty line string, in any case, with or without Z marker.
EMPTY_PATTERN = r"(?i)^LINESTRING\s*(?:Z\s*)?EMPTY$"

# Reasons a geometry text is refused, in the order they are tested.
REJECT_NULL = "null"
REJECT_EMPTY = "empty"
REJECT_UNPARSEABLE = "unparseable"
REJECT_SHORT = "short"


def strip_ws(c: Column) -> Column:
    """Trim any white space (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _ordinates(texts: pa.Array) -> pa.Array:
    texts = pc.ascii_ltrim(texts, "+")
    try:
        return texts.cast(pa.float64())
    except pa.ArrowInvalid:  # a number beyond the range of doubles, which counts as infinite or zero
        return pa.array([None if t is None else float(t) for t in texts.to_pylist()], pa.float64())


def _vertex_lists(bodies: pa.Array) -> pa.Array:
    """Vertices of each comma-separated list, null where one of them can't be read."""
    parts = pc.split_pattern(pc.fill_null(bodies, ""), ",")
    found = pc.extract_regex(parts.flatten(), VERTEX_PATTERN)
    ends = parts.offsets.to_numpy()
    bad = np.concatenate([[0], np.cumsum(found.is_null().to_numpy(zero_copy_only=False))])
    points = pa.StructArray.from_arrays([_ordinates(pc.struct_field(found, name)) for name in "xy"], ["x", "y"])
    unread = pa.array(bad[ends[1:] - ends[0]] > bad[ends[:-1] - ends[0]])
    return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), points, mask=unread)


def line_vertices(wkt: Column) -> Column:
    """All vertices of line-string text, null if it has none or one that can't be read.

    Marked as not deterministic, so that filters on what is made of it don't parse the text again.
    """
    parse = F.arrow_udf(_vertex_lists, "array<struct<x: double, y: double>>").asNondeterministic()
    return parse(F.regexp_extract(strip_ws(wkt), LINE_PATTERN, 1))


def with_vertices(df: DataFrame, wkt: str = "wkt", reason: str = "reject_reason", vertices: str = "vertices") -> DataFrame:
    """Parse line-string text.

    Adds two columns: ``reason`` is null for a usable line (two or more
    vertices) and one of ``null``, ``empty``, ``unparseable``, ``short``
    otherwise; ``vertices`` is null unless the line is usable.
    """
    text, parsed = strip_ws(F.col(wkt)), F.col("_parsed")
    why = (
        F.when(F.col(wkt).isNull() | (text == ""), F.lit(REJECT_NULL))
        .when(text.rlike(EMPTY_PATTERN), F.lit(REJECT_EMPTY))
        .when(parsed.isNull(), F.lit(REJECT_UNPARSEABLE))
        .when(F.size(parsed) < 2, F.lit(REJECT_SHORT))
    )
    lines = df.withColumn("_parsed", line_vertices(F.col(wkt)))
    return lines.withColumns({reason: why, vertices: F.when(F.size(parsed) > 1, parsed)}).drop("_parsed")


def segment_pairs(vertices: Column) -> Column:
    """Consecutive vertex pairs ``ARRAY<STRUCT<a, b>>`` of a vertex array."""
    n = F.size(vertices)
    return F.arrays_zip(
        F.slice(vertices, 1, n - 1).alias("a"), F.slice(vertices, 2, n - 1).alias("b")
    )


def planar_length(vertices: Column) -> Column:
    """Sum of segment lengths in coordinate units, in vertex order."""
    return F.aggregate(
        segment_pairs(vertices),
        F.lit(0.0),
        lambda acc, s: acc
        + F.sqrt(
            (s["b"]["x"] - s["a"]["x"]) * (s["b"]["x"] - s["a"]["x"])
            + (s["b"]["y"] - s["a"]["y"]) * (s["b"]["y"] - s["a"]["y"])
        ),
    )


def vertex_bounds(vertices: Column) -> dict[str, Column]:
    """min_x, min_y, max_x, max_y of a vertex array."""
    xs = F.transform(vertices, lambda p: p["x"])
    ys = F.transform(vertices, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def explode_segments(df: DataFrame, vertices: str = "vertices", keep: list[str] | None = None) -> DataFrame:
    """One row per consecutive vertex pair: ``seq, x1, y1, x2, y2`` plus ``keep`` columns.

    Vertices stay inside their row, so no self-join or window is needed.
    """
    keep = keep or []
    exploded = df.select(*keep, F.posexplode(segment_pairs(F.col(vertices))).alias("seq", "s"))
    return exploded.select(
        *keep,
        F.col("seq").cast("int").alias("seq"),
        F.col("s.a.x").alias("x1"),
        F.col("s.a.y").alias("y1"),
        F.col("s.b.x").alias("x2"),
        F.col("s.b.y").alias("y2"),
    )


def segment_distance(px, py, x1, y1, x2, y2) -> Column:
    """Planar distance from a point to a segment, in coordinate units.

    The nearest point may be an end point; a zero-length segment is a point.
    Only ``*``, ``/`` and ``sqrt`` are used so that other SQL engines give
    identical doubles with the same formula.
    """
    px, py, x1, y1, x2, y2 = (F.col(c) if isinstance(c, str) else c for c in (px, py, x1, y1, x2, y2))
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    safe_l2 = F.when(l2 == 0, F.lit(1.0)).otherwise(l2)
    t = ((px - x1) * dx + (py - y1) * dy) / safe_l2
    to_start = F.sqrt((px - x1) * (px - x1) + (py - y1) * (py - y1))
    to_end = F.sqrt((px - x2) * (px - x2) + (py - y2) * (py - y2))
    across = F.abs(((y1 - py) * dx - (x1 - px) * dy) / safe_l2) * F.sqrt(l2)
    return (
        F.when(l2 == 0, to_start)
        .when(t <= 0, to_start)
        .when(t >= 1, to_end)
        .otherwise(across)
    )


def segment_distances(px, py, x1, y1, x2, y2) -> np.ndarray:
    """:func:`segment_distance` of whole arrays, with the same steps and so the same doubles."""
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    safe_l2 = np.where(l2 == 0, 1.0, l2)
    t = ((px - x1) * dx + (py - y1) * dy) / safe_l2
    to_start = np.sqrt((px - x1) * (px - x1) + (py - y1) * (py - y1))
    to_end = np.sqrt((px - x2) * (px - x2) + (py - y2) * (py - y2))
    across = np.abs(((y1 - py) * dx - (x1 - px) * dy) / safe_l2) * np.sqrt(l2)
    return np.where((l2 == 0) | (t <= 0), to_start, np.where(t >= 1, to_end, across))


def segment_length_m(x1="x1", y1="y1", x2="x2", y2="y2") -> Column:
    x1, y1, x2, y2 = (F.col(c) for c in (x1, y1, x2, y2))
    return F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) * F.lit(PER_DEGREE_M)
