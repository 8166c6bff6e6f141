"""Comparing a Spark result with a reference SQL result, order-free, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["road_regions", "road_lines", "road_edits", "gps_fixes", "run_log"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    s_rows = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    d_cols, d = duckdb_rows(data_dir, sql)
    pos = [d_cols.index(c) for c in cols]
    d_rows = sorted((tuple(_norm(r[i]) for i in pos) for r in d), key=_key)
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} != {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not _close(a, b, rel, abs_):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
