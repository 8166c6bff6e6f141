"""Mesh jobs: grid definition, build, lookup, statistics, storage and refresh."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mesh
from ..operators.dictionary import dense_ids
from ..session import artefact_path, fresh_path, source_name
from ..sources.roads import road_segments
from ..sources.sql import CLEAN_FIXES_CTE, PARSED_ROADS_CTE, with_ctes
from ..sources.tables import files_state, read_table
from . import common
from .common import DEFAULT_INTERVAL_M, DEFAULT_RADIUS_M, pairs_in_tiles
from .matching import edited_roads

GRID_POINTS_INTERVAL_M = 1000.0


def mesh_config(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Grid of the clean roads: bounds widened by one interval, width, height, point count."""
    return mesh.mesh_config(common.roads(spark, data_dir), interval_m).select(*mesh.CONFIG_COLUMNS)


def grid_points(spark: SparkSession, data_dir: str, interval_m: float = GRID_POINTS_INTERVAL_M) -> DataFrame:
    """Every grid point of a coarse mesh with indices, coordinates and cell key."""
    return mesh.grid_points(mesh.mesh_config(common.roads(spark, data_dir), interval_m))


def fix_cells(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Each clean fix snapped to its nearest grid point of the road mesh."""
    cfg = mesh.mesh_config(common.roads(spark, data_dir), interval_m)
    snapped = mesh.snap_points(common.fixes(spark, data_dir).select("fix_id", "lon", "lat"), cfg, "lon", "lat")
    return snapped.select("fix_id", "gx", "gy", "cell_key", "snap_x", "snap_y")


def _candidates(roads: DataFrame, interval_m: float, strategy: str = "cover") -> tuple[DataFrame, DataFrame]:
    cfg = mesh.mesh_config(roads, interval_m)
    seg = road_segments(roads)
    if strategy == "cover":
        return mesh.cover_candidates(seg, cfg), cfg
    if strategy == "dense":
        return mesh.dense_candidates(seg, cfg), cfg
    raise ValueError(f"unknown mesh build strategy {strategy!r}")


def mesh_cells(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M,
               strategy: str = "cover", out: str | None = None) -> DataFrame:
    """Every (grid point, road) pair within one interval, written as a table at ``out``: ``cell_key, gx, gy, road_id``."""
    cand, _ = _candidates(common.roads(spark, data_dir), interval_m, strategy)
    return common.written(mesh.mesh_cells(cand), out or fresh_path(spark, "mesh_cells"))


def mesh_cells_grouped(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M,
                       strategy: str = "cover") -> DataFrame:
    """The mesh as a lookup table: one row per non-empty cell with its sorted road set."""
    cand, _ = _candidates(common.roads(spark, data_dir), interval_m, strategy)
    return mesh.group_cells(cand)


def mesh_size(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    cells = mesh_cells_grouped(spark, data_dir, interval_m)
    return mesh.mesh_size(cells).select(F.lit(float(interval_m)).alias("interval_m"), "n_cells")


def mesh_stats(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    return mesh.mesh_stats(mesh_cells_grouped(spark, data_dir, interval_m))


def mesh_stats_text(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    return mesh.mesh_stats_text(mesh_stats(spark, data_dir, interval_m))


def lookup_fixes(fixes: DataFrame, cells: DataFrame, config: DataFrame) -> DataFrame:
    snapped = mesh.snap_points(fixes.select("fix_id", "lon", "lat"), config, "lon", "lat")
    return mesh.lookup(snapped, cells, ["fix_id"])


def mesh_lookup(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Every clean fix matched through the stored mesh, built first if missing: the road set of its nearest grid point."""
    path = mesh_artefact_path(spark, data_dir, interval_m)
    build_and_save_mesh(common.roads(spark, data_dir), interval_m, path)
    cells, config, _ = mesh.load_mesh(spark, path)
    return lookup_fixes(common.fixes(spark, data_dir), cells, config)


def mesh_pairs(lookups: DataFrame) -> DataFrame:
    return lookups.select("fix_id", F.explode("road_ids").alias("road_id"))


def mesh_lookup_names(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Mesh lookup answered with road names; ``unknown`` for unnamed or unknown roads."""
    rd = common.roads(spark, data_dir)
    pairs = mesh_pairs(mesh_lookup(spark, data_dir, interval_m))
    named = pairs.join(rd.select("road_id", "name"), "road_id", "left")
    return named.select("fix_id", "road_id", F.coalesce("name", F.lit("unknown")).alias("road_name"))


def mesh_match_fixes(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Approximate (fix, road) pairs by mesh lookup with radius equal to the interval."""
    return mesh_pairs(mesh_lookup(spark, data_dir, interval_m))


def mesh_vs_exact(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """Mesh pairs against exact pairs at the same radius, with the grid's error bounds checked.

    The exact roads of a fix travel as one row to its cell, where both sets are compared, so no pairs are shuffled.
    """
    rd = common.roads(spark, data_dir)
    cand, cfg = _candidates(rd, interval_m)
    fx = mesh.snap_points(common.fixes(spark, data_dir).select("fix_id", "lon", "lat"), cfg, "lon", "lat")
    # Exact distances up to the outer bound, to count both error laws in one join.
    outer = (1.0 + math.sqrt(0.5)) * interval_m
    inner = (1.0 - math.sqrt(0.5)) * interval_m
    bounds = {"guaranteed": inner, "exact": float(interval_m), "wide": outer}
    pairs = pairs_in_tiles(fx, rd, outer, fix=("fix_id", "cell_key"))
    band = F.lit("wide")
    for name in ("exact", "guaranteed"):
        band = F.when(F.col("dist_m") <= F.lit(bounds[name]), F.lit(name)).otherwise(band)
    near = pairs.withColumn("band", band).groupBy("_tile", "fix_id", "cell_key").agg(
        *[F.collect_list(F.when(F.col("band") == name, F.col("road_id"))).alias(name) for name in bounds]
    )
    # Every fix has a row of its own too, by which the pairs of the mesh are counted.
    rows = near.drop("_tile").unionByName(fx.select("fix_id", "cell_key"), allowMissingColumns=True)
    found = mesh.lookup(rows, mesh.group_cells(cand), list(bounds))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    both = {name: total(F.size(F.array_intersect(name, "road_ids"))) for name in bounds}
    either = {name: total(F.size(name)) for name in bounds}
    n = found.select(*[F.coalesce(name, F.array().cast("array<bigint>")).alias(name) for name in bounds], "road_ids",
                     F.when(F.col("exact").isNull(), F.col("n_roads")).alias("n_roads")).agg(
        (either["guaranteed"] + either["exact"]).alias("n_exact"),
        total("n_roads").alias("n_mesh"),
        (both["guaranteed"] + both["exact"]).alias("n_both"),
        (either["guaranteed"] - both["guaranteed"]).alias("n_guaranteed_missing"),
        both["wide"].alias("n_wide"),
    )
    return n.select(
        F.lit(float(interval_m)).alias("interval_m"), "n_exact", "n_mesh", "n_both",
        (F.col("n_exact") - F.col("n_both")).alias("n_exact_only"),
        (F.col("n_mesh") - F.col("n_both")).alias("n_mesh_only"),
        "n_guaranteed_missing",
        (F.col("n_mesh") - F.col("n_both") - F.col("n_wide")).alias("n_excess"),
    )


def road_dictionary_of(roads: DataFrame) -> DataFrame:
    """Dense ids for distinct non-null names in code-point order, with road counts."""
    names = roads.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n_roads"))
    return dense_ids(names, "name", "name_id").select("name_id", "name", "n_roads")


def road_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer ids for the distinct road names, as stored with a mesh."""
    return road_dictionary_of(common.roads(spark, data_dir))


def edit_name_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in road edits resolved to dictionary ids; -1 for names the dictionary lacks."""
    d = road_dictionary(spark, data_dir)
    e = read_table(spark, data_dir, "road_edits").where(F.col("name").isNotNull()).select("edit_id", "name")
    j = e.join(d.select("name", "name_id"), "name", "left")
    return j.select("edit_id", "name", F.coalesce("name_id", F.lit(-1)).cast("int").alias("name_id"))


def mesh_artefact_path(spark: SparkSession, source: str, interval_m: float, **sample) -> str:
    """Artefact path keyed by source, interval and any sample parameters.

    The source counts with the state of its road files, so that roads written anew get a new mesh.
    """
    state = f"roads={files_state(read_table(spark, source, 'road_lines'))}"
    key = [f"interval_m={float(interval_m):g}"] + [f"{k}={v}" for k, v in sorted(sample.items())]
    return artefact_path(spark, "mesh", source_name(source), state, *key)


def parsed_once(roads: DataFrame) -> DataFrame:
    """What a mesh needs of clean roads, written as a table: grid, cells, names and shapes each read them, and parsing is costly."""
    columns = roads.select("road_id", "name", "vertices", "min_x", "min_y", "max_x", "max_y")
    return common.written(columns, fresh_path(roads.sparkSession, "mesh_roads"))


def _save_mesh_of(roads: DataFrame, interval_m: float, path: str) -> None:
    cand, cfg = _candidates(roads, interval_m)
    mesh.save_mesh(
        mesh.group_cells(cand), cfg.select(*mesh.CONFIG_COLUMNS), road_dictionary_of(roads), path, mesh.road_shapes(roads)
    )


def build_and_save_mesh(roads: DataFrame, interval_m: float, path: str, overwrite: bool = False) -> bool:
    """Build and save a mesh unless the artefact exists; True when it was built."""
    spark = roads.sparkSession
    if mesh.mesh_exists(spark, path) and not overwrite:
        return False
    _save_mesh_of(parsed_once(roads), interval_m, path)
    return True


def mesh_store(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M,
               overwrite: bool = False, path: str | None = None) -> DataFrame:
    """Build the mesh if not stored yet, save cells, config and dictionary, and load the cells back."""
    path = path or mesh_artefact_path(spark, data_dir, interval_m)
    build_and_save_mesh(common.roads(spark, data_dir), interval_m, path, overwrite)
    cells, _, _ = mesh.load_mesh(spark, path)
    return cells.select("cell_key", "n_roads", "road_ids")


def patched_cells(stored: DataFrame, changed: DataFrame, roads: DataFrame, config: DataFrame) -> DataFrame:
    """Stored cells brought up to date on the same grid.

    Cells that hold a changed road lose it, and the cover of the changed roads as they are now is added. Every
    other cell keeps its stored set. The mesh moves once, to meet these differences.
    """
    cover = mesh.cover_candidates(road_segments(roads.join(changed, "road_id", "left_semi")), config)
    held = stored.select("cell_key", F.explode("road_ids").alias("road_id")).join(changed, "road_id", "left_semi")
    pairs = held.select("cell_key", F.col("road_id").alias("gone"), F.lit(None).cast("long").alias("come")).unionByName(
        cover.select("cell_key", F.lit(None).cast("long").alias("gone"), F.col("road_id").alias("come"))
    )
    differences = pairs.groupBy("cell_key").agg(F.collect_set("gone").alias("gone"), F.collect_set("come").alias("come"))
    both = stored.select("cell_key", "road_ids").join(differences, "cell_key", "full_outer")
    kept = F.array_except(F.coalesce("road_ids", F.array().cast("array<bigint>")), "gone")
    ids = F.when(F.col("gone").isNull(), F.col("road_ids")).otherwise(F.sort_array(F.array_union(kept, "come")))
    patched = both.select("cell_key", ids.alias("road_ids")).where(F.size("road_ids") > 0)
    return patched.select("cell_key", F.size("road_ids").cast("int").alias("n_roads"), "road_ids")


def changed_roads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of roads whose shapes differ, as a table, so that its real size decides how it is joined with a mesh."""
    both = old.withColumnRenamed("shape", "old").join(new, "road_id", "full_outer")
    changed = both.where(~F.col("old").eqNullSafe(F.col("shape"))).select("road_id").distinct()
    return common.written(changed, fresh_path(old.sparkSession, "changed_roads"))


def refresh_mesh(roads: DataFrame, interval_m: float, path: str, start: str | None = None) -> None:
    """Replace the mesh stored at ``path`` by that of ``roads``; whoever loads it next sees them.

    Roads that were added, deleted or moved are found by the shapes stored with the mesh. On an
    unchanged grid only the cells of those roads are rebuilt, else the whole mesh. ``start`` names
    another stored mesh to begin with, which stays as it is.
    """
    spark = roads.sparkSession
    roads = parsed_once(roads)
    cells, stored_config, _ = mesh.load_mesh(spark, start or path)
    config = mesh.mesh_config(roads, interval_m).select(*mesh.CONFIG_COLUMNS)
    if stored_config.select(*mesh.CONFIG_COLUMNS).first() != config.first():
        _save_mesh_of(roads, interval_m, path)
        return
    shapes = mesh.road_shapes(roads)
    changed = changed_roads(mesh.load_shapes(spark, start or path), shapes)
    mesh.save_mesh(patched_cells(cells, changed, roads, config), config, road_dictionary_of(roads), path, shapes)


def mesh_refresh_after_edits(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M,
                             path: str | None = None) -> DataFrame:
    """Bring a stored mesh up to date with the change feed and return its cells.

    By default this is the mesh kept for the edited roads, apart from that of the roads as
    exported; it starts from the latter, which is built if missing. ``path`` names any other stored mesh. Jobs that
    are given the same path, such as :func:`mesh_store` and the lookup of a fix stream, see the
    edited roads from then on.
    """
    start = path or mesh_artefact_path(spark, data_dir, interval_m)
    path = path or mesh_artefact_path(spark, data_dir, interval_m, edits="applied")
    if not mesh.mesh_exists(spark, path):
        build_and_save_mesh(common.roads(spark, data_dir), interval_m, start)
    else:
        start = path
    refresh_mesh(edited_roads(spark, data_dir), interval_m, path, start)
    cells, _, _ = mesh.load_mesh(spark, path)
    return cells.select("cell_key", "n_roads", "road_ids")


def compare_meshes(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """One row on what became of the cells of a stored mesh in another one of the same interval.

    Cells are ``n_dropped``, ``n_added``, ``n_rebuilt`` if they hold a road in either mesh whose line differs between
    the two, or else ``n_copied``. If the grid starts elsewhere, no cell is kept.

    On one grid a road that didn't change is in the same cells of both meshes. So the cells with changed roads tell
    all differences, and neither mesh has to be shuffled.
    """
    (old, old_config, _), (new, new_config, _) = (mesh.load_mesh(spark, path) for path in (old_path, new_path))
    was, now = old_config.first(), new_config.first()
    moved = (was.min_x, was.min_y) != (now.min_x, now.min_y)
    total = old.agg(F.count(F.lit(1)).alias("n_old")).crossJoin(new.agg(F.count(F.lit(1)).alias("n_new")))
    if moved:
        states = total.select("*", *[F.lit(0).cast("long").alias(f"n_{x}") for x in ("copied", "rebuilt")],
                              F.col("n_old").alias("n_dropped"), F.col("n_new").alias("n_added"))
    else:
        changed = changed_roads(mesh.load_shapes(spark, old_path), mesh.load_shapes(spark, new_path))

        def touched(cells: DataFrame, side: str) -> DataFrame:
            held = cells.select("cell_key", "n_roads", F.explode("road_ids").alias("road_id")).join(changed, "road_id", "left_semi")
            n = held.groupBy("cell_key", "n_roads").agg(F.count(F.lit(1)).alias("n"))
            return n.select("cell_key", F.lit(side).alias("side"), (F.col("n") < F.col("n_roads")).alias("shared"))

        either = touched(old, "old").unionByName(touched(new, "new")).groupBy("cell_key").agg(
            *[F.max((F.col("side") == side) | F.col("shared")).alias(side) for side in ("old", "new")]
        )
        count = lambda which, name: F.count(F.when(which, 1)).alias(name)
        states = total.crossJoin(either.agg(
            count(F.col("old") & F.col("new"), "n_rebuilt"), count(~F.col("new"), "n_dropped"), count(~F.col("old"), "n_added")
        )).withColumn("n_copied", F.col("n_old") - F.col("n_rebuilt") - F.col("n_dropped"))
    return states.select(F.lit(was.interval_m).alias("interval_m"), F.lit(moved).alias("grid_moved"), "n_old", "n_new",
                         "n_copied", "n_rebuilt", "n_dropped", "n_added")


def mesh_refresh_stats(spark: SparkSession, data_dir: str, interval_m: float = DEFAULT_INTERVAL_M) -> DataFrame:
    """What the road edits cost a stored mesh: its cells copied, rebuilt, dropped and added by the refresh."""
    old, new = mesh_artefact_path(spark, data_dir, interval_m), mesh_artefact_path(spark, data_dir, interval_m, edits="applied")
    build_and_save_mesh(common.roads(spark, data_dir), interval_m, old)
    mesh_refresh_after_edits(spark, data_dir, interval_m)
    return compare_meshes(spark, old, new)


__all__ = [
    "DEFAULT_RADIUS_M", "mesh_config", "grid_points", "fix_cells", "mesh_cells", "mesh_cells_grouped",
    "mesh_size", "mesh_stats", "mesh_stats_text", "mesh_lookup", "mesh_lookup_names", "mesh_match_fixes",
    "mesh_vs_exact", "road_dictionary", "edit_name_ids", "mesh_store", "mesh_refresh_after_edits",
    "mesh_refresh_stats",
]


# Reference SQL (DuckDB) for the mesh jobs at the default interval of 10 m. The
# cells are enumerated over each segment's bounding box and tested with the same
# distance formula as the engine.
_MESH = with_ctes(PARSED_ROADS_CTE) + r""",
cfg as (
  select 10e0 as interval_m, 10e0 / 100000e0 as i,
    min(min_x) - 10e0 / 100000e0 as min_x, min(min_y) - 10e0 / 100000e0 as min_y,
    max(max_x) + 10e0 / 100000e0 as max_x, max(max_y) + 10e0 / 100000e0 as max_y
  from clean_roads
),
grid as (
  select *, (ceil((max_x - min_x) / i) + 1)::integer as width, (ceil((max_y - min_y) / i) + 1)::integer as height
  from cfg
),
seg_cols as (
  select s.*, g.min_x as mx, g.min_y as my, g.i, g.width, g.height,
    unnest(range(greatest(ceil((least(s.x1, s.x2) - g.i - 1e-9 - g.min_x) / g.i), 0)::bigint,
                 least(floor((greatest(s.x1, s.x2) + g.i + 1e-9 - g.min_x) / g.i), g.width - 1)::bigint + 1)) as gx
  from road_segs s, grid g
),
seg_cells as (
  select *, unnest(range(greatest(ceil((least(y1, y2) - i - 1e-9 - my) / i), 0)::bigint,
                         least(floor((greatest(y1, y2) + i + 1e-9 - my) / i), height - 1)::bigint + 1)) as gy
  from seg_cols
),
cell_dist as (
  select gx, gy, road_id, px, py, x1, y1, x2, y2, x2 - x1 as dx, y2 - y1 as dy
  from (select *, mx + gx * i as px, my + gy * i as py from seg_cells)
),
mesh_pairs as (
  select distinct gx * 4294967296 + gy as cell_key, gx::integer as gx, gy::integer as gy, road_id
  from cell_dist
  where case
      when dx*dx+dy*dy = 0 then sqrt((px-x1)*(px-x1)+(py-y1)*(py-y1))
      when ((px-x1)*dx+(py-y1)*dy)/(dx*dx+dy*dy) <= 0 then sqrt((px-x1)*(px-x1)+(py-y1)*(py-y1))
      when ((px-x1)*dx+(py-y1)*dy)/(dx*dx+dy*dy) >= 1 then sqrt((px-x2)*(px-x2)+(py-y2)*(py-y2))
      else abs(((y1-py)*dx-(x1-px)*dy)/(dx*dx+dy*dy))*sqrt(dx*dx+dy*dy)
    end * 100000e0 <= 10e0
),
mesh_grouped as (
  select cell_key, count(*)::integer as n_roads, list_sort(list(road_id)) as road_ids from mesh_pairs group by cell_key
)
"""

MESH_CONFIG_SQL = with_ctes(PARSED_ROADS_CTE) + r""",
cfg as (
  select 10e0 as interval_m, 10e0 / 100000e0 as i,
    min(min_x) - 10e0 / 100000e0 as min_x, min(min_y) - 10e0 / 100000e0 as min_y,
    max(max_x) + 10e0 / 100000e0 as max_x, max(max_y) + 10e0 / 100000e0 as max_y
  from clean_roads
)
select interval_m, min_x, min_y, max_x, max_y, (ceil((max_x - min_x) / i) + 1)::integer as width,
  (ceil((max_y - min_y) / i) + 1)::integer as height,
  ((ceil((max_x - min_x) / i) + 1)::bigint * (ceil((max_y - min_y) / i) + 1)::bigint) as n_grid_points
from cfg
"""

MESH_CELLS_SQL = _MESH + "select cell_key, gx, gy, road_id from mesh_pairs"

MESH_CELLS_GROUPED_SQL = _MESH + "select cell_key, n_roads, road_ids from mesh_grouped"

MESH_SIZE_SQL = _MESH + "select 10e0 as interval_m, count(*) as n_cells from mesh_grouped"

MESH_STATS_SQL = _MESH + """
select n_roads as roads_per_cell, count(*) as n_cells from mesh_grouped group by n_roads
"""

MESH_STATS_TEXT_SQL = _MESH + """
select 'count_distinct=' || count(*) || ', pointsCount->roadsMapped='
  || string_agg('(' || roads_per_cell || ',' || n_cells || ')', ',' order by roads_per_cell) as stats
from (select n_roads as roads_per_cell, count(*) as n_cells from mesh_grouped group by n_roads)
"""

FIX_CELLS_SQL = with_ctes(PARSED_ROADS_CTE, CLEAN_FIXES_CTE) + r""",
cfg as (
  select 10e0 / 100000e0 as i, min(min_x) - 10e0 / 100000e0 as min_x, min(min_y) - 10e0 / 100000e0 as min_y
  from clean_roads
),
snapped as (
  select f.fix_id, floor((f.lon - c.min_x) / c.i + 0.5)::integer as gx, floor((f.lat - c.min_y) / c.i + 0.5)::integer as gy,
    c.min_x, c.min_y, c.i
  from clean_fixes f, cfg c
)
select fix_id, gx, gy, gx::bigint * 4294967296 + gy as cell_key, min_x + gx * i as snap_x, min_y + gy * i as snap_y
from snapped
"""

MESH_LOOKUP_SQL = _MESH + r""",
snapped as (
  select f.fix_id, floor((f.lon - g.min_x) / g.i + 0.5)::bigint * 4294967296 + floor((f.lat - g.min_y) / g.i + 0.5)::bigint
    as cell_key
  from clean_fixes f, grid g
)
select s.fix_id, s.cell_key, coalesce(m.n_roads, 0) as n_roads, coalesce(m.road_ids, []::bigint[]) as road_ids
from snapped s left join mesh_grouped m using (cell_key)
"""
MESH_LOOKUP_SQL = MESH_LOOKUP_SQL.replace(
    "with " + PARSED_ROADS_CTE.strip(), "with " + PARSED_ROADS_CTE.strip() + ",\n" + CLEAN_FIXES_CTE.strip(), 1
)

ROAD_DICTIONARY_SQL = with_ctes(PARSED_ROADS_CTE) + """
select (dense_rank() over (order by name) - 1)::integer as name_id, name, n_roads
from (select name, count(*) as n_roads from clean_roads where name is not null group by name)
"""

EDIT_NAME_IDS_SQL = with_ctes(PARSED_ROADS_CTE) + """,
dict as (
  select (dense_rank() over (order by name) - 1)::integer as name_id, name
  from (select distinct name from clean_roads where name is not null)
)
select e.edit_id, e.name, coalesce(d.name_id, -1) as name_id
from road_edits e left join dict d on d.name = e.name where e.name is not null
"""
