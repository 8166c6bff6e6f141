"""Road change feed jobs: merge into the road table and the quarantine of refused edits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path
from ..sources import edits as edit_source
from ..sources.tables import read_table


def road_edits_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roads after the change feed: the newest valid edit per road decides; deletes remove.

    Merges the edits in place into the road table ``roads`` below ``out_dir``, which starts as the road lines if it is
    missing, and writes the refused ones to ``rejects``.
    """
    out_dir = out_dir or fresh_path(spark, "road_edits")
    edits = read_table(spark, data_dir, "road_edits")
    edit_source.edit_rejects(edits).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    edit_source.create_road_table(spark, f"{out_dir}/roads", read_table(spark, data_dir, "road_lines"))
    edit_source.merge_into_road_table(spark, f"{out_dir}/roads", edits, uuid.uuid4().hex)
    return edit_source.stored_roads(spark, f"{out_dir}/roads").select(*edit_source.OUTPUT_COLUMNS)


def road_edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits the merge refuses: unknown operation, or an upsert without a usable line."""
    return edit_source.edit_rejects(read_table(spark, data_dir, "road_edits"))


# Edits whose op or geometry is refused, with the rules of the road ingest for the geometry.
_EDIT_GEOMETRY = r"""
edit_text as (
  select *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) as op_norm,
    regexp_replace(wkt, '^\s+|\s+$', '', 'g') as t from road_edits
),
edit_parts as (
  select *, string_split(regexp_extract(t, '(?is)^LINESTRING\s*(?:Z\s*)?\((.*)\)$', 1), ',') as parts from edit_text
),
edit_classified as (
  select *,
    case
      when op_norm is null or op_norm not in ('upsert', 'delete') then 'bad_op'
      when op_norm = 'upsert' and (
        wkt is null or t = ''
        or regexp_matches(t, '(?i)^LINESTRING\s*(?:Z\s*)?EMPTY$')
        or not regexp_matches(t, '(?is)^LINESTRING\s*(?:Z\s*)?\((.*)\)$')
        or not list_bool_and(list_transform(parts, lambda v: regexp_matches(v,
          '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?\s*$')))
        or len(parts) < 2) then 'bad_geometry'
    end as reason
  from edit_parts
)
"""

ROAD_EDIT_REJECTS_SQL = "with " + _EDIT_GEOMETRY.strip() + """
select edit_id, road_id, reason from edit_classified where reason is not null
"""

ROAD_EDITS_APPLY_SQL = "with " + _EDIT_GEOMETRY.strip() + """,
last_edit as (
  select * from (
    select *, row_number() over (partition by road_id order by edited_at desc, edit_id desc) as rn
    from edit_classified where reason is null) where rn = 1
)
select coalesce(e.road_id, r.road_id) as road_id,
  case when e.road_id is null then r.name else e.name end as name,
  case when e.road_id is null then r.fclass else e.fclass end as fclass,
  case when e.road_id is null then r.maxspeed else e.maxspeed end as maxspeed,
  case when e.road_id is null then r.wkt else e.wkt end as wkt,
  r.region_id, e.edit_id as last_edit_id
from road_lines r full outer join last_edit e on e.road_id = r.road_id
where e.op_norm is null or e.op_norm <> 'delete'
"""
