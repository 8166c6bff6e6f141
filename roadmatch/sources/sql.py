"""Reference SQL (DuckDB dialect) for the ingest rules, as common table expressions.

They restate the rules of the Spark ingest in another engine, so the tests can
compare the two. Views carry the raw table names.
"""

# Parsed road rows: trimmed text, vertex list parts, reason (null when usable), ordinates.
PARSED_ROADS_CTE = r"""
road_text as (
  select *, regexp_replace(wkt, '^\s+|\s+$', '', 'g') as t from road_lines
),
road_parts as (
  select *, string_split(regexp_extract(t, '(?is)^LINESTRING\s*(?:Z\s*)?\((.*)\)$', 1), ',') as parts
  from road_text
),
road_parsed as (
  select *,
    case
      when wkt is null or t = '' then 'null'
      when regexp_matches(t, '(?i)^LINESTRING\s*(?:Z\s*)?EMPTY$') then 'empty'
      when not regexp_matches(t, '(?is)^LINESTRING\s*(?:Z\s*)?\((.*)\)$')
        or not list_bool_and(list_transform(parts, lambda v: regexp_matches(v,
          '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?\s*$')))
        then 'unparseable'
      when len(parts) < 2 then 'short'
    end as reason
  from road_parts
),
clean_roads as (
  select road_id, name, fclass, region_id, xs, ys, len(xs)::integer as n_vertices,
    list_sum(list_transform(range(1, len(xs)), lambda i:
      sqrt((xs[i+1]-xs[i])*(xs[i+1]-xs[i]) + (ys[i+1]-ys[i])*(ys[i+1]-ys[i])))) * 100000e0 as length_m,
    list_min(xs) as min_x, list_min(ys) as min_y, list_max(xs) as max_x, list_max(ys) as max_y
  from (
    select *,
      list_transform(parts, lambda v: cast(regexp_extract(v,
        '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) as double)) as xs,
      list_transform(parts, lambda v: cast(regexp_extract(v,
        '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 2) as double)) as ys
    from road_parsed where reason is null
  )
),
road_segs as (
  select road_id, (i - 1)::integer as seq, xs[i] as x1, ys[i] as y1, xs[i+1] as x2, ys[i+1] as y2
  from (select road_id, xs, ys, unnest(range(1, len(xs))) as i from clean_roads)
)
"""

# Clean fixes: earliest copy per fix id, usable position, provider normalised.
CLEAN_FIXES_CTE = r"""
fix_first as (
  select * exclude (rn) from (
    select *, row_number() over (partition by fix_id order by received_at, recorded_at, device_id, lon, lat,
      accuracy_m, speed_kmh, heading_deg, provider) as rn
    from gps_fixes) where rn = 1
),
fix_classified as (
  select fix_id, device_id, recorded_at, received_at, lon, lat, accuracy_m, speed_kmh, heading_deg,
    lower(regexp_replace(provider, '^\s+|\s+$', '', 'g')) as provider,
    case
      when lon is null or lat is null then 'missing'
      when abs(lon) > 180 or abs(lat) > 90 then 'out_of_range'
      when not exists (select 1 from road_regions r
        where lon between r.min_x - 0.05 and r.max_x + 0.05 and lat between r.min_y - 0.05 and r.max_y + 0.05)
        then 'off_extent'
    end as reason
  from fix_first
),
clean_fixes as (select * exclude (reason) from fix_classified where reason is null)
"""

# Exact pairs within 10 m, with the same distance formula and operation order as the engine.
MATCH_PAIRS_CTE = r"""
seg_cand as (
  select f.fix_id, s.road_id, f.lon as px, f.lat as py, s.x1, s.y1, s.x2, s.y2,
    s.x2 - s.x1 as dx, s.y2 - s.y1 as dy
  from clean_fixes f join road_segs s
    on f.lon between least(s.x1, s.x2) - 0.00011 and greatest(s.x1, s.x2) + 0.00011
   and f.lat between least(s.y1, s.y2) - 0.00011 and greatest(s.y1, s.y2) + 0.00011
),
seg_dist as (
  select fix_id, road_id,
    case
      when dx*dx+dy*dy = 0 then sqrt((px-x1)*(px-x1)+(py-y1)*(py-y1))
      when ((px-x1)*dx+(py-y1)*dy)/(dx*dx+dy*dy) <= 0 then sqrt((px-x1)*(px-x1)+(py-y1)*(py-y1))
      when ((px-x1)*dx+(py-y1)*dy)/(dx*dx+dy*dy) >= 1 then sqrt((px-x2)*(px-x2)+(py-y2)*(py-y2))
      else abs(((y1-py)*dx-(x1-px)*dy)/(dx*dx+dy*dy))*sqrt(dx*dx+dy*dy)
    end * 100000e0 as dist_m
  from seg_cand
),
match_pairs as (
  select fix_id, road_id, min(dist_m) as dist_m from seg_dist where dist_m <= 10 group by fix_id, road_id
)
"""


def with_ctes(*ctes: str) -> str:
    return "with " + ",\n".join(c.strip() for c in ctes) + "\n"
