"""Small data folders with made-up roads, fixes and edits."""

from datetime import datetime, timedelta

NOON = datetime(2026, 3, 5, 12)

LINES = ("road_id long, code int, fclass string, name string, ref string, oneway string, maxspeed int, layer int, "
         "bridge string, tunnel string, region_id long, wkt string")
FIXES = ("fix_id long, device_id long, recorded_at timestamp, received_at timestamp, lon double, lat double, "
         "accuracy_m double, speed_kmh double, heading_deg int, provider string")
EDITS = ("edit_id long, road_id long, op string, edited_at timestamp, editor string, name string, fclass string, "
         "maxspeed int, wkt string")
REGIONS = "region_id long, code string, name string, min_x double, min_y double, max_x double, max_y double"


def road(road_id, wkt, region_id=1, name=None):
    return (road_id, 1, "path", name, None, "B", 0, 0, "F", "F", region_id, wkt)


def fix(fix_id, lon, lat, hours=0.0, speed=None, device=1, received=1.0):
    """A fix recorded some hours after noon and received some hours after that."""
    at = NOON + timedelta(hours=hours)
    return (fix_id, device, at, at + timedelta(hours=received), lon, lat, 5.0, speed, None, "gps")


def edit(edit_id, road_id, hours, wkt=None):
    """An upsert with a line, or a delete without one."""
    return (edit_id, road_id, "upsert" if wkt else "delete", NOON + timedelta(hours=hours), "me", None, "path" if wkt else None, None, wkt)


def write_world(spark, folder, roads=(), fixes=(), edits=()):
    tables = {
        "road_lines": (roads, LINES), "gps_fixes": (fixes, FIXES), "road_edits": (edits, EDITS),
        "road_regions": ([(1, "a", "A", 0.0, 0.0, 4.0, 4.0)], REGIONS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
