"""Shapefile ingest: a tiny .shp/.shx/.dbf triple written here, read by record ranges."""

import os
import struct

from roadmatch.sources.shapefile import _part_texts, read_shapefile_roads, shapefile_roads_ingest

FIELDS = [("osm_id", 10), ("fclass", 12), ("name", 20)]


def _write(base, records):
    """records: (osm_id, fclass, name, points or None, deleted)."""
    shp, shx, offset = [], [], 100
    for i, (_, _, _, pts, _) in enumerate(records):
        if pts is None:
            content = struct.pack("<i", 0)
        else:
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            content = struct.pack("<i4dii", 3, min(xs), min(ys), max(xs), max(ys), 1, len(pts)) + struct.pack("<i", 0)
            content += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        shp.append(struct.pack(">2i", i + 1, len(content) // 2) + content)
        shx.append(struct.pack(">2i", offset // 2, len(content) // 2))
        offset += 8 + len(content)

    def header(length):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length // 2) + struct.pack("<2i8d", 1000, 3, *([0.0] * 8))

    with open(base + ".shp", "wb") as f:
        f.write(header(offset) + b"".join(shp))
    with open(base + ".shx", "wb") as f:
        f.write(header(100 + 8 * len(shx)) + b"".join(shx))
    rec_len = 1 + sum(w for _, w in FIELDS)
    with open(base + ".dbf", "wb") as f:
        f.write(struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(records), 32 + 32 * len(FIELDS) + 1, rec_len))
        for name, w in FIELDS:
            f.write(name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14)
        f.write(b"\x0d")
        for osm_id, fclass, name, _, deleted in records:
            f.write((b"*" if deleted else b" ") + b"".join(
                (v or "").encode().ljust(w, b" ") for v, (_, w) in zip((osm_id, fclass, name), FIELDS)
            ))
        f.write(b"\x1a")


def test_read_by_record_ranges(spark, scratch):
    folder = os.path.join(scratch, "shp")
    os.makedirs(folder)
    _write(os.path.join(folder, "a"), [
        ("1", "primary", "Main", [(16.0, 51.0), (16.001, 51.0)], False),
        ("2", "service", "", None, False),
        ("3", "track", "Gone", [(16.0, 51.0), (16.0, 51.001)], True),
        ("4", "path", " Side", [(16.0, 51.0), (16.0, 51.0), (16.002, 51.001)], False),
    ])
    _write(os.path.join(folder, "b"), [("5", "footway", "B", [(17.0, 52.0), (17.0005, 52.0)], False)])
    raw = read_shapefile_roads(spark, folder, records_per_partition=1)
    assert raw.rdd.getNumPartitions() == 5
    rows = {r.road_id: r for r in raw.collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert rows[2].wkt is None and rows[4].name == " Side"
    clean = {r.road_id: r for r in shapefile_roads_ingest(spark, folder, records_per_partition=2).collect()}
    assert set(clean) == {1, 4, 5}
    assert clean[4].n_vertices == 3 and abs(clean[1].length_m - 100.0) < 1e-6


def test_parts_of_a_record_are_separate_lines():
    points = [(0.0, 0.0), (1.0, 0.0), (5.0, 5.0), (6.0, 5.0), (7.0, 5.0)]
    content = struct.pack("<i4dii2i", 3, 0.0, 0.0, 7.0, 5.0, 2, len(points), 0, 2)
    content += b"".join(struct.pack("<2d", *p) for p in points)
    assert _part_texts(content) == ["LINESTRING (0.0 0.0, 1.0 0.0)", "LINESTRING (5.0 5.0, 6.0 5.0, 7.0 5.0)"]
    assert _part_texts(struct.pack("<i", 0)) == [None]
