"""Road shapefile folders read in parallel by record ranges.

A Spark Python Data Source (``format("roadshapefile")``). Planning reads only
the 100-byte headers of each ``.shx`` index to count records, and cuts every
file into ranges of ``records_per_partition``; each task then seeks to its
range in the ``.shx`` (8 bytes per record), the ``.shp`` geometry and the
``.dbf`` attribute table, and decodes only those records.

Layouts follow the published ESRI shapefile and dBase III formats:

* ``.shp``/``.shx`` header: file code 9994 and file length (16-bit words) big
  endian, version and shape type little endian, then the bounding box;
* ``.shx`` record: offset and content length in 16-bit words, big endian;
* ``.shp`` poly-line record (type 3): box, part count, point count, part
  starts, then x/y doubles, little endian; type 0 is a null shape;
* ``.dbf``: record count, header length and record length in the header,
  32-byte field descriptors ended by 0x0D, fixed-width text records whose
  first byte is ``*`` when deleted. Fields are padded on the right with
  blanks, so trailing blanks of a value can not be told from padding.

A record may hold several separate lines. Each part becomes a row of its own,
with the record's attributes and its vertices as line-string text, so the regular road ingest validates it like any other source.
"""

from __future__ import annotations

import os
import struct
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Attribute columns of a map road layer (region_id is optional), in the order the rows carry them.
ROAD_FIELDS = ["osm_id", "code", "fclass", "name", "ref", "oneway", "maxspeed", "layer", "bridge", "tunnel", "region_id"]
SCHEMA = (
    "source_file string, record int, part int, osm_id string, code string, fclass string, name string, ref string, "
    "oneway string, maxspeed string, layer string, bridge string, tunnel string, region_id string, wkt string"
)
POLYLINE = 3
POLYLINE_Z = 13
POLYLINE_M = 23


class RecordRange(InputPartition):
    def __init__(self, base: str, start: int, end: int):
        super().__init__(None)
        self.base, self.start, self.end = base, start, end


def _record_count(shx_path: str) -> int:
    with open(shx_path, "rb") as f:
        header = f.read(100)
    words = struct.unpack(">i", header[24:28])[0]
    return max(0, (words * 2 - 100) // 8)


def _dbf_layout(f):
    head = f.read(32)
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields = []
    pos = 1
    while True:
        d = f.read(32)
        if not d or d[0] == 0x0D:
            break
        name = d[:11].split(b"\x00")[0].decode("ascii", "replace").strip().lower()
        length = d[16] + (d[17] << 8 if d[11:12] == b"C" else 0)  # long text fields carry a high byte
        fields.append((name, pos, length))
        pos += length
    return n_records, header_len, record_len, fields


def _part_texts(content: bytes) -> list[str | None]:
    """Line-string text of every part of a record; a null shape has one part without text."""
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == 0:
        return [None]
    if shape_type not in (POLYLINE, POLYLINE_Z, POLYLINE_M):
        return ["UNSUPPORTED"]
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    if n_parts == 0 or n_points == 0:
        return ["LINESTRING EMPTY"]
    starts = struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts])
    xy = struct.unpack(f"<{2 * n_points}d", content[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
    texts = []
    for start, end in zip(starts, [*starts[1:], n_points]):
        body = ", ".join(f"{xy[2 * i]!r} {xy[2 * i + 1]!r}" for i in range(start, end))
        texts.append(f"LINESTRING ({body})" if body else "LINESTRING EMPTY")
    return texts


class RoadShapefileReader(DataSourceReader):
    def __init__(self, folder: str, per_partition: int):
        self.folder, self.per_partition = folder, per_partition

    def partitions(self):
        parts = []
        for name in sorted(os.listdir(self.folder)):
            if not name.lower().endswith(".shp"):
                continue
            base = os.path.join(self.folder, name[:-4])
            n = _record_count(base + ".shx")
            for start in range(0, n, self.per_partition):
                parts.append(RecordRange(base, start, min(n, start + self.per_partition)))
        return parts

    def read(self, partition: RecordRange):
        base = partition.base
        with open(base + ".shx", "rb") as shx, open(base + ".shp", "rb") as shp, open(base + ".dbf", "rb") as dbf:
            _, header_len, record_len, fields = _dbf_layout(dbf)
            wanted = {n: (p, ln) for n, p, ln in fields}
            shx.seek(100 + 8 * partition.start)
            index = shx.read(8 * (partition.end - partition.start))
            dbf.seek(header_len + record_len * partition.start)
            for i in range(partition.end - partition.start):
                offset_words, length_words = struct.unpack(">ii", index[8 * i:8 * i + 8])
                shp.seek(offset_words * 2 + 8)
                texts = _part_texts(shp.read(length_words * 2))
                rec = dbf.read(record_len)
                if not rec or rec[:1] == b"*":
                    continue
                attrs = []
                for fname in ROAD_FIELDS:
                    if fname in wanted:
                        p, ln = wanted[fname]
                        v = rec[p:p + ln].decode("utf-8", "replace").rstrip(" ")
                        attrs.append(v if v else None)
                    else:
                        attrs.append(None)
                for part, wkt in enumerate(texts):
                    yield (os.path.basename(base), partition.start + i, part, *attrs, wkt)


class RoadShapefileSource(DataSource):
    """``spark.read.format("roadshapefile").option("records_per_partition", n).load(folder)``."""

    @classmethod
    def name(cls):
        return "roadshapefile"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        folder = self.options.get("path")
        return RoadShapefileReader(folder, int(self.options.get("records_per_partition", 50000)))


def read_shapefile_roads(spark: SparkSession, folder: str, records_per_partition: int = 50000) -> DataFrame:
    """Raw road rows of a shapefile folder, shaped like the ``road_lines`` table.

    The reader classes travel to the Python workers by value, so executors
    need no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RoadShapefileSource)
    raw = spark.read.format("roadshapefile").option("records_per_partition", records_per_partition).load(folder)

    def num(c, t):
        return F.col(c).try_cast(t)

    return raw.select(
        num("osm_id", "bigint").alias("road_id"),
        num("code", "int").alias("code"),
        "fclass", "name", "ref", "oneway",
        num("maxspeed", "int").alias("maxspeed"),
        num("layer", "int").alias("layer"),
        "bridge", "tunnel",
        num("region_id", "bigint").alias("region_id"),
        "wkt", "source_file", "record", "part",
    )


def shapefile_roads_ingest(spark: SparkSession, folder: str, records_per_partition: int = 50000) -> DataFrame:
    """Clean roads (as the road ingest keeps them) from a shapefile folder."""
    from .roads import CLEAN_COLUMNS, clean_roads

    return clean_roads(read_shapefile_roads(spark, folder, records_per_partition)).select(*CLEAN_COLUMNS)
