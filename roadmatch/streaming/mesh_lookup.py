"""Streaming mesh lookup: fixes from a feed matched against a stored mesh, appended per batch.

The earliest received copy of a fix decides, as in the fix ingest: when it arrives after a later
one, it gets a new answer, and the newest answer of a fix counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mesh
from ..plans import common as plan_inputs
from ..plans.mesh_jobs import build_and_save_mesh, lookup_fixes, mesh_artefact_path
from ..session import artefact_path, source_name
from ..sources.fixes import with_reject_reason
from ..sources.tables import read_table, table_path
from .common import batch_path, newest_rows, read_stream, run_until_drained
from .fixes import earliest_copies

LOOKUP_COLUMNS = ["fix_id", "cell_key", "n_roads", "road_ids"]


def write_lookup_batch(batch: DataFrame, batch_id: int, regions: DataFrame, cells: DataFrame, config: DataFrame,
                       out_dir: str) -> None:
    """Look up the fixes that a micro-batch touched; unusable ones get a row without an answer."""
    checked = with_reject_reason(batch, regions)
    found = lookup_fixes(checked.where(F.col("reject_reason").isNull()), cells, config).select(*LOOKUP_COLUMNS)
    unusable = checked.where(F.col("reject_reason").isNotNull()).select("fix_id")
    found.unionByName(unusable, allowMissingColumns=True).write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def lookup_fix_stream(spark: SparkSession, source: str, regions: DataFrame, mesh_path: str, out_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match every fix file present at ``source`` against the stored mesh; return all answers."""
    cells, config, _ = mesh.load_mesh(spark, mesh_path)
    stream = read_stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    writer = earliest_copies(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_lookup_batch(df, bid, regions, cells, config, out_dir)
    )
    run_until_drained(writer, checkpoint)
    return newest_rows(spark.read.parquet(out_dir), "fix_id").where(F.col("cell_key").isNotNull()).select(*LOOKUP_COLUMNS)


def fix_stream_mesh_lookup(spark: SparkSession, data_dir: str, interval_m: float = 10.0,
                           out_dir: str | None = None, mesh_path: str | None = None) -> DataFrame:
    """Stream the fix feed against the stored mesh (built first if missing)."""
    mesh_path = mesh_path or mesh_artefact_path(spark, data_dir, interval_m)
    build_and_save_mesh(plan_inputs.roads(spark, data_dir), interval_m, mesh_path)
    out_dir = out_dir or artefact_path(
        spark, "stream", "lookups", source_name(data_dir), f"interval_m={float(interval_m):g}"
    )
    regions = read_table(spark, data_dir, "road_regions")
    return lookup_fix_stream(spark, table_path(data_dir, "gps_fixes"), regions, mesh_path, f"{out_dir}/table",
                             f"{out_dir}/checkpoint")
