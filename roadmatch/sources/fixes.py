"""GPS fix cleaning: one copy per fix id, usable positions only, with a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .regions import in_any_box, with_boxes
from .tables import read_table

FIX_COLUMNS = [
    "fix_id", "device_id", "recorded_at", "received_at", "lon", "lat",
    "accuracy_m", "speed_kmh", "heading_deg", "provider",
]
# Widening of every extract region box, in degrees, before a fix counts as off the extent.
EXTENT_MARGIN = 0.05


def earliest_copy(fixes: DataFrame) -> DataFrame:
    """Keep the copy with the earliest ``received_at`` of each ``fix_id``.

    A ``row_number() = 1`` filter lets Spark insert a partial group limit before
    the shuffle, so repeated ids are reduced map-side. The remaining columns
    break ties so the choice never depends on row order.
    """
    order = [F.col("received_at")] + [F.col(c) for c in FIX_COLUMNS if c not in ("fix_id", "received_at")]
    w = Window.partitionBy("fix_id").orderBy(*[c.asc_nulls_last() for c in order])
    return fixes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fix_reject_reason() -> Column:
    """First failing check of a fix that carries the region ``boxes`` near it, null when it is usable."""
    lon, lat = F.col("lon"), F.col("lat")
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit("missing"))
        .when((F.abs(lon) > 180) | (F.abs(lat) > 90), F.lit("out_of_range"))
        .when(~in_any_box(F.col("boxes"), lon, lat), F.lit("off_extent"))
    )


def with_reject_reason(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    """Single copies of fixes with the provider normalised and ``reject_reason`` added."""
    near = with_boxes(fixes, regions, "lon", "lat", EXTENT_MARGIN)
    return near.withColumn("provider", F.lower(F.regexp_replace("provider", r"^\s+|\s+$", ""))).withColumn(
        "reject_reason", fix_reject_reason()
    ).drop("boxes")


def classify_fixes(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    """Earliest copy per fix id, provider normalised, ``reject_reason`` added."""
    return with_reject_reason(earliest_copy(fixes), regions)


def clean_fixes(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    return classify_fixes(fixes, regions).where(F.col("reject_reason").isNull()).select(*FIX_COLUMNS)


def fix_rejects(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    c = classify_fixes(fixes, regions).where(F.col("reject_reason").isNotNull())
    return c.select("fix_id", "device_id", F.col("reject_reason").alias("reason"))


def read_clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fixes(read_table(spark, data_dir, "gps_fixes"), read_table(spark, data_dir, "road_regions"))


def ingest_gps_fixes(fixes: DataFrame, regions: DataFrame, out_dir: str) -> DataFrame:
    """Write clean fixes and the quarantine in one pass, partitioned by ``status``.

    Returns one row: raw rows, distinct fix ids, copies removed, kept, rejected.
    """
    c = classify_fixes(fixes, regions)
    status = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    c.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = fixes.sparkSession.read.parquet(out_dir)
    n_raw = fixes.agg(F.count(F.lit(1)).alias("n_raw"))
    counts = written.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("status") == "clean", 1)).alias("n_kept"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"),
    )
    return n_raw.crossJoin(counts).select(
        "n_raw", "n_distinct", (F.col("n_raw") - F.col("n_distinct")).alias("n_copies_removed"), "n_kept", "n_rejected"
    )
