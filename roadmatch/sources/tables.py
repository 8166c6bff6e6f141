"""Reading the raw Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def files_state(table: DataFrame) -> str:
    """A short text that changes when a file of the table is added, removed or written anew."""
    parts = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = table.select(F.xxhash64(*parts).alias("file")).distinct()
    return f"{(files.agg(F.expr('bit_xor(file)')).first()[0] or 0) & (1 << 64) - 1:016x}"
