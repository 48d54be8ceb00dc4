"""Read the service's tables from a folder of Parquet files with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayspark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root`` (one ``<name>.parquet`` per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema; no inference, no merge."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A file source watches a directory, so a table stored as one file is watched
    through a glob that matches exactly that file. ``max_files_per_trigger``
    bounds each micro-batch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.load(path)
