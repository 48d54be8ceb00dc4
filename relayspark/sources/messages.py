"""Read header-bearing and legacy message files as one six-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.schemas import LEGACY_MESSAGE, MESSAGE, MESSAGE_COLUMNS
from relayspark.sources.tables import read_table, stream_table


def as_messages(df: DataFrame, legacy_flag: bool = False) -> DataFrame:
    """Project any message-shaped frame onto the six message columns.

    A frame without ``headers`` (the legacy layout) gets NULL headers, which
    keeps "not opted in" apart from an opted-in empty map. With
    ``legacy_flag`` a boolean ``is_legacy`` column records the layout.
    """
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(MESSAGE[c].dataType).alias(c)
            for c in MESSAGE_COLUMNS]
    if legacy_flag:
        cols.append(F.lit("headers" not in df.columns).alias("is_legacy"))
    return df.select(*cols)


def unify(outbox: DataFrame, legacy: DataFrame, legacy_flag: bool = False) -> DataFrame:
    """Union of both layouts, copies kept, legacy rows with NULL headers."""
    return as_messages(outbox, legacy_flag).unionByName(as_messages(legacy, legacy_flag))


def read_outbox(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Read a message folder written in either layout, or both mixed.

    The six-column schema is imposed on every file, so legacy files (no
    ``headers`` column) read with NULL headers and no schema merge or
    inference runs. Folders written by the relay, partitioned by ``topic``,
    are read from their root so Spark honours the sink's commit log.
    """
    if streaming:
        return as_messages(spark.readStream.schema(MESSAGE).format("parquet").load(path))
    return as_messages(spark.read.schema(MESSAGE).parquet(path))


def read_messages(spark: SparkSession, root: str, legacy_flag: bool = False) -> DataFrame:
    """Both message tables of ``root`` as one six-column table, copies kept."""
    return unify(read_table(spark, root, "outbox_messages"),
                 read_table(spark, root, "legacy_messages"), legacy_flag)


def stream_messages(spark: SparkSession, root: str, legacy_flag: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Both message tables of ``root`` as one stream of six columns."""
    return unify(stream_table(spark, root, "outbox_messages", max_files_per_trigger),
                 stream_table(spark, root, "legacy_messages", max_files_per_trigger),
                 legacy_flag)


__all__ = ["as_messages", "unify", "read_outbox", "read_messages", "stream_messages",
           "MESSAGE", "LEGACY_MESSAGE"]
