"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.operators.changes import apply_changes, decode_changes, unique_changes
from relayspark.operators.messages import distinct_messages
from relayspark.sources.messages import read_messages
from relayspark.sources.tables import read_table


def messages(spark: SparkSession, root: str, legacy_flag: bool = False) -> DataFrame:
    """All rows of both message tables as six columns, copies kept."""
    return read_messages(spark, root, legacy_flag)


def unique_messages(spark: SparkSession, root: str, columns: list[str | Column],
                    legacy_flag: bool = False) -> DataFrame:
    """One row per message id over both tables, projected to ``columns``."""
    return distinct_messages(read_messages(spark, root, legacy_flag), columns)


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def topics(spark: SparkSession, root: str) -> DataFrame:
    """The topic registry: a fixed, small table that does not grow with traffic,
    so joins against it are broadcast."""
    return F.broadcast(read_table(spark, root, "topics"))


def decoded(spark: SparkSession, root: str):
    """``(changes, rejects)`` of the raw account change log."""
    return decode_changes(read_table(spark, root, "account_changes"))


def accepted_changes(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root)[0]


def unique_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted changes with replays collapsed to one row per seq (earliest capture)."""
    return unique_changes(accepted_changes(spark, root))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshot")


def replica(spark: SparkSession, root: str, keep_state: bool = False) -> DataFrame:
    """Current account table: snapshot plus every accepted change."""
    changes = accepted_changes(spark, root).drop("captured_at")
    return apply_changes(snapshot(spark, root), changes, ["account_id"], keep_state=keep_state)
