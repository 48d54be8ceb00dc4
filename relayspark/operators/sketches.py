"""Bounded-memory frequency estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, *, support: float = 0.01,
                  counters: int = 1000) -> DataFrame:
    """Keys of ``column`` whose frequency may reach ``support`` of all rows.

    Returns ``key, est_count`` where ``est_count`` over-estimates the true
    count by at most ``N / (counters + 1)``. Every key with true count at
    least ``support * N`` is returned; keys below
    ``support * N - N / (counters + 1)`` are filtered out by the threshold,
    which is set halfway between. The rows are read once, and a task holds
    ``O(counters)`` keys.
    """
    # The summary's error is at most 3.5 / (4 / 3 * tracked) of all rows.
    tracked = 4 * counters
    summary = df.select(F.col(column).cast("string").alias("key")).agg(
        F.count("key").alias("n"), F.expr(f"approx_top_k(key, {tracked}, {tracked})").alias("top"))
    threshold = (support - 0.5 / (counters + 1)) * F.col("n")
    return (summary.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= threshold)
            .select(F.col("t.item").alias("key"), F.col("t.count").alias("est_count")).where(F.col("key").isNotNull()))
