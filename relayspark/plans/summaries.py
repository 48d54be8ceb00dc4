"""Summaries of the message log that stay useful without it: samples, key sketches and shifts of relay latency."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.functions.time import utc_date, utc_hour
from relayspark.plans.common import messages, topics
from relayspark.plans.messages import UNIQUE_SQL
from relayspark.session import work_path
from relayspark.sources.tables import read_table

# --- sample ------------------------------------------------------------------


def audit_sample(log: DataFrame, size: int, seed: str) -> DataFrame:
    """``size`` random messages of each topic, the same in every run with ``seed``, with the number that each stands for.

    A message's draw is a hash of the seed and its id, and the smallest draws
    are taken, so a smaller sample is part of a larger one and anyone can check
    the choice. Only ids are ranked; each task passes on its ``size`` smallest.
    """
    ids = log.select("id", "topic").distinct()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rank = F.row_number().over(Window.partitionBy("topic").orderBy("draw"))
    drawn = ids.withColumn("draw", draw).withColumn("draw_rank", rank).where(F.col("draw_rank") <= size)
    sizes = ids.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("n") / F.least("n", F.lit(size))
    chosen = drawn.join(sizes, "topic").select("id", "draw_rank", weight.alias("weight"))
    return (log.select("id", "topic", "key", "payload", "created_at").join(chosen, "id").dropDuplicates(["id"])
            .select("id", "topic", "key", "payload", "created_at", "draw_rank", "weight"))


def message_audit_sample(spark: SparkSession, root: str, size: int = 100, seed: str = "audit-1") -> DataFrame:
    """A repeatable random sample of each topic's messages that can be scaled up to all of them."""
    return audit_sample(messages(spark, root), size, seed)


MESSAGE_AUDIT_SAMPLE_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY sha256('audit-1:' || id)) AS draw_rank,
                  count(*) OVER (PARTITION BY topic) AS n FROM ({UNIQUE_SQL}) u)
SELECT id, topic, key, payload, created_at, draw_rank, n / least(n, 100) AS weight FROM d WHERE draw_rank <= 100
"""

# --- distinct keys -------------------------------------------------------------

KEY_SUMMARY = "topic string, n_rows bigint, keys binary, day date"


def store_key_summaries(log: DataFrame, path: str, precision: int = 13) -> None:
    """Write a summary of each topic and UTC day in ``log`` below ``path``: its rows and a sketch of its keys.

    A day that is stored already is replaced; other days are neither read nor
    written. A sketch takes 2 to the power of ``precision`` bytes at most and
    estimates within about 1 %.
    """
    keyed = log.where(F.col("key").isNotNull()).select("topic", "key", utc_date("created_at").alias("day"))
    daily = keyed.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("key", precision).alias("keys"))
    (daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def distinct_keys(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimated distinct keys per topic, per producer and overall, by day and for all days (``day`` null)."""
    named = summaries.join(registry.select("topic", "producer"), "topic", "left")
    columns = [F.col(c) for c in ("topic", "producer", "day")]
    topic, producer, day = columns
    sets = [[topic, day], [topic], [producer, day], [producer], [day], []]
    totals = named.groupingSets(sets, *columns).agg(
        F.grouping("topic").alias("no_topic"), F.grouping("producer").alias("no_producer"), F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"))
    scope = F.when(F.col("no_topic") == 0, "topic").when(F.col("no_producer") == 0, "producer").otherwise("all")
    return (totals.withColumn("scope", scope).where("n_rows IS NOT NULL AND (scope <> 'producer' OR producer IS NOT NULL)")
            .select("scope", F.when(F.col("scope") == "topic", topic).when(F.col("scope") == "producer", producer).alias("name"),
                    "day", "n_rows", "approx_keys"))


def distinct_keys_rollup(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """How many entities each topic, each producer and the whole outbox reach per day and overall, from stored summaries."""
    path = f"{base or work_path(spark, 'key_summaries')}/daily"
    store_key_summaries(messages(spark, root), path)
    return distinct_keys(spark.read.schema(KEY_SUMMARY).parquet(path), topics(spark, root))


# --- latency shifts ------------------------------------------------------------


def best_runs(values: list[float], shortest: int, price: float) -> list[int]:
    """Where to begin each run after the first, so that distances from the runs' medians plus ``price`` per run are least.

    Among equal totals, the fewest runs and then the earliest cuts. Adding a
    value to a run costs its distance from the run's median. A run's beginning
    is given up once a cut at a later place is cheaper for all that follows.
    """
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * len(values)
    open_runs: list[list] = []  # beginning, sorted values, cost, and from where on it is given up
    for end, value in enumerate(values, 1):
        if best[end - 1] is not None:
            open_runs.append([end - 1, [], 0.0, len(values) + 1])
        for run in open_runs:
            ordered = run[1]
            if ordered:
                run[2] += max(0.0, ordered[(len(ordered) - 1) // 2] - value, value - ordered[len(ordered) // 2])
            insort(ordered, value)
            if len(ordered) >= shortest or len(ordered) == len(values):
                total, runs, cuts = best[run[0]]
                option = round(total + run[2] + price, 6), runs + 1, (*cuts, run[0])
                best[end] = option if best[end] is None else min(best[end], option)
        if best[end] is not None:
            for run in open_runs:
                if best[run[0]][0] + run[2] > best[end][0] + 1e-5:
                    run[3] = min(run[3], end + shortest)
        open_runs = [run for run in open_runs if run[3] > end + 1]
    return list(best[-1][2][1:])


def latency_shifts(hourly: DataFrame, shortest: int = 24, price: float = 10.0) -> DataFrame:
    """The hours at which a topic's level changes for good, with the levels before and after.

    ``hourly`` has one ``value`` per ``topic`` and ``hour``. A topic's hours fit
    one task, however many probes they stand for.
    """
    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        values = rows["value"].to_numpy()
        typical = np.abs(np.diff(values)).mean() if len(values) > 1 else 0.0
        cuts = best_runs(values.tolist(), shortest, price * typical) if len(values) >= 2 * shortest else []
        levels = [float(np.median(run)) for run in np.split(values, cuts)]
        return pd.DataFrame({"topic": rows["topic"].iloc[:len(cuts)].to_numpy(dtype=object), "hour_start": rows["hour"].iloc[cuts].to_numpy(),
                             "before_ms": np.array(levels[:-1], dtype=float), "after_ms": np.array(levels[1:], dtype=float)})

    return hourly.groupBy("topic").applyInPandas(shifts, "topic string, hour_start timestamp, before_ms double, after_ms double")


def relay_latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The hours at which a topic's round trip time changes for good, leaving aside brief disturbances."""
    probes = read_table(spark, root, "relay_probes").where(F.col("round_trip_ms").isNotNull())
    return latency_shifts(probes.groupBy("topic", utc_hour("sent_at").alias("hour")).agg(F.median("round_trip_ms").alias("value")))
