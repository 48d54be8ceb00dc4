"""Jobs over acknowledgements: latency, orphans, retries, relay health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import seconds_between, utc_hour
from relayspark.operators.intervals import match_intervals
from relayspark.operators.ordered import with_previous
from relayspark.plans.common import deliveries, messages, unique_messages
from relayspark.plans.messages import UNIFIED_SQL, UNIQUE_SQL


def first_ack(delivery_log: DataFrame) -> DataFrame:
    """Earliest acknowledgement and highest attempt per message id."""
    return (delivery_log.where(F.col("message_id").isNotNull())
            .groupBy(F.col("message_id").alias("id"))
            .agg(F.min("delivered_at").alias("first_delivered_at"),
                 F.max("attempt").alias("attempts")))


def latencies(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered message: topic and seconds from creation to first ack."""
    m = unique_messages(spark, root, ["id", "topic", "created_at"])
    acks = first_ack(deliveries(spark, root)).select("id", "first_delivered_at")
    return m.join(acks, "id").select(
        "id", "topic", seconds_between("first_delivered_at", "created_at").alias("latency_s"))


def delivery_latency_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: delivered messages, mean and max latency, and negative latencies
    (acks stamped before creation through clock skew, kept as they are)."""
    return latencies(spark, root).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.count(F.when(F.col("latency_s") < 0, 1)).alias("n_negative"))


_LATENCY_SQL = f"""
WITH m AS ({UNIQUE_SQL}),
a AS (SELECT message_id AS id, min(delivered_at) AS first_at FROM deliveries
      WHERE message_id IS NOT NULL GROUP BY 1)
SELECT m.id, m.topic, (epoch_us(a.first_at) - epoch_us(m.created_at)) / 1e6 AS latency_s
FROM m JOIN a USING (id)
"""

DELIVERY_LATENCY_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS n_delivered, avg(latency_s) AS avg_latency_s,
       max(latency_s) AS max_latency_s, count(*) FILTER (WHERE latency_s < 0) AS n_negative
FROM ({_LATENCY_SQL}) l GROUP BY topic
"""


def delivery_latency_quantiles_approx(spark: SparkSession, root: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Per topic: exact delivered count and approximate p50/p95/p99 latency.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group and
    returns actual latencies whose rank error is at most ``1/accuracy`` of the
    group's count.
    """
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return latencies(spark, root).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_delivered"), q.alias("_q")).select(
        "topic", "n_delivered", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
        F.col("_q")[2].alias("p99_s"))


def orphan_acks(spark: SparkSession, root: str) -> DataFrame:
    """Per relay: acks with NULL message id and acks naming no known message."""
    d = deliveries(spark, root)
    ids = messages(spark, root).select("id")
    unknown = d.where(F.col("message_id").isNotNull()).join(
        ids, F.col("message_id") == ids["id"], "left_anti")
    nulls = d.where(F.col("message_id").isNull())
    both = unknown.select("relay", "message_id").unionByName(nulls.select("relay", "message_id"))
    return both.groupBy("relay").agg(
        F.count(F.when(F.col("message_id").isNull(), 1)).alias("n_null"),
        F.count("message_id").alias("n_unknown"),
        F.countDistinct("message_id").alias("n_distinct_unknown"))


ORPHAN_ACKS_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM ({UNIFIED_SQL}) u),
o AS (SELECT relay, message_id FROM deliveries d
      WHERE message_id IS NULL OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = d.message_id))
SELECT relay, count(*) FILTER (WHERE message_id IS NULL) AS n_null, count(message_id) AS n_unknown,
       count(DISTINCT message_id) AS n_distinct_unknown
FROM o GROUP BY relay
"""


def repeated_acks(spark: SparkSession, root: str) -> DataFrame:
    """Messages acknowledged more than once, with relays, time span and top attempt."""
    return (deliveries(spark, root).where(F.col("message_id").isNotNull()).groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("n_acks"), F.countDistinct("relay").alias("n_relays"),
                 F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"),
                 F.max("attempt").alias("max_attempt"))
            .where(F.col("n_acks") > 1))


REPEATED_ACKS_SQL = """
SELECT message_id, count(*) AS n_acks, count(DISTINCT relay) AS n_relays,
       min(delivered_at) AS first_at, max(delivered_at) AS last_at, max(attempt) AS max_attempt
FROM deliveries WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
"""


def delivery_attempts_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, how many messages needed each number of attempts (highest logged)."""
    m = unique_messages(spark, root, ["id", "topic"])
    a = first_ack(deliveries(spark, root)).select("id", "attempts")
    return m.join(a, "id").groupBy("topic", "attempts").agg(F.count(F.lit(1)).alias("n_messages"))


DELIVERY_ATTEMPTS_HISTOGRAM_SQL = f"""
WITH m AS ({UNIQUE_SQL}),
a AS (SELECT message_id AS id, max(attempt) AS attempts FROM deliveries
      WHERE message_id IS NOT NULL GROUP BY 1)
SELECT topic, attempts, count(*) AS n_messages FROM m JOIN a USING (id) GROUP BY ALL
"""


def relay_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Acks and distinct messages per relay per UTC hour."""
    return deliveries(spark, root).groupBy("relay", utc_hour("delivered_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_acks"), F.countDistinct("message_id").alias("n_messages"))


RELAY_HOURLY_THROUGHPUT_SQL = """
SELECT relay, time_bucket(INTERVAL 1 HOUR, delivered_at) AS hour_start, count(*) AS n_acks,
       count(DISTINCT message_id) AS n_messages
FROM deliveries GROUP BY ALL
"""


def relay_stalls(spark: SparkSession, root: str, threshold_minutes: float = 15.0) -> DataFrame:
    """Gaps longer than the threshold between consecutive acks of one relay.

    A relay's acks form one long ordered sequence (a handful of relays carry
    all traffic), so consecutive times are found with a range-split scan
    instead of one window partition per relay.
    """
    times = deliveries(spark, root).select("relay", "delivered_at").distinct()
    p = with_previous(times, ["relay"], ["delivered_at"], ["delivered_at"])
    gap = seconds_between("delivered_at", "prev_delivered_at") / 60.0
    return p.where(gap > threshold_minutes).select(
        "relay", F.col("prev_delivered_at").alias("gap_start"),
        F.col("delivered_at").alias("gap_end"), gap.alias("gap_minutes"))


RELAY_STALLS_SQL = """
WITH t AS (SELECT DISTINCT relay, delivered_at FROM deliveries),
p AS (SELECT relay, delivered_at, lag(delivered_at) OVER (PARTITION BY relay ORDER BY delivered_at) AS prev FROM t)
SELECT relay, prev AS gap_start, delivered_at AS gap_end,
       (epoch_us(delivered_at) - epoch_us(prev)) / 60e6 AS gap_minutes
FROM p WHERE (epoch_us(delivered_at) - epoch_us(prev)) / 60e6 > 15
"""


def first_relays(delivery_log: DataFrame) -> DataFrame:
    """``id, first_at, relay``: the earliest acknowledgement of each message and every relay that gave one at that time."""
    by_relay = (delivery_log.where(F.col("message_id").isNotNull()).groupBy(F.col("message_id").alias("id"), "relay")
                .agg(F.min("delivered_at").alias("at")))
    first = by_relay.groupBy("id").agg(F.min("at").alias("first_at"), F.collect_list(F.struct("relay", "at")).alias("acks"))
    return (first.select("id", "first_at", F.explode("acks").alias("ack")).where("ack.at = first_at")
            .select("id", "first_at", "ack.relay"))


def messages_caught_in_stalls(spark: SparkSession, root: str, threshold_minutes: float = 15.0) -> DataFrame:
    """The messages that each stalled relay held up: created while it was silent, and first acknowledged by it afterwards.

    ``held_s`` is the time from a message's creation to the end of the silence,
    ``waited_s`` to its acknowledgement.
    """
    created = unique_messages(spark, root, ["id", "topic", "created_at"])
    acknowledged = created.join(first_relays(deliveries(spark, root)), "id")
    gaps = relay_stalls(spark, root, threshold_minutes).select("relay", "gap_start", "gap_end")
    caught = match_intervals(acknowledged, gaps, ["relay"], "created_at", "gap_start", "gap_end")
    return caught.where(F.col("first_at") >= F.col("gap_end")).select(
        "relay", "gap_start", "gap_end", "id", "topic", "created_at", seconds_between("gap_end", "created_at").alias("held_s"),
        seconds_between("first_at", "created_at").alias("waited_s"))


MESSAGES_CAUGHT_IN_STALLS_SQL = f"""
WITH m AS ({UNIQUE_SQL}), g AS ({RELAY_STALLS_SQL}),
f AS (SELECT message_id, min(delivered_at) AS first_at FROM deliveries WHERE message_id IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT d.message_id, d.relay, f.first_at FROM deliveries d
      JOIN f ON d.message_id = f.message_id AND d.delivered_at = f.first_at)
SELECT g.relay, g.gap_start, g.gap_end, m.id, m.topic, m.created_at,
       (epoch_us(g.gap_end) - epoch_us(m.created_at)) / 1e6 AS held_s,
       (epoch_us(a.first_at) - epoch_us(m.created_at)) / 1e6 AS waited_s
FROM m JOIN a ON a.message_id = m.id
JOIN g ON g.relay = a.relay AND m.created_at >= g.gap_start AND m.created_at < g.gap_end AND a.first_at >= g.gap_end
"""
