"""Jobs over the outbox: backlog, duplicates, lateness, keys and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.functions import json as J
from relayspark.functions.time import (
    MICROS_PER_HOUR, seconds_between, utc_hour, utc_literal, utc_minute,
)
from relayspark.operators.messages import dedup_messages as dedup
from relayspark.operators.messages import distinct_messages, pending
from relayspark.operators.ordered import with_previous, with_running
from relayspark.operators.sketches import heavy_hitters
from relayspark.plans.common import deliveries, messages, topics, unique_messages
from relayspark.schemas import MESSAGE
from relayspark.session import work_path

# Both message layouts as one relation, legacy rows with NULL headers.
UNIFIED_SQL = """
SELECT id, topic, key, payload, created_at, headers FROM outbox_messages
UNION ALL
SELECT id, topic, key, payload, created_at, CAST(NULL AS MAP(VARCHAR, VARCHAR)) FROM legacy_messages
"""

# One row per message id (copies of an id are identical).
UNIQUE_SQL = f"SELECT DISTINCT ON (id) * FROM ({UNIFIED_SQL}) u"


def outbox_unified_read(spark: SparkSession, root: str) -> DataFrame:
    """Both message layouts as one six-column table, copies kept."""
    return messages(spark, root)


OUTBOX_UNIFIED_READ_SQL = UNIFIED_SQL


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message id across both tables; values unchanged."""
    return dedup(messages(spark, root))


DEDUP_MESSAGES_SQL = UNIQUE_SQL


def pending_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message no relay has acknowledged, with whether it carries headers."""
    m = unique_messages(spark, root, ["id", "topic", "key", "created_at", F.col("headers").isNotNull().alias("has_headers")])
    return pending(m, deliveries(spark, root))


PENDING_MESSAGES_SQL = f"""
SELECT id, topic, key, created_at, headers IS NOT NULL AS has_headers
FROM ({UNIQUE_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.id)
"""


def backlog_by_topic(pending_messages_df: DataFrame) -> DataFrame:
    """Per topic: pending count, how many carry headers, lowest pending id."""
    return pending_messages_df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count(F.when(F.col("has_headers"), 1)).alias("n_with_headers"),
        F.min("id").alias("first_pending_id"),
    )


def outbox_backlog_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """For each topic, undelivered messages, how many carry headers, and the
    lowest undelivered id. Copies of an id count once; every acknowledged id
    is excluded however often it was acknowledged."""
    m = unique_messages(spark, root, ["id", "topic", F.col("headers").isNotNull().alias("has_headers")])
    return backlog_by_topic(pending(m, deliveries(spark, root)))


OUTBOX_BACKLOG_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS n_pending,
       count(*) FILTER (WHERE headers IS NOT NULL) AS n_with_headers,
       min(id) AS first_pending_id
FROM ({UNIQUE_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.id)
GROUP BY topic
"""

STUCK_AS_OF = "2025-04-01T00:00:00Z"
STUCK_THRESHOLD_HOURS = 24


def stuck_messages(spark: SparkSession, root: str, as_of: str = STUCK_AS_OF,
                   threshold_hours: float = STUCK_THRESHOLD_HOURS) -> DataFrame:
    """Pending messages older than a threshold at ``as_of``, with their age in hours."""
    now = utc_literal(as_of)
    m = unique_messages(spark, root, ["id", "topic", "key", "created_at"])
    p = pending(m, deliveries(spark, root))
    cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(int(threshold_hours * MICROS_PER_HOUR)))
    return p.where(F.col("created_at") < cutoff).select(
        "id", "topic", "key", "created_at",
        (seconds_between(now, F.col("created_at")) / 3600.0).alias("age_hours"))


STUCK_MESSAGES_SQL = f"""
SELECT id, topic, key, created_at,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(created_at)) / 3600e6 AS age_hours
FROM ({UNIQUE_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.id)
  AND created_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""

PENDING_AS_OF = "2025-03-10T12:00:00Z"


def pending_as_of_by_topic(spark: SparkSession, root: str, as_of: str = PENDING_AS_OF) -> DataFrame:
    """The backlog as it stood at ``as_of``: per topic, messages created by then
    and not acknowledged by then. Both time filters reach the Parquet scans."""
    t = utc_literal(as_of)
    m = unique_messages(spark, root, ["id", "topic", "created_at"]).where(F.col("created_at") <= t)
    acked = deliveries(spark, root).where(F.col("delivered_at") <= t)
    return pending(m, acked).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_pending"), F.min("created_at").alias("oldest_created_at"))


PENDING_AS_OF_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS n_pending, min(created_at) AS oldest_created_at
FROM ({UNIQUE_SQL}) m
WHERE created_at <= TIMESTAMPTZ '2025-03-10 12:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.id
                  AND d.delivered_at <= TIMESTAMPTZ '2025-03-10 12:00:00+00')
GROUP BY topic
"""

PURGE_NOW = "2025-04-01T00:00:00Z"


def purge_expired(rows: DataFrame, delivery_log: DataFrame, registry: DataFrame,
                  now: str = PURGE_NOW) -> DataFrame:
    """Outbox rows that survive a retention purge at ``now``.

    A row is purged when its id was acknowledged and its topic's retention has
    passed; pending messages and unregistered topics are kept. One anti join
    whose condition includes the expiry test, so kept rows are never
    duplicated and the registry join is a broadcast of a fixed-size table.
    """
    t = utc_literal(now)
    r = registry.select(F.col("topic").alias("_topic"), "retention_hours")
    with_ret = rows.join(r, rows["topic"] == r["_topic"], "left")
    expired = (F.col("retention_hours").isNotNull()
               & (F.unix_micros("created_at")
                  < F.unix_micros(t) - F.col("retention_hours").cast("long") * F.lit(MICROS_PER_HOUR)))
    acked = delivery_log.select(F.col("message_id").alias("_acked")).where(F.col("_acked").isNotNull())
    kept = with_ret.join(acked, (F.col("id") == F.col("_acked")) & expired, "left_anti")
    return kept.select(*[c for c in MESSAGE.fieldNames()])


def retention_purge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the rows surviving a retention purge to a new folder and read them back."""
    out = output or work_path(spark, "retention_purge")
    purge_expired(messages(spark, root), deliveries(spark, root), topics(spark, root)).write.parquet(out)
    return spark.read.schema(MESSAGE).parquet(out)


RETENTION_PURGE_SQL = f"""
SELECT u.* FROM ({UNIFIED_SQL}) u LEFT JOIN topics t ON t.topic = u.topic
WHERE NOT (t.topic IS NOT NULL
           AND u.created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' - t.retention_hours * INTERVAL 1 HOUR
           AND EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = u.id))
"""


def unregistered_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topics the registry does not know (exact text), with volume and time range."""
    m = unique_messages(spark, root, ["id", "topic", "created_at"])
    return m.join(topics(spark, root).select("topic"), "topic", "left_anti").groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("id").alias("first_id"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))


UNREGISTERED_TOPIC_MESSAGES_SQL = f"""
SELECT topic, count(*) AS n_messages, min(id) AS first_id,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ({UNIQUE_SQL}) m WHERE topic NOT IN (SELECT topic FROM topics)
GROUP BY topic
"""


def redelivered_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: ids captured more than once, extra rows and the largest copy count."""
    per_id = messages(spark, root).groupBy("id", "topic").agg(F.count(F.lit(1)).alias("n"))
    return per_id.where(F.col("n") > 1).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_ids"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_extra_rows"),
        F.max("n").alias("max_copies"))


REDELIVERED_MESSAGE_IDS_SQL = f"""
SELECT topic, count(*) AS n_ids, sum(n) - count(*) AS n_extra_rows, max(n) AS max_copies
FROM (SELECT id, topic, count(*) AS n FROM ({UNIFIED_SQL}) u GROUP BY id, topic HAVING count(*) > 1) x
GROUP BY topic
"""


def legacy_share_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, how much traffic still uses the legacy layout and when it was last seen."""
    m = unique_messages(spark, root, ["id", "topic", "created_at", "is_legacy"], legacy_flag=True)
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(F.col("is_legacy"), 1)).alias("n_legacy"),
        F.max(F.when(F.col("is_legacy"), F.col("created_at"))).alias("last_legacy_at"),
    ).select("topic", "n_total", "n_legacy",
             (F.col("n_legacy") / F.col("n_total")).alias("legacy_share"), "last_legacy_at")


LEGACY_SHARE_BY_TOPIC_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM (
  SELECT id, topic, created_at, false AS is_legacy FROM outbox_messages
  UNION ALL SELECT id, topic, created_at, true FROM legacy_messages) x)
SELECT topic, count(*) AS n_total, count(*) FILTER (WHERE is_legacy) AS n_legacy,
       (count(*) FILTER (WHERE is_legacy))::DOUBLE / count(*) AS legacy_share,
       max(created_at) FILTER (WHERE is_legacy) AS last_legacy_at
FROM m GROUP BY topic
"""


def hourly_volume(unique_msgs: DataFrame) -> DataFrame:
    """Messages and payload UTF-8 bytes per topic and UTC hour of creation."""
    return unique_msgs.groupBy("topic", utc_hour("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.col("bytes")), F.lit(0)).cast("long").alias("payload_bytes"))


def topic_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages and payload bytes per topic per hour of creation time."""
    return hourly_volume(unique_messages(
        spark, root, ["id", "topic", "created_at", F.octet_length("payload").alias("bytes")]))


TOPIC_HOURLY_VOLUME_SQL = f"""
SELECT topic, time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, count(*) AS n_messages,
       sum(octet_length(encode(payload)))::BIGINT AS payload_bytes
FROM ({UNIQUE_SQL}) m GROUP BY ALL
"""


def topic_volume_anomalies(spark: SparkSession, root: str, z_threshold: float = 3.0,
                           trailing_hours: int = 24) -> DataFrame:
    """Hours in which a topic's count departs from its trailing day by |z| >= 3.

    Hours without messages inside a topic's first-to-last hour count as 0.
    The per-topic series has one row per hour, so it grows with the time span
    and not with the traffic; its window is cheap.
    """
    counts = unique_messages(spark, root, ["id", "topic", "created_at"]).groupBy(
        "topic", utc_hour("created_at").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy("topic").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select("topic", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    series = hours.join(counts, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", F.coalesce("n", F.lit(0)).cast("long").alias("n_messages"))
    w = Window.partitionBy("topic").orderBy("hour_start").rowsBetween(-trailing_hours, -1)
    stats = series.select(
        "topic", "hour_start", "n_messages",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg("n_messages").over(w).alias("mean_24h"),
        F.stddev_pop("n_messages").over(w).alias("std_24h"))
    z = (F.col("n_messages") - F.col("mean_24h")) / F.col("std_24h")
    return (stats.where((F.col("_k") == trailing_hours) & (F.col("std_24h") > 0))
            .select("topic", "hour_start", "n_messages", "mean_24h", "std_24h", z.alias("z"))
            .where(F.abs("z") >= z_threshold))


TOPIC_VOLUME_ANOMALIES_SQL = f"""
WITH c AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, created_at) AS h, count(*) AS n
           FROM ({UNIQUE_SQL}) m GROUP BY ALL),
s AS (SELECT topic, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c GROUP BY topic),
f AS (SELECT s.topic, s.h, coalesce(c.n, 0) AS n FROM s LEFT JOIN c USING (topic, h)),
w AS (SELECT topic, h, n,
        count(*) OVER (PARTITION BY topic ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS k,
        avg(n) OVER (PARTITION BY topic ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24h,
        stddev_pop(n) OVER (PARTITION BY topic ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS std_24h
      FROM f)
SELECT topic, h AS hour_start, n AS n_messages, mean_24h, std_24h, (n - mean_24h) / std_24h AS z
FROM w WHERE k = 24 AND std_24h > 0 AND abs((n - mean_24h) / std_24h) >= 3
"""

REPLAY_TOPIC = "transfer.settled"
REPLAY_FROM = "2025-03-12T00:00:00Z"
REPLAY_TO = "2025-03-13T00:00:00Z"


def select_for_replay(msgs: DataFrame, topic: str, start: str, end: str) -> DataFrame:
    """Messages of ``topic`` created in ``[start, end)``, one per id, numbered by id.

    The numbering is a distributed prefix count over id ranges rather than a
    single-partition window, so a large replay does not funnel into one task.
    """
    sel = dedup(msgs.where((F.col("topic") == topic) & (F.col("created_at") >= utc_literal(start))
                           & (F.col("created_at") < utc_literal(end))))
    numbered = with_previous(sel, [], ["id"], [], position="replay_seq")
    return numbered.select("replay_seq", *MESSAGE.fieldNames())


def message_replay_selection(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Messages of one topic in a time range, numbered by id, written to a replay folder."""
    out = output or work_path(spark, "replay")
    select_for_replay(messages(spark, root), REPLAY_TOPIC, REPLAY_FROM, REPLAY_TO).write.parquet(out)
    return spark.read.parquet(out)


MESSAGE_REPLAY_SELECTION_SQL = f"""
SELECT row_number() OVER (ORDER BY id) AS replay_seq, *
FROM ({UNIQUE_SQL}) m
WHERE topic = 'transfer.settled' AND created_at >= TIMESTAMPTZ '2025-03-12 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2025-03-13 00:00:00+00'
"""


def key_bursts(spark: SparkSession, root: str, min_messages: int = 5) -> DataFrame:
    """Keys with at least ``min_messages`` messages in one UTC minute."""
    m = unique_messages(spark, root, ["id", "key", "topic", "created_at"]).where(F.col("key").isNotNull())
    return (m.groupBy("key", utc_minute("created_at").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("topic").alias("n_topics"))
            .where(F.col("n_messages") >= min_messages))


KEY_BURSTS_SQL = f"""
SELECT key, time_bucket(INTERVAL 1 MINUTE, created_at) AS minute_start, count(*) AS n_messages,
       count(DISTINCT topic) AS n_topics
FROM ({UNIQUE_SQL}) m WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""


def hot_keys_top20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most messages, with their share of keyed messages.

    Counting is a partial aggregation, so the hot key is combined map-side;
    the top-k is taken per partition before one small merge.
    """
    m = unique_messages(spark, root, ["id", "key"]).where(F.col("key").isNotNull())
    counts = m.groupBy("key").agg(F.count(F.lit(1)).alias("n_messages"))
    total = m.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n_messages").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "n_messages",
                      (F.col("n_messages") / total).alias("share"))


HOT_KEYS_TOP20_SQL = f"""
WITH m AS (SELECT * FROM ({UNIQUE_SQL}) x WHERE key IS NOT NULL),
c AS (SELECT key, count(*) AS n_messages FROM m GROUP BY key)
SELECT (row_number() OVER (ORDER BY n_messages DESC, key))::INTEGER AS rank, key, n_messages,
       n_messages / (SELECT count(*) FROM m)::DOUBLE AS share
FROM c ORDER BY n_messages DESC, key LIMIT 20
"""


def hot_keys_approx(spark: SparkSession, root: str, support: float = 0.01,
                    counters: int = 1000) -> DataFrame:
    """Heavy-hitter keys over all message rows, with bounded memory per task."""
    rows = messages(spark, root).select("key").where(F.col("key").isNotNull())
    return heavy_hitters(rows, "key", support=support, counters=counters).select(
        "key", "est_count")


def distinct_keys_per_topic_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per topic, exact row count and a HyperLogLog++ estimate of distinct keys."""
    return messages(spark, root).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("key", rsd).alias("approx_keys"))


def late_messages(spark: SparkSession, root: str, delay_hours: float = 1.0) -> DataFrame:
    """Messages created more than ``delay`` before the latest creation time of
    any lower id: the rows a watermarked stream would treat as late.

    The running maximum over id order is computed per id range and carried
    across ranges, never in one global partition.
    """
    m = unique_messages(spark, root, ["id", "topic", "created_at"])
    r = with_running(m, [], ["id"], {"max_before": ("max", "created_at")}, inclusive=False)
    lateness = seconds_between("max_before", "created_at")
    return (r.where(lateness > delay_hours * 3600.0)
            .select("id", "topic", "created_at", "max_before", lateness.alias("lateness_seconds")))


LATE_MESSAGES_SQL = f"""
WITH r AS (SELECT id, topic, created_at,
             max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
           FROM ({UNIQUE_SQL}) m)
SELECT id, topic, created_at, max_before, (epoch_us(max_before) - epoch_us(created_at)) / 1e6 AS lateness_seconds
FROM r WHERE created_at < max_before - INTERVAL 1 HOUR
"""


def key_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per key, messages whose creation time steps back against id order."""
    m = unique_messages(spark, root, ["id", "key", "created_at"]).where(F.col("key").isNotNull())
    p = with_previous(m, ["key"], ["id"], ["created_at"])
    back = F.col("created_at") < F.col("prev_created_at")
    return (p.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(back, 1)).alias("n_violations"),
        F.max(F.when(back, seconds_between("prev_created_at", "created_at"))).alias("worst_gap_seconds"))
        .where(F.col("n_violations") > 0))


KEY_ORDER_VIOLATIONS_SQL = f"""
WITH p AS (SELECT key, created_at, lag(created_at) OVER (PARTITION BY key ORDER BY id) AS prev
           FROM ({UNIQUE_SQL}) m WHERE key IS NOT NULL)
SELECT key, count(*) AS n_messages, count(*) FILTER (WHERE created_at < prev) AS n_violations,
       max((epoch_us(prev) - epoch_us(created_at)) / 1e6) FILTER (WHERE created_at < prev) AS worst_gap_seconds
FROM p GROUP BY key HAVING count(*) FILTER (WHERE created_at < prev) > 0
"""


def per_key_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each key's messages numbered in id order, with the previous id of the key."""
    m = unique_messages(spark, root, ["id", "key"]).where(F.col("key").isNotNull())
    return with_previous(m, ["key"], ["id"], ["id"], position="key_seq").select(
        "id", "key", "key_seq", "prev_id")


PER_KEY_SEQUENCE_SQL = f"""
SELECT id, key, row_number() OVER (PARTITION BY key ORDER BY id) AS key_seq,
       lag(id) OVER (PARTITION BY key ORDER BY id) AS prev_id
FROM ({UNIQUE_SQL}) m WHERE key IS NOT NULL
"""

def finance_topic(topic="topic") -> F.Column:
    """Topics whose payloads carry an amount: ``transfer.*`` and ``fee.*`` (case-sensitive)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return t.startswith("transfer.") | t.startswith("fee.")


def payload_violation(payload_variant, topic_is_finance) -> F.Column:
    """First failed rule of the minimal payload contract, NULL when it passes."""
    v = payload_variant
    acct, amount, currency = J.field(v, "account_id"), J.field(v, "amount"), J.field(v, "currency")
    return (F.when(F.coalesce(J.kind(v) != "object", F.lit(True)), F.lit("invalid_json"))
            .when(~F.coalesce(J.is_integer(acct), F.lit(False)), F.lit("bad_account_id"))
            .when(topic_is_finance & (~F.coalesce(J.kind(amount) == "number", F.lit(False))
                                      | ~F.coalesce(J.kind(currency) == "string", F.lit(False))),
                  F.lit("bad_amount")))


def message_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload breaks the minimal contract, with the first reason."""
    reason = payload_violation(J.parse("payload"), finance_topic()).alias("reason")
    return unique_messages(spark, root, ["id", "topic", reason]).where(F.col("reason").isNotNull())


def payload_field_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns parsed from transfer and fee payloads for finance reporting."""
    parsed = messages(spark, root).where(finance_topic()).select("id", "topic", J.parse("payload").alias("_v"))
    v = F.col("_v")
    ok = F.coalesce(J.kind(v) == "object", F.lit(False))
    ver = J.field(v, "v")
    version = F.when(~ok, F.lit(None)).when(ver.isNull(), F.lit(1)).otherwise(J.as_long(ver))
    return distinct_messages(parsed, [
        "id", "topic",
        F.when(ok, J.as_long(J.field(v, "account_id"))).alias("account_id"),
        F.when(ok, J.as_double(J.field(v, "amount"))).alias("amount"),
        F.when(ok, J.as_string(J.field(v, "currency"))).alias("currency"),
        F.when(ok, J.as_timestamp(J.field(v, "occurred_at"))).alias("occurred_at"),
        version.try_cast("int").alias("version"),
        ok.alias("parse_ok")])


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, the top-level payload fields in use, null counts and JSON types."""
    kinds = F.transform(F.map_entries(J.top_level_fields(J.parse("payload"))),
                        lambda e: F.struct(e["key"].alias("field"), J.kind(e["value"]).alias("_t")))
    m = unique_messages(spark, root, ["id", "topic", kinds.alias("_fields")])
    typed = m.select("topic", F.inline("_fields"))
    return typed.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("_t") == "null", 1)).alias("n_null"),
        F.sort_array(F.collect_set("_t")).alias("json_types"))


def topic_partition_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each message's partition within its topic, chosen by entity key.

    ``partition = pmod(xxhash64(key), partitions)``, so every message of a key
    lands in one partition and keeps its order there. Messages without a key
    are spread by id. Unregistered topics get no partition.
    """
    m = unique_messages(spark, root, ["id", "topic", "key"])
    reg = topics(spark, root).select("topic", "partitions")
    j = m.join(reg, "topic", "left")
    h = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("id"))
    return j.select("id", "topic", "key", "partitions",
                    F.pmod(h, F.col("partitions").cast("long")).cast("int").alias("partition"))
