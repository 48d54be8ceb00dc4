"""Streaming jobs over the service tables read as file streams.

Each job starts its queries with ``trigger(availableNow=True)`` so that it
processes everything present and stops, keeps progress in a checkpoint below
the session's checkpoint folder, and returns its sink read back. Running the
same job again with the same folders resumes where it stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayspark.functions import json as J
from relayspark.functions.time import MICROS_PER_MINUTE, floor_micros, seconds_between
from relayspark.operators.changes import apply_changes, decode_changes
from relayspark.operators.messages import PAYLOAD_JSON_OPTIONS, dedup_messages
from relayspark.plans.changes import ACCOUNT_REPLICA_REBUILD_SQL, DECODED_ACCOUNT_CHANGES_SQL
from relayspark.plans.common import snapshot
from relayspark.plans.messages import OUTBOX_BACKLOG_BY_TOPIC_SQL, UNIQUE_SQL, backlog_by_topic, payload_violation
from relayspark.plans.transfers import transfers_as_messages
from relayspark.schemas import ACCOUNT, ACCOUNT_COLUMNS, ACCOUNT_FIELDS, DECODED_CHANGE, MESSAGE, MESSAGE_COLUMNS
from relayspark.session import work_path
from relayspark.sources.messages import read_messages, stream_messages
from relayspark.sources.tables import read_table, stream_table
from relayspark.streaming.kept import SeenMessages
from relayspark.streaming.parts import read_parts, write_parts
from relayspark.streaming.relay import relay


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stop_mid_batch(query: StreamingQuery, timeout_s: float = 120.0) -> None:
    """Stop ``query`` while it is processing a batch (or as soon as it can)."""
    deadline = time.time() + timeout_s
    while time.time() < deadline and query.isActive:
        st = query.status
        if st.get("isTriggerActive") and st.get("isDataAvailable"):
            break
        time.sleep(0.05)
    query.stop()


# --- relay -----------------------------------------------------------------

RELAY_HORIZON = "31 days"


def outbox_relay_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Drain both message layouts into per-topic Parquet folders without copies.

    Runs the relay twice with the same checkpoint (the second run finds no new
    input and writes nothing) and returns what a reader sees at the sink root.
    """
    base = base or work_path(spark, "relay")
    sink, ck = f"{base}/sink", f"{base}/checkpoint"
    for _ in range(2):
        run_to_end(relay(stream_messages(spark, root), sink, ck, within=RELAY_HORIZON))
    return spark.read.schema(MESSAGE).parquet(sink).select(*MESSAGE_COLUMNS)


def verify_relay_output(output: DataFrame, expected: DataFrame) -> DataFrame:
    """Problems in a relay's output against the deduplicated input.

    ``missing``: an input id absent from the output; ``repeated``: an id with
    more than one output row; ``changed``: an id whose output row differs in
    any column (NULL equals NULL). One row per problem with the output count.
    """
    rest = [c for c in MESSAGE_COLUMNS if c != "id"]
    text = F.to_json(F.struct(*rest), PAYLOAD_JSON_OPTIONS)
    out = output.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.min(text).alias("_o"), F.max(text).alias("_o2"))
    exp = expected.select("id", text.alias("_e"))
    j = exp.join(out, "id", "full_outer")
    n = F.coalesce("n_rows", F.lit(0)).cast("long")
    same = F.col("_e").eqNullSafe(F.col("_o")) & F.col("_e").eqNullSafe(F.col("_o2"))
    problems = F.array(
        F.when(F.col("_e").isNotNull() & F.col("n_rows").isNull(), F.lit("missing")),
        F.when(n > 1, F.lit("repeated")),
        F.when(F.col("_e").isNotNull() & F.col("n_rows").isNotNull() & ~same, F.lit("changed")),
        F.when(F.col("_e").isNull(), F.lit("changed")))
    return (j.select("id", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("kind"), n.alias("n_rows"))
            .distinct())


def relay_output_verification(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Run the relay with a stop in the middle of a batch and a restart, then
    compare its sink with batch deduplication of the two message tables."""
    base = base or work_path(spark, "relay_verify")
    sink, ck = f"{base}/sink", f"{base}/checkpoint"
    first = relay(stream_messages(spark, root, max_files_per_trigger=1), sink, ck, within=RELAY_HORIZON)
    stop_mid_batch(first)
    run_to_end(relay(stream_messages(spark, root), sink, ck, within=RELAY_HORIZON))
    output = spark.read.schema(MESSAGE).parquet(sink).select(*MESSAGE_COLUMNS)
    expected = dedup_messages(read_messages(spark, root))
    return verify_relay_output(output, expected)


def dedup_messages_within_watermark(spark: SparkSession, root: str, within: str = "36 hours",
                                    base: str | None = None) -> DataFrame:
    """Stream both message tables, dropping copies of an id seen within
    ``within`` of creation time; state older than the watermark is released.

    The stream drops every message older than the watermark, also one whose id
    was never seen. Those are found by comparing the input with the output, and
    kept in a folder beside it, so each id appears once however the input
    arrives.
    """
    base = base or work_path(spark, "dedup_stream")
    sink, ck = f"{base}/sink", f"{base}/checkpoint"
    s = dedup_messages(stream_messages(spark, root), within=within)
    q = (s.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    run_to_end(q)
    late = f"{base}/late"
    spark.createDataFrame([], MESSAGE).write.mode("append").parquet(late)
    written = spark.read.schema(MESSAGE).parquet(sink).unionByName(spark.read.schema(MESSAGE).parquet(late))
    missed = dedup_messages(read_messages(spark, root).join(written.select("id"), "id", "left_anti"))
    missed.select(*MESSAGE_COLUMNS).write.mode("append").parquet(late)
    return spark.read.schema(MESSAGE).parquet(sink).unionByName(spark.read.schema(MESSAGE).parquet(late))


# --- change log ------------------------------------------------------------


def change_log_stream_decode(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Decode the change log as a stream into typed changes and a quarantine.

    Two file sinks read the same source with their own checkpoints, so each
    line lands exactly once in exactly one of them across stops and restarts.
    """
    base = base or work_path(spark, "change_decode")
    changes, rejects = decode_changes(stream_table(spark, root, "account_changes"))
    q1 = (changes.writeStream.format("parquet").option("path", f"{base}/changes")
          .option("checkpointLocation", f"{base}/ck_changes").trigger(availableNow=True).start())
    q2 = (rejects.writeStream.format("parquet").option("path", f"{base}/quarantine")
          .option("checkpointLocation", f"{base}/ck_quarantine").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.schema(DECODED_CHANGE).parquet(f"{base}/changes")


def account_replica_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Keep the account replica current from the change log read as a stream.

    Each batch stores its last change per account, deletes included; reading
    merges them with the snapshot, where the highest seq wins in whatever order
    changes arrived. Rejected lines go to a quarantine sink.
    """
    base = base or work_path(spark, "replica_stream")
    changes, rejects = decode_changes(stream_table(spark, root, "account_changes"))
    row = F.struct("seq", "op", *ACCOUNT_FIELDS)

    def winners(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.max_by(row, "seq").alias("w")).select("account_id", "w.*"))

    write_parts(changes, f"{base}/replica", winners=winners)
    run_to_end(rejects.writeStream.format("parquet").option("path", f"{base}/quarantine")
               .option("checkpointLocation", f"{base}/ck_quarantine").trigger(availableNow=True).start())
    fields = ", ".join(f"{f} {ACCOUNT[f].dataType.simpleString()}" for f in ACCOUNT_FIELDS)
    stored = read_parts(spark, f"{base}/replica", "winners", f"account_id bigint, seq bigint, op string, {fields}")
    return apply_changes(snapshot(spark, root).select(*ACCOUNT_COLUMNS), stored, ["account_id"])


def change_stream_windowed_counts(spark: SparkSession, root: str, delay_hours: int = 7, base: str | None = None,
                                  closed_only: bool = False) -> DataFrame:
    """Ten-minute counts of accepted changes per operation by capture time.

    Batches store counts per window, operation and account, so accounts that
    return in a later batch are counted once. With ``closed_only``, windows
    that ended less than ``delay_hours`` before the newest change are held back.
    """
    base = base or work_path(spark, "change_windows")
    changes, _ = decode_changes(stream_table(spark, root, "account_changes"))
    window = floor_micros("captured_at", 10 * MICROS_PER_MINUTE).alias("window_start")
    write_parts(changes, base, counts=lambda batch: batch.groupBy(window, "op", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("captured_at").alias("newest")))
    counts = read_parts(spark, base, "counts",
                        "window_start timestamp, op string, account_id bigint, n bigint, newest timestamp")
    if closed_only:
        watermark = F.lit(counts.agg(F.max("newest")).first()[0]) - F.make_dt_interval(hours=F.lit(delay_hours))
        counts = counts.where(F.col("window_start") + F.expr("INTERVAL 10 MINUTES") <= watermark)
    return (counts.groupBy("window_start", "op", "account_id").agg(F.sum("n").alias("n"))
            .groupBy("window_start", "op").agg(F.sum("n").alias("n_changes"), F.count("account_id").alias("n_accounts")))


def topic_sliding_volume_stream(spark: SparkSession, root: str, delay_hours: int = 264, base: str | None = None,
                                closed_only: bool = False) -> DataFrame:
    """Per-topic message counts over one-hour windows sliding every 15 minutes, copies of an id counted once.

    Batches store counts per quarter of an hour; a window is the sum of four.
    Ids seen are stored by day, since a copy may come at any time.
    With ``closed_only``, windows that ended less than ``delay_hours`` before
    the newest message are held back.
    """
    base = base or work_path(spark, "sliding_volume")
    quarter = floor_micros("created_at", 15 * MICROS_PER_MINUTE).alias("quarter")
    seen = SeenMessages(spark, f"{base}/seen")
    write_parts(stream_messages(spark, root).select("id", "topic", "created_at"), base, seen.only_new,
                counts=lambda batch: batch.groupBy("topic", quarter).agg(
                    F.count(F.lit(1)).alias("n"), F.max("created_at").alias("newest")))
    counts = read_parts(spark, base, "counts", "topic string, quarter timestamp, n bigint, newest timestamp")
    starts = F.expr("sequence(quarter - INTERVAL 45 MINUTES, quarter, INTERVAL 15 MINUTES)")
    windows = (counts.select("topic", F.explode(starts).alias("window_start"), "n")
               .groupBy("topic", "window_start").agg(F.sum("n").alias("n_messages"))
               .select("topic", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                       "n_messages"))
    if closed_only:
        watermark = F.lit(counts.agg(F.max("newest")).first()[0]) - F.make_dt_interval(hours=F.lit(delay_hours))
        windows = windows.where(F.col("window_end") <= watermark)
    return windows


MONEY_TOPICS = {"settled": "transfer.settled", "reversed": "transfer.reversed", "fee": "fee.charged"}


def account_money_read_model(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Money settled, reversed and charged per account and currency, kept current from the message stream.

    Applied ids are stored by day, so a copy changes nothing in whichever run
    it arrives. Messages with an invalid payload go to ``<base>/quarantine``
    with the reason.
    """
    base = base or work_path(spark, "money_model")
    payload = J.parse("payload")
    seen = SeenMessages(spark, f"{base}/seen")

    def read(number: str, batch: DataFrame) -> DataFrame:
        return seen.only_new(number, batch).select(
            "id", "topic", "payload", payload_violation(payload, F.lit(True)).alias("reason"),
            J.as_long(J.field(payload, "account_id")).alias("account_id"),
            J.as_string(J.field(payload, "currency")).alias("currency"),
            J.as_double(J.field(payload, "amount")).alias("amount"))

    messages = stream_messages(spark, root).where(F.col("topic").isin(*MONEY_TOPICS.values()))
    sums = []
    for name, topic in MONEY_TOPICS.items():
        count = "n_fees" if name == "fee" else f"n_{name}"
        sums += [F.count(F.when(F.col("topic") == topic, 1)).alias(count),
                 F.sum(F.when(F.col("topic") == topic, F.col("amount")).otherwise(0.0)).alias(f"{name}_amount")]
    write_parts(messages.select("id", "topic", "payload", "created_at"), base, read,
                totals=lambda batch: batch.where("reason IS NULL").groupBy("account_id", "currency").agg(
                    *sums, F.max("id").alias("last_id")),
                quarantine=lambda batch: batch.where("reason IS NOT NULL").select("id", "topic", "payload", "reason"))
    totals = read_parts(spark, base, "totals",
                        "account_id bigint, currency string, n_settled bigint, settled_amount double, n_reversed bigint, "
                        "reversed_amount double, n_fees bigint, fee_amount double, last_id bigint")
    return totals.groupBy("account_id", "currency").agg(
        *[F.sum(c).alias(c) for c in totals.columns[2:-1]], F.max("last_id").alias("last_id"))


# --- deliveries ------------------------------------------------------------


def delivery_latency_stream(spark: SparkSession, root: str, bound_hours: int = 1, delay: str = "11 days",
                            base: str | None = None) -> DataFrame:
    """Join the message stream with the acknowledgement stream within
    ``bound_hours`` of creation; the result keeps each message's first ack.

    Watermarks on both sides let Spark drop join state once no matching row
    can arrive. The sink holds every in-bound match; the earliest per message
    is taken when reading it back.
    """
    base = base or work_path(spark, "latency_stream")
    sink = f"{base}/sink"
    m = stream_messages(spark, root).select("id", "topic", "created_at").withWatermark("created_at", delay)
    d = (stream_table(spark, root, "deliveries").select("message_id", "delivered_at")
         .where(F.col("message_id").isNotNull()).withWatermark("delivered_at", delay))
    cond = ((F.col("id") == F.col("message_id"))
            & (F.col("delivered_at") >= F.col("created_at") - F.expr(f"INTERVAL {bound_hours} HOURS"))
            & (F.col("delivered_at") <= F.col("created_at") + F.expr(f"INTERVAL {bound_hours} HOURS")))
    j = m.join(d, cond, "inner").select("id", "topic", "created_at", "delivered_at")
    q = (j.writeStream.format("parquet").option("path", sink).option("checkpointLocation", f"{base}/ck")
         .trigger(availableNow=True).start())
    run_to_end(q)
    matches = spark.read.parquet(sink)
    first = matches.groupBy("id", "topic", "created_at").agg(F.min("delivered_at").alias("first_delivered_at"))
    return first.select("id", "topic", "created_at", "first_delivered_at",
                        seconds_between("first_delivered_at", "created_at").alias("latency_s"))


def pending_stream_monitor(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Live per-topic backlog while messages and acknowledgements both stream in.

    Each batch stores what it tells about its ids: seen as a message,
    acknowledged, or both. An ack that arrives before its message still counts,
    and copies change nothing.
    """
    base = base or work_path(spark, "pending_monitor")
    m = stream_messages(spark, root).select(
        "id", "topic", F.col("headers").isNotNull().alias("has_headers"), F.lit(False).alias("is_ack"))
    a = stream_table(spark, root, "deliveries").where(F.col("message_id").isNotNull()).select(
        F.col("message_id").alias("id"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("boolean").alias("has_headers"), F.lit(True).alias("is_ack"))

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(*[F.max(c).alias(c) for c in ("topic", "has_headers", "is_ack")])

    write_parts(m.unionByName(a), base, status=merged)
    status = merged(read_parts(spark, base, "status", "id bigint, topic string, has_headers boolean, is_ack boolean"))
    return backlog_by_topic(status.where(F.col("topic").isNotNull() & ~F.col("is_ack")))


# --- transfers -------------------------------------------------------------


def publish_transfers_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish transfer rows as outbox messages as they arrive as table files.

    The topic registry is a small static table joined to the stream. The file
    sink and checkpoint make the append exactly once across restarts; a NULL
    id, topic or creation time fails the query.
    """
    base = base or work_path(spark, "publish_stream")
    outbox = f"{base}/outbox"
    msgs = transfers_as_messages(stream_table(spark, root, "transfers"), read_table(spark, root, "topics"))
    for _ in range(2):
        q = (msgs.writeStream.format("parquet").option("path", outbox).option("checkpointLocation", f"{base}/ck")
             .outputMode("append").trigger(availableNow=True).start())
        run_to_end(q)
    return spark.read.schema(MESSAGE).parquet(outbox)


# Final results of the streams, stated over the same tables read in batch.
OUTBOX_RELAY_STREAM_SQL = UNIQUE_SQL
CHANGE_LOG_STREAM_DECODE_SQL = DECODED_ACCOUNT_CHANGES_SQL
ACCOUNT_REPLICA_STREAM_SQL = ACCOUNT_REPLICA_REBUILD_SQL
PENDING_STREAM_MONITOR_SQL = OUTBOX_BACKLOG_BY_TOPIC_SQL
RELAY_OUTPUT_VERIFICATION_SQL = "SELECT 1::BIGINT AS id, 'x' AS kind, 1::BIGINT AS n_rows WHERE false"

DELIVERY_LATENCY_STREAM_SQL = f"""
WITH m AS ({UNIQUE_SQL})
SELECT m.id, m.topic, m.created_at, min(d.delivered_at) AS first_delivered_at,
       (epoch_us(min(d.delivered_at)) - epoch_us(m.created_at)) / 1e6 AS latency_s
FROM m JOIN deliveries d ON d.message_id = m.id
 AND d.delivered_at BETWEEN m.created_at - INTERVAL 1 HOUR AND m.created_at + INTERVAL 1 HOUR
GROUP BY m.id, m.topic, m.created_at
"""

CHANGE_STREAM_WINDOWED_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, captured_at) AS window_start, op, count(*) AS n_changes,
       count(DISTINCT account_id) AS n_accounts
FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d GROUP BY ALL
"""

TOPIC_SLIDING_VOLUME_STREAM_SQL = f"""
WITH m AS ({UNIQUE_SQL}),
w AS (SELECT topic, time_bucket(INTERVAL 15 MINUTE, created_at) - k * INTERVAL 15 MINUTE AS window_start
      FROM m, range(4) t(k))
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_messages
FROM w GROUP BY ALL
"""

ACCOUNT_MONEY_READ_MODEL_SQL = f"""
WITH m AS (SELECT id, topic, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM ({UNIQUE_SQL}) u
           WHERE topic IN ('transfer.settled', 'transfer.reversed', 'fee.charged')),
v AS (SELECT id, topic, TRY_CAST(j->>'$.account_id' AS BIGINT) AS account_id, j->>'$.currency' AS currency,
             TRY_CAST(j->>'$.amount' AS DOUBLE) AS amount
      FROM m WHERE json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.currency') = 'VARCHAR'
               AND json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT account_id, currency,
       count(*) FILTER (WHERE topic = 'transfer.settled') AS n_settled,
       coalesce(sum(amount) FILTER (WHERE topic = 'transfer.settled'), 0) AS settled_amount,
       count(*) FILTER (WHERE topic = 'transfer.reversed') AS n_reversed,
       coalesce(sum(amount) FILTER (WHERE topic = 'transfer.reversed'), 0) AS reversed_amount,
       count(*) FILTER (WHERE topic = 'fee.charged') AS n_fees,
       coalesce(sum(amount) FILTER (WHERE topic = 'fee.charged'), 0) AS fee_amount, max(id) AS last_id
FROM v WHERE account_id IS NOT NULL GROUP BY ALL
"""
