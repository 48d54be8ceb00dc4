"""Jobs that follow each entity through its messages and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.operators.bitemporal import ALWAYS, validity_spans
from relayspark.operators.ordered import with_running
from relayspark.plans.changes import ACCOUNT_HISTORY_INTERVALS_SQL, DECODED_ACCOUNT_CHANGES_SQL, versions
from relayspark.plans.common import unique_messages
from relayspark.plans.messages import UNIQUE_SQL
from relayspark.session import Scratch

OPENED, UPDATED, CLOSED = "account.opened", "account.updated", "account.closed"


def lifecycle_violations(messages: DataFrame) -> DataFrame:
    """The messages of ``id, key, topic, created_at`` that contradict their entity's life cycle, with the state they met.

    An entity may be opened unless it is open, and updated or closed unless it
    is closed; of an entity first seen, anything is believed. A contradicting
    message leaves the state as it is. So whatever came before, an entity is
    open after an opening and closed after a closing, and an update only tells
    something about an entity first seen: the last opening or closing gives the
    state. That is a running maximum, which is split over tasks for busy keys.
    """
    sets = F.when(F.col("topic") != UPDATED, F.struct("id", F.when(F.col("topic") == OPENED, "open").otherwise("closed").alias("state")))
    before = with_running(messages.withColumn("sets", sets).withColumn("one", F.lit(1)), ["key"], ["id"],
                          {"last_set": ("max", "sets"), "n_before": ("count", "one")}, inclusive=False)
    state = F.coalesce("last_set.state", F.when(F.col("n_before") > 0, "open"))
    wrong = F.coalesce(F.when(F.col("topic") == OPENED, state == "open").otherwise(state == "closed"), F.lit(False))
    judged = before.select("id", "key", "topic", "created_at", state.alias("state"), wrong.alias("wrong"))
    judged = judged.withColumn("allowed", F.when(~F.col("wrong"), F.col("id")))
    return (with_running(judged, ["key"], ["id"], {"last_allowed_id": ("max", "allowed")}, inclusive=False)
            .where("wrong").select("id", "key", "topic", "created_at", "state", "last_allowed_id"))


def entity_lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    """Account messages that contradict what earlier messages said, such as updates after closing."""
    messages = unique_messages(spark, root, ["id", "key", "topic", "created_at"])
    return lifecycle_violations(messages.where(F.col("key").isNotNull() & F.col("topic").isin(OPENED, UPDATED, CLOSED)))


# Follows every key message by message.
ENTITY_LIFECYCLE_VIOLATIONS_SQL = f"""
WITH RECURSIVE m AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY id) AS n FROM ({UNIQUE_SQL}) u
  WHERE key IS NOT NULL AND topic IN ('account.opened', 'account.updated', 'account.closed')),
walk AS (
  SELECT id, key, topic, created_at, n, NULL::VARCHAR AS state, NULL::BIGINT AS last_allowed_id, false AS wrong,
         CASE WHEN topic = 'account.closed' THEN 'closed' ELSE 'open' END AS after, id AS allowed FROM m WHERE n = 1
  UNION ALL
  SELECT m.id, m.key, m.topic, m.created_at, m.n, w.after, w.allowed,
         (m.topic = 'account.opened') = (w.after = 'open'),
         CASE WHEN (m.topic = 'account.opened') = (w.after = 'open') THEN w.after
              WHEN m.topic = 'account.closed' THEN 'closed' ELSE 'open' END,
         CASE WHEN (m.topic = 'account.opened') = (w.after = 'open') THEN w.allowed ELSE m.id END
  FROM walk w JOIN m ON m.key = w.key AND m.n = w.n + 1)
SELECT id, key, topic, created_at, state, last_allowed_id FROM walk WHERE wrong
"""


def account_bitemporal_history(spark: SparkSession, root: str, n_ranges: int | None = None) -> DataFrame:
    """What was believed about each account for which time, and from when until when it was believed.

    A version holds from its update on, or from its capture where it names no
    time, and is known from its capture on; the snapshot is known from the start.
    """
    of_snapshot = F.col("from_seq").isNull()
    rows = Scratch(spark, "bitemporal").store(versions(spark, root).select(
        "account_id", "from_seq", "deleted", "owner", "status", "balance", "currency",
        F.coalesce("from_seq", F.lit(ALWAYS)).alias("seq"), F.unix_micros(F.coalesce("updated_at", "_time")).alias("valid_from"),
        F.when(of_snapshot, F.lit(ALWAYS)).otherwise(F.unix_micros("_time")).alias("known_from")))
    spans = validity_spans(rows, "account_id", n_ranges).drop("valid_from").withColumnRenamed("known_from", "known")
    return rows.join(spans, ["account_id", "seq"]).select(
        "account_id", "from_seq", F.when(F.col("known") != ALWAYS, F.timestamp_micros("known")).alias("known_from"),
        F.timestamp_micros("known_to").alias("known_to"), F.timestamp_micros("valid_from").alias("valid_from"),
        F.timestamp_micros("valid_to").alias("valid_to"), "deleted", "owner", "status", "balance", "currency")


# Looks up the next version at every time at which anything became known about the account.
ACCOUNT_BITEMPORAL_HISTORY_SQL = f"""
WITH c AS (SELECT seq, min(captured_at) AS captured FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d GROUP BY seq),
v AS (SELECT h.*, coalesce(from_seq, -1) AS s, coalesce(epoch_us(updated_at), epoch_us(c.captured)) AS f, coalesce(epoch_us(c.captured), -1) AS k
      FROM ({ACCOUNT_HISTORY_INTERVALS_SQL}) h LEFT JOIN c ON c.seq = h.from_seq),
p AS (SELECT v.account_id, v.s, v.f, t.k AS known_at FROM v JOIN (SELECT DISTINCT account_id, k FROM v) t
      ON t.account_id = v.account_id AND t.k >= v.k),
n AS (SELECT p.account_id, p.s, p.f, p.known_at, min(w.f) AS valid_to FROM p
      LEFT JOIN v w ON w.account_id = p.account_id AND w.k <= p.known_at AND (w.f > p.f OR (w.f = p.f AND w.s > p.s)) GROUP BY ALL),
g AS (SELECT *, row_number() OVER o = 1 OR (valid_to IS DISTINCT FROM lag(valid_to) OVER o) AS begins FROM n
      WINDOW o AS (PARTITION BY account_id, s ORDER BY known_at)),
e AS (SELECT *, lead(g.known_at) OVER (PARTITION BY account_id, s ORDER BY g.known_at) AS until FROM g WHERE begins)
SELECT v.account_id, v.from_seq, CASE WHEN e.known_at <> -1 THEN make_timestamptz(e.known_at) END AS known_from, make_timestamptz(e.until) AS known_to,
       make_timestamptz(v.f) AS valid_from, make_timestamptz(e.valid_to) AS valid_to, v.deleted, v.owner, v.status, v.balance, v.currency
FROM e JOIN v ON v.account_id = e.account_id AND v.s = e.s WHERE e.valid_to IS DISTINCT FROM e.f
"""
