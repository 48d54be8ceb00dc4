"""Audits of the change log and the outbox: lost capture, missing messages, erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.functions import json as J
from relayspark.functions.time import utc_date
from relayspark.operators.changes import classify_changes
from relayspark.operators.graph import cut_lineage
from relayspark.operators.messages import entity_account_id
from relayspark.operators.ordered import with_previous
from relayspark.plans.changes import (
    ACCOUNT_REPLICA_WITH_TOMBSTONES_SQL, CHANGE_TOPICS, CLASSIFIED_SQL, DECODED_ACCOUNT_CHANGES_SQL,
    account_replica_with_tombstones,
)
from relayspark.plans.common import messages, unique_accepted, unique_messages
from relayspark.plans.messages import UNIFIED_SQL, UNIQUE_SQL
from relayspark.schemas import MESSAGE, MESSAGE_COLUMNS
from relayspark.session import work_path
from relayspark.sources.tables import read_table

#: Reject reasons of lines whose log position cannot be read.
UNREADABLE = ("malformed", "missing_seq")
#: Positions are compared within blocks of 2**20, so no task holds more than that many.
BLOCK_BITS = 20


def change_gap_detection(spark: SparkSession, root: str, step: int = 100) -> DataFrame:
    """Per day: captured log positions, gaps wider than ``step``, and unreadable lines.

    One aggregation collapses replays and counts the unreadable lines. Neighbours
    are found within blocks of positions; only each block's last position is
    carried to the next block.
    """
    lines = classify_changes(read_table(spark, root, "account_changes"))
    unreadable = F.coalesce(F.col("reason").isin(*UNREADABLE), F.lit(False))
    seen = cut_lineage(lines.select(
        F.when(~unreadable, F.col("seq")).alias("seq"),
        F.when(unreadable, utc_date("captured_at")).alias("lost_day"), "captured_at")
        .groupBy("seq", "lost_day").agg(F.min("captured_at").alias("first_at"), F.count(F.lit(1)).alias("n")))
    positions = seen.where(F.col("lost_day").isNull()).select(
        "seq", utc_date("first_at").alias("day"), F.shiftright("seq", BLOCK_BITS).alias("block"))
    before = with_previous(positions.groupBy("block").agg(F.max("seq").alias("last")), [], ["block"], ["last"])
    inside = F.lag("seq").over(Window.partitionBy("block").orderBy("seq"))
    previous = (positions.withColumn("previous", inside).join(before.select("block", "prev_last"), "block")
                .withColumn("previous", F.coalesce("previous", "prev_last")))
    distance = F.when(F.col("previous").isNotNull(),
                      F.coalesce(F.try_subtract("seq", "previous"), F.lit(2**63 - 1)))
    rows = previous.select("day", F.lit(1).alias("position"), F.when(distance > step, distance).alias("gap"),
                           F.lit(0).cast("long").alias("lost"))
    lost = seen.where(F.col("lost_day").isNotNull()).select(
        F.col("lost_day").alias("day"), F.lit(0).alias("position"), F.lit(None).cast("long").alias("gap"),
        F.col("n").alias("lost"))
    return rows.unionByName(lost).groupBy("day").agg(
        F.sum("position").alias("n_positions"), F.count("gap").alias("n_gaps"),
        F.max("gap").alias("widest_gap"), F.sum("lost").alias("n_unreadable"))


CHANGE_GAP_DETECTION_SQL = f"""
WITH c AS (SELECT seq, captured_at, coalesce(reason IN ('malformed', 'missing_seq'), false) AS lost
           FROM ({CLASSIFIED_SQL}) x),
p AS (SELECT seq, min(captured_at) AS t FROM c WHERE NOT lost GROUP BY seq),
r AS (SELECT t, seq - lag(seq) OVER (ORDER BY seq) AS gap, false AS lost FROM p
      UNION ALL SELECT captured_at, NULL, true FROM c WHERE lost)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) FILTER (WHERE NOT lost) AS n_positions,
       count(*) FILTER (WHERE gap > 100) AS n_gaps, max(gap) FILTER (WHERE gap > 100) AS widest_gap,
       count(*) FILTER (WHERE lost) AS n_unreadable
FROM r GROUP BY 1
"""


def account_outbox_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose committed changes and published account messages differ in number.

    Both sides are counted first and then added up under one key, so a hot
    account sends one row per task.
    """
    topic = F.create_map(*[F.lit(x) for pair in CHANGE_TOPICS.items() for x in pair])[F.col("op")]
    changes = (unique_accepted(spark, root).where(F.col("account_id").isNotNull())
               .select("account_id", topic.alias("topic"), F.lit(1).alias("change"), F.lit(0).alias("message")))
    sent = (unique_messages(spark, root, ["id", "topic", "key"]).where(F.col("topic").isin(*CHANGE_TOPICS.values()))
            .select(entity_account_id("key").alias("account_id"), "topic", F.lit(0).alias("change"),
                    F.lit(1).alias("message")))
    return (changes.unionByName(sent).groupBy("account_id", "topic")
            .agg(F.sum("change").alias("n_changes"), F.sum("message").alias("n_messages"))
            .where(F.col("n_changes") != F.col("n_messages")))


ACCOUNT_OUTBOX_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT account_id, CASE op WHEN 'c' THEN 'account.opened' WHEN 'u' THEN 'account.updated' ELSE 'account.closed' END AS topic,
         1 AS c, 0 AS m
  FROM (SELECT DISTINCT ON (seq) * FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d ORDER BY seq, captured_at) u
  WHERE account_id IS NOT NULL
  UNION ALL
  SELECT CASE WHEN regexp_full_match(key, 'acct-[0-9]+') THEN TRY_CAST(substr(key, 6) AS BIGINT) END, topic, 0, 1
  FROM ({UNIQUE_SQL}) q WHERE topic IN ('account.opened', 'account.updated', 'account.closed'))
SELECT account_id, topic, sum(c)::BIGINT AS n_changes, sum(m)::BIGINT AS n_messages
FROM r GROUP BY account_id, topic HAVING sum(c) <> sum(m)
"""


def payload_account_id(payload: Column) -> Column:
    """The ``account_id`` of a JSON object, given as an integer or as a string of decimal digits; else NULL."""
    value = J.field(J.parse(payload), "account_id")
    text = J.as_string(value)
    return F.coalesce(J.as_long(value), F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long")))


def erase_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The message ``rows`` that concern none of the ``accounts(account_id)``, by key or by payload.

    Store ``accounts`` before the call: an anti join with a stored table lets
    adaptive execution split a hot account or the many rows that name none.
    """
    named = rows.withColumn("_by_key", entity_account_id(F.lower(F.trim("key")))).withColumn(
        "_by_payload", payload_account_id(F.col("payload")))
    for name in ("_by_key", "_by_payload"):
        named = named.join(accounts.select(F.col("account_id").alias(name)), name, "left_anti")
    return named.select(*rows.columns)


def deleted_account_erasure(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Message rows left after every row about a deleted account is removed, written to a new folder."""
    out = output or work_path(spark, "erased_messages")
    deleted = account_replica_with_tombstones(spark, root).where("_deleted").select("account_id")
    erase_accounts(messages(spark, root), deleted).write.parquet(out)
    return spark.read.schema(MESSAGE).parquet(out).select(*MESSAGE_COLUMNS)


DELETED_ACCOUNT_ERASURE_SQL = f"""
WITH d AS (SELECT account_id FROM ({ACCOUNT_REPLICA_WITH_TOMBSTONES_SQL}) t WHERE _deleted),
m AS (SELECT *, lower(trim(key)) AS k, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM ({UNIFIED_SQL}) u),
a AS (SELECT *, CASE WHEN regexp_full_match(k, 'acct-[0-9]+') THEN TRY_CAST(substr(k, 6) AS BIGINT) END AS by_key,
             CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT')
                    OR (json_type(j, '$.account_id') = 'VARCHAR' AND regexp_full_match(j->>'$.account_id', '[0-9]+'))
                  THEN TRY_CAST(j->>'$.account_id' AS BIGINT) END AS by_payload
      FROM m)
SELECT id, topic, key, payload, created_at, headers FROM a
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.account_id = a.by_key)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.account_id = a.by_payload)
"""
