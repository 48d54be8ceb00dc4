"""Jobs over the account change log: decode, quarantine, replicas, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import seconds_between, utc_date, utc_hour, utc_literal
from relayspark.operators.changes import apply_changes, unique_changes
from relayspark.operators.messages import (
    distinct_messages, entity_account_id, json_payload, pending, to_outbox,
)
from relayspark.operators.ordered import with_previous, with_running
from relayspark.plans.common import (
    accepted_changes, decoded, deliveries, messages, replica, snapshot, unique_accepted,
)
from relayspark.schemas import ACCOUNT, ACCOUNT_COLUMNS, ACCOUNT_FIELDS, MESSAGE
from relayspark.session import Scratch, work_path

ROW_FIELDS = ACCOUNT_FIELDS


def decoded_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed change records, one per accepted line (replays repeat)."""
    return decoded(spark, root)[0]


def rejected_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be applied, with the raw text and the first reason."""
    return decoded(spark, root)[1]


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per UTC capture day and reason, with distinct texts."""
    r = decoded(spark, root)[1]
    return r.groupBy(utc_date("captured_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("long")
        .alias("n_distinct_values"))


def account_change_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Latest change per account, deletes kept as tombstones (a compacted topic)."""
    u = unique_accepted(spark, root).where(F.col("account_id").isNotNull())
    best = F.max_by(F.struct("seq", "op", *ROW_FIELDS, "captured_at"), "seq")
    w = u.groupBy("account_id").agg(best.alias("_w"))
    return w.select("account_id", *[F.col("_w")[c].alias(c) for c in ["seq", "op", *ROW_FIELDS, "captured_at"]])


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account: its snapshot row (``from_seq`` NULL) and
    each distinct accepted change, with ``deleted`` and the change's capture
    time (snapshot versions carry their ``updated_at`` as ``_time``)."""
    snap = snapshot(spark, root).select(
        "account_id", F.lit(None).cast("long").alias("from_seq"), F.lit(None).cast("string").alias("op"),
        F.lit(False).alias("deleted"), *ROW_FIELDS, F.col("updated_at").alias("_time"))
    # Decoded once and written to the checkpoint folder: the version table is
    # read by several branches (quantile ranges, windows, summaries).
    from relayspark.operators.graph import cut_lineage
    ch = cut_lineage(unique_accepted(spark, root).where(F.col("account_id").isNotNull()))
    dele = F.col("op") == "d"
    ch = ch.select(
        "account_id", F.col("seq").alias("from_seq"), "op", dele.alias("deleted"),
        *[F.when(dele, F.lit(None).cast(ACCOUNT[f].dataType)).otherwise(F.col(f)).alias(f) for f in ROW_FIELDS],
        F.col("captured_at").alias("_time"))
    return snap.unionByName(ch)


def account_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """A slowly changing history: one version per applied change with the
    log-position interval ``[from_seq, to_seq)`` in which it held.

    The next version's seq comes from a range-split scan in descending seq
    order (snapshot first), so a hot account is not one window partition.
    """
    v = versions(spark, root).withColumn(
        "_ord", F.when(F.col("from_seq").isNull(), F.lit(2**62)).otherwise(-F.col("from_seq")))
    n = with_previous(v, ["account_id"], ["_ord"], ["from_seq"], prefix="_next_")
    return n.select("account_id", "from_seq", F.col("_next_from_seq").alias("to_seq"), "op", "deleted",
                    *ROW_FIELDS)


ACCOUNT_STATE_CUTOFF = "2025-03-15T00:00:00Z"


def account_state_as_of_time(spark: SparkSession, root: str, cutoff: str = ACCOUNT_STATE_CUTOFF) -> DataFrame:
    """The account table as it stood at ``cutoff``: changes captured by then applied."""
    from relayspark.operators.changes import decode_changes
    from relayspark.sources.tables import read_table
    raw = read_table(spark, root, "account_changes").where(F.col("captured_at") <= utc_literal(cutoff))
    ch = decode_changes(raw)[0]
    return apply_changes(snapshot(spark, root), ch.drop("captured_at"), ["account_id"])


def account_replica(snap: DataFrame, raw_changes: DataFrame, *, keep_state: bool = False):
    """``(replica, rejects)`` from a snapshot and the raw change log."""
    from relayspark.operators.changes import decode_changes
    ch, rej = decode_changes(raw_changes, ACCOUNT)
    return apply_changes(snap, ch.drop("captured_at"), ["account_id"], keep_state=keep_state), rej


def rebuild_replica(spark: SparkSession, snapshot_path: str, changes_path: str, output: str,
                    quarantine: str, *, keep_state: bool = False) -> DataFrame:
    """Rebuild the replica from stored inputs: write rejected lines to
    ``quarantine`` and the new state to ``output``, which must differ from the
    snapshot being read; returns the written state."""
    if output.rstrip("/") == snapshot_path.rstrip("/"):
        raise ValueError("the new state must be written to a new location")
    from relayspark.schemas import RAW_CHANGE
    snap = spark.read.parquet(snapshot_path)
    raw = spark.read.schema(RAW_CHANGE).parquet(changes_path)
    state, rej = account_replica(snap, raw, keep_state=keep_state)
    rej.write.parquet(quarantine)
    state.write.parquet(output)
    return spark.read.parquet(output)


def account_replica_rebuild(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current account table from the snapshot and the raw change log; rejected
    lines go to a quarantine table and the state to a new folder."""
    from relayspark.sources.tables import table_path
    base = output or work_path(spark, "replica")
    return rebuild_replica(spark, table_path(root, "account_snapshot"), table_path(root, "account_changes"),
                           f"{base}/state", f"{base}/quarantine")


def account_replica_with_tombstones(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Replica that keeps deleted accounts as tombstones with their winning seq."""
    from relayspark.sources.tables import table_path
    base = output or work_path(spark, "replica_tombstones")
    return rebuild_replica(spark, table_path(root, "account_snapshot"), table_path(root, "account_changes"),
                           f"{base}/state", f"{base}/quarantine", keep_state=True).select(
        *ACCOUNT_COLUMNS, "_seq", "_deleted")


def snapshot_replica_diff(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created, changed or removed between the snapshot and the replica."""
    s = snapshot(spark, root).select("account_id", *[F.col(c).alias("s_" + c) for c in ROW_FIELDS],
                                     F.lit(True).alias("_in_s"))
    r = replica(spark, root).select("account_id", *[F.col(c).alias("r_" + c) for c in ROW_FIELDS],
                                    F.lit(True).alias("_in_r"))
    j = s.join(r, "account_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col("s_" + c).eqNullSafe(F.col("r_" + c)), F.lit(c))
                               for c in ROW_FIELDS]), lambda x: x.isNotNull())
    change = (F.when(F.col("_in_s").isNull(), F.lit("created"))
              .when(F.col("_in_r").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select("account_id", change.alias("change"),
                     F.when(F.col("_in_s").isNotNull() & F.col("_in_r").isNotNull(), diffs)
                     .otherwise(empty).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def change_ops_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accepted changes per UTC day (of first capture) and operation."""
    u = unique_accepted(spark, root)
    return u.groupBy(utc_date("captured_at").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("n_changes"), F.countDistinct("account_id").alias("n_accounts"))


def change_replay_report(spark: SparkSession, root: str) -> DataFrame:
    """Log positions captured more than once, and whether the copies agree."""
    c = accepted_changes(spark, root)
    content = F.struct("op", *ROW_FIELDS)
    g = c.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"),
        F.min("captured_at").alias("first_captured_at"), F.max("captured_at").alias("last_captured_at"))
    return g.where(F.col("n_copies") > 1).select(
        "seq", "n_copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        "first_captured_at", "last_captured_at")


def ghost_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Deletes of accounts that no snapshot row or earlier create/update contained."""
    u = unique_accepted(spark, root).where(F.col("account_id").isNotNull())
    first_upsert = Scratch(spark, "ghost_deletes").store(
        u.where(F.col("op").isin("c", "u")).groupBy("account_id").agg(F.min("seq").alias("_first_upsert")))
    d = u.where(F.col("op") == "d").select("seq", "account_id", "captured_at")
    d = d.join(snapshot(spark, root).select("account_id"), "account_id", "left_anti")
    d = d.join(first_upsert, "account_id", "left")
    return d.where(F.col("_first_upsert").isNull() | (F.col("_first_upsert") > F.col("seq"))).select(
        "seq", "account_id", "captured_at")


def balance_totals_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Replica balances per currency and status."""
    r = replica(spark, root)
    return r.groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(F.col("balance").isNull(), 1)).alias("n_null_balance"),
        F.sum("balance").alias("total_balance"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("n_negative"))


def change_capture_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of the source update: how far capture trailed it."""
    u = unique_accepted(spark, root).where(F.col("op").isin("c", "u") & F.col("updated_at").isNotNull())
    lag = seconds_between("captured_at", "updated_at")
    return u.select(utc_hour("updated_at").alias("hour_start"), lag.alias("lag_s")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_changes"), F.avg("lag_s").alias("avg_lag_s"),
        F.max("lag_s").alias("max_lag_s"), F.count(F.when(F.col("lag_s") > 60, 1)).alias("n_over_60s"))


CHANGE_TOPICS = {"c": "account.opened", "u": "account.updated", "d": "account.closed"}
CHANGE_SOURCE = "ledger-core"


def changes_to_messages(unique: DataFrame, source: str = CHANGE_SOURCE) -> DataFrame:
    """One outbox message per distinct accepted change: id = seq, topic by op,
    key = acct-<id>, headers ``source`` and ``op``, payload ``{op, row}``."""
    topic = F.create_map(*[x for kv in CHANGE_TOPICS.items() for x in map(F.lit, kv)])[F.col("op")]
    payload = json_payload({"op": F.col("op"), "row": F.struct(*ACCOUNT_COLUMNS)})
    return to_outbox(
        unique, id=F.col("seq"), topic=topic,
        key=F.concat(F.lit("acct-"), F.col("account_id").cast("string")),
        payload=payload, created_at=F.col("captured_at"),
        headers=F.create_map(F.lit("source"), F.lit(source), F.lit("op"), F.col("op")))


def changes_as_messages(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Publish accepted account changes as outbox messages, appended to a folder."""
    out = outbox or work_path(spark, "account_outbox")
    u = unique_accepted(spark, root).where(F.col("account_id").isNotNull())
    changes_to_messages(u).write.mode("append").parquet(out)
    return spark.read.schema(MESSAGE).parquet(out)


def messages_with_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Pending messages with the current state of the account they concern.

    The replica is unique per account and stored before the join, so adaptive
    execution can split a hot account on the message side.
    """
    m = distinct_messages(messages(spark, root), ["id", "topic", "key"])
    p = pending(m, deliveries(spark, root)).withColumn("account_id", entity_account_id(F.col("key")))
    r = Scratch(spark, "account_state").store(replica(spark, root).select(
        "account_id", "status", "balance", "currency", F.lit(True).alias("_live")))
    j = p.join(r, "account_id", "left")
    return j.select("id", "topic", "account_id", F.coalesce("_live", F.lit(False)).alias("account_live"),
                    "status", "balance", "currency")


def messages_as_of_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed message joined to its account's version at creation time.

    An as-of join without pairing every message with every version: messages
    and versions of one account are merged into one time-ordered sequence and
    each message takes the running maximum version (by time, then seq) seen so
    far. The sequence is range-split, so a hot account is not one task.
    """
    m = distinct_messages(messages(spark, root), ["id", "key", "created_at"])
    m = m.withColumn("account_id", entity_account_id(F.col("key"))).where(F.col("account_id").isNotNull())
    v = versions(spark, root)
    neg = F.lit(-(2**63))
    ver = F.struct(F.unix_micros("_time").alias("t"), F.coalesce("from_seq", neg).alias("s"),
                   F.col("from_seq").alias("version_seq"), "deleted", "status", "balance")
    vrows = v.where(F.col("_time").isNotNull()).select(
        "account_id", F.unix_micros("_time").alias("_t"), F.lit(0).alias("_kind"),
        F.coalesce("from_seq", neg).alias("_tie"), F.lit(None).cast("long").alias("id"), ver.alias("_v"))
    mrows = m.select("account_id", F.unix_micros("created_at").alias("_t"), F.lit(1).alias("_kind"),
                     F.col("id").alias("_tie"), "id", F.lit(None).cast(vrows.schema["_v"].dataType).alias("_v"))
    seqd = with_running(vrows.unionByName(mrows), ["account_id"], ["_t", "_kind", "_tie"],
                        {"_asof": ("max", "_v")})
    out = seqd.where(F.col("_kind") == 1)
    return out.select("id", "account_id", F.col("_asof")["version_seq"].alias("version_seq"),
                      F.col("_asof")["deleted"].alias("deleted"), F.col("_asof")["status"].alias("status"),
                      F.col("_asof")["balance"].alias("balance"))


# Every change line with its typed fields and the first reject reason (NULL when accepted).
CLASSIFIED_SQL = """
WITH p AS (SELECT value, captured_at, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM account_changes),
t AS (SELECT *, json_type(j) AS tj, json_type(j, '$.seq') AS tseq, json_type(j, '$.op') AS top,
        json_type(j, '$.row') AS trow,
        coalesce(json_type(j, '$.row.account_id'), 'NULL') AS ta, coalesce(json_type(j, '$.row.owner'), 'NULL') AS tow,
        coalesce(json_type(j, '$.row.status'), 'NULL') AS tst, coalesce(json_type(j, '$.row.balance'), 'NULL') AS tb,
        coalesce(json_type(j, '$.row.currency'), 'NULL') AS tc, coalesce(json_type(j, '$.row.updated_at'), 'NULL') AS tu
      FROM p)
SELECT value, captured_at,
  CASE WHEN j IS NULL OR tj <> 'OBJECT'
         OR coalesce(tseq, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
         OR coalesce(top, 'NULL') NOT IN ('NULL', 'VARCHAR')
         OR coalesce(trow, 'NULL') NOT IN ('NULL', 'OBJECT')
         OR (trow = 'OBJECT' AND (ta NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR tb NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR tow NOT IN ('NULL', 'VARCHAR') OR tst NOT IN ('NULL', 'VARCHAR') OR tc NOT IN ('NULL', 'VARCHAR')
              OR (tu <> 'NULL' AND (tu <> 'VARCHAR' OR TRY_CAST(j->>'$.row.updated_at' AS TIMESTAMPTZ) IS NULL))))
         THEN 'malformed'
       WHEN coalesce(tseq, 'NULL') = 'NULL' THEN 'missing_seq'
       WHEN coalesce(top, 'NULL') = 'NULL' OR j->>'$.op' NOT IN ('c', 'u', 'd') THEN 'bad_op'
       WHEN coalesce(trow, 'NULL') = 'NULL' THEN 'missing_row'
  END AS reason,
  TRY_CAST(j->>'$.seq' AS BIGINT) AS seq, j->>'$.op' AS op,
  TRY_CAST(j->>'$.row.account_id' AS BIGINT) AS account_id, j->>'$.row.owner' AS owner,
  j->>'$.row.status' AS status, TRY_CAST(j->>'$.row.balance' AS DOUBLE) AS balance,
  j->>'$.row.currency' AS currency, TRY_CAST(j->>'$.row.updated_at' AS TIMESTAMPTZ) AS updated_at
FROM t
"""

DECODED_ACCOUNT_CHANGES_SQL = f"""
SELECT seq, op, account_id, owner, status, balance, currency, updated_at, captured_at
FROM ({CLASSIFIED_SQL}) c WHERE reason IS NULL
"""

REJECTED_ACCOUNT_CHANGES_SQL = f"SELECT value, captured_at, reason FROM ({CLASSIFIED_SQL}) c WHERE reason IS NOT NULL"

REJECT_REASON_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, reason, count(*) AS n_lines,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct_values
FROM ({REJECTED_ACCOUNT_CHANGES_SQL}) r GROUP BY ALL
"""

_UNIQUE_CHANGES_SQL = f"""
SELECT DISTINCT ON (seq) * FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d ORDER BY seq, captured_at
"""

ACCOUNT_CHANGE_COMPACTION_SQL = f"""
SELECT DISTINCT ON (account_id) account_id, seq, op, owner, status, balance, currency, updated_at, captured_at
FROM ({_UNIQUE_CHANGES_SQL}) u WHERE account_id IS NOT NULL ORDER BY account_id, seq DESC
"""


def _replica_sql(accepted: str) -> str:
    return f"""
WITH w AS (SELECT DISTINCT ON (account_id) * FROM ({accepted}) d
           WHERE account_id IS NOT NULL ORDER BY account_id, seq DESC)
SELECT * FROM account_snapshot s WHERE account_id NOT IN (SELECT account_id FROM w)
UNION ALL
SELECT account_id, owner, status, balance, currency, updated_at FROM w WHERE op <> 'd'
"""


ACCOUNT_REPLICA_REBUILD_SQL = _replica_sql(DECODED_ACCOUNT_CHANGES_SQL)

ACCOUNT_STATE_AS_OF_TIME_SQL = _replica_sql(
    f"SELECT * FROM ({DECODED_ACCOUNT_CHANGES_SQL}) x WHERE captured_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'")

ACCOUNT_REPLICA_WITH_TOMBSTONES_SQL = f"""
WITH w AS (SELECT DISTINCT ON (account_id) * FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d
           WHERE account_id IS NOT NULL ORDER BY account_id, seq DESC)
SELECT s.*, NULL::BIGINT AS _seq, false AS _deleted FROM account_snapshot s
WHERE account_id NOT IN (SELECT account_id FROM w)
UNION ALL
SELECT account_id,
       CASE WHEN op <> 'd' THEN owner END, CASE WHEN op <> 'd' THEN status END,
       CASE WHEN op <> 'd' THEN balance END, CASE WHEN op <> 'd' THEN currency END,
       CASE WHEN op <> 'd' THEN updated_at END, seq, op = 'd'
FROM w
"""

BALANCE_TOTALS_BY_CURRENCY_SQL = f"""
SELECT currency, status, count(*) AS n_accounts, count(*) FILTER (WHERE balance IS NULL) AS n_null_balance,
       sum(balance) AS total_balance, count(*) FILTER (WHERE balance < 0) AS n_negative
FROM ({ACCOUNT_REPLICA_REBUILD_SQL}) r GROUP BY ALL
"""

SNAPSHOT_REPLICA_DIFF_SQL = f"""
WITH r AS ({ACCOUNT_REPLICA_REBUILD_SQL}),
j AS (SELECT coalesce(s.account_id, r.account_id) AS account_id, s.account_id IS NOT NULL AS in_s,
             r.account_id IS NOT NULL AS in_r,
             list_filter([CASE WHEN s.owner IS DISTINCT FROM r.owner THEN 'owner' END,
                          CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
                          CASE WHEN s.balance IS DISTINCT FROM r.balance THEN 'balance' END,
                          CASE WHEN s.currency IS DISTINCT FROM r.currency THEN 'currency' END,
                          CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END],
                         lambda x: x IS NOT NULL) AS diffs
      FROM account_snapshot s FULL OUTER JOIN r ON s.account_id = r.account_id)
SELECT account_id,
       CASE WHEN NOT in_s THEN 'created' WHEN NOT in_r THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_s AND in_r THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_s OR NOT in_r OR len(diffs) > 0
"""

CHANGE_OPS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, op, count(*) AS n_changes,
       count(DISTINCT account_id) AS n_accounts
FROM ({_UNIQUE_CHANGES_SQL}) u GROUP BY ALL
"""

CHANGE_REPLAY_REPORT_SQL = f"""
SELECT seq, count(*) AS n_copies,
       count(DISTINCT (op, account_id, owner, status, balance, currency, updated_at)::VARCHAR) > 1 AS conflicting,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d GROUP BY seq HAVING count(*) > 1
"""

GHOST_DELETES_SQL = f"""
WITH u AS ({_UNIQUE_CHANGES_SQL})
SELECT d.seq, d.account_id, d.captured_at FROM u d
WHERE d.op = 'd' AND d.account_id IS NOT NULL
  AND d.account_id NOT IN (SELECT account_id FROM account_snapshot)
  AND NOT EXISTS (SELECT 1 FROM u c WHERE c.account_id = d.account_id AND c.op IN ('c', 'u') AND c.seq < d.seq)
"""

CHANGE_CAPTURE_LAG_HOURLY_SQL = f"""
WITH u AS (SELECT *, (epoch_us(captured_at) - epoch_us(updated_at)) / 1e6 AS lag_s FROM ({_UNIQUE_CHANGES_SQL}) x
           WHERE op IN ('c', 'u') AND updated_at IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, updated_at) AS hour_start, count(*) AS n_changes, avg(lag_s) AS avg_lag_s,
       max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 60) AS n_over_60s
FROM u GROUP BY ALL
"""

ACCOUNT_HISTORY_INTERVALS_SQL = f"""
WITH v AS (
  SELECT account_id, NULL::BIGINT AS from_seq, NULL::VARCHAR AS op, false AS deleted, owner, status, balance,
         currency, updated_at FROM account_snapshot
  UNION ALL
  SELECT account_id, seq, op, op = 'd',
         CASE WHEN op <> 'd' THEN owner END, CASE WHEN op <> 'd' THEN status END,
         CASE WHEN op <> 'd' THEN balance END, CASE WHEN op <> 'd' THEN currency END,
         CASE WHEN op <> 'd' THEN updated_at END
  FROM ({_UNIQUE_CHANGES_SQL}) u WHERE account_id IS NOT NULL)
SELECT account_id, from_seq,
       lead(from_seq) OVER (PARTITION BY account_id ORDER BY from_seq NULLS FIRST) AS to_seq,
       op, deleted, owner, status, balance, currency, updated_at
FROM v
"""

MESSAGES_WITH_ACCOUNT_STATE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (id) id, topic, key FROM (
             SELECT id, topic, key FROM outbox_messages UNION ALL SELECT id, topic, key FROM legacy_messages) x),
p AS (SELECT id, topic, CASE WHEN regexp_full_match(key, 'acct-[0-9]+') THEN TRY_CAST(key[6:] AS BIGINT) END AS account_id
      FROM m WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.id)),
r AS ({ACCOUNT_REPLICA_REBUILD_SQL})
SELECT p.id, p.topic, p.account_id, r.account_id IS NOT NULL AS account_live, r.status, r.balance, r.currency
FROM p LEFT JOIN r ON r.account_id = p.account_id
"""

MESSAGES_AS_OF_ACCOUNT_STATE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (id) id, key, created_at FROM (
             SELECT id, key, created_at FROM outbox_messages UNION ALL SELECT id, key, created_at FROM legacy_messages) x),
k AS (SELECT id, created_at, TRY_CAST(key[6:] AS BIGINT) AS account_id FROM m WHERE regexp_full_match(key, 'acct-[0-9]+')),
v AS (
  SELECT account_id, NULL::BIGINT AS from_seq, false AS deleted, status, balance, updated_at AS t,
         -9223372036854775808 AS s FROM account_snapshot
  UNION ALL
  SELECT account_id, seq, op = 'd', CASE WHEN op <> 'd' THEN status END, CASE WHEN op <> 'd' THEN balance END,
         captured_at, seq FROM ({_UNIQUE_CHANGES_SQL}) u WHERE account_id IS NOT NULL),
c AS (SELECT k.id, k.account_id, v.from_seq, v.deleted, v.status, v.balance,
             row_number() OVER (PARTITION BY k.id ORDER BY v.t DESC, v.s DESC) AS rn
      FROM k LEFT JOIN v ON v.account_id = k.account_id AND v.t <= k.created_at)
SELECT id, account_id, from_seq AS version_seq, deleted, status, balance FROM c WHERE rn = 1
"""
