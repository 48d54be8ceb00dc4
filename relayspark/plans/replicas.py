"""The account table as a series of published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import utc_date
from relayspark.plans.changes import DECODED_ACCOUNT_CHANGES_SQL
from relayspark.plans.common import accepted_changes, snapshot
from relayspark.schemas import ACCOUNT, ACCOUNT_COLUMNS, ACCOUNT_FIELDS
from relayspark.session import work_path
from relayspark.sources.buckets import BucketTable

# Beside the account's row: its last applied change, and in which version and how its row last changed.
STATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACCOUNT.fields) + (
    ", seq bigint, live boolean, changed_in int, change string")


def replica_table(spark: SparkSession, path: str, n_buckets: int = 16) -> BucketTable:
    """The versioned account table below ``path``; deleted accounts stay in it with ``live`` false."""
    return BucketTable(spark, path, STATE, ["account_id"], n_buckets)


def apply_batch(table: BucketTable, batch: str, changes: DataFrame) -> int:
    """Publish the next version of ``table``: one more batch of decoded changes applied.

    The change with the highest seq wins, also over those of earlier batches, so
    a late change cannot revive a deleted account.
    """
    version = table.version_before(batch) + 1
    deleted = F.col("op") == "d"
    row = F.struct("seq", (~deleted).alias("live"), *[F.when(~deleted, F.col(c)).alias(c) for c in ACCOUNT_FIELDS])
    winners = changes.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.max_by(row, "seq").alias("new"))

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        was = old.select("account_id", F.struct(*[c for c in old.columns if c != "account_id"]).alias("old"))
        wins = F.col("new").isNotNull() & F.coalesce(F.col("new.seq") > F.col("old.seq"), F.lit(True))
        was_live, is_live = F.coalesce("old.live", F.lit(False)), F.col("new.live")
        same = F.lit(True)
        for c in ACCOUNT_FIELDS:
            same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
        change = (F.when(~was_live & is_live, "created").when(was_live & ~is_live, "removed")
                  .when(was_live & is_live & ~same, "changed"))
        joined = was.join(new, "account_id", "full_outer").select("account_id", "old", "new", wins.alias("wins"),
                                                                  F.when(wins, change).alias("change"))
        changed = F.col("change").isNotNull()
        return joined.select(
            "account_id", *[F.when(F.col("wins"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                            for c in (*ACCOUNT_FIELDS, "seq", "live")],
            F.when(changed, F.lit(version)).otherwise(F.col("old.changed_in")).alias("changed_in"),
            F.coalesce("change", "old.change").alias("change"))

    return table.merge(batch, winners, combine)


def current_accounts(table: BucketTable, version: int | None = None) -> DataFrame:
    """The account table at ``version``, the newest by default."""
    return table.read(version).where("live").select(*ACCOUNT_COLUMNS)


def account_replica_buckets(spark: SparkSession, root: str, base: str | None = None,
                            rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Publish a version of the account replica for each day of captured changes, and list what each day changed.

    One row per day and account whose row differs from the day before:
    ``created``, ``changed`` or ``removed`` (then without values). With the same
    ``base``, a later call goes on after the last published day.
    """
    base = base or work_path(spark, "replica_buckets")
    table = replica_table(spark, f"{base}/accounts", -(-snapshot(spark, root).count() // rows_per_bucket) or 1)
    if table.version < 0:
        start = snapshot(spark, root).select(*ACCOUNT_COLUMNS, F.lit(None).cast("long").alias("seq"), F.lit(True).alias("live"),
                                             F.lit(0).alias("changed_in"), F.lit(None).cast("string").alias("change"))
        table.merge("snapshot", start, lambda old, new: new)
    log = f"{work_path(spark, 'changes_by_day')}/log"
    accepted_changes(spark, root).withColumn("day", utc_date("captured_at")).write.partitionBy("day").parquet(log)
    changes = spark.read.parquet(log)
    days = sorted(r.day for r in changes.select("day").distinct().collect())
    published = {table.manifest(v)["batch"]: v for v in range(table.version + 1)}
    for day in days:
        if str(day) not in published:
            published[str(day)] = apply_batch(table, str(day), changes.where(F.col("day") == F.lit(day)))
    versions = spark.createDataFrame([(v, b) for b, v in published.items() if b != "snapshot"], "changed_in int, day string")
    return (table.rewritten().where("version = changed_in AND change IS NOT NULL").join(F.broadcast(versions), "changed_in")
            .select(F.col("day").cast("date").alias("day"), "account_id", "change", *ACCOUNT_FIELDS))


ACCOUNT_REPLICA_BUCKETS_SQL = f"""
WITH c AS (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS day FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d
           WHERE account_id IS NOT NULL),
touched AS (SELECT DISTINCT account_id, day FROM c),
state AS (SELECT t.account_id, t.day, arg_max(c, c.seq) AS w FROM touched t
          JOIN c ON c.account_id = t.account_id AND c.day <= t.day GROUP BY ALL),
v AS (SELECT account_id, day, w.op <> 'd' AS live, CASE WHEN w.op <> 'd' THEN
             {{'owner': w.owner, 'status': w.status, 'balance': w.balance, 'currency': w.currency, 'updated_at': w.updated_at}} END AS r
      FROM state
      UNION ALL
      SELECT account_id, DATE '0001-01-01', true,
             {{'owner': owner, 'status': status, 'balance': balance, 'currency': currency, 'updated_at': updated_at}} FROM account_snapshot),
p AS (SELECT *, coalesce(lag(live) OVER w, false) AS was_live, lag(r) OVER w AS was FROM v
      WINDOW w AS (PARTITION BY account_id ORDER BY day))
SELECT day, account_id, CASE WHEN NOT was_live THEN 'created' WHEN NOT live THEN 'removed' ELSE 'changed' END AS change,
       r.owner AS owner, r.status AS status, r.balance AS balance, r.currency AS currency, r.updated_at AS updated_at
FROM p WHERE day > DATE '0001-01-01' AND (live <> was_live OR (live AND r IS DISTINCT FROM was))
"""
