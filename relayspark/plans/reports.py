"""Reports for finance and operations: closing balances, relay lag, volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.functions.time import MICROS_PER_HOUR, seconds_between, utc_date, utc_hour, utc_literal
from relayspark.operators.graph import cut_lineage
from relayspark.plans.changes import DECODED_ACCOUNT_CHANGES_SQL
from relayspark.plans.common import accepted_changes, deliveries, snapshot, topics, unique_messages
from relayspark.plans.deliveries import first_ack
from relayspark.plans.messages import UNIQUE_SQL


def daily_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts and their total balance at the end of every UTC day, per currency.

    Changes shrink to one winner per account and day. Each state holds for an
    interval of days; equal intervals are summed before they are spread over
    their days, so an unchanged account costs one row, not one row a day.
    """
    state = F.struct("seq", (F.col("op") == "d").alias("deleted"), "currency", "balance")
    winners = cut_lineage(accepted_changes(spark, root).groupBy("account_id", utc_date("captured_at").alias("day"))
                          .agg(F.max(state).alias("state")))
    first, last = winners.agg(F.min("day"), F.max("day")).first()
    initial = snapshot(spark, root).select(
        "account_id", F.lit(None).cast("date").alias("day"),
        F.struct(F.lit(None).cast("long").alias("seq"), F.lit(False).alias("deleted"), "currency", "balance").alias("state"))
    by_day = Window.partitionBy("account_id").orderBy(F.col("day").asc_nulls_first())
    held = (winners.where(F.col("account_id").isNotNull()).unionByName(initial)
            .select(F.max("state").over(by_day).alias("state"),
                    F.coalesce("day", F.lit(first).cast("date")).alias("since"),
                    F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date")).alias("until"))
            .where((F.col("since") <= F.col("until")) & ~F.col("state.deleted")))
    return (held.groupBy("state.currency", "since", "until")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("state.balance").alias("total"))
            .select(F.explode(F.sequence("since", "until")).alias("day"), "currency", "n", "total")
            .groupBy("day", "currency").agg(F.sum("n").alias("n_accounts"), F.sum("total").alias("total_balance")))


DAILY_CLOSING_BALANCES_SQL = f"""
WITH c AS MATERIALIZED (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS captured_day
                        FROM ({DECODED_ACCOUNT_CHANGES_SQL}) d),
days AS (SELECT CAST(unnest(generate_series(min(captured_day), max(captured_day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
w AS (SELECT day, account_id, arg_max(op, seq) AS op, max(seq) AS seq
      FROM days JOIN c ON captured_day <= day WHERE account_id IS NOT NULL GROUP BY day, account_id),
s AS (SELECT w.day, u.currency, u.balance FROM w
      JOIN (SELECT DISTINCT ON (seq) * FROM c) u ON u.seq = w.seq WHERE w.op <> 'd'
      UNION ALL
      SELECT days.day, a.currency, a.balance FROM days CROSS JOIN account_snapshot a
      LEFT JOIN w ON w.day = days.day AND w.account_id = a.account_id WHERE w.account_id IS NULL)
SELECT day, currency, count(*) AS n_accounts, sum(balance) AS total_balance FROM s GROUP BY ALL
"""


def relay_lag_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC hour of creation: time to the first acknowledgement, against the topic's retention.

    Clock skew can make a lag negative; such lags stay. Retention columns are
    NULL for unregistered topics.
    """
    sent = unique_messages(spark, root, ["id", "topic", "created_at"])
    lags = sent.join(first_ack(deliveries(spark, root)).select("id", "first_delivered_at"), "id").select(
        "topic", utc_hour("created_at").alias("hour_start"),
        seconds_between("first_delivered_at", "created_at").alias("lag_s"))
    retention = F.col("retention_hours") * F.lit(3600.0)
    over = F.when(retention.isNotNull(), (F.col("lag_s") > retention).cast("long"))
    return (lags.join(topics(spark, root).select("topic", "retention_hours"), "topic", "left")
            .groupBy("topic", "hour_start", "retention_hours")
            .agg(F.count(F.lit(1)).alias("n_delivered"), F.avg("lag_s").alias("avg_lag_s"),
                 F.max("lag_s").alias("max_lag_s"), F.sum(over).alias("n_over_retention"))
            .select("topic", "hour_start", "n_delivered", "avg_lag_s", "max_lag_s", "retention_hours",
                    "n_over_retention", F.try_divide("max_lag_s", retention).alias("retention_share")))


RELAY_LAG_BY_TOPIC_SQL = f"""
WITH a AS (SELECT message_id AS id, min(delivered_at) AS t FROM deliveries WHERE message_id IS NOT NULL GROUP BY 1),
l AS (SELECT m.topic, time_bucket(INTERVAL 1 HOUR, m.created_at) AS hour_start,
             (epoch_us(a.t) - epoch_us(m.created_at)) / 1e6 AS lag_s
      FROM ({UNIQUE_SQL}) m JOIN a ON a.id = m.id)
SELECT l.topic, hour_start, count(*) AS n_delivered, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s, retention_hours,
       CASE WHEN retention_hours IS NOT NULL THEN count(*) FILTER (WHERE lag_s > retention_hours * 3600.0) END
         AS n_over_retention,
       max(lag_s) / nullif(retention_hours * 3600.0, 0) AS retention_share
FROM l LEFT JOIN topics r ON r.topic = l.topic GROUP BY l.topic, hour_start, retention_hours
"""

FORECAST_SPLIT = "2025-03-25T00:00:00Z"
WEEK = 168


def topic_volume_forecast(spark: SparkSession, root: str, split: str = FORECAST_SPLIT, weeks: int = 3,
                          prior: float = 20.0) -> DataFrame:
    """Hourly message volume per topic for the week from ``split`` on, beside the true count.

    The rhythm is learned from the last ``weeks`` full weeks. Each hour of the
    week gets a share from the hour of day and the day of week over all topics;
    a topic's own counts outweigh it once they exceed ``prior`` messages per hour
    of the week. Only counts per topic and hour leave the first aggregation.
    """
    start = F.unix_micros(utc_literal(split)) / F.lit(MICROS_PER_HOUR)
    hours = cut_lineage(
        unique_messages(spark, root, ["id", "topic", "created_at"])
        .select("topic", F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_HOUR) - start).alias("hour"))
        .groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n")))
    learned = (hours.where(F.col("hour").between(-weeks * WEEK, -1))
               .groupBy("topic", F.pmod("hour", F.lit(WEEK)).alias("slot")).agg(F.sum("n").alias("own")))

    def total(*keys: str):
        return F.sum("n").over(Window.partitionBy(*keys))

    shares = (spark.range(WEEK).select(F.col("id").alias("slot"))
              .join(learned.groupBy("slot").agg(F.sum("own").alias("n")), "slot", "left")
              .select("slot", F.coalesce("n", F.lit(0)).alias("n"), (F.col("slot") % 24).alias("hour_of_day"),
                      F.floor(F.col("slot") / 24).alias("day"), F.lit(0).alias("all"))
              .select("slot", F.coalesce(F.try_divide(total("hour_of_day") * total("day"), total("all") * total("all")),
                                         F.lit(0.0)).alias("share")))
    level = (hours.where("hour < 0").groupBy("topic")
             .agg(F.sum(F.when(F.col("hour") >= -weeks * WEEK, F.col("n")).otherwise(0)).alias("level")))
    strength = F.lit(prior * WEEK)
    expected = ((F.coalesce("own", F.lit(0)) + strength * F.col("share")) / (F.col("level") + strength)
                * F.col("level") / F.lit(weeks))
    grid = level.select("topic", "level", F.explode(F.expr(f"sequence(0L, {WEEK - 1}L)")).alias("hour"))
    return (grid.join(shares, F.col("hour") == F.col("slot")).drop("slot")
            .join(learned.withColumnRenamed("slot", "hour"), ["topic", "hour"], "left")
            .join(hours.where(F.col("hour").between(0, WEEK - 1)), ["topic", "hour"], "left")
            .select("topic", F.timestamp_micros(((F.col("hour") + start) * F.lit(MICROS_PER_HOUR)).cast("long"))
                    .alias("hour_start"),
                    F.coalesce("n", F.lit(0)).alias("n_messages"), expected.alias("predicted")))
