"""Jobs over the transfers business table and its publication as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import seconds_between, utc_date
from relayspark.operators.messages import to_outbox, with_headers
from relayspark.operators.ordered import with_running
from relayspark.schemas import MESSAGE
from relayspark.session import work_path
from relayspark.sources.tables import read_table


def transfers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transfers")


def transfer_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account, currency and UTC day: transfers, settled count and amount, failures."""
    t = transfers(spark, root)
    settled = F.col("state") == "settled"
    return t.groupBy("account_id", "currency", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count(F.when(settled, 1)).alias("n_settled"),
        F.coalesce(F.sum(F.when(settled, F.col("amount"))), F.lit(0.0)).alias("settled_amount"),
        F.count(F.when(F.col("state").isin("failed", "reversed"), 1)).alias("n_failed"))


TRANSFER_DAILY_TOTALS_SQL = """
SELECT account_id, currency, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n_transfers,
       count(*) FILTER (WHERE state = 'settled') AS n_settled,
       coalesce(sum(amount) FILTER (WHERE state = 'settled'), 0) AS settled_amount,
       count(*) FILTER (WHERE state IN ('failed', 'reversed')) AS n_failed
FROM transfers GROUP BY ALL
"""


def account_running_settled(spark: SparkSession, root: str) -> DataFrame:
    """Each settled transfer with its account's running settled total per currency.

    One account holds a large share of transfers, so the running sum is a
    range-split scan rather than one window partition per account.
    """
    t = transfers(spark, root).where((F.col("state") == "settled") & F.col("settled_at").isNotNull())
    r = with_running(t.select("transfer_id", "account_id", "currency", "settled_at", "amount"),
                     ["account_id", "currency"], ["settled_at", "transfer_id"],
                     {"running_amount": ("sum", "amount"), "running_count": ("count", "transfer_id")})
    return r.select("transfer_id", "account_id", "currency", "settled_at", "running_amount",
                    F.col("running_count").cast("long").alias("running_count"))


ACCOUNT_RUNNING_SETTLED_SQL = """
SELECT transfer_id, account_id, currency, settled_at,
       sum(amount) OVER w AS running_amount, row_number() OVER w AS running_count
FROM transfers WHERE state = 'settled' AND settled_at IS NOT NULL
WINDOW w AS (PARTITION BY account_id, currency ORDER BY settled_at, transfer_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def transfer_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and state: count, total, memos and mean settlement seconds."""
    t = transfers(spark, root)
    return t.groupBy("currency", "state").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").alias("total_amount"),
        F.count("memo").alias("n_with_memo"),
        F.avg(seconds_between("settled_at", "created_at")).alias("avg_settle_s"))


TRANSFER_STATE_SUMMARY_SQL = """
SELECT currency, state, count(*) AS n_transfers, sum(amount) AS total_amount, count(memo) AS n_with_memo,
       avg((epoch_us(settled_at) - epoch_us(created_at)) / 1e6) AS avg_settle_s
FROM transfers GROUP BY ALL
"""


def transfer_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and state: occurrences (repeats count) and transfers carrying it."""
    t = transfers(spark, root).select("transfer_id", "state", F.explode("tags").alias("tag"))
    return t.groupBy("tag", "state").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.countDistinct("transfer_id").alias("n_transfers"))


TRANSFER_TAG_COUNTS_SQL = """
WITH e AS (SELECT transfer_id, state, unnest(tags) AS tag FROM transfers)
SELECT tag, state, count(*) AS n_occurrences, count(DISTINCT transfer_id) AS n_transfers
FROM e WHERE tag IS NOT NULL GROUP BY ALL
"""

TRANSFER_TOPIC = "transfer.created"
TRANSFER_PAYLOAD_FIELDS = ["transfer_id", "account_id", "counterparty_account_id", "amount", "currency",
                           "state", "memo", "tags", "created_at", "settled_at"]


def transfers_as_messages(rows: DataFrame, registry: DataFrame, topic: str = TRANSFER_TOPIC) -> DataFrame:
    """One ``transfer.created`` message per transfer row, keyed by account.

    The payload holds every transfer column (NULLs as JSON null, timestamps as
    ISO-8601 UTC with microseconds). Where the topic has opted in and the row
    was created at or after the opt-in time, header ``source`` names the
    producer. Works on batch frames and streams; the registry is a
    static table.
    """
    msgs = to_outbox(rows, id=F.col("transfer_id"), topic=F.lit(topic),
                     key=F.concat(F.lit("acct-"), F.col("account_id").cast("string")),
                     payload=TRANSFER_PAYLOAD_FIELDS, created_at=F.col("created_at"))
    reg = registry.where(F.col("topic") == topic).select(
        F.col("topic").alias("_t"), "producer", "headers_opt_in", "opted_in_at")
    j = msgs.join(reg, msgs["topic"] == reg["_t"], "left")
    opted = F.coalesce(F.col("headers_opt_in") & (F.col("created_at") >= F.col("opted_in_at")), F.lit(False))
    return with_headers(j, {"source": F.col("producer")}, when=opted).select(*MESSAGE.fieldNames())


def publish_transfers_as_messages(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Append transfer messages to an outbox folder (header layout) and read it back."""
    out = outbox or work_path(spark, "outbox")
    msgs = transfers_as_messages(transfers(spark, root), read_table(spark, root, "topics"))
    msgs.write.mode("append").parquet(out)
    return spark.read.schema(MESSAGE).parquet(out)
