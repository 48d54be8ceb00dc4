"""Jobs over message headers: opt-in rollout, stamping, inventory, causation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import utc_date
from relayspark.operators.messages import distinct_messages, merge_headers
from relayspark.plans.common import messages, topics, unique_messages
from relayspark.plans.messages import UNIQUE_SQL
from relayspark.sources.tables import read_table


def header_opt_in_violations(spark: SparkSession, root: str) -> DataFrame:
    """Header-bearing messages of topics not opted in (or before opting in), and
    header-less messages of opted-in topics after their opt-in time."""
    m = unique_messages(spark, root, ["id", "topic", "created_at", F.col("headers").isNotNull().alias("has_headers")])
    j = m.join(topics(spark, root).select("topic", "headers_opt_in", "opted_in_at"), "topic")
    has = F.col("has_headers")
    unexpected = has & (~F.col("headers_opt_in") | F.col("opted_in_at").isNull()
                        | (F.col("created_at") < F.col("opted_in_at")))
    missing = ~has & F.col("headers_opt_in") & (F.col("created_at") >= F.col("opted_in_at"))
    kind = (F.when(F.coalesce(unexpected, F.lit(False)), F.lit("unexpected_headers"))
            .when(F.coalesce(missing, F.lit(False)), F.lit("missing_headers")))
    return (j.select("topic", "id", kind.alias("kind")).where(F.col("kind").isNotNull())
            .groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("n_messages"),
                                         F.min("id").alias("first_id")))


HEADER_OPT_IN_VIOLATIONS_SQL = f"""
WITH j AS (SELECT m.id, m.topic, m.created_at, m.headers, t.headers_opt_in, t.opted_in_at
           FROM ({UNIQUE_SQL}) m JOIN topics t ON t.topic = m.topic),
k AS (SELECT topic, id, CASE
        WHEN headers IS NOT NULL AND (NOT headers_opt_in OR opted_in_at IS NULL OR created_at < opted_in_at)
          THEN 'unexpected_headers'
        WHEN headers IS NULL AND headers_opt_in AND created_at >= opted_in_at THEN 'missing_headers'
      END AS kind FROM j)
SELECT topic, kind, count(*) AS n_messages, min(id) AS first_id FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""


def stamp_source(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Set header ``source`` to the producer on messages of opted-in topics from
    their opt-in time on; every other row and column is unchanged. Idempotent."""
    r = registry.select(F.col("topic").alias("_t"), "producer", "headers_opt_in", "opted_in_at")
    j = rows.join(r, rows["topic"] == r["_t"], "left")
    qualifies = F.coalesce(F.col("headers_opt_in") & (F.col("opted_in_at") <= F.col("created_at")), F.lit(False))
    stamped = merge_headers(F.col("headers"), {"source": F.col("producer")})
    return j.select(*[c for c in rows.columns if c != "headers"],
                    F.when(qualifies, stamped).otherwise(F.col("headers")).alias("headers")).select(*rows.columns)


def stamp_source_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every message row with a ``source`` header naming the producer where its
    topic has opted in, from the opt-in time on."""
    return stamp_source(messages(spark, root), read_table(spark, root, "topics"))


def header_adoption_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per producer and UTC day: messages, how many carry headers, legacy share."""
    m = unique_messages(spark, root, ["id", "topic", "created_at", F.col("headers").isNotNull().alias("has_headers"), "is_legacy"],
                        legacy_flag=True)
    j = m.join(topics(spark, root).select("topic", "producer"), "topic")
    return j.groupBy("producer", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("has_headers"), 1)).alias("n_with_headers"),
        F.count(F.when(F.col("is_legacy"), 1)).alias("n_legacy"),
    ).withColumn("share_with_headers", F.col("n_with_headers") / F.col("n_messages"))


HEADER_ADOPTION_DAILY_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM (
  SELECT id, topic, created_at, headers IS NOT NULL AS has_h, false AS is_legacy FROM outbox_messages
  UNION ALL SELECT id, topic, created_at, false, true FROM legacy_messages) x)
SELECT t.producer, CAST(timezone('UTC', m.created_at) AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE has_h) AS n_with_headers, count(*) FILTER (WHERE is_legacy) AS n_legacy,
       (count(*) FILTER (WHERE has_h))::DOUBLE / count(*) AS share_with_headers
FROM m JOIN topics t ON t.topic = m.topic GROUP BY ALL
"""


def header_name_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Header names per topic: messages using each, NULL values, distinct values."""
    m = distinct_messages(read_table(spark, root, "outbox_messages").where(F.col("headers").isNotNull()),
                          ["id", "topic", "headers"])
    e = m.select("topic", F.explode("headers").alias("name", "value"))
    return e.groupBy("topic", "name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.countDistinct("value").alias("n_distinct_values"))


HEADER_NAME_INVENTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (id) id, topic, headers FROM outbox_messages WHERE headers IS NOT NULL),
e AS (SELECT topic, unnest(map_keys(headers)) AS name, unnest(map_values(headers)) AS value FROM m)
SELECT topic, name, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(DISTINCT value) AS n_distinct_values
FROM e GROUP BY ALL
"""


def integer_text(c) -> F.Column:
    """Decimal integer text as bigint; NULL for anything else."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def header_values_extract(spark: SparkSession, root: str) -> DataFrame:
    """The common headers flattened into columns, one row per message."""
    h = F.col("headers")
    return unique_messages(spark, root, [
        "id",
        F.try_element_at(h, F.lit("trace_id")).alias("trace_id"),
        F.try_element_at(h, F.lit("source")).alias("source"),
        F.try_element_at(h, F.lit("schema_version")).alias("schema_version"),
        integer_text(F.try_element_at(h, F.lit("causation_id"))).alias("causation_id"),
        F.when(h.isNotNull(), F.size(h)).cast("int").alias("header_count")])


HEADER_VALUES_EXTRACT_SQL = f"""
SELECT id, headers['trace_id'] AS trace_id, headers['source'] AS source,
       headers['schema_version'] AS schema_version,
       CASE WHEN regexp_full_match(headers['causation_id'], '[+-]?[0-9]+')
            THEN TRY_CAST(headers['causation_id'] AS BIGINT) END AS causation_id,
       CASE WHEN headers IS NOT NULL THEN cardinality(headers) END::INTEGER AS header_count
FROM ({UNIQUE_SQL}) m
"""
