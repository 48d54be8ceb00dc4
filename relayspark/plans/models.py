"""Learned models of delivery behaviour, trained with Spark ML.

Both models use features known when a message is created: its topic, whether
it has a key and headers, the payload size and the time of day and week.
Messages are split into training and held-out parts by a hash of their id
(80/20), the model is fitted on the training part, and predictions are
returned for every message with ``is_holdout`` marking the evaluation rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.plans.common import deliveries, unique_messages
from relayspark.plans.deliveries import first_ack
from relayspark.functions.time import seconds_between

HOLDOUT_BUCKETS = 5


def message_features(msgs: DataFrame) -> DataFrame:
    """Numeric and categorical features of a message at creation time."""
    return msgs.select(
        "id", "topic",
        F.coalesce(F.col("topic"), F.lit("")).alias("topic_cat"),
        F.col("key").isNull().cast("double").alias("f_no_key"),
        F.col("headers").isNotNull().cast("double").alias("f_headers"),
        F.log1p(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("f_log_bytes"),
        F.hour("created_at").cast("string").alias("hour_cat"),
        F.dayofweek("created_at").cast("string").alias("dow_cat"),
        (F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("is_holdout"),
    )


def _pipeline(estimator) -> Pipeline:
    cats = ["topic_cat", "hour_cat", "dow_cat"]
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in cats] + ["f_no_key", "f_headers", "f_log_bytes"],
                          outputCol="features")
    return Pipeline(stages=[*idx, enc, vec, estimator])


def delivery_latency_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted acknowledgement delay for every delivered message.

    The target is ``log1p`` of the non-negative delay in seconds (delays are
    heavy-tailed); predictions are transformed back to seconds. Regularisation
    is strong because creation-time features explain little of the delay; the
    model then stays close to the typical delay rather than chasing noise.
    """
    m = unique_messages(spark, root, ["id", "topic", "key", "payload", "created_at", "headers"])
    acks = first_ack(deliveries(spark, root)).select("id", "first_delivered_at")
    delivered = m.join(acks, "id")
    data = message_features(delivered).join(
        delivered.select("id", seconds_between("first_delivered_at", "created_at").alias("latency_s")), "id")
    data = data.withColumn("label", F.log1p(F.greatest(F.col("latency_s"), F.lit(0.0))))
    model = _pipeline(LinearRegression(featuresCol="features", labelCol="label", regParam=0.3)).fit(
        data.where(~F.col("is_holdout")))
    pred = model.transform(data)
    return pred.select("id", "topic", "latency_s",
                       F.expm1("prediction").alias("predicted_latency_s"), "is_holdout")


def pending_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each message stays unacknowledged."""
    m = unique_messages(spark, root, ["id", "topic", "key", "payload", "created_at", "headers"])
    acked = deliveries(spark, root).where(F.col("message_id").isNotNull()).select(
        F.col("message_id").alias("id")).distinct().withColumn("_acked", F.lit(True))
    data = message_features(m).join(
        m.join(acked, "id", "left").select("id", F.col("_acked").isNull().cast("double").alias("label")), "id")
    model = _pipeline(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)).fit(
        data.where(~F.col("is_holdout")))
    pred = model.transform(data)
    return pred.select("id", "topic", (F.col("label") == 1.0).alias("pending"),
                       vector_to_array("probability")[1].alias("p_pending"),
                       (F.col("prediction") == 1.0).alias("predicted_pending"), "is_holdout")
