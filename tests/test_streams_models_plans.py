"""Stream laws, held-out model quality, and the shape of key physical plans."""

import pytest
from pyspark.sql import functions as F

from relayspark.plans import changes, common, messages, models
from relayspark.schemas import MESSAGE
from relayspark.sources.messages import stream_messages
from relayspark.streaming import jobs
from relayspark.streaming.relay import relay
from tests.oracle import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relay_restart_mid_batch_loses_and_repeats_nothing(spark, tmp_path):
    root = data_root("sf0.001")
    problems = jobs.relay_output_verification(spark, root, base=str(tmp_path / "relay"))
    assert problems.count() == 0


def test_relay_run_without_new_input_writes_nothing(spark, tmp_path):
    root = data_root("sf0.001")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.run_to_end(relay(stream_messages(spark, root), sink, ck))
    first = spark.read.schema(MESSAGE).parquet(sink).count()
    q = jobs.run_to_end(relay(stream_messages(spark, root), sink, ck))
    assert spark.read.schema(MESSAGE).parquet(sink).count() == first
    assert all(p["numInputRows"] == 0 for p in q.recentProgress)


def test_stream_replica_equals_batch_replica(spark, tmp_path):
    root = data_root("odd")
    streamed = jobs.account_replica_stream(spark, root, base=str(tmp_path / "r"))
    batch = common.replica(spark, root)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_decode_splits_every_line_once(spark, tmp_path):
    root = data_root("odd")
    base = str(tmp_path / "d")
    ch = jobs.change_log_stream_decode(spark, root, base=base)
    rej = spark.read.parquet(f"{base}/quarantine")
    raw = common.decoded(spark, root)
    assert ch.count() + rej.count() == spark.read.parquet(f"{root}/account_changes.parquet").count()
    assert rej.exceptAll(raw[1]).count() == 0


def test_latency_model_no_worse_than_mean_on_holdout(spark):
    # Creation-time features carry almost no signal about ack delay in these
    # tables; the model must at least not overfit: held-out error within 1%
    # of predicting the training mean.
    pred = models.delivery_latency_model(spark, data_root("sf0.01"))
    train_mean = pred.where(~F.col("is_holdout")).select(F.avg(F.log1p(F.greatest("latency_s", F.lit(0.0))))).first()[0]
    hold = pred.where("is_holdout").select(
        F.log1p(F.greatest("latency_s", F.lit(0.0))).alias("y"), F.log1p("predicted_latency_s").alias("p"))
    r = hold.select(F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
                    F.avg((F.col("y") - F.lit(train_mean)) ** 2).alias("base")).first()
    assert r.mse <= r.base * 1.01


def test_pending_model_ranks_better_than_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    pred = models.pending_outcome_model(spark, data_root("sf0.01")).where("is_holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_pending", labelCol="y").evaluate(
        pred.select("p_pending", F.col("pending").cast("double").alias("y")))
    assert auc > 0.5


@pytest.mark.parametrize("job", [messages.outbox_backlog_by_topic, changes.decoded_account_changes,
                                 messages.key_order_violations, changes.messages_as_of_account_state])
def test_no_python_in_relational_plans(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filters_reach_the_scan(spark):
    plan = _plan(messages.pending_as_of_by_topic(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(delivered_at), LessThanOrEqual(delivered_at" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(messages.outbox_backlog_by_topic(spark, data_root("sf0.001")))
    assert "payload" not in plan


def test_replica_winner_is_one_aggregation(spark):
    plan = _plan(common.replica(spark, data_root("sf0.001")))
    assert "Window" not in plan and "max_by" in plan
