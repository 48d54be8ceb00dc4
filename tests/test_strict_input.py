"""Texts that are nearly valid, faulty relay output, and messages that arrive days late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relayspark.functions import json as J
from relayspark.operators.changes import decode_changes
from relayspark.operators.messages import entity_account_id
from relayspark.plans.headers import integer_text
from relayspark.plans.messages import payload_field_extract
from relayspark.schemas import MESSAGE
from relayspark.streaming.jobs import dedup_messages_within_watermark, verify_relay_output

GOOD = '{"seq":1,"op":"d","row":{"account_id":1}}'
NOON = dt.datetime(2025, 3, 20, 12)


def write(spark, root, outbox, legacy=()):
    spark.createDataFrame(outbox, MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/outbox_messages.parquet")
    spark.createDataFrame(legacy, MESSAGE).drop("headers").coalesce(1).write.mode("append").parquet(
        f"{root}/legacy_messages.parquet")


@pytest.mark.parametrize("tail", [" junk", GOOD, "," + GOOD, ",null", "]", "}", "] [", "}] junk"])
def test_text_after_a_json_value_is_malformed(spark, tail):
    changes, rejects = decode_changes(spark.createDataFrame([(GOOD + tail, NOON), (GOOD + " \n", NOON)],
                                                            "value string, captured_at timestamp"))
    assert changes.count() == 1
    assert [r.value for r in rejects.collect()] == [GOOD + tail]


def test_json_values_with_brackets_are_kept(spark):
    texts = ['{"a":[1,[2]]}', "[]", "[1,2]", '"]"', " 5 ", "null", "", " ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.kind(J.parse("t")).alias("k")).collect()
    assert [r.k for r in rows] == ["object", "array", "array", "string", "number", "null", None, None, None]


def test_objects_may_repeat_a_name(spark):
    line = GOOD[:-1] + ',"seq":77}'
    changes, rejects = decode_changes(spark.createDataFrame([(line, NOON)], "value string, captured_at timestamp"))
    assert [r.seq for r in changes.collect()] == [77] and rejects.count() == 0


def test_line_breaks_are_not_part_of_a_number(spark):
    df = spark.createDataFrame([("acct-5",), ("acct-5\n",), ("7",), ("7\n",)], "k string")
    rows = df.select(entity_account_id("k").alias("a"), integer_text(F.col("k")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(5, None), (None, None), (None, 7), (None, None)]


def test_version_beyond_int_keeps_the_row(spark, tmp_path):
    write(spark, tmp_path, [(1, "transfer.created", None, '{"v":3000000000}', NOON, None),
                            (2, "transfer.created", None, '{"v":2}', NOON, None)])
    assert {r.id: r.version for r in payload_field_extract(spark, str(tmp_path)).collect()} == {1: None, 2: 2}


def test_relay_faults_are_reported(spark):
    row = lambda i, us=0: (i, "t", "k", "{}", NOON.replace(microsecond=us), None)  # one message
    expected = spark.createDataFrame([row(1), row(2), row(3), row(4)], MESSAGE)
    output = spark.createDataFrame([row(1), row(2, 543), row(3), row(3)], MESSAGE)
    got = {(r.id, r.kind, r.n_rows) for r in verify_relay_output(output, expected).collect()}
    assert got == {(2, "changed", 1), (3, "repeated", 2), (4, "missing", 0)}


def test_late_messages_survive_several_runs(spark, tmp_path):
    message = lambda i, days: (i, "t", "k", "{}", NOON - dt.timedelta(days=days), None)  # one message
    root, base = str(tmp_path / "in"), str(tmp_path / "out")
    write(spark, root, [message(1, 0), message(2, 0), message(2, 0)])
    assert sorted(r.id for r in dedup_messages_within_watermark(spark, root, base=base).collect()) == [1, 2]
    write(spark, root, [message(3, 9), message(3, 9), message(1, 0)], [message(4, 5)])
    for _ in range(2):
        assert sorted(r.id for r in dedup_messages_within_watermark(spark, root, base=base).collect()) == [1, 2, 3, 4]
