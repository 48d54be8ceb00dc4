"""Edge cases of the message and change-log operators on small hand-built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from relayspark.operators.changes import apply_changes, decode_changes
from relayspark.operators.messages import dedup_messages, pending, to_outbox, with_headers
from relayspark.schemas import MESSAGE, RAW_CHANGE

UTC = dt.timezone.utc


def msgs(spark, rows):
    return spark.createDataFrame(rows, MESSAGE)


def test_to_outbox_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame(
        [(1, "t", "k", None, dt.datetime(2025, 3, 1, 0, 0, 0, 179575, tzinfo=UTC))],
        "id long, topic string, key string, note string, ts timestamp")
    out = to_outbox(df, id="id", topic="topic", key="key", payload=["note", "ts"], created_at="ts").collect()[0]
    body = json.loads(out.payload)
    assert body["note"] is None and "note" in body
    assert body["ts"].endswith(".179575Z") or body["ts"].endswith(".179575+00:00")
    assert out.headers is None


def test_to_outbox_fails_on_null_id(spark):
    df = spark.createDataFrame([(None, "t", dt.datetime(2025, 3, 1, tzinfo=UTC))], "id long, topic string, ts timestamp")
    with pytest.raises(Exception):
        to_outbox(df, id="id", topic="topic", key=F.lit(None), payload=["topic"], created_at="ts").collect()


def test_with_headers_replaces_merges_and_ignores_null(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    m = msgs(spark, [(1, "t", None, "{}", t, {"a": "1", "b": "2"}), (2, "t", None, "{}", t, None),
                     (3, "t", None, "{}", t, {"x": "y"})])
    new = {"a": F.when(F.col("id") == 1, F.lit("9")), }
    out = {r.id: r.headers for r in with_headers(m, new, when=F.when(F.col("id") != 3, F.lit(True))).collect()}
    assert out[1] == {"a": "9", "b": "2"}
    assert out[2] == {}
    assert out[3] == {"x": "y"}


def test_pending_ignores_repeats_unknown_and_null(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    m = msgs(spark, [(i, "t", None, "{}", t, None) for i in (1, 2, 3)])
    d = spark.createDataFrame([(1,), (3,), (3,), (9,), (None,)], "message_id long")
    assert [r.id for r in pending(m, d).collect()] == [2]


def test_dedup_is_idempotent_and_keeps_empty_maps(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    m = msgs(spark, [(1, "t", None, "{}", t, {}), (1, "t", None, "{}", t, {}), (2, "t", None, "{}", t, None)])
    once = dedup_messages(m)
    twice = dedup_messages(once)
    got = sorted((r.id, r.headers) for r in twice.collect())
    assert got == [(1, {}), (2, None)]


def test_streaming_dedup_drops_late_copies_only_beyond_watermark(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    base = dt.datetime(2025, 3, 10, tzinfo=UTC)
    batches = [[(1, base)], [(1, base), (2, base + dt.timedelta(minutes=5))],
               [(3, base - dt.timedelta(days=1)), (4, base + dt.timedelta(minutes=10))]]
    stream = spark.readStream.schema(MESSAGE).parquet(str(src / "b*" / "*.parquet"))
    out = dedup_messages(stream, within="1 hour")
    sink, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(batches):
        msgs(spark, [(k, "t", None, "{}", ts, None) for k, ts in rows]).coalesce(1).write.parquet(str(src / f"b{i}"))
        q = (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ck)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted(r.id for r in spark.read.parquet(sink).collect())
    assert got == [1, 2, 4]


RAW = [
    ('{oops', "malformed"), ("", "malformed"), ("   ", "malformed"), (None, "malformed"),
    ('{"seq":"x"}', "malformed"), ("null", "malformed"), ("[]", "malformed"),
    ('{"seq":1,"op":5,"row":{}}', "malformed"), ('{"seq":1.5,"op":"u","row":{}}', "malformed"),
    ('{"seq":1,"op":"u","row":{"account_id":"7"}}', "malformed"),
    ('{"seq":1,"op":"u","row":{"account_id":7,"updated_at":"not a time"}}', "malformed"),
    ("{}", "missing_seq"), ('{"seq":null,"op":"u","row":{}}', "missing_seq"),
    ('{"seq":1,"op":"z"}', "bad_op"), ('{"seq":1,"op":"U","row":{}}', "bad_op"), ('{"seq":1}', "bad_op"),
    ('{"seq":1,"op":"u"}', "missing_row"), ('{"seq":1,"op":"u","row":null}', "missing_row"),
]


def test_decode_changes_reasons_and_law(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    good = [
        '{"op":"u","seq":7,"row":{"account_id":8,"owner":"Z\\u00fcrich ","balance":6.5,'
        '"updated_at":"2025-03-01T00:00:00.123456Z","extra":[1]}}',
        '{"seq":8,"op":"d","row":{"account_id":8}}',
    ]
    rows = [(v, t) for v, _ in RAW] + [(v, t) for v in good]
    raw = spark.createDataFrame(rows, RAW_CHANGE)
    changes, rejects = decode_changes(raw)
    got = {r.value: r.reason for r in rejects.collect()}
    for v, reason in RAW:
        assert got[v] == reason, v
    ch = sorted(changes.collect(), key=lambda r: r.seq)
    assert len(ch) == 2 and changes.count() + rejects.count() == raw.count()
    assert ch[0].owner == "Zürich " and ch[0].balance == 6.5 and ch[0].status is None
    assert ch[0].updated_at == dt.datetime(2025, 3, 1, 0, 0, 0, 123456)
    assert ch[1].op == "d" and ch[1].owner is None


SNAP_SCHEMA = "user_id long, value double"
CH_SCHEMA = "seq long, op string, user_id long, value double"


@pytest.mark.parametrize("order", [[1, 2, 3], [3, 2, 1], [2, 3, 1]])
def test_apply_changes_highest_seq_wins_in_any_order(spark, order):
    base = {1: ("c", 1.0), 2: ("d", None), 3: ("c", 3.0)}
    ch = spark.createDataFrame([(s, base[s][0], 10, base[s][1]) for s in order], CH_SCHEMA)
    snap = spark.createDataFrame([(10, 0.5)], SNAP_SCHEMA)
    out = apply_changes(snap, ch, ["user_id"]).collect()
    assert [(r.user_id, r.value) for r in out] == [(10, 3.0)]


def test_apply_changes_null_value_delete_unknown_and_empty(spark):
    snap = spark.createDataFrame([(1, 5.0), (2, 6.0)], SNAP_SCHEMA)
    ch = spark.createDataFrame([(1, "u", 1, None), (2, "d", 99, None), (3, "u", None, 1.0)], CH_SCHEMA)
    out = sorted((r.user_id, r.value) for r in apply_changes(snap, ch, ["user_id"]).collect())
    assert out == [(1, None), (2, 6.0)]
    empty = spark.createDataFrame([], CH_SCHEMA)
    assert apply_changes(snap, empty, ["user_id"]).count() == 2
    assert apply_changes(spark.createDataFrame([], SNAP_SCHEMA), empty, ["user_id"]).count() == 0


def test_apply_changes_tombstone_blocks_late_older_update(spark):
    snap = spark.createDataFrame([(1, 5.0)], SNAP_SCHEMA)
    b1 = spark.createDataFrame([(5, "d", 1, None)], CH_SCHEMA)
    b2 = spark.createDataFrame([(4, "u", 1, 7.0)], CH_SCHEMA)
    state = apply_changes(snap, b1, ["user_id"], keep_state=True)
    state = apply_changes(state, b2, ["user_id"], keep_state=True)
    r = state.collect()
    assert len(r) == 1 and r[0]._deleted and r[0]._seq == 5 and r[0].value is None
    live = state.where(~F.col("_deleted"))
    assert live.count() == 0
