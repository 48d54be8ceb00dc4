"""Jobs compared with the same result worked out row by row in Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relayspark.plans import changes, graphs, headers, messages, transfers
from relayspark.schemas import MESSAGE
from relayspark.sources import jdbc
from relayspark.sources.messages import read_outbox
from relayspark.streaming import jobs
from tests.oracle import data_root, duck

ROOT = data_root("odd")


def rows_of(table):
    return pq.read_table(f"{ROOT}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def all_messages():
    return [{**r, "headers": dict(r["headers"]) if r.get("headers") is not None else None}
            for table in ("outbox_messages", "legacy_messages") for r in rows_of(table)]


@pytest.fixture(scope="module")
def by_id(all_messages):
    return {m["id"]: m for m in all_messages}


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def json_type(value):
    names = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array"}
    return names.get(type(value), "object")


def test_payload_field_inventory(spark, by_id):
    expected = defaultdict(list)
    for m in by_id.values():
        payload = parsed(m["payload"])
        for name, value in payload.items() if isinstance(payload, dict) else ():
            expected[m["topic"], name].append(json_type(value))
    got = {(r.topic, r.field): (r.n_messages, r.n_null, r.json_types)
           for r in messages.payload_field_inventory(spark, ROOT).collect()}
    assert got == {k: (len(v), v.count("null"), sorted(set(v))) for k, v in expected.items()}


def is_long(value):
    return type(value) is int and -2**63 <= value < 2**63


def test_payload_faults_and_fields(spark, by_id):
    faults, fields = {}, {}
    for i, m in by_id.items():
        payload, finance = parsed(m["payload"]), (m["topic"] or "").startswith(("transfer.", "fee."))
        ok = isinstance(payload, dict)
        account, amount, currency = map((payload if ok else {}).get, ("account_id", "amount", "currency"))
        account = account if is_long(account) else None
        amount = float(amount) if json_type(amount) == "number" else None
        currency = currency if isinstance(currency, str) else None
        if not ok:
            faults[i] = "invalid_json"
        elif account is None:
            faults[i] = "bad_account_id"
        elif finance and (amount is None or currency is None):
            faults[i] = "bad_amount"
        if finance:
            fields[i] = (account, amount, currency, payload.get("v", 1) if ok else None, ok)
    assert {r.id: r.reason for r in messages.message_payload_validation(spark, ROOT).collect()} == faults
    assert len(set(faults.values())) > 1
    assert {r.id: (r.account_id, r.amount, r.currency, r.version, r.parse_ok)
            for r in messages.payload_field_extract(spark, ROOT).collect()} == fields


def test_transfer_messages_carry_their_row(spark, tmp_path):
    rows = {t["transfer_id"]: t for t in rows_of("transfers")}
    for r in transfers.publish_transfers_as_messages(spark, ROOT, outbox=str(tmp_path / "out")).collect():
        payload, row = json.loads(r.payload), rows[r.id]
        plain = ("transfer_id", "account_id", "counterparty_account_id", "amount", "currency", "state", "memo", "tags")
        assert {name: payload[name] for name in plain} == {name: row[name] for name in plain}
        assert r.key == (None if row["account_id"] is None else f"acct-{row['account_id']}")


def test_stamped_source_headers(spark, all_messages):
    registry = {t["topic"]: t for t in rows_of("topics")}
    expected = Counter()
    for m in all_messages:
        topic, found = registry.get(m["topic"]), m["headers"]
        if topic and topic["headers_opt_in"] and topic["opted_in_at"] and topic["opted_in_at"] <= m["created_at"]:
            found = {**(found or {}), "source": topic["producer"]}
        expected[m["id"], None if found is None else frozenset(found.items())] += 1
    got = Counter((r.id, None if r.headers is None else frozenset(r.headers.items()))
                  for r in headers.stamp_source_headers(spark, ROOT).collect())
    assert got == expected


def test_causation_chains_and_fanout(spark, by_id):
    parent = {}
    for i, m in by_id.items():
        cause = (m["headers"] or {}).get("causation_id")
        if cause and re.fullmatch("[+-]?[0-9]+", cause) and int(cause) in by_id and int(cause) != i:
            parent[i] = int(cause)
    expected, below = {}, Counter()
    for i in by_id:
        at, depth = i, 0
        while at in parent:
            at, depth = parent[at], depth + 1
            below[at] += 1
        expected[i] = (at, depth)
    assert {r.id: (r.root_id, r.depth) for r in graphs.causation_chain_roots(spark, ROOT).collect()} == expected
    children = Counter(parent.values())
    top = sorted(below, key=lambda i: (-below[i], i))[:20]
    got = [tuple(r) for r in graphs.causation_fanout_top20(spark, ROOT).orderBy("rank").collect()]
    assert got == [(k + 1, i, by_id[i]["topic"], children[i], below[i]) for k, i in enumerate(top)]


def test_transfer_components(spark):
    group = {}

    def find(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for t in rows_of("transfers"):
        ends = [find(x) for x in (t["account_id"], t["counterparty_account_id"]) if x is not None]
        for end in ends:
            group[end] = min(ends)
    sizes = Counter(map(find, list(group)))
    got = {r.account_id: (r.component_id, r.component_size)
           for r in graphs.transfer_counterparty_components(spark, ROOT).collect()}
    assert got == {x: (find(x), sizes[find(x)]) for x in group}


def test_a_key_keeps_its_partition(spark, by_id):
    partitions = {t["topic"]: t["partitions"] for t in rows_of("topics")}
    rows = messages.topic_partition_assignment(spark, ROOT).collect()
    assert sorted(r.id for r in rows) == sorted(by_id)
    assert all(r.partition is None if r.topic not in partitions else 0 <= r.partition < partitions[r.topic] for r in rows)
    placed = defaultdict(set)
    for r in rows:
        if r.key is not None:
            placed[r.topic, r.key].add(r.partition)
    assert all(len(p) == 1 for p in placed.values())
    assert len({r.partition for r in rows if r.key is None}) > 1


def test_published_changes(spark, tmp_path):
    got = changes.changes_as_messages(spark, ROOT, outbox=str(tmp_path / "out")).collect()
    accepted = duck(changes.DECODED_ACCOUNT_CHANGES_SQL, ROOT).dropna(subset=["account_id"]).drop_duplicates("seq")
    assert sorted((r.id, r.key) for r in got) == sorted(
        (int(seq), f"acct-{int(account)}") for seq, account in zip(accepted["seq"], accepted["account_id"]))


def test_transfers_published_by_stream_and_batch_are_equal(spark, tmp_path):
    streamed, batch = (job(spark, ROOT, str(tmp_path / name)).withColumn("headers", F.to_json("headers")) for job, name in (
        (jobs.publish_transfers_stream, "stream"), (transfers.publish_transfers_as_messages, "batch")))
    assert batch.count() == len(rows_of("transfers"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_outbox_folder_with_both_layouts(spark, tmp_path):
    rows = [(i, "t", None, "{}", dt.datetime(2025, 3, 1), {"a": "b"}) for i in (1, 2)]
    made = spark.createDataFrame(rows, MESSAGE)
    made.where("id = 1").write.parquet(str(tmp_path / "out"))
    made.where("id = 2").drop("headers").write.mode("append").parquet(str(tmp_path / "out"))
    assert {r.id: r.headers for r in read_outbox(spark, str(tmp_path / "out")).collect()} == {1: {"a": "b"}, 2: None}


def test_database_ranges_cover_numbers_and_times():
    assert jdbc.range_bounds(3, 9) == (3, 10)
    day = dt.date(2025, 3, 1)
    assert jdbc.range_bounds(day, day + dt.timedelta(1)) == ("2025-03-01", "2025-03-02")
    assert jdbc.range_bounds(dt.datetime(2025, 3, 1, 5), dt.datetime(2025, 3, 2)) == ("2025-03-01 05:00:00", "2025-03-02 00:00:00")


def test_database_merge_names_columns_as_they_were_created(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(jdbc, "write_table", lambda df, url, table, **_: sent.append((table, df.columns)))
    monkeypatch.setattr(jdbc, "execute", lambda statements, **_: sent.extend(statements))
    winners = spark.createDataFrame([(1, "x", False)], "account_id int, owner string, _deleted boolean")
    jdbc.merge_table(winners, "jdbc:postgresql:db", "account", "account_id", ["account_id", "owner"])
    assert sent == [
        ("account_merge_stage", ["account_id", "owner", "_deleted"]),
        'DELETE FROM account WHERE "account_id" IN (SELECT "account_id" FROM account_merge_stage)',
        'INSERT INTO account ("account_id", "owner") SELECT "account_id", "owner" FROM account_merge_stage WHERE NOT "_deleted"']
