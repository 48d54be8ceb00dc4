"""Streams fed in several runs, audits on small logs, and the forecast against a constant."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from relayspark.plans.audits import change_gap_detection, erase_accounts
from relayspark.plans.messages import UNIQUE_SQL
from relayspark.plans.reports import daily_closing_balances, topic_volume_forecast
from relayspark.schemas import ACCOUNT, MESSAGE, TABLES
from relayspark.streaming import jobs
from tests import oracle
from tests.oracle import data_root


def test_relay_keeps_messages_of_any_age_in_every_run(spark, tmp_path):
    """Each run brings messages years older than the run before, and copies of earlier ones."""
    root, base = str(tmp_path / "in"), str(tmp_path / "relay")
    for run, year in enumerate((2025, 2020, 1999)):
        rows = [(i, "t", None, "{}", dt.datetime(2025 if i < 2 else year, 3, 1), {"run": "0"} if i < 2 else None)
                for i in (0, 1, 10 * run + 2, 10 * run + 3)]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/outbox_messages.parquet")
        spark.createDataFrame(rows[2:3], MESSAGE).drop("headers").write.mode("append").parquet(f"{root}/legacy_messages.parquet")
        relayed = jobs.outbox_relay_stream(spark, root, base=base)
    assert sorted(r.id for r in relayed.collect()) == [0, 1, 2, 3, 12, 13, 22, 23]


def test_closed_windows_wait_for_the_delay(spark, tmp_path):
    source = data_root("sf0.001")
    everything = jobs.change_stream_windowed_counts(spark, source, base=str(tmp_path / "out"))
    closed = jobs.change_stream_windowed_counts(spark, source, base=str(tmp_path / "out"), closed_only=True)
    newest = spark.read.parquet(f"{source}/account_changes.parquet").agg(F.max("captured_at")).first()[0]
    held = everything.exceptAll(closed).agg(F.min("window_start"), F.count("*")).first()
    assert closed.exceptAll(everything).count() == 0
    assert held[1] > 0 and held[0] >= newest - dt.timedelta(hours=7, minutes=20)


def change(seq, day, op="u", account=1, **row):
    return json.dumps({"seq": seq, "op": op, "row": {"account_id": account, **row}}), dt.datetime(2025, 3, day, 12)


def write_log(spark, root, lines, accounts=()):
    spark.createDataFrame(lines, TABLES["account_changes"]).write.parquet(f"{root}/account_changes.parquet")
    spark.createDataFrame(list(accounts), ACCOUNT).write.parquet(f"{root}/account_snapshot.parquet")


def test_gaps_span_blocks_and_ignore_replays(spark, tmp_path):
    far = 5 * 2**20
    write_log(spark, str(tmp_path), [change(1, 1), change(101, 1), change(202, 2), change(202, 3), change(far, 2),
                                     change(far + 100, 3), ("not a change", dt.datetime(2025, 3, 4))])
    rows = change_gap_detection(spark, str(tmp_path)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 0, None, 0), (2, 2, far - 202, 0), (1, 0, None, 0), (0, 0, None, 1)]


def test_closing_balances_keep_quiet_days_and_drop_deleted_accounts(spark, tmp_path):
    start = dt.datetime(2025, 2, 1)
    write_log(spark, str(tmp_path), [change(5, 1, balance=10.0, currency="EUR"), change(4, 3, balance=99.0, currency="EUR"),
                                     change(9, 4, "d")], [(2, "b", "open", 1.5, "EUR", start)])
    rows = daily_closing_balances(spark, str(tmp_path)).orderBy("day").collect()
    assert [(r.day.day, r.n_accounts, r.total_balance) for r in rows] == [(1, 2, 11.5), (2, 2, 11.5), (3, 2, 11.5), (4, 1, 1.5)]


def test_no_accepted_change_gives_no_closing_day(spark, tmp_path):
    write_log(spark, str(tmp_path), [], [(2, "b", "open", 1.5, "EUR", dt.datetime(2025, 2, 1))])
    assert daily_closing_balances(spark, str(tmp_path)).count() == 0
    assert change_gap_detection(spark, str(tmp_path)).count() == 0


def test_erasure_finds_accounts_in_keys_and_payloads(spark):
    about = [("acct-7", "{}"), (" ACCT-7 ", None), (None, '{"account_id": 7}'), ("acct-8", '{"account_id": "7"}')]
    other = [("acct-8", "{}"), ("acct-77", None), (None, None), ("card-7", '{"account_id": 7.5}'), (None, '[{"account_id": 7}]'),
             (None, '{"account_id": "x7"}')]
    rows = [(i, "t", key, payload, dt.datetime(2025, 3, 1), None) for i, (key, payload) in enumerate(about + other)]
    kept = erase_accounts(spark.createDataFrame(rows, MESSAGE), spark.createDataFrame([(7,)], "account_id long"))
    assert sorted(r.id for r in kept.collect()) == list(range(len(about), len(rows)))


def test_forecast_beats_a_constant_on_the_following_week(spark):
    root = data_root("sf0.01")
    rows = topic_volume_forecast(spark, root).toPandas()
    truth = oracle.duck(f"""
        SELECT topic, count(*) FILTER (WHERE created_at >= '2025-03-25 00:00:00+00' AND created_at < '2025-04-01 00:00:00+00') AS n,
               count(*) FILTER (WHERE created_at >= '2025-03-01 00:00:00+00' AND created_at < '2025-03-25 00:00:00+00') / 576 AS level
        FROM ({UNIQUE_SQL}) m GROUP BY topic HAVING min(created_at) < '2025-03-25 00:00:00+00'""", root).set_index("topic")
    assert (rows.groupby("topic").size() == 168).all() and set(rows["topic"]) == set(truth.index)
    assert rows.groupby("topic")["n_messages"].sum().to_dict() == truth["n"].to_dict()
    assert (rows["predicted"] >= 0).all()
    constant = rows["topic"].map(truth["level"])
    error = ((rows["predicted"] - rows["n_messages"]) ** 2).sum() / ((constant - rows["n_messages"]) ** 2).sum()
    assert error <= 0.9
