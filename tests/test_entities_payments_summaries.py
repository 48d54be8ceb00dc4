"""Entities, payment loops, key summaries and latency shifts on small made-up rows against plain Python."""

import datetime as dt
import random
import statistics
from itertools import permutations

import pytest

from relayspark.operators.bitemporal import ALWAYS, validity_spans
from relayspark.operators.intervals import match_intervals
from relayspark.plans import graphs
from relayspark.plans.lifecycle import lifecycle_violations
from relayspark.plans.payments import payment_loops
from relayspark.plans.summaries import audit_sample, best_runs, distinct_keys, latency_shifts, store_key_summaries
from relayspark.schemas import INSTANT_PAYMENT, LEGACY_MESSAGE, MESSAGE, TOPIC

START = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)


def test_points_meet_every_interval_that_holds_them(spark):
    rnd = random.Random(1)
    points = [(rnd.choice("ab"), START + HOUR * rnd.random() * 40) for _ in range(200)] + [("a", START + 9 * HOUR), ("a", None)]
    spans = [(k, s, s + HOUR * d) for k in "ab" for s in (START + HOUR * rnd.random() * 40 for _ in range(9)) for d in (-1, 0, 0.2, 11)]
    spans += [("a", START + 9 * HOUR, START + 10 * HOUR), ("a", START + 8 * HOUR, START + 9 * HOUR)]
    got = match_intervals(spark.createDataFrame(points, "k string, at timestamp"),
                          spark.createDataFrame(spans, "k string, s timestamp, e timestamp"), ["k"], "at", "s", "e")
    want = [(k, at, s, e) for k, at in points for k2, s, e in spans if k == k2 and at and s <= at < e]
    assert sorted(map(tuple, got.select("k", "at", "s", "e").collect())) == sorted(want)


def slow_spans(rows):
    """At every known time, each known version with its end; then equal neighbours joined."""
    out = []
    for seq, begins, known in rows:
        times = sorted({k for _, _, k in rows if k >= known})
        ends = [min(((b, s) for s, b, k in rows if k <= t and (b, s) > (begins, seq)), default=(None,))[0] for t in times]
        starts = [i for i in range(len(times)) if i == 0 or ends[i] != ends[i - 1]]
        for i, j in zip(starts, [*starts[1:], None]):
            if ends[i] != begins:
                out.append((seq, begins, times[i], times[j] if j else None, ends[i]))
    return out


@pytest.mark.parametrize("n_ranges", [None, 6])
def test_validity_spans_match_brute_force(spark, n_ranges):
    rnd = random.Random(2)
    logs = {key: [(i, rnd.randint(0, 12 * n), ALWAYS if i == 0 else rnd.randint(0, 12 * n)) for i in range(n)] for key, n in enumerate((1, 7, 60, 90))}
    logs[9] = [(i, i, 3 * i + rnd.randint(0, 9)) for i in range(80)]
    rows = spark.createDataFrame([(k, *v) for k, log in logs.items() for v in log], "k int, seq long, valid_from long, known_from long")
    got = validity_spans(rows, "k", n_ranges).select("k", "seq", "valid_from", "known_from", "known_to", "valid_to").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((k, *s) for k, log in logs.items() for s in slow_spans(log)), key=repr)


def test_violations_leave_the_state_as_it_was(spark):
    # One letter for each message: opened, updated, closed. Capitals contradict what came before.
    logs = {"a": "oOuOcUCUouO", "b": "uuOc", "c": "cCUo", "d": "oc"}
    topics = {"o": "account.opened", "u": "account.updated", "c": "account.closed"}
    rows = [(10 * i, key, topics[x.lower()], START) for key, log in logs.items() for i, x in enumerate(log)]
    got = lifecycle_violations(spark.createDataFrame(rows, "id long, key string, topic string, created_at timestamp")).collect()
    want = {(key, 10 * i): max(10 * j for j in range(i) if log[j].islower()) for key, log in logs.items() for i, x in enumerate(log) if x.isupper()}
    assert {(r.key, r.id): r.last_allowed_id for r in got} == want
    assert all(r.state == ("open" if r.topic == "account.opened" else "closed") for r in got)


def test_payment_loops_match_brute_force(spark):
    rnd = random.Random(3)
    paid = [(i, rnd.choice([0, 0, 1, 2, 3, 4, 5]), rnd.choice([0, 0, 1, 2, 3, 4, 5, None]), float(i), "EUR", START + HOUR * rnd.randint(0, 90))
            for i in range(120)]
    got = payment_loops(spark.createDataFrame(paid, INSTANT_PAYMENT)).collect()
    order = sorted((p for p in paid if p[2] is not None), key=lambda p: (p[5], p[0]))
    want = set()

    def follow(way):
        if len(way) >= 3 and way[-1][2] == way[0][1]:
            want.add(tuple(p[0] for p in way) + (None,) * (4 - len(way)))
        elif len(way) < 4:
            for p in order[order.index(way[-1]) + 1:]:
                if p[1] == way[-1][2] and p[1] not in {q[1] for q in way} and p[5] - way[0][5] <= 24 * HOUR:
                    follow([*way, p])

    for p in order:
        follow([p])
    assert len(want) > 20 and {x[3] is None for x in want} == {True, False}
    assert sorted([tuple(r)[:4] for r in got], key=repr) == sorted(want, key=repr)
    assert all(r.sent_amount == r.payment_1 and r.account_id == paid[r.payment_1][1] for r in got)


def test_a_smaller_sample_is_part_of_a_larger_one(spark):
    rows = [(i % 300, f"t{i % 300 % 7 // 6}", None, "{}", START, None) for i in range(500)]
    log = spark.createDataFrame(rows, MESSAGE)
    small, large = ({r.id: r for r in audit_sample(log, n, "s").collect()} for n in (20, 60))
    assert set(small) < set(large) and all(large[i].draw_rank == small[i].draw_rank for i in small)
    for sample in (small, large):
        for topic, n in (("t0", 258), ("t1", 42)):
            assert round(sum(r.weight for r in sample.values() if r.topic == topic), 6) == n


def test_key_summaries_answer_totals_and_take_new_days(spark, tmp_path):
    def log(day, keys):
        rows = [(i, t, k, "{}", START + dt.timedelta(days=day), None) for i, (t, k) in enumerate(keys)]
        return spark.createDataFrame(rows, MESSAGE)

    registry = spark.createDataFrame([("a", "p", True, None, 1, 1), ("b", "p", True, None, 1, 1)], TOPIC)
    path = str(tmp_path / "daily")
    store_key_summaries(log(0, [("a", f"k{i}") for i in range(3000)] + [("b", "k1"), ("x", "k9"), ("a", None)]), path)
    store_key_summaries(log(1, [("a", "wrong")] * 9), path)
    store_key_summaries(log(1, [("a", f"k{i}") for i in range(2000, 5000)]), path)
    got = {(r.scope, r.name, r.day and r.day.day): (r.n_rows, r.approx_keys) for r in distinct_keys(spark.read.parquet(path), registry).collect()}
    exact = {("topic", "a", 1): (3000, 3000), ("topic", "a", 2): (3000, 3000), ("topic", "a", None): (6000, 5000), ("topic", "b", 1): (1, 1),
             ("topic", "b", None): (1, 1), ("topic", "x", 1): (1, 1), ("topic", "x", None): (1, 1), ("producer", "p", 1): (3001, 3000),
             ("producer", "p", 2): (3000, 3000), ("producer", "p", None): (6001, 5000), ("all", None, 1): (3002, 3000),
             ("all", None, 2): (3000, 3000), ("all", None, None): (6002, 5000)}
    assert set(got) == set(exact)
    assert all(got[k][0] == exact[k][0] and abs(got[k][1] / exact[k][1] - 1) < 0.05 for k in exact)


def slow_runs(values, shortest, price):
    """Every way to cut the list."""
    ways = []
    for cuts in [c for n in range(len(values) // shortest) for c in permutations(range(shortest, len(values)), n) if list(c) == sorted(c)]:
        runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        if all(len(r) >= shortest for r in runs):
            total = sum(abs(x - statistics.median(r)) for r in runs for x in r) + price * len(runs)
            ways.append((round(total, 6), len(runs), cuts))
    return list(min(ways)[2])


def test_runs_are_the_cheapest():
    rnd = random.Random(4)
    for _ in range(150):
        values = [float(rnd.choice([1, 2, 9]) + 6 * (i > 6)) for i in range(rnd.randint(4, 13))]
        shortest, price = rnd.randint(3, 4), rnd.choice([0.0, 2.0, 7.5])
        assert best_runs(values, shortest, price) == slow_runs(values, shortest, price)


def test_shift_is_told_from_a_disturbance(spark):
    level = lambda i: 40.0 + i % 3 + 30 * (i >= 60) + 200 * (20 <= i < 23)
    rows = [(t, START + i * HOUR, level(i) if t == "moves" else 5.0 + i % 2) for t, n in (("moves", 100), ("still", 90), ("short", 1)) for i in range(n)]
    got = latency_shifts(spark.createDataFrame(rows, "topic string, hour timestamp, value double")).collect()
    assert [tuple(r) for r in got] == [("moves", START + 60 * HOUR, 41.0, 71.0)]
    assert latency_shifts(spark.createDataFrame([], "topic string, hour timestamp, value double")).count() == 0


def test_causation_steps_over_all_messages_are_cut_by_their_number(spark, tmp_path, monkeypatch):
    # 1 causes 2 to 40, and 40 causes 41; 50 and 51 cause each other; 60 names itself, 61 an unknown message; the rest name none.
    cause = {i: 1 for i in range(2, 41)} | {41: 40, 50: 51, 51: 50, 60: 60, 61: 999}
    rows = [(i, f"t{i}", None, "{}", START, {"causation_id": str(cause[i])} if i in cause else None) for i in range(1, 101)]
    spark.createDataFrame(rows + rows[:50], MESSAGE).write.parquet(str(tmp_path / "outbox_messages.parquet"))
    spark.createDataFrame([(i, "old", None, "{}", START) for i in range(101, 151)], LEGACY_MESSAGE).write.parquet(
        str(tmp_path / "legacy_messages.parquet"))
    monkeypatch.setattr(graphs, "ROWS_PER_TASK", 10)
    ids, links, n_tasks = graphs.causation_links(spark, str(tmp_path))
    assert n_tasks == 20 and sorted(r.id for r in ids.collect()) == list(range(1, 151))
    assert {r.id: r.parent for r in links.collect()} == {1: None} | {i: p for i, p in cause.items() if i < 60}
    roots = {i: (1, 1) for i in range(2, 41)} | {41: (1, 2), 50: (50, 0), 51: (50, 0)}
    assert {r.id: (r.root_id, r.depth) for r in graphs.causation_chain_roots(spark, str(tmp_path)).collect()} == {
        i: roots.get(i, (i, 0)) for i in range(1, 151)}
    assert [tuple(r) for r in graphs.causation_fanout_top20(spark, str(tmp_path)).orderBy("rank").collect()] == [
        (1, 1, "t1", 39, 40), (2, 40, "t40", 1, 1), (3, 50, "t50", 1, 1), (4, 51, "t51", 1, 1)]
