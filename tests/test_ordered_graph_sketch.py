"""Range-split scans, graph algorithms and sketches against brute-force answers."""

import random

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from relayspark.operators.graph import chase_parents, connected_components, descendant_counts
from relayspark.operators import ordered
from relayspark.operators.ordered import with_previous, with_running
from relayspark.operators.sketches import heavy_hitters
from relayspark.plans import deliveries, messages
from tests.oracle import data_root


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        rows.append((key, i * 3 + rnd.randint(0, 2), rnd.random() * 10 - 2))
    return spark.createDataFrame(rows, "key string, ord long, x double")


@pytest.mark.parametrize("n_ranges", [None, 7, 500])  # a plain window, quantile ranges, and ranges within those
def test_with_previous_matches_plain_window(spark, n_ranges):
    df = _skewed(spark)
    got = with_previous(df, ["key"], ["ord"], ["x", "ord"], position="pos", n_ranges=n_ranges)
    w = Window.partitionBy("key").orderBy("ord")
    exp = df.select("key", "ord", "x", F.lag("x").over(w).alias("prev_x"), F.lag("ord").over(w).alias("prev_ord"),
                    F.row_number().over(w).cast("long").alias("pos"))
    assert sorted(map(tuple, got.select(*exp.columns).collect())) == sorted(map(tuple, exp.collect()))


@pytest.mark.parametrize("n_ranges", [None, 5, 300])
def test_with_running_matches_plain_window(spark, n_ranges):
    df = _skewed(spark)
    got = with_running(df, ["key"], ["ord"], {"s": ("sum", "x"), "m": ("max", "x"), "c": ("count", "x")},
                       inclusive=False, n_ranges=n_ranges).collect()
    w = Window.partitionBy("key").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.select("key", "ord", F.sum("x").over(w).alias("s"), F.max("x").over(w).alias("m"),
                    F.count("x").over(w).alias("c")).collect()
    e = {(r.key, r.ord): r for r in exp}
    for r in got:
        x = e[(r.key, r.ord)]
        assert r.c == x.c and r.m == x.m
        assert (r.s is None and x.s is None) or abs(r.s - x.s) < 1e-6


def test_ranges_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 10)
    ranged, n = ordered.with_range(_skewed(spark), "ord")
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert n >= 300 and len(sizes) > 250 and max(sizes) < 40


def test_chase_parents_with_cycles_and_tails(spark):
    # 1<-2<-3 chain; cycle 10->11->12->10 with tail 13->12, 14->13; self-contained root 20
    parent = {1: None, 2: 1, 3: 2, 10: 11, 11: 12, 12: 10, 13: 12, 14: 13, 20: None}
    nodes = spark.createDataFrame(list(parent.items()), "id long, parent long")
    got = {r.id: (r.root_id, r.depth, r.on_cycle) for r in chase_parents(nodes).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 10: (10, 0, True), 11: (10, 0, True),
                   12: (10, 0, True), 13: (10, 1, False), 14: (10, 2, False), 20: (20, 0, False)}
    desc = {r.id: r.n_descendants for r in descendant_counts(nodes, chase_parents(nodes)).collect()}
    assert desc == {1: 2, 2: 1, 3: 0, 10: 4, 11: 4, 12: 4, 13: 1, 14: 0, 20: 0}


def test_chase_parents_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(n)], "id long, parent long")
    got = {r.id: (r.root_id, r.depth) for r in chase_parents(nodes).collect()}
    assert all(got[i] == (0, i) for i in range(n))


def test_connected_components_random_graph(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 400), rnd.randint(0, 400)) for _ in range(300)] + [(0, k) for k in range(500, 560)]
    verts = sorted({v for e in edges for v in e} | {999})
    par = {v: v for v in verts}

    def find(x):
        while par[x] != x:
            par[x] = par[par[x]]
            x = par[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            par[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in verts:
        comp.setdefault(find(v), []).append(v)
    exp = {v: min(g) for g in comp.values() for v in g}
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(v,) for v in verts], "id long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == exp


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    keys = ["A"] * 3000 + ["B"] * 400 + ["C"] * 90 + [f"k{rnd.randint(0, 5000)}" for _ in range(8000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    n = len(keys)
    true = {}
    for k in keys:
        true[k] = true.get(k, 0) + 1
    got = {r.key: r.est_count for r in heavy_hitters(df, "key", support=0.01, counters=200).collect()}
    for k, f in true.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert true[k] <= est <= true[k] + 0.005 * n


def test_hot_keys_approx_on_tables(spark):
    root = data_root("sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"""select key, count(*) from (select key from '{root}/outbox_messages.parquet'
        union all select key from '{root}/legacy_messages.parquet') where key is not null group by key""").fetchall()
    n = sum(c for _, c in rows)
    true = dict(rows)
    got = {r.key: r.est_count for r in messages.hot_keys_approx(spark, root).collect()}
    for k, f in true.items():
        assert (k in got) == (k in got) and (f < 0.01 * n or k in got)
        assert not (f < 0.005 * n and k in got)
    for k, est in got.items():
        assert true[k] <= est <= true[k] + 0.005 * n


def test_latency_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    exact = {}
    for r in deliveries.latencies(spark, root).collect():
        exact.setdefault(r.topic, []).append(r.latency_s)
    for r in deliveries.delivery_latency_quantiles_approx(spark, root).collect():
        xs = sorted(exact[r.topic])
        assert r.n_delivered == len(xs)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert v in xs
            target = q * len(xs)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * (len(xs) + 1) + 1 for k in ranks)


def test_distinct_keys_within_error(spark):
    root = data_root("sf0.01")
    con = duckdb.connect()
    exact = dict(con.execute(f"""select topic, count(distinct key) from (select topic, key from
        '{root}/outbox_messages.parquet' union all select topic, key from '{root}/legacy_messages.parquet')
        group by topic""").fetchall())
    errs = []
    for r in messages.distinct_keys_per_topic_approx(spark, root).collect():
        e = exact[r.topic]
        errs.append(abs(r.approx_keys - e) / max(e, 1))
    assert max(errs) <= 0.15 and sum(x > 0.05 for x in errs) <= len(errs) / 20
