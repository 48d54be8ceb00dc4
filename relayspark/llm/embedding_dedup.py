"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to the signs of random projections and sorts by
the concatenated bits, most significant first, so similar vectors tend to stand
close together. Every vector is compared with its neighbours in a bounded
window, and verified pairs of all passes are united to components. The number
of passes follows from the row count, so that the chance to meet stays the same
as the data grows.

Links of a component are then counted exactly, by comparing its members in
blocks: no link leads out of a component, and no window limits the count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.operators.graph import connected_components
from relayspark.session import Scratch

WINDOW = 512
BLOCK = 2048
BITS = 63
#: Windows that a sorted range holds. Neighbours on both sides of its borders do not meet in that pass.
RANGE_WINDOWS = 128
#: Chance that a pair at the threshold is compared in some pass, if vectors lie evenly.
#: Where they lie close together, more of them share their bits, and the chance is less.
MEET = 0.999


def passes_for(rows: int, cosine: float) -> int:
    """Passes after which a pair at the threshold has shared a window with probability ``MEET``.

    It does so in one pass if it agrees in the bits that cut the rows down to a window.
    """
    agree = 1 - math.acos(cosine) / math.pi
    once = agree ** max(1.0, math.log2(max(2, rows) / WINDOW) + 1) * (1 - 1 / RANGE_WINDOWS)
    return max(2, math.ceil(math.log(1 - MEET) / math.log(1 - once)))


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each position reaches through the links ``a``-``b``."""
    label = ids.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if np.array_equal(label, before):
            return label


def window_links(vectors: DataFrame, cosine: float, passes: int, rows: int, seed: int = 7) -> DataFrame:
    """``src, dst`` links between the distinct ``vectors(id, v)`` that some window verified.

    The number of sorted ranges follows from the number of ``rows``, so the
    session's settings do not change what is found.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch["v"])
                for k in range(passes):
                    planes = np.random.default_rng([seed, k]).standard_normal((unit.shape[1], BITS))
                    bits = (unit @ planes > 0).astype(np.int64)
                    yield pd.DataFrame({"pass": k, "key": bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)),
                                        "id": batch["id"], "v": batch["v"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for at in range(0, len(batch), WINDOW):
                rows = batch.iloc[at:at + WINDOW]
                held = rows if held is None else pd.concat([held.iloc[-WINDOW:], rows])
                for _, own in held.groupby("pass"):
                    unit, ids = _unit(own["v"]), own["id"].to_numpy()
                    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
                    low = _smallest_linked(ids, a, b)
                    moved = low != ids
                    yield pd.DataFrame({"src": ids[moved], "dst": low[moved]})

    kind = vectors.schema["v"].dataType.simpleString()
    parts = -(-rows * passes // (RANGE_WINDOWS * WINDOW))
    return (vectors.mapInPandas(project, f"pass int, key long, id long, v {kind}")
            .repartitionByRange(parts, "pass", "key", "id").sortWithinPartitions("pass", "key", "id")
            .mapInPandas(compare, "src long, dst long").distinct())


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``id, links`` for ``members(component, id, v, copies)``: copies of the other members within the threshold.

    A component is cut into blocks, and each pair of its blocks is one small task.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = (members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .select("component", "id", "v", "copies", "own",
                    F.explode(F.expr("transform(sequence(0, blocks - 1), b -> struct(least(own, b) as low, "
                                     "greatest(own, b) as high))")).alias("pair"))
            .select("component", "id", "v", "copies", "own", "pair.*"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        a, b = group[group["own"] == low], group[group["own"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": []})
        near = _unit(a["v"]) @ _unit(b["v"]).T >= cosine
        if low == high:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": a["id"], "links": near @ b["copies"].to_numpy()})
        return pd.concat([pd.DataFrame({"id": a["id"], "links": near @ b["copies"].to_numpy()}),
                          pd.DataFrame({"id": b["id"], "links": near.T @ a["copies"].to_numpy()})])

    return (rows.groupBy("component", "low", "high").applyInPandas(compare, "id long, links long")
            .groupBy("id").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Equal vectors are compared once and counted as often as they occur. A null
    or zero vector, or one with a null or non-finite component, links with
    nothing and is kept. Vectors of different lengths are compared within their
    length only. Among rows with one id, all are marked alike.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    v = F.col(vector)
    usable = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    keyed = vectors.select(F.col(vec_id).alias("vec_id"), v.alias("v"),
                           F.when(usable, F.struct(F.size(v).alias("n"), F.xxhash64(F.lit(1), v).alias("a"),
                                                   F.xxhash64(F.lit(2), v).alias("b"))).alias("key"))
    distinct = scratch.store(keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
        .withColumn("id", F.xxhash64("key")))
    links = None
    for n, rows in distinct.groupBy("key.n").count().collect():
        found = window_links(distinct.where(F.col("key.n") == n).select("id", "v"), cosine, passes_for(rows, cosine), rows)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return vectors.select(F.col(vec_id).alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                              F.col(vec_id).alias("component_id"), F.lit(True).alias("kept"))
    groups = scratch.store(connected_components(distinct.select("id"), links))
    members = scratch.store(distinct.join(groups, "id").select("component", "id", "v", "copies", "low", "key"))
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"), F.count(F.lit(1)).alias("size"))
    placed = scratch.store(members.select("component", "id", "copies", "key").join(lowest, "component"))
    counts = count_links(members.join(placed.where("size > 1").select("id"), "id", "left_semi")
                         .select("component", "id", "v", "copies"), cosine)
    marks = scratch.store(placed.join(counts, "id", "left").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return keyed.select("vec_id", "key").join(marks, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
