"""Near-duplicate groups from 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their eight bytes, so they share at least ``8 - d`` bytes at equal positions.
The inverted index therefore lists fingerprints under every choice of
``8 - d`` byte positions: two members of one list have reached the guaranteed
number of positional matches, and no list has to be tallied for pairs that
cannot. Members of a list differ only in the ``d`` left-out bytes, so a list
holds at most ``256 ** d`` distinct values however many documents there are.
Inside a list the exact bit distance is verified, and each member is linked to
the smallest one it reaches, which keeps the links linear in the list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import row_key, spare_name, words
from relayspark.operators.graph import connected_components
from relayspark.session import Scratch

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int, chunk: int = 100_000) -> int:
    """SimHash of all word shingles, repeats included, as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingle hashes. A text with
    fewer words than a shingle is one shingle; a text without words gives zero.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1) - 1
    width = min(shingle, len(tokens))
    stops = ends[width - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(stops), chunk):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k:k + chunk], stops[k:k + chunk])],
                          dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(stops)).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


def smallest_reachable(values: np.ndarray, max_bits: int, places: list[int]) -> np.ndarray:
    """For each of the sorted, distinct ``values`` the smallest one that steps of up to ``max_bits`` bits reach.

    All values agree outside the bits at ``places``. Short lists compare every
    pair; long ones look up each value's possible neighbours instead.
    """
    label = np.arange(len(values))
    flips = [sum(1 << b for b in some) for n in range(1, max_bits + 1) for some in combinations(places, n)]
    if len(values) <= 2 * len(flips):
        a, b = np.triu_indices(len(values), 1)
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        a, b = a[near], b[near]
    else:
        pairs = []
        for flip in np.array(flips, dtype=np.uint64):
            other = values ^ flip
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            hit = np.flatnonzero((values[at] == other) & (at > label))
            pairs.append((hit, at[hit]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return values[label]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst`` links whose components are those of all pairs at most ``max_bits`` apart.

    ``fingerprints(fp)`` holds distinct values.
    """
    free = [[8 * byte + bit for byte in left_out for bit in range(8)] for left_out in combinations(range(8), max_bits)]
    masks = np.array([~sum(1 << b for b in places) & (1 << 64) - 1 for places in free], dtype=np.uint64).view(np.int64)
    lists = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(int(mask))).alias("shared"))
                      for k, mask in enumerate(masks)))

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def verified(choices: pd.Series, members: pd.Series) -> pd.Series:
        out = []
        for choice, values in zip(choices, members):
            values = np.sort(np.asarray(values, dtype=np.int64).view(np.uint64))
            low = smallest_reachable(values, max_bits, free[choice])
            moved = low != values
            out.append([{"src": a, "dst": b} for a, b in zip(values[moved].view(np.int64).tolist(),
                                                             low[moved].view(np.int64).tolist())])
        return pd.Series(out)

    return (fingerprints.select("fp", F.explode(lists).alias("list"))
            .groupBy("list.choice", "list.shared").agg(F.collect_list("fp").alias("members"))
            .where(F.size("members") > 1)
            .select(F.explode(verified("choice", "members")).alias("link")).select("link.*").distinct())


def fingerprint_groups(signatures: DataFrame, max_bits: int) -> DataFrame:
    """``fp, group`` for every distinct ``fp`` of ``signatures``; copies collapse before any comparison."""
    distinct = signatures.select("fp").distinct()
    return connected_components(distinct.select(F.col("fp").alias("id")), fingerprint_links(distinct, max_bits)).select(
        F.col("id").alias("fp"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id reachable through links, null
    only if every id of the group is null. Null and blank texts have
    fingerprint zero and are linked like any other. Repeated rows stay.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    signatures = scratch.store(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("fp")))
    groups = scratch.store(fingerprint_groups(signatures, max_bits))
    smallest = scratch.store(
        signatures.groupBy("fp").agg(F.min("doc_id").alias("low")).join(groups, "fp")
        .groupBy("group").agg(F.min("low").alias("component_id"))
        .join(groups, "group").select("fp", "component_id"))
    return signatures.join(smallest, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest document id; its columns are unchanged.

    Rows with equal ids are told apart by their text, and equal rows count once.
    """
    scratch, key = Scratch(docs.sparkSession, "simhash"), spare_name(docs, "key")
    signatures = scratch.store(docs.select(
        F.struct(F.col(doc_id).isNull().alias("null"), F.col(doc_id).alias("id"), row_key(doc_id, text).alias("key"))
        .alias("row"), simhash(F.col(text), shingle).alias("fp")))
    groups = scratch.store(fingerprint_groups(signatures, max_bits))
    kept = scratch.store(signatures.groupBy("fp").agg(F.min("row").alias("row")).join(groups, "fp")
                         .groupBy("group").agg(F.min("row").alias("row")).select(F.col("row.key").alias(key)))
    return docs.withColumn(key, row_key(doc_id, text)).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
