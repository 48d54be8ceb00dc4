"""Benchmark decontamination: find documents that contain a benchmark item.

Only DataFrame and SQL functions run on the data.

1. *Windows.* A window as long as the item, with weighted-shingle similarity of
   at least ``t`` to it, misses at most ``n (1 - t) / (1 + t)`` of the item's
   ``n`` shingles. Hashing every ``stride``-th shingle of a document is
   therefore enough to hit each such window, and the hit also says where the
   window starts. All other windows share nothing with the benchmark.
2. *Fingerprints.* Each distinct window gets a 64-bit SimHash of its words.
   Fingerprints are cut into eight blocks; two that differ in at most 15 bits
   have a block that differs in at most one, so looking up every block with up
   to one flipped bit returns all items within the radius.
3. *Check.* The exact similarity of the shingle counts decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import row_key, spare_name
from relayspark.session import Scratch

RADIUS = 15
#: Rows up to which a side is broadcast; a row has under 200 bytes. Larger sides are shuffled.
BROADCAST_ROWS = 200_000


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for a text without any."""
    clean = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.length(clean) > 0, F.split(clean, " ")).otherwise(F.array().cast("array<string>"))


def shingle_hashes(words: str, shingle: int, stride: int = 1) -> Column:
    """``array<struct<at, hash>>`` of every ``stride``-th shingle of an array column."""
    return F.expr(f"""
        if(size({words}) >= {shingle},
           transform(sequence(0, size({words}) - {shingle}, {stride}),
                     i -> struct(i as at, xxhash64(slice({words}, i + 1, {shingle})) as hash)),
           array())""")


def simhash(words: str) -> Column:
    """64-bit SimHash of an array of words: a bit is set if it is set in over half of the word hashes."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            if(2 * aggregate({words}, 0, (n, w) -> n + cast(shiftright(xxhash64(w), b) & 1 as int)) > size({words}),
               1L, 0L), b))""")


def blocks(fingerprint: str, flips: str) -> Column:
    """``struct<block, value>`` of each byte of a fingerprint, combined with each mask of ``flips``."""
    return F.expr(f"""
        explode(flatten(transform(sequence(0, 7), k -> transform({flips},
            flip -> struct(k as block, (shiftright({fingerprint}, 8 * k) & 255) ^ flip as value)))))""")


def stride_for(shortest: int, similarity: float) -> int:
    """The largest step, up to 4, that still hits every similar window of items with at least ``shortest`` shingles.

    A window of ``n`` shingles holds at least ``n // step`` hashed ones, which must exceed those it can miss.
    """
    missing = (1 - similarity) / (1 + similarity)
    return next(step for step in (4, 3, 2, 1)
                if step == 1 or all(n // step > int(n * missing + 1e-9) for n in range(shortest, shortest + 200)))


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_benchmark_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", shingle: int = 5,
                            similarity: float = 0.8) -> DataFrame:
    """``doc_key, doc_id, item_id, similarity``: documents that hold an item, with the best similarity.

    ``doc_key`` is ``row_key(doc_id, text)``. Texts are compared as lower-case
    words without punctuation. Null or short texts hold no item, and an item
    with fewer words than a shingle is never found. Equal documents give equal
    rows, once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    bench = scratch.store(
        items.select(F.col(item_id).alias("item_id"), word_list(F.col(item_text)).alias("words"))
        .where(F.size("words") >= shingle).distinct()
        .select("item_id", "words", F.size("words").alias("length"), simhash("words").alias("fp")))
    seeds = scratch.store(bench.select("length", F.explode(shingle_hashes("words", shingle)).alias("s"))
                          .select("s.hash", F.col("s.at").alias("item_at"), "length").distinct())
    n_seeds, shortest = seeds.agg(F.count(F.lit(1)), F.coalesce(F.min("length"), F.lit(shingle))).first()
    stride = stride_for(shortest - shingle + 1, similarity)

    keyed = docs.select(row_key(doc_id, text).alias("doc_key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hits = (keyed.select("doc_key", word_list(F.col("text")).alias("words"))
            .select("doc_key", F.explode(shingle_hashes("words", shingle, stride)).alias("s"))
            .select("doc_key", "s.at", "s.hash").join(_sized(seeds, n_seeds), "hash"))
    starts = scratch.store(
        hits.select("doc_key", F.struct(F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "length")
                    .alias("window"))
        .groupBy("doc_key").agg(F.collect_set("window").alias("windows")))
    cut = F.expr("transform(windows, w -> struct(w.length, slice(words, w.start + 1, w.length) as words))")
    windows = scratch.store(
        keyed.join(_sized(starts, starts.count()), "doc_key")
        .select("doc_key", "doc_id", word_list(F.col("text")).alias("words"), "windows")
        .select("doc_key", "doc_id", F.explode(cut).alias("w"))
        .select("doc_key", "doc_id", "w.length", "w.words", F.xxhash64("w.length", "w.words").alias("window")).distinct())

    one_flip = "array(0, 1, 2, 4, 8, 16, 32, 64, 128)"
    probes = windows.select("window", "length", "words").dropDuplicates(["window"]).withColumn("fp", simhash("words"))
    near = (probes.select("window", "length", "fp", blocks("fp", "array(0)").alias("b")).select("*", "b.*")
            .join(bench.select("item_id", "length", F.col("fp").alias("item_fp"), blocks("fp", one_flip).alias("b"))
                  .select("item_id", "length", "item_fp", "b.*"), ["length", "block", "value"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
            .select("window", "item_id").distinct())
    shared = """aggregate(array_distinct(a), 0, (n, s) -> n + least(size(filter(a, x -> x = s)), size(filter(b, x -> x = s))))"""
    verified = (near.join(probes.select("window", shingle_hashes("words", shingle)["hash"].alias("a")), "window")
                .join(bench.select("item_id", shingle_hashes("words", shingle)["hash"].alias("b")), "item_id")
                .withColumn("shared", F.expr(shared))
                .select("window", "item_id",
                        (F.col("shared") / (F.size("a") + F.size("b") - F.col("shared"))).alias("similarity"))
                .where(F.col("similarity") >= similarity))
    return (windows.select("doc_key", "doc_id", "window").join(verified, "window")
            .groupBy("doc_key", "doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns and other rows are unchanged."""
    key = spare_name(docs, "found")
    found = Scratch(docs.sparkSession, "decontamination").store(
        find_benchmark_passages(docs, items, doc_id, text, **options).select(F.col("doc_key").alias(key)).distinct())
    return docs.join(_sized(found, found.count()), row_key(doc_id, text) == F.col(key), "left_anti")
