"""Pack tokenised documents into fixed windows without gaps: concatenate and cut.

The first pass tokenises every document once and stores its ids with the
number of ids before it in the same partition. Prefix sums over the partition
totals then give each partition's place in the whole, so the second pass cuts
every document on its own, with no shuffle and no order between tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.session import Scratch

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control strings of the vocabulary that have an id of their own.
SPECIAL = {"<|endoftext|>": 50256}
CACHED_WORDS = 300_000


class Encoder:
    """Byte-level BPE ids as little-endian 32-bit bytes, with a bounded cache of words.

    The split pattern always breaks before a space that follows a non-space, so
    such pieces can be encoded apart from each other. A control string in a text
    becomes the id that ``special`` gives it.
    """

    def __init__(self, ranks: bytes, special: dict[str, int]):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._coding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)
        self._encode, self._special = self._coding.encode_ordinary, tuple(special)
        self._cache: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return np.array(self._coding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        first, *pieces = text.split(" ")
        if not pieces or not first or first[-1].isspace():
            return self._ids(text)
        found = list(map(self._cache.get, pieces))
        if None in found:
            for k, piece in enumerate(pieces):
                if found[k] is None:
                    if not piece or piece[-1].isspace():
                        return self._ids(text)
                    found[k] = self._cache[piece] = self._ids(" " + piece)
            if len(self._cache) > CACHED_WORDS:
                self._cache.clear()
        return self._ids(first) + b"".join(found)


def pack(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", window: int = 1024,
         end_id: int = 0, special: dict[str, int] = SPECIAL) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: one row per piece of a document.

    Each document's ids are followed by ``end_id``. Sequence ``s`` consists of
    its pieces in the order of ``offset``; all sequences but the last are full.
    A document that crosses a boundary has one piece on each side. Null texts
    count as empty and give a single ``end_id``; repeated rows are packed again.
    ``ids`` holds little-endian unsigned 32-bit numbers. ``ranks_path`` is read
    on the driver: a vocabulary in rank format, about a megabyte.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, before = Encoder(ranks, special), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                ids = [encode(t or "") + end for t in rows["text"]]
                totals = [before, *accumulate((len(x) // 4 for x in ids), initial=before)][1:]
                before = totals[-1]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "part": part, "before": totals[:-1], "ids": ids})

    tokens = Scratch(docs.sparkSession, "packing").store(
        docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
        .mapInPandas(tokenise, "doc_id string, part int, before long, ids binary")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType)))
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 4).cast("long").alias("n")).orderBy(
        "part").collect()
    base = dict(zip((r.part for r in totals), accumulate((r.n for r in totals), initial=0)))
    bases = docs.sparkSession.createDataFrame(list(base.items()), "part int, base long")
    first = F.col("base") + F.col("before")
    n = (F.length("ids") / 4).cast("long")
    cuts = F.expr(f"sequence(first div {window}, (first + doc_tokens - 1) div {window})")
    return (tokens.join(F.broadcast(bases), "part")
            .select("doc_id", "ids", first.alias("first"), n.alias("doc_tokens"))
            .select("*", F.explode(cuts).alias("sequence_id"))
            .withColumn("start", F.greatest(F.col("sequence_id") * window - F.col("first"), F.lit(0)))
            .withColumn("length", F.least((F.col("sequence_id") + 1) * window - F.col("first"), F.col("doc_tokens"))
                        - F.col("start"))
            .select("doc_id", "start", "length",
                    F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
                    "doc_tokens", "sequence_id",
                    (F.col("first") + F.col("start") - F.col("sequence_id") * window).alias("offset")))
