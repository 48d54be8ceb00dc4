"""Group the words of a corpus with their misspellings.

Two words are near if one inserted, deleted or replaced letter separates them:
then their common prefix and common suffix together reach the length of the
longer word less one. Words are laid side by side in padded code-point matrices
and compared block against block. A misspelling points to its form, a near word
that is far more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.session import Scratch

#: Words are runs of Latin-1 letters, so one byte holds one code point.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: Parts of a word, of which an edit touches one: words meet if they agree in all others.
PARTS = 3
#: Code points that a block may hold, each word counted with 512 at least.
BLOCK = 1 << 20


def count_words(texts: DataFrame, text: str = "text", min_length: int = 7) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, with A-Z in lower case.

    A null text holds no words. Tasks add up their counts before the shuffle.
    """

    def frame(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": np.array([w.decode("latin-1") for w in counts], dtype=object), "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        run = re.compile(RUN.pattern[:-1] + b"{%d,}" % min_length)
        for batch in batches:
            for value in batch["text"].dropna():
                counts.update(map(itemgetter(0), run.finditer(value.encode("latin-1", "replace").lower())))
                if len(counts) > 200_000:
                    yield frame(counts)
                    counts.clear()
        yield frame(counts)

    return (texts.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _cut(part: int, longer: F.Column) -> F.Column:
    return F.floor(longer * part / PARTS).cast("int")


def blocks(words: DataFrame) -> DataFrame:
    """Each word once for every block pair in which it must be compared.

    The words of a tile agree in all parts but one. ``longer`` is the length of
    the longer word of the pairs sought there, so a word also stands in the
    tiles of words one letter longer. The words of a large tile are dealt into
    blocks, and each pair of blocks becomes a tile of its own.
    """
    length, longer = F.length("word"), F.col("longer")
    keys = [F.struct(F.lit(i).alias("part"), F.substring("word", F.lit(1), _cut(i, longer)).alias("head"),
                     F.right("word", longer - _cut(i + 1, longer)).alias("tail")) for i in range(PARTS)]
    rows = (words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
            .select("word", "n", "longer", F.explode(F.array(*keys)).alias("key"))
            .select("word", "n", "longer", F.xxhash64("longer", "key").alias("tile"), "key.part"))
    sizes = rows.groupBy("tile").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    dealt = F.ceil(F.col("size") * F.greatest(longer, F.lit(512)) / BLOCK).cast("int")
    own, other = F.col("own"), F.col("other")
    return (rows.join(sizes, "tile").withColumn("dealt", dealt)
            .withColumn("own", F.pmod(F.xxhash64("word"), F.col("dealt")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("dealt") - 1)))
            .select("word", "n", "longer", "part", "own", F.xxhash64("tile", F.least(own, other), F.greatest(own, other)).alias("tile"),
                    (own != other).alias("crossed")))


def _matrices(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points from the left, and from the right reversed, padded with zeros."""
    left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8)
    right = np.frombuffer(b"".join(w[::-1].ljust(width, b"\0") for w in words), dtype=np.uint8)
    return left.reshape(-1, width), right.reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many first columns the rows agree."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def near_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near words among ``rows``, which are sorted by tile and hold whole tiles.

    The block of all rows is compared with itself moved on by one row, then by
    two, and so on, as far as the largest tile reaches.
    """
    words = [w.encode("latin-1") for w in rows["word"]]
    length = np.array([len(w) for w in words])
    left, right = _matrices(words, int(length.max()) + 1)
    tile, longer, part, own, crossed = (rows[c].to_numpy() for c in ("tile", "longer", "part", "own", "crossed"))
    change = np.flatnonzero(np.append(tile[1:] != tile[:-1], True)) + 1
    end = change[np.searchsorted(change, np.arange(len(rows)), side="right")]
    found, at, step = [], np.arange(len(rows)), 0
    while len(at):
        step += 1
        at = at[at + step < end[at]]
        to = at + step
        fits = (np.maximum(length[at], length[to]) == longer[at]) & (~crossed[at] | (own[at] != own[to]))
        a, b = at[fits], to[fits]
        prefix = np.minimum(_common(left[a], left[b]), np.minimum(length[a], length[b]))
        suffix = np.minimum(_common(right[a], right[b]), np.minimum(length[a], length[b]))
        # Near words meet in up to three tiles; the part in which they first differ names the one that counts.
        first = (longer[a] * part[a] // PARTS <= prefix) & (prefix < longer[a] * (part[a] + 1) // PARTS)
        near = first & (prefix + suffix >= longer[a] - 1)
        found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of distinct ``words`` one edit apart."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rows["tile"].to_numpy(), rows["tile"].iloc[-1]))
            rest = rows.iloc[last:]
            if last:
                yield linked(rows.iloc[:last])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = near_pairs(rows)
        word, n = rows["word"].to_numpy(dtype=object), rows["n"].to_numpy()
        return pd.DataFrame({"word": np.concatenate([word[a], word[b]]), "near": np.concatenate([word[b], word[a]]),
                             "near_n": np.concatenate([n[b], n[a]])})

    return (blocks(words).repartition("tile").sortWithinPartitions("tile")
            .mapInPandas(compare, "word string, near string, near_n long"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (``word, n``, each word once) with ``form, root, n_near, form_n``.

    ``n_near`` counts the near words. ``form`` is the most frequent of them, of
    equals the first in code-point order, if it occurs at least ``ratio`` times
    as often as the word; else it is null. ``root`` is where the chain of forms
    ends, the word itself without one. As frequencies rise along a chain, it is
    short and never closes.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.store(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = scratch.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n")))
    roots = scratch.store(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.store(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
