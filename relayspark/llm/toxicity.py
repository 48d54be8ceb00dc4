"""Find toxic texts and the sentences that make them so, from labels of whole documents.

No sentence is labelled. Each gets a probability of being offensive, and the
document's is a noisy-or: it is toxic unless every sentence is harmless and no
unseen cause is at work. Fitting the documents' labels so teaches the sentence
scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def clues(word: str) -> list[str]:
    """What a word may tell: itself, and its beginnings of four to eight letters marked as such."""
    return [word, *(word[:k] + "*" for k in range(4, min(9, len(word))))]


class Weights(dict):
    """The weight of each word seen: the sum over its clues."""

    def __init__(self, of_clue: dict[str, float]):
        super().__init__()
        self.of_clue = of_clue

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = weight = sum(self.of_clue.get(c, 0.0) for c in clues(word))
        return weight


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by clue, the ``bias`` of a sentence with clues, and the ``leak``: the probability without any."""

    weights: dict[str, float]
    bias: float
    leak: float


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts, and in how many toxic ones, each clue occurs."""
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            found[toxic].update({c for w in set(WORD.findall(text.lower())) for c in clues(w)})
        names = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"clue": np.array(names, dtype=object),
                            "n": np.array([found[0][c] for c in names], dtype=np.int64),
                            "n_toxic": np.array([found[1][c] for c in names], dtype=np.int64)})


def _evidence(text: str, known) -> Iterator[tuple[re.Match, frozenset[str]]]:
    """Each sentence with words that ``known`` gives a weight, and those words."""
    for sentence in SENTENCE.finditer(text):
        words = frozenset(w for w in WORD.findall(sentence[0].lower()) if known[w])
        if words:
            yield sentence, words


def sample(docs: DataFrame, labels: DataFrame, examples: int, doc_id: str, text: str, toxic: str) -> DataFrame:
    """``text, toxic`` of about ``examples`` labelled texts, chosen by a hash of the text.

    A text counts once, however often it is repeated, with the label that most
    of its copies have. Only its hash is shuffled for that.
    """
    slots = 1_000_000
    known = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    wanted = round(slots * min(1.0, examples / max(1, known.count())))
    key = F.xxhash64("text")
    texts = texts.where(F.pmod(key, F.lit(slots)) < wanted)
    chosen = (texts.select("id", key.alias("key")).join(known, "id")
              .groupBy("key").agg(F.min("id").alias("id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")))
    return texts.join(chosen.select("id", "toxic"), "id").dropDuplicates(["id"]).select("text", "toxic")


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
          examples: int = 20_000, n_clues: int = 5_000) -> ToxicityModel:
    """Fit a model to about ``examples`` of the documents that ``labels`` calls toxic (1) or not (0).

    The ``n_clues`` words and beginnings that speak most for toxic texts get a
    weight; the driver sees only these and where they occur. Without examples of
    both kinds, every text gets the share of toxic ones.
    """
    chosen = sample(docs, labels, examples, doc_id, text, toxic).persist()
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    harmless, bad = sizes.get(0, 0), sizes.get(1, 0)
    if not harmless or not bad:
        chosen.unpersist()
        return ToxicityModel({}, 0.0, bad / max(1, harmless + bad))
    p, q = (F.col("n_toxic") + 0.5) / (bad + 1), (F.col("n") + 0.5) / (harmless + 1)
    counted = chosen.mapInPandas(_count, "clue string, n long, n_toxic long").groupBy("clue").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    best = (counted.where((F.col("n_toxic") >= 5) & (p > 2 * q))
            .orderBy((F.col("n_toxic") * F.log(p / q)).desc(), "clue").limit(n_clues).collect())
    names = [r.clue for r in best]
    index = {c: k for k, c in enumerate(names)}

    def examples_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Weights(dict.fromkeys(index, 1.0))
        for batch in batches:
            rows = [(label, sorted(sorted(index[c] for w in words for c in clues(w) if c in index)
                                   for words in {words for _, words in _evidence(value, known)}))
                    for value, label in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame(rows, columns=["toxic", "sentences"])

    rows = chosen.mapInPandas(examples_of, "toxic int, sentences array<array<int>>").toPandas()
    chosen.unpersist()
    rows = rows.iloc[np.argsort([repr([list(s) for s in x]) for x in rows["sentences"]], kind="stable")]
    weights, bias, leak = fit(rows["toxic"].to_numpy(dtype=float), [[list(s) for s in x] for x in rows["sentences"]], len(names))
    return ToxicityModel({c: float(w) for c, w in zip(names, weights) if w}, bias, leak)


def fit(toxic: np.ndarray, documents: list[list[list[int]]], n_clues: int, steps: int = 400,
        decay: float = 0.3) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that make the labels likeliest, by gradient steps of adaptive size."""
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    sentence = np.repeat(np.arange(len(doc)), [len(s) for d in documents for s in d])
    clue = np.array([c for d in documents for s in d for c in s], dtype=np.int64)
    theta = np.zeros(n_clues + 2)
    theta[-2:] = -2.0, -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(theta[-2] + np.bincount(sentence, theta[clue], len(doc)), -30, 30)))
        leak = 1 / (1 + np.exp(-theta[-1]))
        harmless = (1 - leak) * np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)))
        # Loss of a harmless document: -log(harmless); of a toxic one: -log(1 - harmless).
        pull = np.where(toxic == 1, -harmless / np.maximum(1 - harmless, 1e-12), 1.0)
        by_sentence = pull[doc] * p
        gradient = np.concatenate([np.bincount(clue, by_sentence[sentence], n_clues), [by_sentence.sum(), (pull * leak).sum()]])
        gradient = gradient / len(toxic) + decay / len(toxic) * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-2], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def detect(model: ToxicityModel, text: Column) -> Column:
    """``struct<score, sentences>`` of a text column.

    ``score`` is the probability that the text is toxic. ``sentences`` lists, as
    ``start:end`` in code points, those that are offensive with a probability of
    one half or more. Sentences with the same telling words count once. A null
    text counts as empty.
    """

    @F.pandas_udf("score double, sentences string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Weights(model.weights)
        for batch in batches:
            rows = []
            for value in batch:
                p, places = {}, []
                for sentence, words in _evidence(value or "", known):
                    if words not in p:
                        p[words] = 1 / (1 + np.exp(-model.bias - sum(map(known.__getitem__, sorted(words)))))
                    if p[words] >= 0.5:
                        places.append(f"{sentence.start()}:{sentence.end()}")
                rows.append((1 - (1 - model.leak) * float(np.prod([1 - x for x in p.values()])), ",".join(places)))
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    return of(text)
