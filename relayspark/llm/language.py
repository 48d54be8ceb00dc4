"""Language identification by mixture inference over character trigrams.

A text may hold several languages. Its letters are cut into short spans, each
span gets its likelihood under every language's trigram model, and expectation
maximisation estimates the share of each language. Languages are then removed
one by one while the penalised likelihood improves, so a text keeps only the
languages that its spans really need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import slices

BUCKETS = 1 << 16
SPAN = 48
ROUNDS = 8
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bucket (rows) under each language (columns)."""

    languages: tuple[str, ...]
    loglik: np.ndarray


def letter_table() -> np.ndarray:
    """For every code point below 0x40000 whether it is a letter; there are none above."""
    return np.fromiter((chr(c).isalpha() for c in range(0x40000)), dtype=bool, count=0x40000)


def _trigrams(texts: pd.Series, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket and "middle is a letter" per position, and where each text starts.

    Two line breaks close each text, so no trigram depends on its neighbours.
    """
    parts = [(t or "").lower() + "\n\n" for t in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1]))
    letter = letters[np.minimum(codes, len(letters) - 1)]
    codes = np.where(letter, codes, 32)
    mixed = codes * np.uint32(2654435761)
    mixed[1:] ^= codes[:-1] * np.uint32(2246822519)
    mixed[:-1] ^= codes[1:] * np.uint32(3266489917)
    return (mixed >> np.uint32(16)).astype(np.int32), letter, starts


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn trigram frequencies per language from every row with a text and a label.

    Counts are summed per task and then in Spark; the driver receives one row
    per language and bucket at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        letters = letter_table()
        for batch in batches:
            for lang, rows in batch.groupby("label", sort=False):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for part in slices(rows["text"]):
                    grams, letter, _ = _trigrams(part, letters)
                    total += np.bincount(grams[letter], minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"label": lang, "gram": at.astype(np.int32), "n": total[at]})

    rows = (docs.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
            .mapInPandas(count, "label string, gram int, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["label"].unique()))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = rows[rows["label"] == lang]
        counts[own["gram"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(lik: np.ndarray, doc: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text by expectation maximisation, and the log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = shares[doc] * lik
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(part, first, axis=0)
        shares /= shares.sum(axis=1, keepdims=True) + 1e-300
    total = np.log((shares[doc] * lik).sum(axis=1) + 1e-300)
    return shares, np.add.reduceat(total, first)


def infer(model: LanguageModel, texts: pd.Series, letters: np.ndarray) -> np.ndarray:
    """Language shares per text; all zero where the text is null or has no letter."""
    n, width = len(texts), len(model.languages)
    if not width or not n:
        return np.zeros((n, width))
    grams, letter, starts = _trigrams(texts, letters)
    ends = np.append(starts[1:], len(grams))
    spans = -(-(ends - starts) // SPAN)
    doc = np.repeat(np.arange(n), spans)
    first = np.concatenate(([0], np.cumsum(spans)[:-1]))
    at = starts[doc] + (np.arange(len(doc)) - first[doc]) * SPAN
    loglik = model.loglik[grams]
    loglik[~letter] = 0
    loglik = np.add.reduceat(loglik, at, axis=0).astype(np.float64)
    lik = np.exp(loglik - loglik.max(axis=1, keepdims=True))
    allowed = np.ones((n, width))
    shares, score = _mixture(lik, doc, first, allowed)
    penalty = 0.5 * np.log(spans + 1.0) + 1.0
    for _ in range(width - 1):
        trial = allowed.copy()
        ranked = np.where(allowed > 0, shares, np.inf)
        trial[np.arange(n), ranked.argmin(axis=1)] = 0
        trial[allowed.sum(axis=1) < 2] = allowed[allowed.sum(axis=1) < 2]
        new_shares, new_score = _mixture(lik, doc, first, trial)
        better = (new_score + penalty >= score) & (trial.sum(axis=1) < allowed.sum(axis=1))
        allowed[better], shares[better], score[better] = trial[better], new_shares[better], new_score[better]
        if not better.any():
            break
    shares[np.add.reduceat(letter.astype(np.int64), starts) == 0] = 0
    return shares


def identify(model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score, mixture>`` for a text column.

    ``lang`` has the largest share (the first by name among equal ones),
    ``score`` is that share, and ``mixture`` lists every selected language with
    its share. A null text, one without a letter, or an untrained model gives
    ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double, mixture string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNDETERMINED])
        letters = letter_table()
        for batch in batches:
            shares = np.concatenate([infer(model, part, letters) for part in slices(batch)] or [np.zeros((0, len(names) - 1))])
            padded = np.column_stack((shares, np.zeros(len(shares))))
            best = np.where(padded.sum(axis=1) > 0, padded.argmax(axis=1), len(names) - 1)
            mixture = [",".join(f"{names[k]}={row[k]:.3f}" for k in np.flatnonzero(row > 0.0005)) for row in padded]
            yield pd.DataFrame({"lang": names[best], "score": padded[np.arange(len(best)), best], "mixture": mixture})

    return predict(text)
