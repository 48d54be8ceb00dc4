"""Personal data: fixed formats plus spans that boosted trees select among wide candidates.

Spans that pass a format's own check are always reported. Beside them,
high-recall generators propose overlapping spans of every kind. Trees judge a
proposal by its format and surroundings, and learn from the checked spans of all
documents. A threshold per kind, set on held-out proposals, keeps only those that
are nearly always right.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm import boosting

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  #: place of the kind in KINDS, start, end

#: Characters of an address before its @; the rest is matched from there on.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Wide proposals: anything around an @, and groups of digits with few other characters between them.
AROUND_AT = re.compile(r"[^\s@<>\"',;()]{1,64}@[^\s@<>\"',;()]{3,255}")
GROUP = re.compile(r"[0-9]+")
JOINT = re.compile(r"[ ().-]{1,2}")
MAX_DIGITS = 19


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def checked_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind, by kind and start, that pass its check; a failing match is not retried."""
    spans = [(0, *span) for span in _emails(text)]
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def _numbers(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, digits and groups of every digit group and every run of neighbouring groups."""
    groups = [m.span() for m in GROUP.finditer(text)]
    for first, (start, end) in enumerate(groups):
        digits = 0
        for n, (a, b) in enumerate(groups[first:first + MAX_DIGITS], 1):
            digits += b - a
            if digits > MAX_DIGITS or (n > 1 and not JOINT.fullmatch(text, end, a)):
                break
            end = b
            yield start, end, digits, n


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data, also overlapping ones; a number is proposed as every kind it could be.

    Numbers side by side are proposed each on its own and together, since
    nothing but their digits tells where one ends.
    """
    spans = [(0, m.start(), m.end()) for m in AROUND_AT.finditer(text)] if "@" in text else []
    for start, end, digits, groups in _numbers(text):
        if groups == 4:
            spans.append((1, start, end))
        if digits >= 13:
            spans.append((2, start, end))
        if 6 <= digits <= 15:
            spans.append((3, start - (text[max(0, start - 1):start] in ("+", "(")), end))
    return spans


def _hidden(text: str, span: Span) -> bool:
    """Whether a span passes its check once it stands alone."""
    kind, start, end = span
    return (kind, 0, end - start) in checked_spans(text[start:end])


def features(text: str, spans: list[Span]) -> np.ndarray:
    """Format and surroundings of each span.

    Digits further off do not count: checked spans seldom have any, as the check fails on joined numbers.
    """
    rows = []
    for kind, start, end in spans:
        span, before, after = text[start:end], text[max(0, start - 1):start], text[end:end + 1]
        parts = re.findall(r"[0-9]+", span)
        groups = [len(g) for g in parts] or [0]
        rows.append((kind, end - start, sum(groups), len(groups), max(groups), min(groups), span.count("."),
                     span.count("-"), span.count(" "), span.count("("), span[0] == "+", span[-1].isalnum(),
                     before.isalnum(), after.isalnum(), before in ('"', "=", "/", ".", "-"),
                     _luhn("".join(parts)), len(parts) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in parts)))
    return np.array(rows, dtype=np.float64).reshape(len(rows), 17)


@dataclass(frozen=True)
class SpanModel:
    trees: list[boosting.Tree]
    thresholds: tuple[float, ...]


def train(docs: DataFrame, text: str = "text", precision: float = 0.99) -> SpanModel:
    """Fit the trees on every proposal of all documents. A text counts once, however often it is repeated.

    Proposals with equal features are counted in Spark, so the driver gets one
    row for each distinct format and surroundings.

    A proposal is a positive example if it is exactly a checked span. One that
    would be, had it no neighbours, is no example if checked spans are grouped
    like it; otherwise it passes by chance, as some runs in any list of numbers
    do, and is a negative one. A fifth of the examples only sets the thresholds.
    Without positive examples to fit, nothing is ever added to the checked spans.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, value in zip(batch["key"], batch["text"]):
                spans, counts = proposals(value), Counter()
                known = set(checked_spans(value)) if spans else ()
                for at in range(0, len(spans), 10_000):
                    part = spans[at:at + 10_000]
                    counts.update((tuple(x), s in known, s not in known and _hidden(value, s))
                                  for s, x in zip(part, features(value, part).astype(int).tolist()))
                rows += [(key, *example, n) for example, n in counts.items()]
            yield pd.DataFrame(rows, columns=["key", "x", "y", "hidden", "n"])

    example = ["x", "y", "hidden"]
    rows = (docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .mapInPandas(examples, "key long, x array<int>, y boolean, hidden boolean, n long")
            .dropDuplicates(["key", *example]).groupBy(*example).agg(F.sum("n").alias("n")).toPandas())
    nothing = SpanModel([], (2.0,) * len(KINDS))
    if not rows["y"].any():
        return nothing
    grouped = rows["x"].map(lambda x: (x[0], *x[2:6]))
    rows = rows[~(rows["hidden"] & grouped.isin(set(grouped[rows["y"]])))]
    x, y, n = np.array(rows["x"].tolist(), dtype=float), rows["y"].to_numpy(dtype=float), rows["n"].to_numpy()
    order = np.lexsort((rows["hidden"], y, *x.T))
    x, y, n = x[order], y[order], n[order]
    # Of all examples in this order, every fifth is held out.
    held = np.diff(-(-np.cumsum(n) // 5), prepend=0)
    fitted = n > held
    if not y[fitted].any():
        return nothing
    trees = boosting.fit(x[fitted], y[fitted], (n - held)[fitted])
    p = boosting.probability(trees, x)
    return SpanModel(trees, tuple(boosting.threshold(p[own], y[own], held[own], precision)
                                  for own in ((held > 0) & (x[:, 0] == kind) for kind in range(len(KINDS)))))


def find(model: SpanModel, text: str) -> tuple[list[Span], list[Span]]:
    """The checked spans, and all spans: those plus the selected proposals that overlap none of them."""
    known = checked_spans(text)
    if not model.trees or not (spans := proposals(text)):
        return known, known
    taken = bytearray(len(text))  # one for each character within a span, so that a check takes the same time in any text
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    p = boosting.probability(model.trees, features(text, spans))
    added = []
    for k in np.argsort(-p, kind="stable"):
        kind, start, end = spans[k]
        if p[k] >= model.thresholds[kind] and 1 not in taken[start:end]:
            added.append(spans[k])
            taken[start:end] = b"\1" * (end - start)
    return known, sorted(known + added)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def detect(model: SpanModel, text: Column) -> Column:
    """``struct<n_email, n_ip, n_card, n_phone, base_sha256, spans>`` of a text column.

    Counts and digest cover the checked spans, ``spans`` all of them as
    ``kind:start:end``, in code points. A null text counts as empty.
    """

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string")
    def of(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for value in batch:
            known, spans = find(model, value or "")
            rows.append((*(sum(s[0] == k for s in known) for k in range(len(KINDS))),
                         sha256(_listed(known).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return of(text)


def redact(model: SpanModel, text: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""

    def cleaned(value: str | None) -> str | None:
        if value is None:
            return None
        out, done = [], 0
        for start, end, kind in sorted((start, end, kind) for kind, start, end in find(model, value)[1]):
            if start >= done:
                out += [value[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join(out) + value[done:]

    @F.pandas_udf("string")
    def of(batch: pd.Series) -> pd.Series:
        return batch.map(cleaned)

    return of(text)
