"""A small gradient-boosted tree classifier for spans, fitted on distinct examples with their numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf holds ``value``; a split sends rows with ``feature <= cut`` to ``low``."""

    value: float = 0.0
    feature: int = -1
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.cut, self.low.predict(x), self.high.predict(x))


def _cuts(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Up to 16 values that split the rows evenly, where ``values[k]`` stands in ``n[k]`` of them."""
    order = np.argsort(values, kind="stable")
    ends = np.cumsum(n[order])
    places = np.floor(np.linspace(0, 1, 17)[:-1] * (ends[-1] - 1))
    return np.unique(values[order][np.searchsorted(ends, places, side="right")])


def _grow(x: np.ndarray, n: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int) -> Tree:
    """The tree that lowers the second-order loss most, split by split."""
    leaf = Tree(value=float(gradient.sum() / (hessian.sum() + 1.0)))
    best = (1e-6, None, None)
    whole = gradient.sum() ** 2 / (hessian.sum() + 1.0)
    for feature in range(x.shape[1] if depth else 0):
        for cut in _cuts(x[:, feature], n):
            low = x[:, feature] <= cut
            if low.all():
                continue
            g, h = gradient[low].sum(), hessian[low].sum()
            gain = g * g / (h + 1.0) + (gradient.sum() - g) ** 2 / (hessian.sum() - h + 1.0) - whole
            if gain > best[0]:
                best = (gain, feature, cut)
    _, feature, cut = best
    if feature is None:
        return leaf
    low = x[:, feature] <= cut
    return Tree(feature=feature, cut=float(cut), low=_grow(x[low], n[low], gradient[low], hessian[low], depth - 1),
                high=_grow(x[~low], n[~low], gradient[~low], hessian[~low], depth - 1))


def fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 25, depth: int = 3, rate: float = 0.4) -> list[Tree]:
    """Trees whose summed output is the log-odds of ``y``; row ``k`` stands for ``n[k]`` equal ones."""
    trees: list[Tree] = []
    score = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, n, rate * n * (y - p), n * p * (1 - p), depth)
        score += tree.predict(x)
        trees.append(tree)
    return trees


def probability(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum((tree.predict(x) for tree in trees), np.zeros(len(x)))))


def threshold(p: np.ndarray, y: np.ndarray, n: np.ndarray, precision: float) -> float:
    """The lowest probability from which on at least ``precision`` of the rows are positive; above 1 if none is.

    Row ``k`` stands for ``n[k]`` equal ones, at least one.
    """
    order = np.argsort(-p, kind="stable")
    share = np.cumsum((n * y)[order]) / np.cumsum(n[order])
    last = np.append(p[order][1:] < p[order][:-1], True) if len(p) else np.zeros(0, dtype=bool)
    good = np.flatnonzero((share >= precision) & last)
    return float(p[order][good[-1]]) if len(good) else 2.0
