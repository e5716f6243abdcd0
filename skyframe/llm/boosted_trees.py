"""Gradient-boosted trees on a bounded sample, kept as flat node arrays.

Every tree is a full binary tree of one depth, so its nodes lie in arrays and
all rows step down all levels together. A feature can be made monotone: the
score then never rises with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf; rows above the threshold go right."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)] if len(x) else 0
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2) -> Trees:
    """Fit log-loss trees; the score never rises with the features listed in ``falling``.

    Of a split on such a feature, the left side must score at least as high as
    the right one, and both sides' descendants keep to their side of the middle.
    Without rows of both classes the score is constant.
    """
    inner = 2**depth - 1
    share = np.clip(y.mean() if len(y) else 1.0, 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    features, thresholds, values, score = [], [], [], np.full(len(x), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            best = 1e-6
            for f, cuts in enumerate(edges):
                g = np.cumsum(np.bincount(binned[here, f], gradient[here], len(cuts) + 1))
                h = np.cumsum(np.bincount(binned[here, f], hessian[here], len(cuts) + 1))
                left = np.clip(g[:-1] / (h[:-1] + 1), low[at], high[at])
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1), low[at], high[at])
                whole = np.clip(g[-1] / (h[-1] + 1), low[at], high[at])
                fit = lambda v, g, h: g * v - (h + 1) * v**2 / 2
                gain = fit(left, g[:-1], h[:-1]) + fit(right, g[-1] - g[:-1], h[-1] - h[:-1]) - fit(whole, g[-1], h[-1])
                if f in falling:
                    gain[left < right] = 0
                if len(gain) and gain.max() > best:
                    cut = int(gain.argmax())
                    best, feature[at], threshold[at] = gain[cut], f, cuts[cut]
                    middle = (left[cut] + right[cut]) / 2
                    low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
                    if f in falling:
                        low[2 * at + 1], high[2 * at + 2] = middle, middle
            node[here] = 2 * at + 1 + (x[here, feature[at]] > threshold[at])
        leaf = node - inner
        value = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + 1)
        value = rate * np.clip(value, low[inner:], high[inner:])
        score += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(base, np.array(features), np.array(thresholds), np.array(values))
