"""Gradient-boosted trees in numpy: trained on a bounded sample, scored in batches inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Trees flattened into node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row of x."""
        node = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[row, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.bias + self.value[node].sum(axis=1)


def fit_forest(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
               bins: int = 64, ridge: float = 5.0) -> Forest:
    """Boosted trees for log loss on features x and 0/1 labels y.

    signs holds 1, -1 or 0 for each feature: the score never falls, never rises or moves freely as
    the feature grows.  A split that breaks this is not taken, and the values below a split on such
    a feature stay on their side of the middle between its two halves.  Without both classes the
    score is a constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    feature, threshold, left, right, value, roots = [], [], [], [], [], []
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)]
    margin = np.full(len(y), bias)

    def leaf(v: float) -> int:
        feature.append(0)
        threshold.append(np.inf)
        left.append(len(left))
        right.append(len(right))
        value.append(rate * v)
        return len(value) - 1

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], weight[rows]
        own = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        node = leaf(own)
        best = (1e-6, None)
        for f, (bin_of, cut) in enumerate(zip(binned, cuts)):
            if level == depth or not len(cut):
                continue
            gl = np.cumsum(np.bincount(bin_of[rows], g, len(cut) + 1))[:-1]
            hl = np.cumsum(np.bincount(bin_of[rows], h, len(cut) + 1))[:-1]
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = (np.clip(a / (b + ridge), low, high) for a, b in ((gl, hl), (gr, hr)))
            gain = sum(2 * v * a - v * v * (b + ridge) for v, a, b in ((vl, gl, hl), (vr, gr, hr)))
            gain -= 2 * own * g.sum() - own * own * (h.sum() + ridge)
            gain[(signs[f] * (vr - vl) < 0) | (hl < 1) | (hr < 1)] = 0
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (gain[at], (f, at, float(vl[at]), float(vr[at])))
        if best[1]:
            f, at, vl, vr = best[1]
            middle, goes_left = (vl + vr) / 2, binned[f][rows] <= at
            under = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
            over = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
            a, b = grow(rows[goes_left], level + 1, *under), grow(rows[~goes_left], level + 1, *over)
            feature[node], threshold[node], left[node], right[node] = f, cuts[f][at], a, b
        else:
            margin[rows] += rate * own
        return node

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = y - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    return Forest(np.array(feature, np.int32), np.array(threshold), np.array(left, np.int32), np.array(right, np.int32),
                  np.array(value), np.array(roots, np.int32), depth, bias)
