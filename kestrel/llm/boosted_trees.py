"""Gradient-boosted trees in numpy: logistic loss, histogram splits, monotonic features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """All trees as flat node arrays of equal depth.  A node's children are 2i + 1 and
    2i + 2 within its tree; a node that was not split sends everything left."""

    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        index = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, least_weight: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Boost ``trees`` trees.  ``direction`` has +1 for a feature whose growth may only
    raise the result, -1 where it may only lower it and 0 where it is free.  Constrained
    splits are taken only if their leaves are in order, and what lies below is held on its
    side of the midpoint."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], 1) + np.arange(width) * BINS
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    model = BoostedTrees(depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), start)
    total = np.full(n, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            split = _best_split(bins[here], slope[here], curve[here], direction, low[i], high[i],
                                least_weight, ridge, [len(c) for c in cuts])
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            node[here] = 2 * i + 1
            if split is None:
                continue
            f, at, middle = split
            model.feature[tree, i], model.threshold[tree, i] = f, cuts[f][at]
            node[here] += bins[here, f] - f * BINS > at
            if direction[f]:
                up, down = (2, 1) if direction[f] > 0 else (1, 2)
                low[2 * i + up] = max(low[i], middle)
                high[2 * i + down] = min(high[i], middle)
        leaf = node - inner
        gained = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        model.value[tree] = rate * np.clip(gained, low[inner:], high[inner:])
        total += model.value[tree][leaf]
    return model


def _best_split(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, direction: np.ndarray, low: float,
                high: float, least_weight: float, ridge: float, n_cuts: list[int]
                ) -> tuple[int, int, float] | None:
    """(feature, cut, midpoint of the two values) with the largest gain, if any gains."""
    width = len(direction)
    flat = bins.ravel()
    g = np.bincount(flat, np.repeat(slope, width), width * BINS).reshape(width, BINS).cumsum(1)
    h = np.bincount(flat, np.repeat(curve, width), width * BINS).reshape(width, BINS).cumsum(1)
    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
    left = np.clip(g / (h + ridge), low, high)
    right = np.clip(rest_g / (rest_h + ridge), low, high)
    gain = (g * left - (h + ridge) * left ** 2 / 2 + rest_g * right - (rest_h + ridge) * right ** 2 / 2)
    whole = np.clip(g[:, -1:] / (h[:, -1:] + ridge), low, high)
    gain -= g[:, -1:] * whole - (h[:, -1:] + ridge) * whole ** 2 / 2
    allowed = (h >= least_weight) & (rest_h >= least_weight) & ((right - left) * direction[:, None] >= 0)
    allowed &= np.arange(BINS) < np.array(n_cuts)[:, None]
    gain = np.where(allowed, gain, -np.inf)
    f, at = np.unravel_index(int(gain.argmax()), gain.shape)
    return (int(f), int(at), (left[f, at] + right[f, at]) / 2) if gain[f, at] > 1e-6 else None
