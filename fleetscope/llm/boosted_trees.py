"""Gradient-boosted trees for two classes, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """All trees in five arrays: at a leaf both children are the node itself, so scoring needs no branches."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of statistics."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[row, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.bias - self.value[node].sum(axis=1)))


def fit_boosted_trees(
    rows: np.ndarray,
    positive: np.ndarray,
    directions: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smallest_leaf: int = 10,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss by Newton steps over binned statistics.

    ``directions`` holds +1 where the probability must not fall as a statistic rises, -1 where it
    must not rise, 0 where either may happen. A split that breaks this is not taken, and each
    child keeps to its side of the split's midpoint, so the whole sum of trees is monotonic.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    share = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    score = np.full(len(rows), bias)
    nodes: list[list[float]] = []
    roots = []

    def grow(members: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[members].sum(), hessian[members].sum()
        at = len(nodes)
        value = float(np.clip(-g / (h + penalty), low, high))
        nodes.append([0, np.inf, at, at, rate * value])
        best = None
        for f in range(rows.shape[1]) if level < depth else ():
            size = len(cuts[f]) + 1
            column = binned[members, f]
            gl, hl, nl = (np.bincount(column, w, size).cumsum()[:-1] for w in (gradient[members], hessian[members], None))
            lv, rv = (np.clip(-x / (y + penalty), low, high) for x, y in ((gl, hl), (g - gl, h - hl)))
            gain = gl**2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g**2 / (h + penalty)
            fits = (nl >= smallest_leaf) & (len(members) - nl >= smallest_leaf) & (directions[f] * (rv - lv) >= 0)
            gain = np.where(fits, gain, -np.inf)
            if len(gain) and gain.max() > max(1e-6, best[0] if best else 0):
                cut = int(gain.argmax())
                best = (gain[cut], f, cut, (lv[cut] + rv[cut]) / 2)
        if best:
            _, f, cut, middle = best
            goes_left = binned[members, f] <= cut
            bounds = [(low, high), (low, high)]
            if directions[f]:
                bounds = [(low, middle), (middle, high)][:: int(directions[f])]
            left = grow(members[goes_left], gradient, hessian, level + 1, *bounds[0])
            right = grow(members[~goes_left], gradient, hessian, level + 1, *bounds[1])
            nodes[at][:4] = [f, cuts[f][cut], left, right]
        else:
            score[members] += rate * value
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(rows)), chance - positive, chance * (1 - chance), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes, strict=True))
    return BoostedTrees(*(x.astype(np.int64) if i in (0, 2, 3) else x for i, x in enumerate((feature, threshold, left, right, value))), np.array(roots), depth, bias)
