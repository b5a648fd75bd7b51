"""Gradient-boosted trees in numpy: histogram splits, monotonic constraints, flat node arrays for scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMOOTHING = 1.0


@dataclass
class TreeEnsemble:
    """Complete binary trees of one depth; node i of a tree has the children 2i+1 and 2i+2.

    ``feature`` and ``threshold`` have one row per tree and one column per inner node; a row goes left when its
    value is at most the threshold. ``leaf`` has the log-odds that a tree adds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row; all rows walk a tree together, one level at a time."""
        total = np.full(len(rows), self.bias)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return total


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 48,
    least_weight: float = 2.0,
) -> TreeEnsemble:
    """Fit log-odds of ``labels`` (0 or 1). ``monotone`` has 1, -1 or 0 for each feature: never falling, never rising, free.

    A split on a constrained feature is allowed only if its two sides are in order, and the middle between them
    bounds all later leaves of either side, so the whole tree keeps the order.
    """
    count, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)], 1)
    offset = np.arange(width) * bins
    direction = np.asarray(monotone)[None, :, None]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    score = np.full(count, bias)
    inner = 2**depth - 1
    out = TreeEnsemble(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), bias)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2**level
            cell = (node[:, None] * width * bins + offset + binned).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), nodes * width * bins).reshape(shape)
            h = np.bincount(cell, np.repeat(weight, width), nodes * width * bins).reshape(shape)
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            bound = (low[:, None, None], high[:, None, None])
            left = np.clip(left_g / (left_h + SMOOTHING), *bound)
            right = np.clip(right_g / (right_h + SMOOTHING), *bound)
            worth = lambda value, g, h: value * g - 0.5 * (h + SMOOTHING) * value**2
            gain = worth(left, left_g, left_h) + worth(right, right_g, right_h)
            gain -= worth(np.clip(all_g / (all_h + SMOOTHING), *bound), all_g, all_h)
            allowed = (left_h >= least_weight) & (right_h >= least_weight) & (direction * (right - left) >= 0)
            for f in range(width):
                allowed[:, f, len(edges[f]) :] = False
            gain = np.where(allowed, gain, 0).reshape(nodes, -1)
            best = gain.argmax(1)
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            goes_right = np.zeros(count, np.int64)
            for i in range(nodes):
                if gain[i, best[i]] <= 1e-9:
                    continue
                f, cut = divmod(int(best[i]), bins)
                out.feature[tree, nodes - 1 + i], out.threshold[tree, nodes - 1 + i] = f, edges[f][cut]
                goes_right |= (node == i) & (binned[:, f] > cut)
                if monotone[f]:
                    middle = (left[i, f, cut] + right[i, f, cut]) / 2
                    falls = monotone[f] < 0
                    (low if falls else high)[2 * i] = middle
                    (high if falls else low)[2 * i + 1] = middle
            node = 2 * node + goes_right
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
        out.leaf[tree] = rate * np.clip(g / (h + SMOOTHING), low, high)
        score += out.leaf[tree][node]
    return out
