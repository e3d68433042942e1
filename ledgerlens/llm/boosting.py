"""Gradient-boosted decision trees for two classes, in numpy, over features with few distinct values."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of equal depth: per inner node a feature and a limit, per leaf a value."""

    base: float
    features: np.ndarray  # tree x inner node
    limits: np.ndarray
    leaves: np.ndarray  # tree x leaf

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(features) and node.size and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3, smoothing: float = 2.0) -> Trees:
    """Fit to ``x`` of small unsigned integers (at most 31) and ``y`` of 0 and 1."""
    bins, width = 32, x.shape[1]
    share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(y), base)
    cells = x.astype(np.int64) + np.arange(width) * bins
    all_features, all_limits, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, bins)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (slope, weight)]
            (left, left_weight), (total, total_weight) = sums, (s[:, :, -1:] for s in sums)
            gain = left**2 / (left_weight + smoothing) + (total - left) ** 2 / (total_weight - left_weight + smoothing) - total**2 / (total_weight + smoothing)
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1).max(axis=1) > 1e-6
            features[first : first + count] = best // bins
            limits[first : first + count] = np.where(useful, best % bins, bins)
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
        leaf = node - (2**depth - 1)
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + smoothing)
        odds += values[leaf]
        all_features.append(features)
        all_limits.append(limits)
        all_leaves.append(values)
    return Trees(base, np.array(all_features), np.array(all_limits), np.array(all_leaves))
