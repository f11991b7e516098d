"""Small gradient-boosted decision trees for yes-or-no questions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees of equal depth: split feature, threshold and leaf value."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32) -> Trees:
    """Newton boosting on log loss; candidate thresholds are quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    feature, threshold = np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf)
    leaf, score = np.zeros((trees, 2**depth)), np.zeros(len(y))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            choice = [(0, np.inf, bins)] * width
            for f, column in enumerate(binned):
                cell = node * bins + column
                g, h = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), axis=1) for w in (slope, curve))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[:, len(cuts[f]) :] = 0
                at = gain.argmax(axis=1)
                for i in np.flatnonzero(gain[np.arange(width), at] > best).tolist():
                    best[i], choice[i] = gain[i, at[i]], (f, cuts[f][at[i]], at[i])
            feature[t, first : first + width] = [c[0] for c in choice]
            threshold[t, first : first + width] = [c[1] for c in choice]
            split = np.array([(c[0], c[2]) for c in choice])[node]
            node = 2 * node + (binned[split[:, 0], np.arange(len(y))] > split[:, 1])
        leaf[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + 1)
        score += leaf[t][node]
    return Trees(feature, threshold, leaf)


def log_odds(model: Trees, x: np.ndarray) -> np.ndarray:
    """Log odds of "yes" for each row of ``x``."""
    score, rows = np.zeros(len(x)), np.arange(len(x))
    depth = model.leaf.shape[1].bit_length() - 1
    for feature, threshold, leaf in zip(*model):
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            at = node + 2**level - 1
            node = 2 * node + (x[rows, feature[at]] > threshold[at])
        score += leaf[node]
    return score
