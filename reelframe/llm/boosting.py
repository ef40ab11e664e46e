"""Gradient-boosted trees on numpy arrays, small enough to be sent to tasks."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS, LEAST = 4, 40, 0.2, 24, 1.0

Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grow(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A complete tree of ``DEPTH`` levels (features, thresholds, leaf values) and each row's leaf value."""
    feature, threshold = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
    node = np.zeros(len(slope), np.int64)
    for level in range(DEPTH):
        for at in range(2**level - 1, 2 ** (level + 1) - 1):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            g, h = slope[rows].sum(), curve[rows].sum()
            for f in range(binned.shape[1]):
                left_g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))[: len(edges[f])]
                left_h = np.cumsum(np.bincount(binned[rows, f], curve[rows], BINS))[: len(edges[f])]
                gain = left_g**2 / (left_h + LEAST) + (g - left_g) ** 2 / (h - left_h + LEAST) - g**2 / (h + LEAST)
                if len(gain) and gain.max() > best:
                    best, feature[at], threshold[at] = gain.max(), f, edges[f][gain.argmax()]
            right = binned[rows, feature[at]] > np.searchsorted(edges[feature[at]], threshold[at])
            node[rows] = 2 * at + 1 + right
    leaf = node - (2**DEPTH - 1)
    value = -RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + LEAST)
    return (feature, threshold, value), value[leaf]


def fit(x: np.ndarray, y: np.ndarray) -> list[Tree]:
    """Trees whose summed values are the log odds that ``y`` is 1."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1], method="lower")) for column in x.T]
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T)])
    total, trees = np.zeros(len(y)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        tree, step = _grow(binned, edges, chance - y, chance * (1 - chance))
        trees.append(tree)
        total += step
    return trees


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """The log odds of each row of ``x``; every row walks down all trees at once."""
    feature, threshold, value = (np.array(part) for part in zip(*trees))
    tree, row = np.arange(len(trees)), np.arange(len(x))[:, None]
    node = np.zeros((len(x), len(trees)), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[row, feature[tree, node]] > threshold[tree, node])
    return value[tree, node - (2**DEPTH - 1)].sum(axis=1)
