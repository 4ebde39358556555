"""Fit all trees of an isolation forest level by level, and compute path lengths for vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PATHS_PER_BATCH = 1 << 16


class IsolationTrees(NamedTuple):
    """Complete binary trees, one per row, where node n has children 2n + 1 and 2n + 2.

    A value below a node's ``cut`` on its ``axis`` goes left. An unsplit node has an infinite
    threshold, and its ``path`` length is stored at its leftmost descendant on the last level.
    """

    axis: np.ndarray
    cut: np.ndarray
    path: np.ndarray

    def mean_paths(self, coords: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.axis.shape
        rows = np.ascontiguousarray(coords.T)
        tree_offsets = n_internal * np.arange(n_trees)
        means = []
        for batch in np.array_split(rows, len(rows) * n_trees // PATHS_PER_BATCH + 1):
            nodes = np.zeros((len(batch), n_trees), np.int64)
            for _ in range(n_internal.bit_length()):
                values = np.take_along_axis(
                    batch, self.axis.take(tree_offsets + nodes), axis=1
                )
                nodes = 2 * nodes + 1 + (values >= self.cut.take(tree_offsets + nodes))
            means.append(self.path[np.arange(n_trees), nodes - n_internal].mean(axis=1))
        return np.concatenate(means)


def average_path_lengths(max_samples: int) -> np.ndarray:
    """Return the expected isolation tree path length for sample sizes 0 to ``max_samples``."""
    return np.append([0, 0], 2 * np.cumsum(1 / np.arange(2, max_samples + 1)))


def fit_trees(
    points: np.ndarray, n_trees: int, sample_size: int, max_depth: int, seed: int
) -> IsolationTrees:
    """Fit each tree on its own subsample of ``points``, splitting randomly on non-constant axes."""
    rng = np.random.default_rng(seed)
    sampled_idx = [
        rng.choice(points.shape[1], sample_size, replace=False) for _ in range(n_trees)
    ]
    values, node = points[:, np.concatenate(sampled_idx)], np.arange(n_trees).repeat(
        sample_size
    )
    n_splits = np.zeros(len(node))
    axes = []
    thresholds = []
    for level in range(max_depth):
        order = np.argsort(node, kind="stable")
        values, node, n_splits = values[:, order], node[order], n_splits[order]
        nonempty_nodes, starts = np.unique(node, return_index=True)
        low, high = (
            ufunc.reduceat(values, starts, axis=1) for ufunc in (np.minimum, np.maximum)
        )
        split_axis = np.where(high > low, rng.random(low.shape), -1).argmax(axis=0)
        low, high = (
            bound[split_axis, np.arange(len(nonempty_nodes))] for bound in (low, high)
        )
        fraction = rng.random(len(nonempty_nodes))
        split_value = np.clip(
            low * (1 - fraction) + high * fraction, np.nextafter(low, np.inf), high
        )

        axis = np.zeros(n_trees << level, np.int32)
        threshold = np.full(n_trees << level, np.inf)
        axis[nonempty_nodes], threshold[nonempty_nodes] = split_axis, np.where(
            high > low, split_value, np.inf
        )
        n_splits += threshold[node] < np.inf
        node = 2 * node + (values[axis[node], np.arange(len(node))] >= threshold[node])
        axes.append(axis.reshape(n_trees, -1))
        thresholds.append(threshold.reshape(n_trees, -1))
    path_lengths = average_path_lengths(sample_size)[
        np.bincount(node, minlength=n_trees << max_depth)
    ]
    path_lengths[node] += n_splits
    return IsolationTrees(
        np.hstack(axes), np.hstack(thresholds), path_lengths.reshape(n_trees, -1)
    )
