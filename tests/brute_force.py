"""Brute-force reference implementations for testing the distributed operators."""

from __future__ import annotations

import numpy as np


def distance_matrix(queries, points, metric: str = "euclidean") -> np.ndarray:
    offsets = (
        np.asarray(queries, float)[:, None, :] - np.asarray(points, float)[None, :, :]
    )
    with np.errstate(over="ignore"):
        if metric == "manhattan":
            return np.abs(offsets).cumsum(axis=2)[:, :, -1]
        return np.sqrt(np.square(offsets).cumsum(axis=2)[:, :, -1])


def find_neighbors(
    distances: np.ndarray, k: int, ties: str = "first", skip_self: bool = True
):
    """Return each row's neighbor IDs (column indices), nearest first."""
    neighborhoods = []
    for row_index, row in enumerate(distances):
        order = np.argsort(row, kind="stable")
        order = order[order != row_index] if skip_self else order
        if ties == "first" or not len(order):
            neighborhoods.append(order[:k])
        else:
            k_distance = (np.unique(row[order]) if ties == "distinct" else row[order])[
                :k
            ][-1]
            neighborhoods.append(order[row[order] <= k_distance])
    return neighborhoods


def lof(points, k: int, eps: float = 0.0, ties: str = "first") -> np.ndarray:
    distances = distance_matrix(points, points)
    neighborhoods = find_neighbors(distances, k, ties)
    k_distance = np.array(
        [row[neighbors].max() for row, neighbors in zip(distances, neighborhoods)]
    )
    mean_reach_dist = [
        np.maximum(row[neighbors], k_distance[neighbors]).mean()
        for row, neighbors in zip(distances, neighborhoods)
    ]
    with np.errstate(divide="ignore", invalid="ignore"):
        lrd = 1 / (eps + np.array(mean_reach_dist))
        return np.array([lrd[neighbors].mean() for neighbors in neighborhoods]) / lrd


def compute_online_lof(points: np.ndarray, k: int, eps: float) -> np.ndarray:
    """Compute each point's LOF using only itself and earlier points. The first score is NaN."""
    distances = distance_matrix(points, points)
    scores = np.full(len(points), np.nan)
    np.fill_diagonal(distances, np.inf)
    knn_distances = np.full((len(points), k), np.inf)
    for i in range(1, len(points)):
        affected_ids = np.flatnonzero(distances[i, :i] < knn_distances[:i, -1])
        knn_distances[affected_ids, -1], knn_distances[i, :i] = (
            distances[i, affected_ids],
            np.sort(distances[i, :i])[:k],
        )
        knn_distances[affected_ids], n_neighbors = np.sort(
            knn_distances[affected_ids]
        ), min(k, i)
        rows = distances[[*np.argsort(distances[i, :i])[:n_neighbors], i], : i + 1]
        neighbors = np.argpartition(rows, n_neighbors - 1)[:, :n_neighbors]
        mean_reach_dist = eps + np.maximum(
            np.take_along_axis(rows, neighbors, 1),
            knn_distances[neighbors, n_neighbors - 1],
        ).mean(1)
        scores[i] = (mean_reach_dist[-1] / mean_reach_dist[:-1]).mean()
    return scores


def remove_outliers_iteratively(
    points: np.ndarray, k: int, max_passes: int, eps: float
):
    """Repeatedly remove points with LOF > 1.5; return each point's removal pass and last score."""
    removal_pass = [None] * len(points)
    last_lof = np.zeros(len(points))
    remaining = np.arange(len(points))
    for pass_no in range(1, max_passes + 1):
        last_lof[remaining] = lof(points[remaining], k, eps)
        is_outlier = last_lof[remaining].round(9) > 1.5
        for point_id in remaining[is_outlier]:
            removal_pass[point_id] = pass_no
        remaining = remaining[~is_outlier]
    return removal_pass, last_lof


def connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
