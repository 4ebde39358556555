"""Nearest-centroid search and k-means steps for one sample or block of vectors."""

from __future__ import annotations

import numpy as np

from straypoint.kernels.metric import Metric

VALUES_PER_STEP = 1 << 22
MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 0.001


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest among many centroids, nearest first."""
    origin = centroids.mean(axis=1, keepdims=True)
    points = points - origin
    centroids = centroids - origin
    half_norms = (centroids * centroids).sum(axis=0) / 2
    n_batches = 1 + points.shape[1] * centroids.shape[1] // VALUES_PER_STEP
    nearest = []
    for batch in np.array_split(points, n_batches, axis=1):
        distance_keys = half_norms - batch.T @ centroids
        top_k = np.argpartition(distance_keys, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(distance_keys, top_k, axis=1).argsort(axis=1)
        nearest.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(nearest)


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    """Return a ``(centroids, points)`` matrix of squared distances. Intended for few centroids."""
    with np.errstate(over="ignore"):
        return np.array(
            [
                Metric().total(points - np.array(centroid)[:, None])
                for centroid in centroids
            ]
        )


def fit_centroids(sample: np.ndarray, n_clusters: int) -> list[list[float]]:
    """Fit up to ``n_clusters`` centroids deterministically with k-means++ and Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    centroids = sample[:, :1].T
    while (
        len(centroids) < n_clusters
        and (weights := squared_distances(sample, centroids).min(axis=0)).any()
    ):
        sampled_idx = (weights / rng.exponential(size=len(weights))).argmax()
        centroids = np.vstack([centroids, sample[:, sampled_idx]])

    labels = np.full(sample.shape[1], -1)
    for _ in range(MAX_ITERATIONS):
        previous_labels, labels = labels, squared_distances(sample, centroids).argmin(
            axis=0
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        if (
            not sizes.all()
            or (labels != previous_labels).mean() <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = np.array(
            [np.bincount(labels, feature) / sizes for feature in sample]
        ).T
    return centroids.tolist()
