"""Tile-local filters that prune the neighbour list entries a job does not need."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

from straypoint.kernels.nearest import NeighborLists

# Takes a tile's neighbour lists, ids and density stages. Unresolved stage values are NaN.
TrimFunction = Callable[
    [NeighborLists, np.ndarray, Mapping[str, np.ndarray]], NeighborLists
]


def possible_outliers(
    found: NeighborLists,
    ids: np.ndarray,
    stages: Mapping[str, np.ndarray],
    above: float,
) -> NeighborLists:
    """Keep only the lists of points whose score is unresolved or exceeds the ``above`` threshold."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        is_inlier = stages["neighbor_lrd"] / stages["lrd"] <= above
    return found.first(found.counts * ~is_inlier)


def possible_parents(
    found: NeighborLists, ids: np.ndarray, stages: Mapping[str, np.ndarray]
) -> NeighborLists:
    """Prune each resolved list to its first denser neighbour and any unresolved ones before it."""
    k_distance = stages["k_distance"]
    pruned_chunks = []
    for rows, chunk in found.parts():
        neighbor_rows = chunk.positions.reshape(len(chunk.counts), -1)
        query_k_dist = k_distance[rows, None]
        neighbor_k_dist = k_distance[neighbor_rows]
        is_denser = (neighbor_k_dist < query_k_dist) | (
            neighbor_k_dist == query_k_dist
        ) & (ids[neighbor_rows] < ids[rows, None])
        keep = (is_denser | np.isnan(neighbor_k_dist)) & (
            is_denser.cumsum(axis=1) == is_denser
        )
        keep |= np.isnan(query_k_dist)
        pruned_chunks.append(
            (neighbor_rows[keep], chunk.distances[keep.ravel()], keep.sum(axis=1))
        )
    return NeighborLists(*map(np.concatenate, zip(*pruned_chunks)))
