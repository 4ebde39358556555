"""Density stages within one tile, with each point weighted by its duplicate count."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from straypoint.kernels.lean_lists import CompactNeighborLists
from straypoint.kernels.nearest import NeighborLists


def compute_weighted_densities(
    neighbors: NeighborLists | CompactNeighborLists,
    duplicate_counts: np.ndarray,
    exposure,
    k: int,
    ties: str,
    eps: float,
) -> dict[str, np.ndarray]:
    """Weighted :func:`compute_resolved_densities`, with no tolerance and with ``n_neighbors``."""
    k_distance, n_neighbors = np.zeros((2, len(duplicate_counts)))
    for rows, src, _, dist, weight in _weighted_edges(
        neighbors, duplicate_counts, k, ties
    ):
        np.maximum.at(k_distance[rows], src, dist)
        n_neighbors[rows] = np.bincount(src, weight, rows.stop - rows.start)
    k_distance[(exposure > 0) | (n_neighbors == 0)] = np.nan

    def compute_neighbor_mean(values: np.ndarray, term_fn: Callable) -> np.ndarray:
        totals = np.empty(len(duplicate_counts))
        for rows, src, neighbor_idx, dist, weight in _weighted_edges(
            neighbors, duplicate_counts, k, ties
        ):
            terms = weight * term_fn(dist, values[neighbor_idx])
            totals[rows] = np.bincount(src, terms, rows.stop - rows.start)
        return np.where(np.isnan(values), np.nan, totals / n_neighbors)

    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        lrd = 1 / (eps + compute_neighbor_mean(k_distance, np.maximum))
        neighbor_lrd = compute_neighbor_mean(
            lrd, lambda _, neighbor_values: neighbor_values
        )
    return dict(
        k_distance=k_distance,
        lrd=lrd,
        neighbor_lrd=neighbor_lrd,
        n_neighbors=n_neighbors,
    )


def _weighted_edges(
    neighbors, duplicate_counts: np.ndarray, k: int, ties: str
) -> Iterator[tuple]:
    """Yield edge batches as (row slice, source row in batch, neighbour index, distance, weight).

    A point's own duplicates are included as a self-edge.
    """
    for rows, batch in neighbors.parts():
        local_idx = np.arange(len(batch.counts))
        offsets = np.cumsum(batch.counts) - batch.counts
        neighbor_idx = np.insert(batch.positions, offsets, rows.start + local_idx)
        dist = np.insert(batch.distances, offsets, 0.0)
        src, offsets, weight = (
            local_idx.repeat(batch.counts + 1),
            offsets + local_idx,
            duplicate_counts[neighbor_idx],
        )
        weight[offsets] -= 1
        preceding_weight = np.cumsum(weight) - weight
        preceding_weight -= preceding_weight[offsets][src]
        is_new_distance = np.append(True, dist[1:] != dist[:-1])
        is_new_distance[offsets] = True
        dense_rank = np.cumsum(is_new_distance) - 1
        if ties == "first":
            weight = np.minimum(weight, k - preceding_weight)
        elif ties == "include":
            weight *= preceding_weight[is_new_distance][dense_rank] < k
        else:
            has_duplicate = np.bincount(src, weight * (dist == 0)) > 0
            weight *= dense_rank - dense_rank[offsets][src] + has_duplicate[src] <= k
        yield rows, *(
            values[weight > 0] for values in (src, neighbor_idx, dist, weight)
        )
