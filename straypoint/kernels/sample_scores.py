"""Local outlier factors for a sample of a tile's points, searching only the neighbourhoods needed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from straypoint.kernels.columns import vectors
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.kernels.reach import HomeCell


def compute_resolved_scores(
    tile: pa.Table, cell_map: Broadcast | None, k: int, eps: float
) -> pa.Table:
    """Return ``id, lof`` for rows marked ``is_drawn``, omitting scores another tile could change."""
    ids = tile["id"].to_numpy()
    coords = vectors(tile["features"])
    home_cell = HomeCell.of(cell_map, tile, tile)
    sampled_rows = np.flatnonzero(tile["is_drawn"].to_numpy())
    if home_cell.is_part or len(ids) <= k or not len(sampled_rows):
        return pa.table({"id": ids[:0], "lof": np.zeros(0)})
    # NaN marks an unresolved value and propagates to everything that depends on it.
    k_distance, lrd = np.full((2, len(ids)), np.nan)
    hops = []
    rows = sampled_rows
    is_searched = np.zeros(len(ids), bool)
    while len(hops) < 3 and len(rows):
        neighbors = find_nearest(
            coords[:, rows], coords, ids, k, NeighborRule(), ids[rows]
        )
        neighbor_rows, distances = (
            neighbors.positions.reshape(-1, k).T,
            neighbors.distances.reshape(-1, k).T,
        )
        exposure = home_cell.reach(
            coords[:, rows], neighbors.counts, distances[-1], NeighborRule()
        ).exposure
        k_distance[rows], is_searched[rows] = (
            np.where(exposure > 0, np.nan, distances[-1]),
            True,
        )
        hops.append((rows, neighbor_rows, distances))
        is_neighbor = np.zeros(len(ids), bool)
        is_neighbor[neighbors.positions] = True
        rows = np.flatnonzero(is_neighbor & ~is_searched)

    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        for rows, neighbor_rows, distances in hops[:2]:
            reach_dist_sum = sum(
                np.maximum(dist, k_distance[idx])
                for idx, dist in zip(neighbor_rows, distances)
            )
            lrd[rows] = np.where(
                np.isnan(k_distance[rows]), np.nan, 1 / (eps + reach_dist_sum / k)
            )
        lof = sum(lrd[idx] for idx in hops[0][1]) / k / lrd[sampled_rows]
    return pa.table({"id": ids[sampled_rows], "lof": lof}).filter(~np.isnan(lof))
