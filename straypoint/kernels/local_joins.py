"""One NN-descent iteration over a tile's points and their adjacent points in the graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from straypoint.kernels.columns import (
    flatten_list_column,
    split_queries_and_points,
    vectors,
)
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.kernels.shortlists import TopKBuffer

VALUES_PER_STEP = 1 << 19


def find_improving_edges(tile: pa.Table, k: int) -> pa.Table:
    """Return ``id, neighbor_id, dist`` for up to ``k`` new edges that improve each point's list.

    The query rows are the tile's own points, each with its neighborhood's ids in ``circle``.
    Queries are compared pairwise, as are the members of each neighborhood. The non-query rows hold
    the data for all referenced points.
    """
    queries, points = split_queries_and_points(tile.sort_by("id"))
    ids = points["id"].to_numpy()
    coords = vectors(points["features"])
    radius = points["radius"].to_numpy()
    n_points = len(points)
    query_idx = np.searchsorted(ids, queries["id"])
    neighbors = find_nearest(
        coords[:, query_idx],
        coords[:, query_idx],
        query_idx,
        k,
        NeighborRule(),
        query_idx,
        radius[query_idx],
    )
    pairs = [
        query_idx.repeat(neighbors.counts) * n_points + query_idx[neighbors.positions]
    ]

    adjacent_ids, sizes = flatten_list_column(queries["circle"])
    neighborhoods = np.repeat(query_idx[:, None], sizes.max(), axis=1)
    neighborhoods[np.arange(sizes.max()) < sizes[:, None]] = np.searchsorted(
        ids, adjacent_ids
    )
    with np.errstate(over="ignore", invalid="ignore"):
        pairs += _find_candidate_pairs(
            np.ascontiguousarray(coords.T), neighborhoods, radius
        )
        neighbor_ids, counts = flatten_list_column(points["neighbor_ids"])
        existing_pairs = np.arange(n_points).repeat(
            counts
        ) * n_points + np.searchsorted(ids, neighbor_ids)
        pairs = _distinct(np.concatenate(pairs))
        pairs = pairs[
            ~np.isin(
                pairs,
                existing_pairs[np.isin(neighbor_ids, ids)],
                assume_unique=True,
                kind="sort",
            )
        ]
        top_k = TopKBuffer(coords, coords, k, Metric(), radius)
        top_k.offer(*np.divmod(pairs, n_points))
    neighbors = top_k.cut()
    columns = [
        ids.repeat(neighbors.counts),
        ids[neighbors.positions],
        neighbors.distances,
    ]
    return pa.table(columns, ["id", "neighbor_id", "dist"])


def _find_candidate_pairs(
    points: np.ndarray, neighborhoods: np.ndarray, radius: np.ndarray
) -> list[np.ndarray]:
    """Return pairs ``(i, j)`` from the same neighborhood that may be within ``radius[i]``.

    Each pair is encoded as ``i * len(points) + j``.
    """
    limit, pairs = Metric().total_limit(radius), []
    batch_size = max(
        VALUES_PER_STEP // max(neighborhoods.shape[1] * points.shape[1], 1), 1
    )
    for batch in (
        np.split(neighborhoods, range(batch_size, len(neighborhoods), batch_size))
        if neighborhoods.size
        else []
    ):
        offsets = points[batch] - points[batch[:, :1]]
        sq_norms = np.einsum("pmd,pmd->pm", offsets, offsets) * (1 - 1e-12)
        lower_bounds = (
            sq_norms[:, :, None]
            + sq_norms[:, None]
            - 2 * offsets @ offsets.swapaxes(1, 2)
        )
        is_pruned = (lower_bounds > limit[batch][:, :, None]) | (
            batch[:, :, None] == batch[:, None]
        )
        pairs.append(
            _distinct((batch[:, :, None] * len(points) + batch[:, None])[~is_pruned])
        )
    return pairs


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
