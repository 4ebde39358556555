"""Nearest-neighbour search for queries with missing coordinates (Bentley, CACM 1975)."""

from __future__ import annotations

import numpy as np

from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborLists, compact_blocks
from straypoint.kernels.shortlists import TopKBuffer

BOX_POINTS = 64
PAIRS_PER_BATCH = 1 << 22


def find_nearest_on_known_axes(
    queries, points, point_ids, k, metric: Metric, radius
) -> NeighborLists:
    """Find each query's ``k`` nearest points within its ``radius``, ignoring its NaN axes.

    All queries share one set of bounding boxes, since the distance to a box is measured only along
    the known axes. Each query scans boxes nearest first, doubling the number per iteration, until
    the next box cannot improve its result. Ties are broken by lowest id, so among many equidistant
    boxes only those with the lowest ids are scanned.
    """
    if not len(k) or not len(point_ids):
        return NeighborLists(
            np.zeros(0, np.int64), np.zeros(0), np.zeros(len(k), np.int64)
        )
    if len(queries) != len(points):
        raise ValueError("queries must have as many features as the points")
    id_order = np.argsort(point_ids)
    radius = np.broadcast_to(radius, len(k))
    points = np.asfortranarray(points[:, id_order])
    boxes = np.sort(compact_blocks(points, BOX_POINTS), axis=1)
    boxes = boxes[np.argsort(boxes[:, 0])]
    box_coords = points.take(boxes[None], axis=1, mode="wrap")
    bounds = (box_coords.min(axis=3), box_coords.max(axis=3))
    results = []

    batch_size = max(PAIRS_PER_BATCH // (len(boxes) * max(len(points), BOX_POINTS)), 1)
    with np.errstate(over="ignore"):
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(k), batch_size)
        ):
            query_coords = queries[:, batch, None]
            top_k = TopKBuffer(
                queries[:, batch], points, k[batch], metric, radius[batch]
            )
            gaps = metric.gap(query_coords, query_coords, *bounds)
            results.append(_search_boxes(top_k, gaps, boxes, len(id_order)))
    positions, distances, counts = map(np.concatenate, zip(*results))
    return NeighborLists(id_order[positions], distances, counts)


def _search_boxes(
    top_k: TopKBuffer, gaps: np.ndarray, boxes: np.ndarray, n_points: int
) -> NeighborLists:
    order = np.argsort(gaps, axis=1, kind="stable")
    rows = np.arange(len(gaps))
    n_scanned = 0
    while n_scanned < len(boxes) and len(rows):
        next_boxes = order[rows, n_scanned]
        rows = rows[
            top_k.would_take(rows, gaps[rows, next_boxes], boxes[next_boxes, 0])
        ]
        positions = boxes[order[rows, n_scanned : 2 * n_scanned + 1]]
        is_valid = positions < n_points
        top_k.offer(rows.repeat(is_valid.sum(axis=(1, 2))), positions[is_valid])
        neighbors = top_k.cut()
        n_scanned = 2 * n_scanned + 1
    return neighbors
