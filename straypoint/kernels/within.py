"""Fixed-radius aggregation over the points in a single task."""

from __future__ import annotations

import numpy as np

from straypoint.kernels.metric import Metric

LEAF_POINTS = 64


def sum_within_radius(
    queries, points, values, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the ``values`` of the points strictly within ``radius`` of each query.

    Also returns each query's lowest matching point index, or the number of points if none match.
    Points are split recursively as in a k-d tree, and a node entirely inside or outside a query's
    radius is aggregated or pruned without computing per-point distances.
    """
    metric = Metric()
    n_queries = queries.shape[1]
    n_points = len(values)
    totals = np.zeros((n_queries, values.shape[1]), np.int64)
    first_match = np.full(n_queries, n_points)
    stack = (
        [(np.arange(n_queries), np.arange(n_points))] if n_queries and n_points else []
    )
    with np.errstate(over="ignore"):
        while stack:
            query_rows, point_rows = stack.pop()
            query_coords, point_coords = queries[:, query_rows], points[:, point_rows]
            if len(point_rows) <= LEAF_POINTS:
                deltas = (p - q[:, None] for p, q in zip(point_coords, query_coords))
                in_radius = metric.distance(metric.total(deltas)) < radius
                totals[query_rows] += in_radius @ values[point_rows]
                first_in_leaf = np.where(in_radius, point_rows, n_points).min(axis=1)
                first_match[query_rows] = np.minimum(
                    first_match[query_rows], first_in_leaf
                )
                continue
            bbox = point_coords.min(axis=1, keepdims=True), point_coords.max(
                axis=1, keepdims=True
            )
            covers_bbox = metric.span(query_coords, *bbox) < radius
            totals[query_rows[covers_bbox]] += values[point_rows].sum(axis=0)
            first_match[query_rows[covers_bbox]] = np.minimum(
                first_match[query_rows[covers_bbox]], point_rows.min()
            )
            query_rows = query_rows[
                ~covers_bbox & (metric.gap(query_coords, query_coords, *bbox) < radius)
            ]
            if len(query_rows):
                sorted_by_widest_axis = point_rows[
                    np.argsort(point_coords[(bbox[1] - bbox[0]).argmax()])
                ]
                stack += [
                    (query_rows, half)
                    for half in np.array_split(sorted_by_widest_axis, 2)
                ]
    return totals, first_match
