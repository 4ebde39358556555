"""Candidate search in 1D, where a query's neighbors are a contiguous window of sorted points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from straypoint.kernels.metric import Metric

ENTRIES_PER_BATCH = 1 << 15
# Duplicates at both ends may extend a window up to this multiple of the required point count.
MAX_RUN_LENGTH = 3


def find_candidates_1d(
    queries: np.ndarray, points: np.ndarray, k: int, metric: Metric
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query rows and sorted candidate indices that include their neighbors.

    Queries whose window is too long are skipped. Requires a squared metric and at least ``k``
    points.
    """
    order = np.argsort(points).astype(np.int32)
    sorted_points = points[order]
    query_order = np.argsort(queries)
    midpoints = (sorted_points[:-k] + sorted_points[k:]) / 2
    for rows in np.array_split(query_order, 1 + len(queries) * k // ENTRIES_PER_BATCH):
        start = np.searchsorted(midpoints, coords := queries[rows])
        max_dist = np.maximum(
            coords - sorted_points[start], sorted_points[start + k - 1] - coords
        )
        radius = np.sqrt(
            metric.total_limit(metric.key(metric.distance(np.square(max_dist))))
        )
        start = np.searchsorted(sorted_points, coords - radius)
        lengths = np.searchsorted(sorted_points, coords + radius, "right") - start
        is_short = lengths <= k + 2
        for is_selected in (is_short, ~is_short & (lengths <= MAX_RUN_LENGTH * k)):
            if width := lengths[is_selected].max(initial=0):
                windows = np.lib.stride_tricks.sliding_window_view(order, width)
                candidates = np.sort(
                    windows[np.minimum(start[is_selected], len(windows) - 1)]
                )
                yield rows[is_selected], candidates.astype(np.int64)
