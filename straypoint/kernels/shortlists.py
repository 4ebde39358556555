"""Accumulate each query's k nearest points from incremental batches of candidates."""

from __future__ import annotations

import numpy as np

from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborLists

VALUES_PER_STEP = 1 << 16
MIN_BUFFER_SIZE = 1 << 18


class TopKBuffer:
    """Tracks each query's ``k`` nearest points within its radius, breaking ties by lowest index.

    Args:
        buffer_size: number of new candidates to buffer before pruning. Defaults to twice the total
            capacity of the neighbour lists, and at least ``MIN_BUFFER_SIZE``.

    Attributes:
        radius, last: the distance key and point index that a candidate must sort before to be
            accepted, as of the last :meth:`cut`.
    """

    def __init__(
        self, queries, points, k, metric: Metric, radius, buffer_size: int | None = None
    ):
        self._queries, self._points = map(np.ascontiguousarray, (queries.T, points.T))
        self._k = np.broadcast_to(k, queries.shape[1])
        self._metric = metric
        self.radius = np.broadcast_to(radius, queries.shape[1]).astype(float)
        self.last = np.full(queries.shape[1], points.shape[1])
        self._held = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
        self._n_new = 0
        self._room = buffer_size or max(
            2 * int(np.minimum(self._k, points.shape[1]).sum()), MIN_BUFFER_SIZE
        )

    def offer(self, rows: np.ndarray, positions: np.ndarray) -> None:
        """Compute distances for (query, point) pairs and buffer those that qualify.

        Each pair must be offered at most once.
        """
        batch_size = max(VALUES_PER_STEP // self._points.shape[1], 1024)
        for start in range(0, len(rows), batch_size):
            query_rows = rows[start : start + batch_size]
            point_rows = positions[start : start + batch_size]
            offsets = self._points.take(point_rows, axis=0) - self._queries.take(
                query_rows, axis=0
            )
            distances = self._metric.distance(
                self._metric.total(np.ascontiguousarray(offsets.T))
            )
            keep = self.would_take(query_rows, self._metric.key(distances), point_rows)
            self._held.append(
                (
                    np.int32(query_rows[keep]),
                    np.int32(point_rows[keep]),
                    distances[keep],
                )
            )
            self._n_new += keep.sum()
            if self._n_new > self._room:
                self.cut()

    def would_take(
        self, rows: np.ndarray, keys: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        radius = self.radius[rows]
        return (keys < radius) | (keys == radius) & (positions < self.last[rows])

    def cut(self) -> NeighborLists:
        """Prune to the top ``k`` per query, tighten the radii of full lists, and return the lists."""
        rows, positions, distances = map(np.concatenate, zip(*self._held))
        keys = self._metric.key(distances)
        counts = np.bincount(rows, minlength=len(self._k))
        order = np.lexsort((positions, keys, rows))
        neighbors = NeighborLists(positions[order], distances[order], counts).first(
            self._k
        )
        rows = np.repeat(np.arange(len(counts), dtype=np.int32), neighbors.counts)
        self._held, self._n_new = [(rows, neighbors.positions, neighbors.distances)], 0

        is_full = counts >= self._k
        last_indices = np.cumsum(neighbors.counts)[is_full] - 1
        self.radius[is_full] = self._metric.key(neighbors.distances[last_indices])
        self.last[is_full] = neighbors.positions[last_indices]
        return neighbors
