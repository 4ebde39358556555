"""Compact k-nearest-neighbor lists within a single tile, using a third of the memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from straypoint.kernels.columns import runs, concat_ranges
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import (
    NeighborLists,
    NeighborRule,
    find_nearest_in_blocks,
)

ENTRIES_PER_PART = 1 << 16


class CompactNeighborLists(NamedTuple):
    """Like :class:`NeighborLists`, but recomputes bit-identical distances for each batch.

    Attributes:
        positions: neighbor indices, one row per point. Only the first ``counts`` are valid.
    """

    points: np.ndarray
    metric: Metric
    positions: np.ndarray
    counts: np.ndarray

    @classmethod
    def among(
        cls, points: np.ndarray, ids: np.ndarray, k: np.ndarray, rule: NeighborRule
    ) -> CompactNeighborLists:
        """Find each point's ``k`` nearest other points. ``rule`` must break ties by lowest id."""
        width = min(int(k.max()), len(ids))
        positions = np.empty((len(ids), width), np.int32)
        counts = np.zeros(len(ids), np.int64)
        for rows, neighbors in find_nearest_in_blocks(
            points, points, ids, k, rule, ids
        ):
            positions.put(
                concat_ranges(rows * width, neighbors.counts), neighbors.positions
            )
            counts[rows] = neighbors.counts
        return cls(points, rule.metric, positions, counts)

    def first(self, limits) -> CompactNeighborLists:
        return self._replace(counts=np.minimum(self.counts, limits))

    def parts(self) -> Iterator[tuple[slice, NeighborLists]]:
        for rows in runs(self.counts, ENTRIES_PER_PART):
            starts = np.arange(rows.start, rows.stop) * self.positions.shape[1]
            indices = self.positions.take(
                concat_ranges(starts, counts := self.counts[rows])
            )
            with np.errstate(over="ignore", invalid="ignore"):
                offsets = (
                    axis.take(indices) - axis[rows].repeat(counts)
                    for axis in self.points
                )
                distances = self.metric.distance(self.metric.total(offsets))
            yield rows, NeighborLists(indices, distances, counts)
