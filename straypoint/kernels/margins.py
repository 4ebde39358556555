"""Candidate search for a block of nearby queries, scanning the boxes within a margin around it.

Nearby queries usually have similar radii, so one float32 matrix product covers nearly all of them.
The margin starts as an estimate and expands, for the queries that need it, until it covers their
full search radius. Rows of the product are never partitioned: points are assigned round-robin to
lanes, and the n-th smallest lane minimum bounds a query's n-th smallest squared distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from straypoint.kernels.metric import Metric

# Limits on the number of distance estimates and coordinates per matrix product.
MAX_PAIRS = 3 << 18
MAX_VALUES = 1 << 17
# Up to this many queries, checking each query against each box is worth the cost.
SMALL_QUERY_COUNT = 96
# Initial squared margin, relative to the typical squared radius.
INITIAL_MARGIN = 1.3
LANES_PER_NEIGHBOR = 3
# A candidate list longer than this multiple of the lane count means float32 is too imprecise.
MAX_LIST_FACTOR = 2
# Squared distances up to LARGEST_SINGLE are estimated; FAR is a sentinel for much larger ones.
LARGEST_SINGLE, FAR = 1e30, 1e34


class Boxes(NamedTuple):
    """Nearby points by (axis, box, slot), their indices padded with -1, and the box bounds."""

    points: np.ndarray
    positions: np.ndarray
    low: np.ndarray
    high: np.ndarray


class MarginSearch:
    """Block-wise search that expects consecutive blocks to be close. Requires a squared metric."""

    def __init__(self, boxes: Boxes, k: int, metric: Metric):
        self._boxes = boxes
        self._enough = k
        self._metric = metric
        self._relative_error = (len(boxes.points) + 8) * 2.0**-20
        self._n_lanes = max(LANES_PER_NEIGHBOR * k, 16)
        self._usual = 0.0

    def shortlists(
        self, block: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Return the resolved query rows and sorted candidate indices that include their neighbors.

        Candidate lists are padded with -1. Returns ``None`` if no query could be resolved.
        """
        sorted_coords, rows = np.sort(block), np.arange(len(radius))
        low, origin, high = (sorted_coords[:, i, None] for i in (0, len(rows) // 2, -1))
        if not np.square(high - low).sum() < LARGEST_SINGLE:
            return None
        metric = self._metric
        error_factor = 1 + self._relative_error
        query_factors = np.ones((len(block) + 2, len(rows)), np.float32)
        query_factors[:-2], query_factors[-2] = -2 * (centered := block - origin), (
            sq_norms := _squared_norms(centered)
        )
        error = self._relative_error * sq_norms + 1e-35
        boundary_dist = np.minimum(block - low, high - block).min(axis=0)

        # Visited boxes are marked by setting their distance to NaN.
        box_dists = _min_box_distances(low, high, self._boxes.low, self._boxes.high)
        sq_radius = metric.total_limit(radius)
        box_idx = self._first_boxes(box_dists)
        minima = np.full((self._n_lanes, len(rows)), FAR, np.float32)
        candidates = []
        capacity = 8 * MAX_LIST_FACTOR * minima.size
        while len(box_idx):
            box_idx = self._nearest_boxes(box_idx, box_dists, len(rows))
            box_dists[box_idx] = np.nan
            if candidates and len(rows) <= SMALL_QUERY_COUNT:
                rows, box_idx = self._within_reach(block, rows, box_idx, sq_radius)
            if len(box_idx):
                positions, point_factors = self._factors(box_idx, origin)
                estimates = point_factors.T @ query_factors.take(rows, axis=1)
                kth_estimate = self._last_needed(minima, rows, estimates) + error[rows]
                bound = metric.total_limit(
                    metric.key(metric.distance(kth_estimate * error_factor))
                )
                sq_radius[rows] = np.minimum(sq_radius[rows], bound)
                limit = np.minimum(
                    sq_radius * error_factor + error, 2 * LARGEST_SINGLE
                ).astype(np.float32)
                flat_idx = np.flatnonzero(estimates <= limit[rows])
                if (capacity := capacity - len(flat_idx)) < 0:
                    return None
                point_idx = flat_idx // len(rows)
                query_rows = rows.take(flat_idx - point_idx * len(rows))
                candidates.append(
                    (query_rows, positions.take(point_idx), estimates.take(flat_idx))
                )
            margins = np.square(
                np.maximum(np.sqrt(sq_radius) * (1 + 1e-9) - boundary_dist, 0.0)
            )
            box_idx = np.flatnonzero(box_dists <= margins.max())
            rows = np.flatnonzero(margins >= box_dists[box_idx].min(initial=np.inf))
        self._usual = np.sort(sq_radius)[len(sq_radius) // 2]
        query_rows, positions, estimates = map(np.concatenate, zip(*candidates))
        is_in_range = estimates <= limit.take(query_rows)
        return self._padded(
            query_rows[is_in_range], positions[is_in_range], sq_radius < LARGEST_SINGLE
        )

    def _first_boxes(self, box_dists: np.ndarray) -> np.ndarray:
        box_idx = np.flatnonzero(box_dists <= INITIAL_MARGIN * self._usual)
        min_boxes = 2 + self._n_lanes // self._boxes.positions.shape[1]
        return (
            box_idx if len(box_idx) >= min_boxes else np.argsort(box_dists)[:min_boxes]
        )

    def _nearest_boxes(
        self, box_idx: np.ndarray, box_dists: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Select the nearest of the given boxes, up to the size limit of one matrix product."""
        n_dims, _, box_size = self._boxes.points.shape
        max_boxes = 1 + min(MAX_PAIRS // n_queries, MAX_VALUES // n_dims) // box_size
        return (
            box_idx
            if len(box_idx) <= max_boxes
            else box_idx[np.argpartition(box_dists[box_idx], max_boxes)[:max_boxes]]
        )

    def _within_reach(
        self, block, rows, box_idx, sq_radius
    ) -> tuple[np.ndarray, np.ndarray]:
        coords = block.take(rows, axis=1)[:, :, None]
        corners = (
            bound.take(box_idx[None], axis=1)
            for bound in (self._boxes.low, self._boxes.high)
        )
        is_in_range = _min_box_distances(coords, coords, *corners) <= sq_radius[
            rows, None
        ] * (1 + 1e-9)
        return rows[is_in_range.any(axis=1)], box_idx[is_in_range.any(axis=0)]

    def _factors(
        self, box_idx: np.ndarray, origin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point indices in the given boxes and their operand of the matrix product."""
        positions = self._boxes.positions.take(box_idx, axis=0).ravel()
        points = (
            self._boxes.points.take(box_idx, axis=1).reshape(len(origin), -1) - origin
        )
        factors = np.empty((len(points) + 2, len(positions)), np.float32)
        factors[:-2], factors[-2], factors[-1] = (
            points,
            1,
            (sq_norms := _squared_norms(points)),
        )
        if len(invalid_idx := np.flatnonzero((positions < 0) | (sq_norms > FAR))):
            factors[:-1, invalid_idx], factors[-1, invalid_idx] = 0, FAR
        return positions, factors

    def _last_needed(
        self, minima, rows: np.ndarray, estimates: np.ndarray
    ) -> np.ndarray:
        """Update lane ``minima`` in place and return an upper bound on each row's k-th estimate."""
        lanes = minima.take(rows, axis=1)
        remainder = len(estimates) % len(minima)
        np.minimum(lanes[:remainder], estimates[:remainder], out=lanes[:remainder])
        if remainder < len(estimates):
            np.minimum(
                lanes,
                estimates[remainder:].reshape(-1, *lanes.shape).min(axis=0),
                out=lanes,
            )
        minima[:, rows if lanes.size < minima.size else slice(None)] = lanes
        lanes = lanes.T.copy()
        lanes.sort()
        return lanes[:, self._enough - 1]

    def _padded(
        self, query_rows, positions, is_resolved
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Group (query row, point index) pairs into padded lists, dropping oversized lists."""
        counts = np.bincount(query_rows, minlength=len(is_resolved))
        is_resolved &= counts <= MAX_LIST_FACTOR * self._n_lanes
        bits = self._boxes.positions.size.bit_length()
        key_dtype = np.int32 if len(counts) << bits < 2**31 else np.int64
        positions = (
            np.sort((query_rows << bits | positions).astype(key_dtype))
            & (1 << bits) - 1
        )
        if not is_resolved.all():
            positions = positions[is_resolved.repeat(counts)]
            counts = counts[is_resolved]
        if not len(counts):
            return None
        is_filled = np.arange(counts.max()) < counts[:, None]
        candidates = np.full(is_filled.shape, -1)
        candidates[is_filled] = positions
        return np.flatnonzero(is_resolved), candidates


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", vectors, vectors)


def _min_box_distances(low, high, box_low, box_high) -> np.ndarray:
    """Return the minimum squared distances between bounding boxes."""
    offsets = np.maximum(box_low, low)
    offsets -= np.minimum(np.minimum(box_high, high), offsets)
    return _squared_norms(offsets)
