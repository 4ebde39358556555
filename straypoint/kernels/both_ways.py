"""Bidirectional k-NN search between two blocks of points, using one shared matrix product."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborLists
from straypoint.kernels.shortlists import TopKBuffer

# Points per side of one matrix product, sized so that it fits in the CPU cache.
BLOCK_SIZE = 512
# Points whose neighbour lists are pruned together; bounds the size of the temporary copies.
STRIPE = 8 * BLOCK_SIZE
# Coordinates are scaled to below 2^50, so that sums of their squares fit single precision.
SCALED_BITS = 50


def find_nearest_bidirectional(
    blocks: tuple[np.ndarray, np.ndarray],
    radii: tuple[np.ndarray, ...],
    k: int,
    metric: Metric,
) -> tuple[NeighborLists, NeighborLists]:
    """Find each point's ``k`` nearest neighbours in the other block, within its search radius.

    The product is computed in single precision and only gives lower bounds. The few pairs that pass
    this filter are ranked by exact distance. Requires a squared metric; ties go to the lower index.
    """
    blocks = [np.asfortranarray(block) for block in blocks]
    left, right, scale = compute_lower_bound_factors(*blocks)

    def iter_stripes(side: int) -> Iterator[tuple[int, TopKBuffer]]:
        for start in range(0, len(radii[side]), STRIPE):
            stripe = slice(start, start + STRIPE)
            queries = blocks[side][:, stripe]
            points = blocks[1 - side]
            yield start, TopKBuffer(
                queries, points, k, metric, radii[side][stripe], k * STRIPE
            )

    def get_thresholds(buffer: TopKBuffer, start: int) -> np.ndarray:
        scaled_limit = (
            metric.total_limit(buffer.radius[start : start + BLOCK_SIZE])
            * scale
            * scale
        )
        return (scaled_limit * (1 + 1e-6) + 1e-30).astype(np.float32)

    def compare_stripes(
        first_row: int, forward: TopKBuffer, first_column: int, backward: TopKBuffer
    ) -> None:
        for row_offset in range(0, len(forward.radius), BLOCK_SIZE):
            for column_offset in range(0, len(backward.radius), BLOCK_SIZE):
                row = first_row + row_offset
                column = first_column + column_offset
                bounds = (
                    left[row : row + BLOCK_SIZE] @ right[column : column + BLOCK_SIZE].T
                )
                rows, columns = _nonzero_indices(
                    bounds <= get_thresholds(forward, row_offset)[:, None]
                )
                forward.offer(row_offset + rows, column + columns)
                rows, columns = _nonzero_indices(
                    bounds <= get_thresholds(backward, column_offset)
                )
                backward.offer(column_offset + columns, row + rows)

    left_results = []
    right_stripes = list(iter_stripes(1))
    with np.errstate(over="ignore"):
        for start, left_buffer in iter_stripes(0):
            for right_stripe in right_stripes:
                compare_stripes(start, left_buffer, *right_stripe)
            left_results.append(left_buffer.cut())
        return _concat_stripes(left_results), _concat_stripes(
            [right_stripes.pop(0)[1].cut() for _ in range(len(right_stripes))]
        )


def _concat_stripes(stripes: list[NeighborLists]) -> NeighborLists:
    """Concatenate ``stripes``, then clear the list to avoid keeping two copies in memory."""
    neighbors = NeighborLists(*map(np.concatenate, zip(*stripes)))
    stripes.clear()
    return neighbors


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def compute_lower_bound_factors(left: np.ndarray, right: np.ndarray) -> tuple:
    """Return two factors whose product lower-bounds the scaled squared distances, and the scale."""
    _, exponent = math.frexp(max(left.max(), -left.min(), right.max(), -right.min()))
    scale = math.ldexp(1.0, min(SCALED_BITS - exponent, 1000))
    # Centre the points, since rounding error grows with the distance from the origin.
    origin = np.median(left[:, :BLOCK_SIZE] * scale, axis=1)
    shrink_factor = 1 - (len(left) + 8) * 2.0**-22

    def build_factor(
        points: np.ndarray, multiplier: int, norm_column: int
    ) -> np.ndarray:
        factor = np.ones((points.shape[1], len(points) + 2), np.float32)
        for start in range(0, len(factor), STRIPE):
            stripe = slice(start, start + STRIPE)
            centered = points.T[stripe] * scale - origin
            factor[stripe, :-2] = multiplier * centered
            factor[stripe, norm_column] = shrink_factor * np.einsum(
                "ij,ij->i", centered, centered
            )
        return factor

    return build_factor(left, -2, -2), build_factor(right, 1, -1), scale
