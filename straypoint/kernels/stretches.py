"""Nearest-neighbour search over subsequences, which are shuffled as *chunks* of their sequence.

A chunk covers many overlapping subsequences but stores each point only once. Its ``id`` is the
position of its first point, and a subsequence is likewise identified by its start position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from straypoint.kernels.both_ways import compute_lower_bound_factors
from straypoint.kernels.columns import (
    flatten_list_column,
    build_list_column,
    concat_ranges,
    split_queries_and_points,
    vectors,
    with_columns,
)
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule, find_nearest

# Target number of coordinates per chunk once all its subsequences are materialised.
CHUNK_VALUES = 1 << 13
ROWS_PER_PRODUCT = 128
CHUNK_SCHEMA = (
    "id bigint, point_ids array<bigint>, features array<double>, radii array<double>"
)
MATCH_SCHEMA = "radius double, match_position bigint, dist double, match_id bigint"


def cut_pieces(
    block: pa.Table, by: Sequence[str], length: int, metric: Metric
) -> pa.Table:
    """Split consecutive points into chunks. Each subsequence's match lies within its radius."""
    block = block.sort_by("position")
    points = vectors(block["features"])
    n_subsequences = max(len(block) - length + 1, 0)
    chunk_size = max(CHUNK_VALUES // (length * len(points)), 1)
    starts = np.arange(0, n_subsequences, chunk_size)
    counts = np.minimum(n_subsequences - starts, chunk_size)
    point_indices = concat_ranges(starts, point_counts := counts + length - 1)
    radii = _compute_search_radii(
        _extract_subsequences(points, np.arange(n_subsequences), length), length, metric
    )
    return with_columns(
        block.take(starts),
        by,
        id=block["position"].take(starts),
        point_ids=build_list_column(
            block["id"].to_numpy()[point_indices], point_counts
        ),
        features=build_list_column(
            points.T[point_indices].ravel(), point_counts * len(points)
        ),
        radii=build_list_column(radii, counts),
    )


def best_matches(
    tile: pa.Table, by: Sequence[str], length: int, metric: Metric
) -> pa.Table:
    """Find each query's exact nearest non-overlapping match in a tile, if within its ``radius``."""
    queries, chunks = split_queries_and_points(tile)
    point_ids, point_counts = flatten_list_column(chunks["point_ids"])
    points = (
        flatten_list_column(chunks["features"])[0].reshape(len(point_ids) or 1, -1).T
    )
    starts = concat_ranges(
        np.cumsum(point_counts) - point_counts, point_counts - length + 1
    )
    positions = concat_ranges(chunks["id"].to_numpy(), point_counts - length + 1)
    query_positions = queries["id"].to_numpy()
    search_inputs = vectors(queries["features"]), _extract_subsequences(
        points, starts, length
    )
    # At most 2 * (length - 1) subsequences overlap a query, so one more neighbour ensures a match.
    neighbors = find_nearest(
        *search_inputs,
        positions,
        2 * length - 1,
        NeighborRule(metric),
        query_positions,
        queries["radius"].to_numpy(),
    )
    query_rows = np.arange(len(query_positions)).repeat(neighbors.counts)
    non_overlapping = np.flatnonzero(
        abs(positions[neighbors.positions] - query_positions[query_rows]) >= length
    )
    best = non_overlapping[np.diff(query_rows[non_overlapping], prepend=-1) > 0]
    return with_columns(
        queries.take(query_rows[best]),
        [*by, "id"],
        radius=metric.key(neighbors.distances[best]),
        match_position=positions[neighbors.positions[best]],
        dist=neighbors.distances[best],
        match_id=point_ids[starts[neighbors.positions[best]]],
    )


def _extract_subsequences(
    points: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return np.vstack([points.take(starts + offset, axis=1) for offset in range(length)])


def _compute_search_radii(
    subsequences: np.ndarray, length: int, metric: Metric
) -> np.ndarray:
    """Return each consecutive subsequence's distance key to a nearby non-overlapping one."""
    indices = np.arange(subsequences.shape[1])
    if len(indices) <= length:
        return np.full(len(indices), np.inf)
    (left, right, _), candidates = (
        compute_lower_bound_factors(subsequences, subsequences),
        indices.copy(),
    )
    for rows in np.split(indices, indices[ROWS_PER_PRODUCT::ROWS_PER_PRODUCT]):
        estimates = left[rows] @ right.T
        overlapping = (rows[:, None] + np.arange(1 - length, length)).clip(
            0, len(indices) - 1
        )
        np.put_along_axis(estimates, overlapping, np.inf, axis=1)
        candidates[rows] = estimates.argmin(axis=1)
    with np.errstate(over="ignore"):
        keys = metric.key(
            metric.distance(metric.total(subsequences[:, candidates] - subsequences))
        )
    return np.where(abs(candidates - indices) >= length, keys, np.inf)
