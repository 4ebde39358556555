"""Nearest-neighbour search by Jaccard distance over the sets of a single tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from straypoint.kernels.columns import flatten_list_column, split_queries_and_points

QUERY_BLOCK_SIZE = 256
TOKENS_PER_BATCH = 512


def find_nearest_sets(tile: pa.Table, k: int) -> pa.Table:
    """Return edges from each query to its ``k`` nearest other sets within its ``radius``.

    Intersection sizes are computed from ``tokens``, and union sizes from each set's full ``size``.
    Disjoint sets produce no edge.
    """
    queries, points = split_queries_and_points(tile)
    points = points.sort_by("id")
    point_ids = points["id"].to_numpy()
    point_sizes = points["size"].to_numpy()
    point_tokens = flatten_list_column(points["tokens"])
    edges = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for block in queries.to_batches(QUERY_BLOCK_SIZE) if len(points) else []:
        query_ids = block["id"].to_numpy()
        n_shared = count_shared_tokens(
            flatten_list_column(block["tokens"]), point_tokens
        )
        distances = 1 - n_shared / (
            block["size"].to_numpy()[:, None] + point_sizes - n_shared
        )
        distances[(query_ids[:, None] == point_ids) | (n_shared == 0)] = np.inf
        limit = block["radius"].to_numpy()[:, None]
        if len(points) > k:
            limit = np.minimum(
                limit, np.partition(distances, k - 1, axis=1)[:, k - 1 : k]
            )
        is_closer = distances < limit
        is_tied = distances == limit
        free_slots = k - is_closer.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_closer
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= free_slots))
        )
        edges.append((query_ids[rows], point_ids[columns], distances[rows, columns]))
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["id", "neighbor_id", "dist"]
    )


def count_shared_tokens(left, right) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    common_tokens = np.intersect1d(left[0], right[0])
    n_shared = np.zeros((len(left[1]), len(right[1])))
    for start in range(0, len(common_tokens), TOKENS_PER_BATCH):
        tokens = common_tokens[start : start + TOKENS_PER_BATCH]
        n_shared += (
            _build_indicator_matrix(*left, tokens)
            @ _build_indicator_matrix(*right, tokens).T
        )
    return n_shared


def _build_indicator_matrix(
    values: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    columns = np.minimum(np.searchsorted(tokens, values), len(tokens) - 1)
    is_present = tokens[columns] == values
    matrix = np.zeros((len(lengths), len(tokens)), np.float32)
    matrix[
        np.repeat(np.arange(len(lengths)), lengths)[is_present], columns[is_present]
    ] = 1
    return matrix
