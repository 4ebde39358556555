"""Ragged NumPy arrays, stored as flat values plus ``offsets`` that mark the row boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new offsets."""
    distinct, _, offsets = value_counts_per_row(values, offsets)
    return distinct, offsets


def value_counts_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct values in ascending order, their counts, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    return (
        values[starts],
        np.diff(starts, append=len(values)),
        np.searchsorted(starts, offsets),
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        end = min(end, start + max_rows) if max_rows else end
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, which must have no null rows."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each row's raw bytes as one value."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def union_sets(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over ``edges``; ``roots`` maps each row to the lowest row index in its set."""
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def split_tile_roles(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's query rows, its point rows, and a mask of the cross-side pairs to compare."""
    queries, points = (np.flatnonzero(tile[role]) for role in ("as_query", "as_point"))
    node, side, is_major = (
        tile[name].to_numpy() for name in ("node", "side", "is_major")
    )
    dedup_mask = is_major[points] | (node[queries, None] < node[points])
    return queries, points, dedup_mask & (side[queries, None] != side[points])
