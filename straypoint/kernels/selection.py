"""Row-wise selection of the n smallest values.

Sorting short rows of 32-bit keys is several times faster than partitioning doubles. Values are
therefore compared by rounded keys, falling back to full precision only for rows with tied keys.
"""

from __future__ import annotations

import numpy as np

# Rows up to this width use a full sort.
SORTED_WIDTH = 64
_PADDING = np.iinfo(np.int32).max


def column_mask(width: int) -> int:
    """Return the bitmask for the low bits of a key, which store its column index."""
    return (1 << width.bit_length()) - 1


def smallest_keys(values: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n`` smallest float32 values as ascending keys.

    Positive floats sort in the same order as their bit patterns, so the column index can be packed
    into the bits of :func:`column_mask`.
    """
    (n_rows, width), n_lanes = values.shape, max(SORTED_WIDTH, 2 * n)
    bits = values.view(np.int32)
    mask = column_mask(width)

    def select_by_full_sort(rows: np.ndarray) -> np.ndarray:
        return np.sort(rows & ~mask | np.arange(width, dtype=np.int32))[:, :n]

    if width <= 2 * n_lanes or not n_rows:
        return select_by_full_sort(bits)
    # Assign columns to lanes round-robin; few values fall below the n-th smallest lane minimum.
    minima = bits[:, : width - width % n_lanes].reshape(n_rows, -1, n_lanes).min(axis=1)
    flat_indices = np.flatnonzero(bits <= np.sort(minima)[:, n - 1, None] | mask)
    row_offsets = np.arange(n_rows + 1) * width
    counts = np.diff(np.searchsorted(flat_indices, row_offsets))
    if (needs_full_sort := counts > n_lanes).any():
        flat_indices = flat_indices[~needs_full_sort.repeat(counts)]
        counts = counts * ~needs_full_sort
    keys = np.full((n_rows, counts.max(initial=n)), _PADDING, np.int32)
    columns = flat_indices - row_offsets[:-1].repeat(counts)
    keys[np.arange(keys.shape[1]) < counts[:, None]] = (
        bits.take(flat_indices) & ~mask | columns
    )
    keys.sort()
    keys[needs_full_sort, :n] = select_by_full_sort(bits[needs_full_sort])
    return keys[:, :n]


def least(values: np.ndarray, n: int) -> np.ndarray:
    """Return the ascending column indices of each row's ``n`` smallest values (all, if fewer)."""
    if values.shape[1] <= n:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    rounded = to_float32(values)
    cutoff, next_value = np.sort(rounded)[:, n - 1 : n + 1].T
    is_selected = rounded <= cutoff[:, None]
    tied_rows = np.flatnonzero(~(cutoff < next_value))
    is_selected[tied_rows] = False
    is_selected[
        tied_rows[:, None], np.argpartition(values[tied_rows], n - 1, axis=1)[:, :n]
    ] = True
    flat_indices = np.flatnonzero(is_selected).reshape(-1, n)
    return flat_indices - np.arange(len(values))[:, None] * values.shape[1]


def smallest_sorted(values: np.ndarray, n: int) -> np.ndarray:
    """Like :func:`least`, but ordered by value and then by column. Values must be non-negative."""
    keys = smallest_keys(to_float32(values), n + 1)
    mask = column_mask(values.shape[1])
    columns = (keys[:, :n] & mask).astype(int)
    tied_rows = np.flatnonzero(((keys[:, 1:] ^ keys[:, :-1]) <= mask).any(axis=1))
    if len(tied_rows):
        selected = least(values[tied_rows], n)
        order = values[tied_rows[:, None], selected].argsort(axis=1, kind="stable")
        columns[tied_rows] = np.take_along_axis(selected, order, axis=1)
    return columns


def stable_sort_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort each row; return flat indices and sorted values. Values must be non-negative."""
    n_rows, width = values.shape
    row_offsets = np.arange(n_rows)[:, None] * width
    mask = column_mask(width)
    if width > 4 * SORTED_WIDTH:
        flat_indices = np.argsort(values, kind="stable") + row_offsets
        return flat_indices, values.take(flat_indices)
    keys = to_float32(values).view(np.int32) & ~mask | np.arange(width, dtype=np.int32)
    keys.sort()
    sorted_values = values.take(flat_indices := (keys & mask) + row_offsets)
    if (is_out_of_order := sorted_values[:, 1:] < sorted_values[:, :-1]).any():
        rows = np.flatnonzero(is_out_of_order.any(axis=1))
        flat_indices[rows] = np.argsort(values[rows], kind="stable") + row_offsets[rows]
        sorted_values[rows] = values.take(flat_indices[rows])
    return flat_indices, sorted_values


def smallest_per_segment(
    values: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`smallest_sorted`, for concatenated segments of at least ``n`` values each.

    Returns indices into ``values`` and, per segment, whether an unselected value ties with the
    last selected one.
    """
    starts = np.cumsum(counts) - counts
    padded = np.append(values, np.inf)
    selected = np.empty((len(counts), n), int)
    is_tied = np.empty(len(counts), bool)
    _, size_buckets = np.frexp(np.maximum(counts, SORTED_WIDTH // 2) - 1)
    for bucket in np.unique(size_buckets):
        segments = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(counts[segments].max())
        segment_starts = starts[segments, None]
        rows = padded.take(
            np.where(
                offsets < counts[segments, None], segment_starts + offsets, len(values)
            )
        )
        selected[segments] = segment_starts + smallest_sorted(rows, n)
        is_tied[segments] = (rows <= padded.take(selected[segments, -1:])).sum(
            axis=1
        ) > n
    return selected, is_tied


def take_along_rows(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Gather values from each row at that row's ``columns``."""
    return values.take(columns + np.arange(len(values))[:, None] * values.shape[1])


def to_float32(values: np.ndarray) -> np.ndarray:
    """Return a float32 copy. Rounding can introduce ties but never reorders values."""
    with np.errstate(over="ignore"):
        return values.astype(np.float32, order="C")
