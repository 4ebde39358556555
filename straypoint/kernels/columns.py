"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_list_column(column) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lengths = (
        pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    )
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths


def vectors(column) -> np.ndarray:
    """Convert a list column of equal-length vectors to a ``(dims, rows)`` array."""
    return np.ascontiguousarray(vectors_zero_copy(column))


def vectors_zero_copy(column) -> np.ndarray:
    """Like :func:`vectors`, but keep the column's memory layout. Zero-copy for a single chunk."""
    values, lengths = flatten_list_column(column)
    return values.reshape(len(lengths), lengths.max(initial=0)).T


def build_list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from values and lengths; the inverse of :func:`flatten_list_column`."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def runs(lengths: np.ndarray, batch_size: int) -> list[slice]:
    """Return slices that group consecutive lists into batches of about ``batch_size`` elements."""
    offsets = np.cumsum(lengths) - lengths
    batch_starts = np.flatnonzero(np.diff(offsets // batch_size, prepend=-1)).tolist()
    return list(map(slice, batch_starts, [*batch_starts[1:], len(lengths)]))


def with_columns(table: pa.Table, keep_columns, **new_columns) -> pa.Table:
    """Build a task's output from the ``keep_columns`` of its input, followed by ``new_columns``."""
    return pa.table(
        {**{name: _cast_to_utc(table[name]) for name in keep_columns}, **new_columns}
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast zoned timestamps to UTC: Spark sends the session time zone but only accepts UTC back."""
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column


def split_queries_and_points(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its query rows and point rows."""
    return tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))


def stream_queries_and_points(
    batches: Iterable[pa.RecordBatch],
) -> tuple[Iterator[pa.Table], ...]:
    """Apply :func:`split_queries_and_points` per batch. Points must arrive and be read first."""
    splits = (split_queries_and_points(pa.table(batch)) for batch in batches)
    buffered_queries = []

    def iter_points() -> Iterator[pa.Table]:
        for queries, points in splits:
            yield points
            if len(queries):
                buffered_queries.append(queries)
                return

    def iter_queries() -> Iterator[pa.Table]:
        yield from buffered_queries
        for queries, points in splits:
            if len(points):
                raise ValueError("the points of a tile must come before its queries")
            yield queries

    return iter_queries(), iter_points()
