"""Utilities for merging half-open word spans and removing them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from straypoint.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    sizes_to_offsets,
)
from straypoint.llm.texts import Words, tokenize_bytes

_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    return tokenize_bytes(texts, _WHITE_SPACE_TO_SPACE)


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans per group. Input must be sorted by group and start."""
    group_offset = group_ids << 32
    max_end = np.maximum.accumulate(group_offset + end)
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (group_offset + start)[1:] > max_end[:-1]
    return (
        group_ids[is_boundary[:-1]],
        start[is_boundary[:-1]],
        (max_end - group_offset)[is_boundary[1:]],
    )


def coverage_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a length-``size`` mask of covered positions. Spans must be sorted and disjoint."""
    bounds = np.column_stack([start, end]).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def drop_words(texts: pa.Array, words: Words, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in ``drop_mask``, and their trailing whitespace, from the texts."""
    data, offsets = unpack_binary_array(texts)
    drop_indices = np.flatnonzero(drop_mask)
    text_ends = offsets[np.searchsorted(words.offsets, drop_indices, "right")]
    start = words.starts[drop_indices]
    end = np.minimum(np.append(words.starts, len(data))[drop_indices + 1], text_ends)
    bytes_removed = sizes_to_offsets(end - start)[
        np.searchsorted(drop_indices, words.offsets)
    ]
    return build_binary_array(
        data[~coverage_mask(start, end, len(data))], offsets - bytes_removed
    ).cast(pa.string())
