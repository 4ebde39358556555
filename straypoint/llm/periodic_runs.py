"""Find and collapse periodic runs of repeated words, as seen in looping text and spam.

The *dictionary of basic factors* (Karp, Miller and Rosenberg, STOC 1972) uses prefix doubling to
rank every sequence of 1, 2, 4, ... words by the ranks of its two halves. Inside a run of period p,
a factor of the smallest such length L >= p recurs exactly every p words, so its next occurrences
within 2L words form an arithmetic progression. Each progression's step is thus a candidate period.
Shorter factors extend each candidate to both ends of its run, and the runs are then deduplicated.

Ranks are exact, not hashes, and a text of n words takes O(n log^2 n) time in the worst case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from straypoint.llm.arrays import (
    build_binary_array,
    build_list_array,
    sizes_to_offsets,
    row_numbers,
    run_offsets,
)
from straypoint.llm.spans import (
    coverage_mask,
    split_on_whitespace,
    merge_spans,
    drop_words,
)
from straypoint.llm.texts import SPACE, Words, clean_text_column, with_computed_columns

# Sentinel rank for a factor that occurs only once in its text and therefore never matches.
UNIQUE = -1


def collapse_runs(
    docs: DataFrame, text: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add ``n_words``, all ``runs`` and the ``collapsed_text`` without a shuffle.

    A run is a maximal span of ``length`` words with smallest period ``period``, beginning at the
    zero-based word index ``start``. It has at least ``min_words`` words and ``min_repeats``
    periods. Runs may overlap and nest, and are sorted by start, then period. Texts are split on
    ASCII whitespace, and matching is sensitive to case and punctuation. ``collapsed_text`` omits
    every word of a run after its first period, along with the word's trailing whitespace.

    Null texts are treated as empty, and long texts are never truncated. Each row's result depends
    only on its text, so duplicate rows get identical results.
    """
    if min_repeats < 3:
        raise ValueError(f"min_repeats must be at least 3, not {min_repeats}")

    def collapse_batch(texts: pa.Array) -> tuple:
        words = split_on_whitespace(texts)
        start, period, end = find_runs(
            _encode_words(words), words.offsets, min_repeats, min_words
        )
        text_idx = np.searchsorted(words.offsets, start, "right") - 1
        fields = [start - words.offsets[text_idx], end - start, period]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        order = np.argsort(start + period)
        _, *repeat_spans = merge_spans(
            text_idx[order], (start + period)[order], end[order]
        )
        return (
            np.diff(words.offsets),
            build_list_array(runs, np.searchsorted(start, words.offsets)),
            drop_words(texts, words, coverage_mask(*repeat_spans, words.offsets[-1])),
        )

    runs_type = "array<struct<start: bigint, length: bigint, period: bigint>>"
    schema = f"n_words bigint, runs {runs_type}, collapsed_text string"
    return with_computed_columns(docs, clean_text_column(text), collapse_batch, schema)


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return the starts, periods and ends of runs in concatenated sequences, sorted by start."""
    ranks_by_level = []
    runs = [np.zeros((3, 0), np.int64)]
    max_period = np.diff(offsets).max(initial=0) // min_repeats
    for size, ranks, positions, steps in _basic_factors(symbols, offsets):
        if size // 2 >= max_period:
            break
        first, last, period = _find_progressions(
            positions, steps, size, min_repeats - 2
        )
        start, end = _extend_runs(ranks_by_level, first, last + size, period)
        meets_min_length = end - start >= np.maximum(min_length, min_repeats * period)
        runs.append(np.stack([start, period, end])[:, meets_min_length])
        ranks_by_level.append(ranks)
    return np.unique(np.hstack(runs), axis=1)


def _encode_words(words: Words) -> np.ndarray:
    tokens = build_binary_array(
        words.data[words.data != SPACE], sizes_to_offsets(words.ends - words.starts)
    )
    return tokens.dictionary_encode().indices.to_numpy()


def _basic_factors(symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield each power-of-two factor size, the rank at every position, and all factor occurrences.

    Occurrences are given as ``positions``, sorted by rank and position, and the ``steps`` from each
    to the next, with 0 where a new rank begins. Ranks are never shared between sequences.
    """
    size = 1
    positions = np.arange(len(symbols))
    sort_keys = row_numbers(offsets) << 32 | symbols
    while len(positions):
        order = np.argsort(sort_keys, kind="stable")
        positions = positions[order]
        group_offsets = run_offsets(sort_keys[order])
        counts = np.diff(group_offsets)
        steps = np.diff(positions)
        steps[group_offsets[1:-1] - 1] = 0
        ranks = np.full(len(symbols) + 1, UNIQUE, np.int32)
        ranks[positions] = np.repeat(
            np.where(counts > 1, np.arange(len(counts)), UNIQUE), counts
        )
        yield size, ranks, positions, steps

        positions = np.flatnonzero((ranks[:-size] != UNIQUE) & (ranks[size:] != UNIQUE))
        sort_keys = ranks[positions].astype(np.int64) << 32 | ranks[positions + size]
        size *= 2


def _find_progressions(
    positions: np.ndarray, steps: np.ndarray, size: int, min_steps: int
) -> tuple:
    """Return the first position, last position and step of progressions no shorter factor finds."""
    bounds = run_offsets(np.where((size // 2 < steps) & (steps <= size), steps, 0))
    step = steps[bounds[:-1]]
    selected = np.flatnonzero(
        (size // 2 < step) & (step <= size) & (np.diff(bounds) >= min_steps)
    )
    return positions[bounds[selected]], positions[bounds[selected + 1]], step[selected]


def _extend_runs(
    ranks_by_level: list[np.ndarray],
    start: np.ndarray,
    end: np.ndarray,
    period: np.ndarray,
):
    """Extend runs in both directions while the period holds, using successively shorter factors."""
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        size = 1 << level
        # The last rank is always UNIQUE and acts as a sentinel for out-of-bounds positions.
        prev_start = np.maximum(start - size, -1)
        extends_left = (ranks[prev_start] == ranks[prev_start + period]) & (
            ranks[prev_start] != UNIQUE
        )
        extends_right = (ranks[end] == ranks[end - period]) & (ranks[end] != UNIQUE)
        start = start - size * extends_left
        end = end + size * extends_right
    return start, end
