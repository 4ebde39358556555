"""Shingle sets, MinHash signatures and LSH forest candidate generation (Bawa et al., 2005).

Each tree sorts the documents by their signature, starting at a different offset. Similar documents
share long prefixes, so they sort next to each other. Documents that share the first ``DEPTH``
values form a *region* (an LSH bucket); the next ``DEPTH`` values split it further where needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from straypoint.llm.arrays import unique_per_row, row_numbers, run_offsets
from straypoint.llm.texts import (
    WHITESPACE_FOLDING,
    tokenize_bytes,
    ngram_hashes,
    remaining_word_counts,
)

# Number of 16-bit MinHash values packed into each integer of a signature.
DEPTH = 4


def required_tree_count(percent: int, miss_rate: float) -> int:
    """Return the tree count that caps the false negative rate at the threshold to ``miss_rate``."""
    collision_prob = min((percent / 100) ** DEPTH, 0.9)
    return max(2, math.ceil(math.log(miss_rate) / math.log(1 - collision_prob)))


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
    words = tokenize_bytes(texts, WHITESPACE_FOLDING)
    remaining = remaining_word_counts(words.offsets)
    is_shingle_start = np.append(remaining >= n_words, False)
    is_shingle_start[words.offsets] = True
    starts = np.flatnonzero(is_shingle_start[:-1])
    ngrams = ngram_hashes(words.hashes(), remaining, n_words)
    return unique_per_row(ngrams.take(starts), np.searchsorted(starts, words.offsets))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_trees: int
) -> np.ndarray:
    """Compute MinHash signatures as one packed integer per set and tree. Empty sets get zeros."""
    multipliers, xor_masks = np.random.default_rng(0).integers(
        1 << 32, size=(2, n_trees * DEPTH), dtype=np.uint32
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles ^ shingles >> np.uint64(32)).astype(np.uint32)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, xor_mask) in enumerate(zip(multipliers | 1, xor_masks)):
        np.multiply(
            np.bitwise_xor(values, xor_mask, out=permuted), multiplier, out=permuted
        )
        minhashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return minhashes.astype(np.uint16).view(np.int64)


def find_prefix_candidates(
    region: np.ndarray, branch: np.ndarray, set_sizes: np.ndarray, leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate row pairs and the unresolved rows in a sorted batch of the forest.

    A row's leaf is the shortest prefix shared by at most ``leaf_rows`` rows, so sparse regions
    stay intact and dense ones are split further. Each row is paired with the rest of its leaf, with
    its neighbours in sort order (longest common prefixes), and with the smallest set in its region
    (fewest shingles beyond those the region shares).

    Rows are unresolved if their region spans multiple leaves or may cross a batch boundary.
    """
    diff_bits = (branch[1:] ^ branch[:-1]).view(np.uint64)
    branch_prefix_len = sum(
        (diff_bits >> np.uint64(16 * i) == 0).astype(int) for i in range(DEPTH)
    )
    adjacent_prefix_len = np.where(
        region[1:] == region[:-1], DEPTH + branch_prefix_len, 0
    )

    leaf_depth = np.full(len(region), DEPTH)
    for depth in range(DEPTH, 2 * DEPTH + 1):
        run_sizes = np.diff(
            np.flatnonzero(
                np.concatenate([[True], adjacent_prefix_len < depth, [True]])
            )
        )
        leaf_depth += np.repeat(run_sizes > leaf_rows, run_sizes)

    pairs, prefix_len = [], adjacent_prefix_len
    for step in range(1, max(leaf_rows, 2)):
        left = np.flatnonzero(
            prefix_len >= (DEPTH if step == 1 else leaf_depth[: len(prefix_len)])
        )
        pairs.append([left, left + step])
        prefix_len = np.minimum(prefix_len[:-1], adjacent_prefix_len[step:])

    offsets = run_offsets(region)
    region_idx = row_numbers(offsets)
    dense_rows = np.flatnonzero(leaf_depth > DEPTH)
    size_row_key = set_sizes * len(set_sizes) + np.arange(len(set_sizes))
    smallest_set_rows = np.minimum.reduceat(size_row_key, offsets[:-1]) % len(set_sizes)
    pairs.append([dense_rows, smallest_set_rows[region_idx[dense_rows]]])
    at_boundary = (region_idx == 0) | (region_idx == region_idx[-1])
    return np.concatenate(pairs, axis=1), np.flatnonzero(
        (leaf_depth > DEPTH) | at_boundary
    )
