"""Count BPE tokens with merges vectorized over a batch's pre-tokens, without building id lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from straypoint.llm.arrays import unpack_binary_array, sizes_to_offsets, row_sums
from straypoint.llm.texts import clean_text_column, with_computed_columns
from straypoint.llm.vocabulary import Vocabulary, pre_tokenize

# Larger than the default, because each distinct pre-token is merged only once per slice.
SLICE_BYTES = 3 << 20


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, matching the ``tokenizers`` library.

    A special token inside a text counts as one token. Null and empty texts have a count of 0, and
    duplicate rows get the same count. No shuffle is needed.

    Raises:
        ValueError: if a merge uses a token produced by a later merge, which never happens in a
            trained vocabulary.
    """
    merge_table = MergeTable(vocabulary)
    special_tokens = list(vocabulary.special_ids)

    def count_slice(texts: pa.Array) -> tuple:
        pre_tokens = pre_tokenize(texts, special_tokens)
        counts = merge_table.count(*unpack_binary_array(pre_tokens.distinct))
        is_special = pc.is_in(
            pre_tokens.distinct, pa.array(special_tokens, pa.large_binary())
        )
        counts[is_special.to_numpy(zero_copy_only=False)] = 1
        return (row_sums(counts.take(pre_tokens.codes), pre_tokens.offsets),)

    return with_computed_columns(
        docs, clean_text_column(text), count_slice, "n_tokens bigint", SLICE_BYTES
    )


class MergeTable:
    """A vocabulary's BPE merges, indexed for vectorized lookups."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = vocabulary.merges.T
        self.n_ids = len(vocabulary.pieces)
        self.no_rank = len(merged)
        rank_by_token = np.full(self.n_ids, -1)
        rank_by_token[merged] = np.arange(len(merged))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError(
                "the merges are not in the order in which they were learned"
            )

        self.pairs = pd.Index(left * self.n_ids + right)
        self.merged = merged.astype(np.int32)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.can_join = np.zeros((256, 256), bool)
        pieces = vocabulary.pieces
        self.can_join[[pieces[i][-1] for i in left], [pieces[i][0] for i in right]] = (
            True
        )

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each non-empty byte sequence.

        Sequences are first split between bytes that no merge can join. This does not affect the
        counts, and keeps a very long sequence from needing an iteration for every rank it contains.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.can_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._survivors(self.byte_ids.take(data), np.diff(boundaries))
        return row_sums(token_counts, np.searchsorted(boundaries, offsets))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) * self.n_ids + right)
        return np.where(ranks < 0, self.no_rank, ranks).astype(np.int32)

    def _survivors(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each sequence after all merges.

        Each iteration merges all occurrences of the lowest-ranked pair within each sequence.
        """
        counts = sizes.copy()
        active = np.arange(len(sizes))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = self.no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self.no_rank
            keep_mask = np.repeat(can_merge, sizes)
            merge_idx = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )

            symbols[merge_idx] = self.merged.take(ranks.take(merge_idx))
            keep_mask[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            counts[active] = sizes = sizes - np.add.reduceat(is_merged, offsets[:-1])

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_idx)
            ranks = ranks.take(keep_idx)
            is_merged = is_merged.take(keep_idx)
            active = active[can_merge]
            sizes = sizes[can_merge]
            stale_idx = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale_idx] = self._ranks(
                symbols.take(stale_idx), symbols.take(stale_idx + 1)
            )
        return counts


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of consecutive positions, such as in a run of one letter."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]
