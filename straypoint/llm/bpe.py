"""Byte-pair encoding and decoding of whole texts, without a shuffle."""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from straypoint.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    unpack_list_array,
)
from straypoint.llm.texts import column, clean_text_column, with_computed_columns
from straypoint.llm.vocabulary import Vocabulary, pre_tokenize

SLICE_BYTES = 1 << 20
# Limits on each Python worker's cache of encoded pre-tokens: entry count and pre-token size.
CACHE_MAX_ENTRIES = 300_000
CACHE_MAX_TOKEN_BYTES = 48

# A heap entry packs a merge's rank (high bits) and the position of its left symbol (low bits).
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
TOMBSTONE = -1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    decoded: str | None = None,
) -> DataFrame:
    """Add a ``token_ids`` column that matches the output of the ``tokenizers`` library.

    No extra tokens, padding or truncation are applied, regardless of text length. Special token
    strings in a text are encoded as their ids. Null and empty texts produce an empty array, and
    duplicate rows get identical results.

    Args:
        decoded: optional output column for the result of :func:`decode`, computed in the same pass.
    """
    codec = Codec(docs.sparkSession, vocabulary)

    def encode_slice(texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return (ids, codec.decode(ids)) if decoded else (ids,)

    schema = "token_ids array<int>" + (f", `{decoded}` string" if decoded else "")
    return with_computed_columns(
        docs, clean_text_column(text), encode_slice, schema, SLICE_BYTES
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column by concatenating the token strings, including special tokens.

    Null and empty arrays produce an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    codec = Codec(docs.sparkSession, vocabulary)
    ids_col = coalesce(column(ids), F.array())
    return with_computed_columns(
        docs, ids_col, lambda id_lists: (codec.decode(id_lists),), "decoded string"
    )


class Codec:
    """Executor-side BPE encoder and decoder whose lookup tables are broadcast once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        merges = [tuple(merge) for merge in vocabulary.merges.tolist()]
        ranks: list[dict[int, int]] = [{} for _ in range(len(vocabulary.pieces) + 1)]
        for rank, (left, right, _) in enumerate(merges):
            ranks[left][right] = rank << POSITION_BITS
        broadcast = spark.sparkContext.broadcast
        self._byte_ids = vocabulary.byte_ids
        self._special_ids = vocabulary.special_ids
        self._tables = broadcast((ranks, merges))
        self._pieces = broadcast(pa.array([*vocabulary.pieces, b""], pa.large_binary()))
        # Each worker reuses its own copy of a broadcast, so cached entries persist across tasks.
        self._memo = broadcast({})

    def encode(self, texts: pa.Array) -> pa.Array:
        (ranks, merges), cache = self._tables.value, self._memo.value
        # Evict the newest entries first, since frequent pre-tokens tend to be cached early.
        while len(cache) > CACHE_MAX_ENTRIES:
            cache.popitem()

        def encode_token(token: bytes) -> bytes:
            if token in self._special_ids:
                ids = [self._special_ids[token]]
            else:
                ids = merge_symbols(
                    [self._byte_ids[byte] for byte in token], ranks, merges
                )
            packed = array("i", ids).tobytes()
            if len(token) <= CACHE_MAX_TOKEN_BYTES:
                cache[token] = packed
            return packed

        words = pre_tokenize(texts, self._special_ids)
        tokens = words.distinct.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [cache.get(t) or encode_token(t) for t in tokens], pa.large_binary()
        )
        data, offsets = unpack_binary_array(encoded.take(words.codes))
        return build_list_array(data.view(np.int32), offsets[words.offsets] // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        pieces, (ids, offsets) = self._pieces.value, unpack_list_array(id_lists)
        unknown_id = len(pieces) - 1
        piece_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, piece_offsets = unpack_binary_array(pieces.take(piece_ids))
        byte_strings = build_binary_array(data, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


def merge_symbols(
    ids: list[int], ranks: list[dict[int, int]], merges: list[tuple[int, int, int]]
) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost first on ties.

    Symbols are stored in a doubly linked list and candidate pairs in a heap. The heap uses lazy
    deletion: entries invalidated by an earlier merge are skipped when popped.

    Args:
        ranks: shifted merge ranks, indexed by left id and then right id; the last element is empty.
        merges: the left, right and merged ids, indexed by rank.
    """
    symbols = [*ids, TOMBSTONE]
    prev_links = list(range(-1, len(ids)))
    next_links = list(range(1, len(ids) + 1))
    heap = [
        rank | pos
        for pos, left in enumerate(ids)
        if (rank := ranks[left].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left, right, merged = merges[entry >> POSITION_BITS]
        pos = entry & POSITION_MASK
        right_pos = next_links[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        symbols[pos], symbols[right_pos] = merged, TOMBSTONE
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
            heappush(heap, rank | prev_pos)
        if (rank := ranks[merged].get(symbols[next_pos])) is not None:
            heappush(heap, rank | pos)
    return [symbol for symbol in symbols if symbol != TOMBSTONE]
