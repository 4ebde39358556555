"""Exact substring deduplication: remove passages that appear verbatim in an earlier document.

1. *Index.* Split each text into blocks of half the minimum match length. These *anchors* do not
   overlap, but every duplicate passage contains at least one full anchor from its source.
2. *Probe.* Slide a block-sized window over each text and look for a matching anchor.
3. *Extend.* Extend each hit and its anchor to the minimum match length, trying every left/right
   split of the remaining words. Matching extensions are merged into maximal duplicate spans.

Hits are never joined pairwise with anchors: each extension only looks up the first document that
contains it. A phrase shared by millions of documents with different continuations therefore costs
no more than any other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import IntegralType

from straypoint.llm.arrays import (
    build_list_array,
    mix64,
    concat_ranges,
    row_numbers,
    row_sums,
    run_offsets,
)
from straypoint.llm.frames import SizedTable, attach
from straypoint.llm.packets import PACKET_SCHEMA, BucketShuffler
from straypoint.llm.spans import (
    coverage_mask,
    split_on_whitespace,
    merge_spans,
    drop_words,
)
from straypoint.llm.texts import (
    Words,
    column,
    limit_arrow_batch_size,
    iter_slices,
    clean_text_column,
    with_computed_columns,
    remaining_word_counts,
)
from straypoint.plans.limits import max_partitions

# Bytes of text a task processes at a time: per map-side batch and per shuffle bucket.
BATCH_TEXT_BYTES = 4 << 20
BUCKET_TEXT_BYTES = 8 << 20
# Hot-key threshold: a block with more occurrences in one batch is extended without a lookup.
CROWD = 8
# Odd multipliers for two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
FIRST_ID = -(2**63)
LAST_ID = 2**63 - 1
NO_WORD = -1

_ROUTED = [("bucket", "u4"), ("is_settled", "?"), ("id", "i8")]
_PROBE = np.dtype([*_ROUTED, ("fingerprint", "u4"), ("is_anchor", "?"), ("word", "i4")])
_EXTENSION = np.dtype([*_ROUTED, ("text_hash", "i8"), ("digest", "u8"), ("word", "i4")])
_SPAN = np.dtype([*_ROUTED, ("text_hash", "i8"), ("start", "i4"), ("end", "i4")])
_SPANS = "array<struct<start_word: bigint, end_word: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 13
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and the deduplicated ``kept_text``.

    A word is removed if it is part of ``min_words`` consecutive words that also appear in the
    original text of a document with a smaller ``key``. Words are split on ASCII whitespace, and
    matching is sensitive to case and punctuation. Each span is a maximal, zero-based range
    ``[start_word, end_word)``. ``kept_text`` omits those words and the whitespace after each.

    The key must be an integer column, and null keys sort last. Rows with equal keys, including
    duplicate rows, are not deduplicated against each other. Null texts are treated as empty, and
    texts are never truncated. Passages are compared by hash, with a false positive rate of about
    one in 10^13.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    if not isinstance(docs.select(column(key)).schema[0].dataType, IntegralType):
        raise TypeError(
            f"{key} must be an integer column that puts the documents in order"
        )
    join_keys = {
        "id": coalesce(column(key).cast("long"), lit(LAST_ID)),
        "text_hash": xxhash64(clean_text_column(text)),
    }
    texts = docs.select(*join_keys.values(), clean_text_column(text)).toDF(
        *join_keys, "text"
    )
    windows = _Windows(min_words)
    duplicates = SizedTable.computed(
        docs.sparkSession,
        lambda: _find_duplicate_windows(texts, windows).withColumnRenamed(
            "starts", "removed_spans"
        ),
        "32 * size(removed_spans)",
    )
    input_col = struct(
        clean_text_column(text).alias("text"), col("removed_spans").alias("starts")
    )
    schema = (
        f"n_words bigint, n_removed bigint, removed_spans {_SPANS}, kept_text string"
    )
    return with_computed_columns(
        attach(docs, duplicates, join_keys), input_col, windows.cut, schema
    )


def _find_duplicate_windows(texts: DataFrame, windows: _Windows) -> DataFrame:
    """Return ``id``, ``text_hash`` and the ``starts`` of windows found in an earlier document."""
    limit_arrow_batch_size(texts.sparkSession)
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_buckets = max(n_bytes // BUCKET_TEXT_BYTES, max_partitions(texts.sparkSession))
    probe_shuffler = BucketShuffler.at_least(n_buckets, _PROBE, _collapse_hot_probes)
    hits = _query_buckets(
        texts, probe_shuffler, windows.probes, windows.around_hits
    ).drop("text_hash")
    hit_texts = SizedTable.of(hits, "32 * size(starts)").joined_to(texts, "id")
    extension_shuffler = BucketShuffler.at_least(
        n_buckets, _EXTENSION, _resolve_duplicate_windows
    )
    return _query_buckets(hit_texts, extension_shuffler, windows.extensions, _confirmed)


def _query_buckets(
    texts: DataFrame, shuffler: BucketShuffler, map_fn: Callable, reduce_fn: Callable
) -> DataFrame:
    """Bucket the ``map_fn`` records, run ``reduce_fn`` per bucket and group spans by document."""
    span_shuffler = replace(shuffler, record=_SPAN, combine=_merge_by_document)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BATCH_TEXT_BYTES):
                sender_id = int(_document_hashes(batch[row_slice]).sum())
                yield from shuffler.pack(
                    map_fn(batch[row_slice], shuffler), sender_id
                ).to_batches()

    def reduce_bucket(records: np.ndarray, bucket: int) -> pa.Table:
        fields = reduce_fn(records)
        return span_shuffler.pack(
            span_shuffler.records(_document_hashes(fields), **fields), bucket
        )

    def group_spans(spans: np.ndarray, bucket: int) -> pa.Table:
        spans = _merge_by_document(spans)
        offsets = run_offsets(spans["id"], spans["text_hash"])
        keys = {name: spans[name][offsets[:-1]] for name in ("id", "text_hash")}
        return pa.table(
            {**keys, "starts": _span_lists(offsets, spans["start"], spans["end"])}
        )

    # Sort deterministically so that a retried task produces the same batches.
    packets = texts.sortWithinPartitions("id", "text_hash").mapInArrow(
        map_batches, PACKET_SCHEMA
    )
    schema = f"id bigint, text_hash bigint, starts {_SPANS}"
    return span_shuffler.apply(
        shuffler.apply(packets, reduce_bucket, PACKET_SCHEMA), group_spans, schema
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of ``min_words`` words. ``starts`` lists ranges of window start positions."""

    min_words: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def cut(self, rows: pa.StructArray) -> tuple:
        """Remove the duplicate windows listed in ``starts`` and return the output columns."""
        texts = rows.field("text")
        words = split_on_whitespace(rows.field("text"))
        starts = self._listed_windows(words, rows.field("starts"))
        doc_idx = row_numbers(words.offsets)
        if len(starts):
            # Only a window's first occurrence in each text was looked up, so find the rest.
            window_hashes = _rolling_hashes(
                words.hashes(), self.min_words
            ) + doc_idx.view(np.uint64)
            is_full_window = remaining_word_counts(words.offsets) >= self.min_words
            starts = np.flatnonzero(
                (_first_indices(window_hashes[starts], window_hashes) >= 0)
                & is_full_window
            )
        span_doc_idx, start, end = merge_spans(
            doc_idx[starts], starts, starts + self.min_words
        )
        is_removed = coverage_mask(start, end, len(doc_idx))
        doc_start = words.offsets[span_doc_idx]
        offsets = np.searchsorted(span_doc_idx, np.arange(len(texts) + 1))
        spans = _span_lists(offsets, start - doc_start, end - doc_start)
        n_removed = row_sums(is_removed, words.offsets)
        return (
            np.diff(words.offsets),
            n_removed,
            spans,
            drop_words(texts, words, is_removed),
        )

    def probes(self, batch: pa.RecordBatch, shuffler: BucketShuffler) -> np.ndarray:
        words = split_on_whitespace(batch["text"])
        starts = np.flatnonzero(
            remaining_word_counts(words.offsets) >= self.block_words
        )
        hashes = _rolling_hashes(words.hashes(), self.block_words)[starts]
        doc_idx = row_numbers(words.offsets)[starts]
        word_idx = starts - words.offsets[doc_idx]
        ids = batch["id"].to_numpy()[doc_idx]
        is_anchor = word_idx % self.block_words == 0
        return shuffler.records(
            hashes, id=ids, fingerprint=hashes, is_anchor=is_anchor, word=word_idx
        )

    def around_hits(self, probes: np.ndarray) -> dict[str, np.ndarray]:
        """Return windows around probes with an earlier anchor and anchors with a later probe."""
        pending = probes.compress(~probes["is_settled"])
        anchor_fingerprints = np.unique(pending["fingerprint"][pending["is_anchor"]])
        group_idx = _first_indices(anchor_fingerprints, pending["fingerprint"])
        matched = pending.compress(group_idx >= 0)
        group_idx = group_idx[group_idx >= 0]
        min_anchor_id, max_probe_id = _id_ranges(
            matched, group_idx, len(anchor_fingerprints)
        )
        is_hit = matched["id"] > min_anchor_id[group_idx]
        is_hit |= matched["is_anchor"] & (matched["id"] < max_probe_id[group_idx])
        hits = np.concatenate(
            [probes.compress(probes["is_settled"]), matched.compress(is_hit)]
        )
        hits = hits.compress(hits["word"] != NO_WORD)
        return {
            "id": hits["id"],
            "text_hash": np.zeros(len(hits), np.int64),
            "start": np.maximum(hits["word"] + self.block_words - self.min_words, 0),
            "end": hits["word"] + 1,
        }

    def extensions(self, batch: pa.RecordBatch, shuffler: BucketShuffler) -> np.ndarray:
        words = split_on_whitespace(batch["text"])
        hashes = words.hashes()
        starts = self._listed_windows(words, batch["starts"])
        bucket_hashes, digests = (
            _rolling_hashes(hashes, self.min_words, base)[starts] for base in BASES
        )
        doc_idx = row_numbers(words.offsets)[starts]
        keys = {name: batch[name].to_numpy()[doc_idx] for name in ("id", "text_hash")}
        return shuffler.records(
            bucket_hashes, **keys, digest=digests, word=starts - words.offsets[doc_idx]
        )

    def _listed_windows(self, words: Words, starts: pa.ListArray) -> np.ndarray:
        """Return the batch-level index of the first word of each full window in ``starts``."""
        doc_idx = pc.list_parent_indices(starts).to_numpy()
        spans = starts.flatten()
        start, end = (
            spans.field(i).to_numpy() + words.offsets[doc_idx] for i in range(2)
        )
        end = np.minimum(end, words.offsets[doc_idx + 1] - self.min_words + 1)
        return concat_ranges(start, np.maximum(end - start, 0))


def _collapse_hot_probes(probes: np.ndarray) -> np.ndarray:
    """Mark hot-key probes as hits, adding placeholders for their first anchor and last probe."""
    keys = probes["bucket"].astype(np.uint64) << np.uint64(32) | probes["fingerprint"]
    sorted_keys = np.sort(keys[~probes["is_settled"]])
    hot_keys = np.unique(
        sorted_keys[CROWD:][sorted_keys[CROWD:] == sorted_keys[:-CROWD]]
    )
    group_idx = _first_indices(hot_keys, keys)
    hot_idx = np.flatnonzero((group_idx >= 0) & ~probes["is_settled"])
    placeholders = np.zeros((2, len(hot_keys)), _PROBE)
    placeholders["id"] = _id_ranges(
        probes.take(hot_idx), group_idx[hot_idx], len(hot_keys)
    )
    placeholders["bucket"], placeholders["fingerprint"] = (
        hot_keys >> np.uint64(32),
        hot_keys,
    )
    placeholders["is_anchor"][0], placeholders["word"] = True, NO_WORD
    probes = np.concatenate([probes, placeholders.ravel()])
    probes["is_settled"][hot_idx] = True
    probes["bucket"][hot_idx] = probes["fingerprint"][hot_idx] = 0
    return probes


def _id_ranges(
    probes: np.ndarray, group_idx: np.ndarray, n_groups: int
) -> tuple[np.ndarray, ...]:
    """Return each group's minimum id over its anchors and maximum id over all its probes."""
    min_id = np.full(n_groups, LAST_ID)
    max_id = np.full(n_groups, FIRST_ID)
    np.minimum.at(
        min_id, group_idx, np.where(probes["is_anchor"], probes["id"], LAST_ID)
    )
    np.maximum.at(max_id, group_idx, probes["id"].copy())
    return min_id, max_id


def _resolve_duplicate_windows(extensions: np.ndarray) -> np.ndarray:
    """Mark windows found in an earlier document as duplicates.

    The earliest document keeps one pending record per distinct window.
    """
    pending = extensions.compress(~extensions["is_settled"])
    group_idx = _first_indices(pending["digest"], pending["digest"])
    min_id = np.full(len(pending), LAST_ID)
    np.minimum.at(min_id, group_idx, pending["id"].copy())
    pending["is_settled"] = is_duplicate = pending["id"] > min_id[group_idx]

    doc_window_keys = pending["digest"] + _document_hashes(pending)
    group_idx = _first_indices(doc_window_keys, doc_window_keys)
    first_word = pending["word"].copy()
    np.minimum.at(first_word, group_idx, pending["word"].copy())
    pending["bucket"][is_duplicate] = pending["digest"][is_duplicate] = 0
    pending = pending.compress(pending["word"] == first_word[group_idx])
    return np.concatenate([extensions.compress(extensions["is_settled"]), pending])


def _confirmed(extensions: np.ndarray) -> dict[str, np.ndarray]:
    extensions = _resolve_duplicate_windows(extensions)
    duplicates = extensions.compress(extensions["is_settled"])
    keys = {name: duplicates[name] for name in ("id", "text_hash")}
    return {**keys, "start": duplicates["word"], "end": duplicates["word"] + 1}


def _merge_by_document(spans: np.ndarray) -> np.ndarray:
    """Group spans by document, sort them and merge those that overlap or are adjacent."""
    hashes = _document_hashes(spans)
    group_idx = _first_indices(hashes, hashes).astype(np.int64)
    order = np.argsort(group_idx << 32 | spans["start"])
    group_idx, start, end = merge_spans(
        group_idx[order], spans["start"][order], spans["end"][order]
    )
    merged = spans.take(group_idx)
    merged["start"], merged["end"] = start, end
    return merged


def _rolling_hashes(hashes: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """Return a polynomial hash of the ``size`` words at each position, in O(1) per window."""
    factors = base, pow(base, -1, 2**64)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.zeros(len(hashes) + size, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1 : len(hashes) + 1])
    return mix64((prefix_sums[size:] - prefix_sums[: len(hashes)]) * inverses)


def _document_hashes(rows) -> np.ndarray:
    ids, text_hashes = (
        np.asarray(rows[name]).astype(np.uint64) for name in ("id", "text_hash")
    )
    return mix64(mix64(ids) + text_hashes)


def _first_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _span_lists(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    bounds = [start.astype(np.int64), end.astype(np.int64)]
    return build_list_array(
        pa.StructArray.from_arrays(bounds, ["start_word", "end_word"]), offsets
    )
