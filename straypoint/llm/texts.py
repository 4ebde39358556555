"""Apply vectorized functions to a text column and tokenize batches of texts into hashed words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from straypoint.llm.arrays import (
    unpack_binary_array,
    bounded_slices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Bytes of text a task processes at a time; small enough for its arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_000_000
SPACE = 0x20
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a text batch takes tens of megabytes, and the JVM and Python each keep several copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(
    values: pa.Array, slice_size: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    """Split a string or list array into slices of whole rows to bound memory usage.

    Structs are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return bounded_slices(length_fn(values).to_numpy(), slice_size, max_rows)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], tuple],
    schema: str,
    slice_size: int = SLICE_BYTES,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_col``.

    Only ``input_col`` is sent to Python. No shuffle is needed, and column pruning still applies.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, slice_size, max_rows):
                yield pa.StructArray.from_arrays(compute(values[row_slice]), names)

    result = arrow_udf(compute_batches, result_type)(input_col)
    return df.withColumns({name: result[name] for name in names})


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the per-text offsets."""
    joined = str(unpack_binary_array(texts)[0], "utf-8")
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return codepoints, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(
    codepoints: np.ndarray, convert: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``convert`` to every character, calling it once per distinct character."""
    alphabet = np.union1d(np.arange(256), codepoints[codepoints > 255])
    lookup_table = np.zeros(alphabet[-1] + 1, dtype)
    lookup_table[alphabet] = [
        convert(chr(codepoint)) for codepoint in alphabet.tolist()
    ]
    return lookup_table.take(codepoints)


class Words(NamedTuple):
    """A batch of texts tokenized into words.

    Attributes:
        data: the concatenated text bytes, with every non-word byte replaced by a space.
        starts, ends: the byte range of each word in ``data``.
        offsets: per-text offsets into ``starts`` and ``ends``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed in 8-byte chunks and stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        heads = uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix64(heads) + sizes.view(np.uint64)

        long_word_idx = np.flatnonzero(sizes > 8)
        n_chunks = (sizes.take(long_word_idx) - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), n_chunks)
        chunks = uint64_view[self.starts.take(word_idx) + chunk_offsets]
        chunks &= _PREFIX_BYTE_MASKS.take(
            sizes.take(word_idx) - chunk_offsets, mode="clip"
        )
        tail_hashes = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_chunks)[:-1]
        )
        return hashes

    def stems(self, n_bytes: int) -> Words:
        """Truncate each word to an ``n_bytes`` prefix, which its inflected forms tend to share."""
        return self._replace(ends=np.minimum(self.ends, self.starts + n_bytes))


def build_folding_table(separators: bytes) -> bytes:
    """Build a table for :func:`tokenize_bytes` that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_FOLDING = build_folding_table(b" \t\n\v\f\r")
PUNCTUATION_FOLDING = build_folding_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def tokenize_bytes(texts: pa.Array, folding_table: bytes) -> Words:
    """Translate the UTF-8 bytes with ``folding_table``, then split on spaces."""
    data, offsets = unpack_binary_array(texts)
    return _split_on_spaces(
        np.frombuffer(data.tobytes().translate(folding_table), np.uint8), offsets
    )


def tokenize_unicode(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, marks and digits in any script."""
    data, offsets = unpack_binary_array(texts)
    folded = np.frombuffer(bytearray(data).translate(PUNCTUATION_FOLDING), np.uint8)
    non_ascii_idx = np.flatnonzero(data > 127)
    non_ascii = str(data.take(non_ascii_idx), "utf-8")
    normalized = non_ascii.translate(
        {ord(char): _normalize_char(char) for char in set(non_ascii)}
    )
    folded[non_ascii_idx] = np.frombuffer(normalized.encode(), np.uint8)
    return _split_on_spaces(folded, offsets)


def _normalize_char(char: str) -> str:
    """Lowercase a word character or replace a separator with spaces, preserving byte length."""
    n_bytes = len(char.encode())
    if unicodedata.category(char)[0] not in "LMN":
        return " " * n_bytes
    return char.lower() if len(char.lower().encode()) == n_bytes else char


def _split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> Words:
    in_word = data != SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def remaining_word_counts(offsets: np.ndarray) -> np.ndarray:
    """Return the number of words from each word to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def ngram_hashes(hashes: np.ndarray, left: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` words starting at each position, or the ``left`` remaining words if fewer."""
    ngrams = hashes.copy()
    for shift in range(1, n):
        extended = mix64(ngrams[:-shift]) + hashes[shift:]
        np.copyto(ngrams[:-shift], extended, where=left[:-shift] > shift)
    return ngrams
