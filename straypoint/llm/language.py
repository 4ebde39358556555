"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram vector is the element-wise product
of its letter vectors, each rotated by its position (*binding*). A text vector is the sum of its
n-gram vectors (*bundling*), and a language prototype is the sum of its text vectors. The predicted
language is the one whose prototype has the highest cosine similarity to the text vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from straypoint.llm.arrays import mix64, row_numbers
from straypoint.llm.texts import (
    SPACE,
    code_points,
    column,
    map_characters,
    limit_arrow_batch_size,
    iter_slices,
    clean_text_column,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
LETTER_BITS = 21
SLICE_BYTES = 1 << 20
# Number of texts and n-grams per matrix multiplication.
BLOCK_TEXTS, BLOCK_GRAMS = 128, 512


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as ``dims``-dimensional vectors, using character n-grams of length 1 to 3.

    Case is ignored, and each run of non-letter characters is treated as a single space.
    """

    dims: int = 1024
    n: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dims < 64 or self.dims % 64 or not 1 <= self.n <= 3:
            raise ValueError("dims must be a multiple of 64, and n between 1 and 3")

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-grams that contain a letter, packed into integers, and their row indices."""
        codepoints, offsets = code_points(texts)
        letters = np.insert(
            map_characters(codepoints, _normalize_char, np.uint32), offsets, SPACE
        )
        row_ids = np.append(row_numbers(offsets + np.arange(len(offsets))), len(texts))
        # Keep only the last space of each run, so it belongs to the same text as the next word.
        keep_indices = np.flatnonzero(
            np.append((letters[:-1] != SPACE) | (letters[1:] != SPACE), True)
        )
        letters = letters.take(keep_indices).astype(np.int64)
        row_ids = row_ids.take(keep_indices)

        ngram_count = max(len(letters) - self.n + 1, 0)
        ngrams = letters[:ngram_count]
        for position in range(1, self.n):
            ngrams = ngrams << LETTER_BITS | letters[position : position + ngram_count]
        last_inner = max(self.n - 2, 0)
        is_valid = (
            row_ids[:ngram_count] == row_ids[last_inner : last_inner + ngram_count]
        ) & (ngrams != SPACE)
        return ngrams[is_valid], row_ids[:ngram_count][is_valid]

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the n-gram vectors as packed bits, where 1 encodes -1 and XOR is multiplication."""
        salts = np.random.default_rng(self.seed).integers(1 << 63, size=self.dims // 64)
        ngram_vectors = np.zeros((len(ngrams), self.dims // 8), np.uint8)
        for position in range(self.n):
            letters = ngrams >> (LETTER_BITS * position) & ((1 << LETTER_BITS) - 1)
            unique_letters, inverse = np.unique(letters, return_inverse=True)
            random_bits = mix64(
                mix64(unique_letters.astype(np.uint64))[:, None]
                + salts.astype(np.uint64)
            )
            rotated = np.roll(
                np.unpackbits(random_bits.view(np.uint8), axis=1), position, axis=1
            )
            ngram_vectors ^= np.packbits(rotated, axis=1)[inverse]
        return ngram_vectors

    def bundle(
        self, ngrams: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the exact sum of the n-gram vectors in each group."""
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_vectors = self.bind(encoded.dictionary.to_numpy())
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * n_groups + group_ids
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        # float32 represents every integer below 2^24 exactly.
        dtype = np.float32 if len(ngrams) < 1 << 24 else np.float64
        negative_counts = np.zeros((n_groups, self.dims), dtype)
        for offset in range(0, len(ngram_vectors), BLOCK_GRAMS):
            bits = np.unpackbits(
                ngram_vectors[offset : offset + BLOCK_GRAMS], axis=1
            ).astype(dtype)
            start, end = np.searchsorted(
                flat_indices, [offset * n_groups, (offset + len(bits)) * n_groups]
            )
            block_counts = np.zeros(len(bits) * n_groups, dtype)
            block_counts[flat_indices[start:end] - offset * n_groups] = counts[
                start:end
            ]
            negative_counts += block_counts.reshape(-1, n_groups).T @ bits
        return np.bincount(group_ids, minlength=n_groups)[
            :, None
        ] - 2 * negative_counts.astype(np.int64)


def _normalize_char(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else SPACE


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of ``prototypes`` for each of the sorted ``languages``."""

    encoder: NgramEncoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        encoder: NgramEncoder = NgramEncoder(),
    ) -> LanguageModel:
        """Sum the labelled texts into one prototype per language; duplicate rows count each time.

        Each task pre-aggregates to one vector per language, which avoids skew in the shuffle.

        Raises:
            ValueError: if there are more than ``MAX_LANGUAGES``, which bounds the model's size.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums: dict[str, np.ndarray] = {}
            for batch in batches:
                for chunk in iter_slices(batch["text"], SLICE_BYTES):
                    encoded_langs = batch["lang"][chunk].dictionary_encode()
                    labels = encoded_langs.dictionary.to_pylist()
                    ngrams, row_ids = encoder.ngrams(batch["text"][chunk])
                    vectors = encoder.bundle(
                        ngrams,
                        encoded_langs.indices.to_numpy().take(row_ids),
                        len(labels),
                    )
                    for label, vector in zip(labels, vectors):
                        partial_sums[label] = partial_sums.get(label, 0) + vector
            if partial_sums:
                yield pa.record_batch(
                    {"lang": list(partial_sums), "vector": list(partial_sums.values())}
                )

        limit_arrow_batch_size(docs.sparkSession)
        labelled_df = docs.select(
            clean_text_column(text).alias("text"),
            column(lang).cast("string").alias("lang"),
        ).filter("lang IS NOT NULL")
        sums = (
            labelled_df.mapInArrow(
                aggregate_partition, "lang string, vector array<bigint>"
            )
            .select("lang", posexplode("vector").alias("dim", "value"))
            .groupBy("lang", "dim")
            .agg(F.sum("value").alias("value"))
            .limit(MAX_LANGUAGES * encoder.dims + 1)
            .toArrow()
            .sort_by([("lang", "ascending"), ("dim", "ascending")])
        )
        if len(sums) > MAX_LANGUAGES * encoder.dims:
            raise ValueError(f"column {lang} holds more than {MAX_LANGUAGES} languages")
        prototypes = sums["value"].to_numpy().reshape(-1, encoder.dims)
        return cls(encoder, sums["lang"].unique().to_pylist(), prototypes)

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

        Only the text column is used, and texts are never truncated. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages. Ties are
        broken alphabetically by language, so duplicate rows get identical results.
        """
        encoder = self.encoder
        labels = np.array([*self.languages, UNDETERMINED], object)
        broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(
            self.prototypes.astype(np.float64)
        )

        def predict_slice(texts: pa.Array) -> tuple:
            ngrams, row_ids = encoder.ngrams(texts)
            scores = _cosine_similarities(
                encoder.bundle(ngrams, row_ids, len(texts)), broadcast_prototypes.value
            )
            has_letter = np.bincount(row_ids, minlength=len(texts)) > 0
            best_indices = np.column_stack(
                [scores, np.where(has_letter, -np.inf, np.inf)]
            ).argmax(axis=1)
            return pa.array(labels[best_indices], pa.string()), scores.max(
                axis=1, initial=0
            ).clip(0, 1)

        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs,
            clean_text_column(text),
            predict_slice,
            schema,
            SLICE_BYTES,
            BLOCK_TEXTS,
        )


def _cosine_similarities(vectors: np.ndarray, prototypes: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities of integer-valued vectors, or 0 where either is zero."""
    norm_products = np.outer(
        np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    return vectors @ prototypes.T / np.maximum(norm_products, 1)
