"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013). Per-coordinate learning rates
let it learn a rare insult from a few texts while the weights of common words converge. L1
regularization keeps nearly all weights at exactly zero, so the model is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from straypoint.llm.arrays import (
    value_counts_per_row,
    build_list_array,
    unpack_list_array,
    mix64,
    row_sums,
)
from straypoint.llm.texts import (
    Words,
    column,
    tokenize_unicode,
    clean_text_column,
    with_computed_columns,
    remaining_word_counts,
)
from straypoint.plans.joins import lookup_join
from straypoint.plans.scratch import scratch_scope, store

NO_SLOT = -1
# Additive smoothing for both classes, so that a few chance occurrences do not look predictive.
PRIOR_COUNT = 8


class Example(NamedTuple):
    slots: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FeatureHasher:
    """Hash texts into sparse feature vectors with ``2 ** bits`` slots.

    Unigrams use the first quarter of the slots. Stems (prefixes of ``stem_bytes`` bytes) use the
    second, so that an insult is recognized with any suffix. Word pairs, with up to ``max_skip``
    words between them, use the upper half. Most pairs are noise, so they are scaled by
    ``pair_value``.

    Feature values grow with term frequency per ``usual_words`` words and saturate at 2, as in
    BM25, so length alone does not make a text toxic. Unigram values have a floor of
    ``least_word_value``, so no amount of other text can fully dilute a word.
    """

    bits: int = 23
    max_skip: int = 1
    pair_value: float = 0.3
    stem_bytes: tuple[int, ...] = (4, 6)
    usual_words: int = 100
    least_word_value: float = 0.3

    def vectors(
        self, texts: pa.Array, among: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return slots, values and per-text offsets, limited to the slots in ``among`` if given."""
        words = tokenize_unicode(texts)
        slots = self._slots(words)
        is_selected = (
            slots != NO_SLOT if among is None else np.isin(slots, among, kind="table")
        )
        selected_idx = np.flatnonzero(is_selected)
        offsets = np.searchsorted(selected_idx, words.offsets * slots.shape[1])
        slots, counts, offsets = value_counts_per_row(slots.take(selected_idx), offsets)

        length_ratio = np.repeat(
            np.diff(words.offsets) / self.usual_words, np.diff(offsets)
        )
        values = 2 * counts / (counts + 1 + length_ratio)
        quarter_idx = slots >> self.bits - 2
        values = np.where(
            quarter_idx == 0, np.maximum(values, self.least_word_value), values
        )
        return (
            slots,
            np.where(quarter_idx >= 2, self.pair_value * values, values),
            offsets,
        )

    def _slots(self, words: Words) -> np.ndarray:
        """Return one row per word with the slots of the features that start at that word."""
        hashes = words.hashes()
        n_remaining = remaining_word_counts(words.offsets)
        quarter_size = 1 << self.bits - 2
        shift = np.uint64(66 - self.bits)
        slot_columns = [(hashes >> shift).astype(np.int32)]
        for size in self.stem_bytes:
            stems = quarter_size + (words.stems(size).hashes() >> shift).astype(
                np.int32
            )
            slot_columns.append(
                np.where(words.ends - words.starts >= size, stems, NO_SLOT)
            )
        for distance in range(1, self.max_skip + 2):
            pairs = mix64(hashes + np.uint64(distance)) + np.roll(hashes, -distance)
            pairs = 2 * quarter_size + (pairs >> shift - np.uint64(1)).astype(np.int32)
            slot_columns.append(np.where(n_remaining > distance, pairs, NO_SLOT))
        return np.stack(slot_columns, axis=1)


def log_count_ratio(examples: list[Example], n_slots: int) -> np.ndarray:
    """Return the absolute log-count ratio between the two classes for each slot.

    Scaling features by this ratio helps when labels are scarce (Wang and Manning, ACL 2012).
    """
    totals = np.zeros((2, n_slots), np.float32)
    for slots, values, label in examples:
        totals[label, slots] += values
    class_totals = totals.sum(axis=1, keepdims=True) + 1
    totals *= class_totals.sum() / class_totals
    totals += PRIOR_COUNT
    log_non_toxic, log_toxic = np.log(totals, out=totals)
    return np.abs(log_toxic - log_non_toxic)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer, with hyperparameters named as in the paper."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 3

    def learn(
        self, examples: list[Example], scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the non-zero slots and their log-odds weights, with the bias last.

        Feature values are multiplied by their slot's scale, which the returned weights include.
        """
        bias_slot = len(scales)
        state = np.zeros((bias_slot + 1, 2), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                slots, values, label = examples[i]
                slots, values = np.append(slots, bias_slot), np.append(
                    values * scales.take(slots), 1
                )
                z, sqrt_n = state.take(slots, axis=0).T
                weights = self._weights(z, sqrt_n)
                gradient = (sigmoid(weights @ values) - label) * values
                new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
                z = z + gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
                state[slots, 0], state[slots, 1] = z, new_sqrt_n
        nonzero_slots = np.flatnonzero(np.abs(state[:bias_slot, 0]) > self.l1)
        slots = np.append(nonzero_slots, bias_slot)
        return slots, self._weights(*state[slots].T) * np.append(
            scales[nonzero_slots], 1
        )

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of non-zero ``weights``, one per entry in ``slots``, typically a few hundred."""

    features: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_per_class: int = 10_000,
        max_slots: int = 50_000_000,
        features: FeatureHasher = FeatureHasher(),
        learner: Ftrl = Ftrl(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labeled 0 or 1 in ``labels``.

        Other label values, nulls and labels with no matching document are ignored. Conflicting
        labels resolve to 1. Rows are deduplicated by key, keeping the text that sorts first.
        Feature extraction runs in parallel; weight updates are sequential and run in a single task
        that receives only the bounded sample. With no toxic examples, the model always predicts 0.

        Args:
            max_per_class: maximum number of documents per label, sampled by hash.
            max_slots: total feature count at which the sample is truncated, which bounds memory
                usage for long texts.
        """
        resolved_labels = (
            labels.select(
                column(key).alias("key"), column(label).try_cast("int").alias("label")
            )
            .filter("key IS NOT NULL AND label IN (0, 1)")
            .groupBy("key")
            .agg(F.max("label").alias("label"))
            .withColumn("lot", xxhash64("key"))
        )
        negatives, positives = (
            resolved_labels.filter(col("label") == value)
            .orderBy("lot")
            .limit(max_per_class)
            for value in (0, 1)
        )
        texts = docs.select(
            column(key).alias("key"), clean_text_column(text).alias("text")
        )
        sample = (
            lookup_join(
                texts, negatives.union(positives), ["key"], table_rows=2 * max_per_class
            )
            # Rehash so that a truncated sample still contains both classes.
            .groupBy(xxhash64("lot").alias("lot"), "label").agg(
                F.min("text").alias("text")
            )
        )

        def extract_features(texts: pa.Array) -> tuple:
            slots, values, offsets = features.vectors(texts)
            return build_list_array(slots, offsets), build_list_array(
                values.astype(np.float32), offsets
            )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples = list(_iter_examples(batches))
            if any(example.label for example in examples):
                scales = log_count_ratio(examples, 1 << features.bits)
                yield pa.record_batch(
                    list(learner.learn(examples, scales)), ["slot", "weight"]
                )

        schema = "slots array<int>, values array<float>"
        with scratch_scope(docs.sparkSession):
            sample = _limit_to_feature_budget(sample, features, max_slots)
            coefficients = (
                with_computed_columns(sample, col("text"), extract_features, schema)
                .select("lot", "label", "slots", "values")
                .repartition(1)
                .sortWithinPartitions("lot", "label")
                .mapInArrow(train, "slot bigint, weight double")
                .toArrow()
            )
        slots = coefficients["slot"].to_numpy()
        weights = coefficients["weight"].to_numpy()
        return cls(
            features, slots[:-1], weights[:-1], weights[-1] if len(weights) else -np.inf
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, in [0, 1], and ``predicted``, which is 1 if the score is at least 0.5.

        Scores depend only on the text, which is never truncated, so duplicate rows get the same
        result. Null and empty texts are scored from the bias alone. No shuffle is needed.
        """
        features, bias = self.features, self.bias
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )

        def score_slice(texts: pa.Array) -> tuple:
            model_slots, weights = broadcast_model.value
            matched_slots, values, offsets = features.vectors(texts, among=model_slots)
            contributions = (
                values * weights[np.searchsorted(model_slots, matched_slots)]
            )
            scores = sigmoid(bias + row_sums(contributions, offsets))
            return scores, (scores >= 0.5).astype(np.int32)

        return with_computed_columns(
            docs, clean_text_column(text), score_slice, "score double, predicted int"
        )


def _limit_to_feature_budget(
    sample: DataFrame, features: FeatureHasher, max_slots: int
) -> DataFrame:
    """Keep rows in ``lot`` order until their cumulative feature count reaches ``max_slots``.

    The last row may exceed the limit. The sample is bounded, and only two numbers per row are
    collected to the driver.
    """

    def count_features(texts: pa.Array) -> tuple:
        return (np.diff(features.vectors(texts)[2]).astype(np.int64),)

    counted_df = store(
        sample.sparkSession,
        with_computed_columns(sample, col("text"), count_features, "n_slots long"),
    )
    feature_counts = counted_df.select("lot", "n_slots").toArrow().sort_by("lot")
    sort_keys, n_slots = (values.to_numpy() for values in feature_counts.columns)
    excluded_keys = sort_keys[np.cumsum(n_slots) - n_slots >= max_slots]
    return (
        counted_df.filter(col("lot") < int(excluded_keys[0]))
        if len(excluded_keys)
        else counted_df
    )


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
    """Yield a compact copy of each row so that the Arrow batches can be freed."""
    for batch in batches:
        (slots, offsets), (values, _) = unpack_list_array(
            batch["slots"]
        ), unpack_list_array(batch["values"])
        for start, end, label in zip(offsets, offsets[1:], batch["label"].to_pylist()):
            yield Example(
                slots[start:end].copy(), values[start:end].astype(np.float16), label
            )
