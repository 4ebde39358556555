import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from straypoint.llm import jobs, toxicity
from straypoint.llm.language import NgramEncoder, LanguageModel
from straypoint.llm.toxicity import (
    Example,
    FeatureHasher,
    Ftrl,
    ToxicityModel,
    log_count_ratio,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    generate_text,
    collect_sorted_rows,
)


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    encoder = NgramEncoder(dims=128)
    texts = ["", "Ab, c!", "12", "é", generate_text(400, 1)]

    def encode_letter(letter):
        return 1 - 2 * np.unpackbits(
            NgramEncoder(128, n=1).bind(np.array([ord(letter)]))
        ).astype(int)

    text_vectors = encoder.bundle(*encoder.ngrams(pa.array(texts)), len(texts))
    for vector, normalized_text in zip(
        text_vectors, ["", " ab c ", "", " é ", f" {texts[-1]} "], strict=True
    ):
        letter_vectors = [encode_letter(letter) for letter in normalized_text]
        trigrams = zip(letter_vectors, letter_vectors[1:], letter_vectors[2:])
        trigram_vectors = [np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in trigrams]
        assert (vector == sum(trigram_vectors)).all()


def test_language_prediction_handles_edge_case_texts(spark):
    training_rows = [
        ("the cat and the hat", "en"),
        ("der die das und", "de"),
        ("das und der die", "de2"),
    ]
    training_rows += [("日本語のテキスト", "ja"), ("zzz", None), (None, "en")]
    model = LanguageModel.fit(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    texts = [
        None,
        "",
        "12 - 3",
        "THE HAT " * 200_000,
        "日本語",
        "der die das und",
        "zzz",
    ]
    rows = collect_sorted_rows(model.predict(create_docs_df(spark, texts)))
    assert model.languages == ["de", "de2", "en", "ja"]
    assert [row["lang_pred"] for row in rows[:-1]] == [
        "und",
        "und",
        "und",
        "en",
        "ja",
        "de",
    ]
    assert rows[-1]["lang_pred"] in model.languages
    assert (rows[0]["score"], rows[5]["score"]) == (0, pytest.approx(1))


def test_language_prediction_handles_ties_and_empty_training_set(spark):
    training_docs = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert (
        LanguageModel.fit(training_docs).predict(training_docs).first().lang_pred == "a"
    )
    assert (
        LanguageModel.fit(training_docs.limit(0))
        .predict(training_docs)
        .first()
        .lang_pred
        == "und"
    )


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    ground_truth = spark.read.parquet(f"{sample_tables}/documents.parquet")
    held_out = (
        jobs.identify_languages(spark, sample_tables)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    assert held_out.agg(expr("avg(int(lang_pred = lang))")).first()[0] >= 0.98


def test_first_ftrl_update_matches_closed_form():
    learner = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.25, epochs=1)
    indices, weights = learner.learn(
        [Example(np.array([3, 12]), np.array([1, 0.3]), 1)], np.ones(16)
    )
    # The word and bias gradients are -0.5; the word pair's -0.15 is within the L1 threshold.
    assert indices.tolist() == [3, 16]
    assert weights == pytest.approx((0.5 - 0.2) / ((1 + 0.5) / 2 + 0.25))


def test_feature_values_saturate_and_word_features_have_lower_bound():
    hasher = FeatureHasher(usual_words=3)
    word_index, *stem_indices = hasher.vectors(pa.array(["grumpkin"]))[0]
    texts = pa.array(
        ["grumpkin a GRUMPKIN", "", "grumpkins b c", "grumpkin" + " d" * 53]
    )
    indices, values, offsets = hasher.vectors(
        texts, among=np.array([word_index, *stem_indices])
    )
    assert offsets.tolist() == [0, 3, 3, 5, 8]
    assert indices.tolist() == [
        word_index,
        *stem_indices,
        *stem_indices,
        word_index,
        *stem_indices,
    ]
    assert values == pytest.approx([1, 1, 1, 2 / 3, 2 / 3, 0.3, 0.1, 0.1])


def test_log_count_ratio_is_nonzero_only_for_discriminative_features():
    examples = [
        Example(np.array([0, 1 + label]), np.ones(2), label) for label in (0, 1) * 4
    ]
    assert log_count_ratio(examples, 4) == pytest.approx(
        [0, np.log(2), np.log(2), 0], abs=1e-6
    )


def test_detects_toxic_word_with_unseen_suffixes(spark):
    # "grumpkin" is a made-up insult; each toxic text uses it with a different suffix.
    rng = random.Random(0)
    filler = generate_words(300, 1)
    suffixes = generate_words(400, 2)
    texts = [
        " ".join([*rng.sample(filler, 30), "grumpkin" * (n % 2) + suffix])
        for n, suffix in enumerate(suffixes)
    ]
    docs = create_docs_df(spark, [*texts, " ".join(rng.choices(filler, k=50_000))])
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "doc_id % 2 AS toxic")
    rows = collect_sorted_rows(ToxicityModel.fit(docs, labels).score(docs))
    assert [row["predicted"] for row in rows[300:]] == [0, 1] * 50 + [0]


def test_learns_toxic_unigrams_bigrams_and_skip_grams(spark):
    # The insults are made up. The multi-word ones are non-toxic when their words are reordered.
    rng = random.Random(0)
    filler = generate_words(300, 1)
    phrases = ["{}", "turnip soggy", "away {} go"], [
        "grumpkin",
        "soggy turnip",
        "go {} away",
    ]
    texts = [
        " ".join(
            [*rng.sample(filler, 9), rng.choice(phrases[n % 2]), *rng.sample(filler, 9)]
        )
        for n in range(3000)
    ]
    docs = create_docs_df(
        spark, [text.format(rng.choice(filler)) for text in texts] + EDGE_CASE_TEXTS
    )
    labels = [(n, n % 2) for n in range(2500)] + [
        (1, 0),
        (2600, None),
        (None, 1),
        (10**6, 1),
    ]
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    rows = collect_sorted_rows(model.score(docs))
    assert (
        np.mean([row["predicted"] == row["doc_id"] % 2 for row in rows[2500:3000]])
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[3000]["score"] == rows[3001]["score"] < 0.5
    assert len(model.slots) < 400


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs = create_docs_df(spark, [*EDGE_CASE_TEXTS, generate_text(60_000, 1)])
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "0 AS toxic"), max_per_class=3
    )
    assert {row["predicted"] for row in collect_sorted_rows(model.score(docs))} == {0}


def test_toxicity_error_rates_on_held_out_documents(spark):
    # Use the larger sample: the smaller one has fewer than ten held-out toxic documents.
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = (
        jobs.score_toxicity(spark, tables_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_ftrl_matches_dense_reference_implementation():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.5, beta=1, l1=0.4, l2=0.1, epochs=2)
    x = rng.random((60, 9)) * (rng.random((60, 9)) < 0.4)
    labels = (x[:, 0] + x[:, 1] > x[:, 2]).astype(int)
    z, n, shuffle_rng = np.zeros(10), np.zeros(10), np.random.default_rng(0)

    def compute_weights():
        soft_thresholded = -(z - np.sign(z) * learner.l1) * (abs(z) > learner.l1)
        return soft_thresholded / (
            (learner.beta + np.sqrt(n)) / learner.alpha + learner.l2
        )

    for row in [*shuffle_rng.permutation(60), *shuffle_rng.permutation(60)]:
        values = np.append(x[row], 1)
        w = compute_weights()
        g = (1 / (1 + np.exp(-w @ values)) - labels[row]) * values
        z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / learner.alpha * w
        n += g * g
    examples = [
        Example(np.flatnonzero(row), row[row > 0], label)
        for row, label in zip(x, labels)
    ]
    indices, learned_weights = learner.learn(examples, np.ones(9))
    assert np.bincount(indices, learned_weights) == pytest.approx(
        compute_weights(), abs=1e-5
    )


def test_predicts_language_with_nearest_centroid(spark):
    texts = [generate_text(5 + n % 20, n) for n in range(60)]
    encoder = NgramEncoder()
    docs = (
        create_docs_df(spark, texts)
        .withColumn("lang", expr("string(doc_id % 3)"))
        .repartition(4)
    )
    rows = collect_sorted_rows(
        LanguageModel.fit(docs.filter("doc_id < 30")).predict(docs)
    )
    vectors = np.vstack(
        [encoder.bundle(*encoder.ngrams(pa.array([text])), 1) for text in texts]
    )
    language_vectors = vectors[:30].reshape(10, 3, -1).sum(axis=0)
    cosines = (
        vectors
        @ language_vectors.T
        / np.outer(*(np.linalg.norm(v, axis=1) for v in (vectors, language_vectors)))
    )
    assert [int(row["lang_pred"]) for row in rows] == cosines.argmax(axis=1).tolist()
    assert [row["score"] for row in rows] == pytest.approx(cosines.max(axis=1))


def test_deduplicates_training_rows_and_scores_long_texts_without_truncation(spark):
    # The insult is made up for the test.
    texts = [generate_text(30, n) + " you grobnik" * (n % 2) for n in range(80)]
    docs = create_docs_df(spark, texts)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    model = ToxicityModel.fit(docs, labels)
    model_with_duplicates = ToxicityModel.fit(
        docs.union(create_docs_df(spark, [texts[1]] * 500, [1] * 500)), labels
    )
    assert np.array_equal(model.slots, model_with_duplicates.slots) and len(model.slots)
    assert (
        np.array_equal(model.weights, model_with_duplicates.weights)
        and model.bias == model_with_duplicates.bias
    )

    long_text = generate_text(200_000, 1000)
    scored = model.score(
        create_docs_df(spark, [long_text, long_text + " you grobnik" * 5000])
    )
    assert [row["predicted"] for row in collect_sorted_rows(scored)] == [0, 1]


@pytest.mark.parametrize("room, n_kept", [(0, 0), (2, 1), (7, 4), (1000, 20)])
def test_limits_training_sample_to_feature_budget(spark, room, n_kept):
    # A four-letter word has two features: the whole word and one stem.
    sample = spark.range(20).selectExpr("10 - id AS lot", "'word' AS text")
    limited_sample = toxicity._limit_to_feature_budget(sample, FeatureHasher(), room)
    assert [row["lot"] for row in collect_sorted_rows(limited_sample, "lot")] == list(
        range(-9, -9 + n_kept)
    )
