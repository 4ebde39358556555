import random

import numpy as np
import pytest

from straypoint.llm import jobs, packets, sql, substring_dedup
from straypoint.llm.substring_dedup import LAST_ID, remove_repeated_passages
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.definitions import find_duplicate_word_indices, split_words


def assert_matches_reference(docs_df, min_words=13):
    rows = collect_sorted_rows(remove_repeated_passages(docs_df, min_words=min_words))
    ids = [LAST_ID if row["doc_id"] is None else row["doc_id"] for row in rows]
    assert len(rows) == docs_df.count()
    for row, duplicate_indices in zip(
        rows, find_duplicate_word_indices([row["text"] for row in rows], ids, min_words)
    ):
        words, spans = split_words(row["text"]), [
            tuple(s.values()) for s in row["removed_spans"]
        ]
        assert [n for span in spans for n in range(*span)] == sorted(duplicate_indices)
        assert all(end not in duplicate_indices for _, end in spans)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(duplicate_indices),
        )
        assert split_words(row["kept_text"]) == [
            w for n, w in enumerate(words) if n not in duplicate_indices
        ]


def generate_edge_case_corpus():
    """Generate duplicates, a shared phrase in varying contexts, and repeats of varying length and offset."""
    source = generate_text(400, 1)
    phrase = generate_text(9, 2)
    words = source.split()
    texts = [
        source,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source.upper(),
        replace_random_words(source, 20, 3),
        "x " * 30_000,
    ]
    texts += [
        f"{generate_text(n % 9, 100 + n)} {' '.join(words[n : n + 11 + n % 4])} z"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(4, 300 + n % 7)}\n{phrase}\t{generate_text(4, 400 + n % 11)}"
        for n in range(90)
    ]
    return (
        texts
        + [generate_text(30, 4)] * 100
        + ["y " + "x " * 13 + "y " + "x " * 12, "x " * 5000]
    )


def test_removes_repeated_passages(spark):
    docs_df = create_docs_df(
        spark, ["a b c d", " x a b\nc y\n\nb c d", "a b A b c", "y b c"], [1, 2, 3, 4]
    )
    rows = collect_sorted_rows(remove_repeated_passages(docs_df, min_words=3))
    assert [row["kept_text"] for row in rows] == [
        "a b c d",
        " x y\n\n",
        "a b A b c",
        "",
    ]


def test_matches_reference(spark):
    assert_matches_reference(create_docs_df(spark, generate_edge_case_corpus()))


def test_multi_batch_multi_hop_shuffle_with_null_and_duplicate_keys(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(substring_dedup, "BATCH_TEXT_BYTES", 1500)
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 6000)
    texts = generate_edge_case_corpus()
    rng = random.Random(0)
    ids = [rng.choice([None, 5, rng.randrange(-(2**62), 2**62)]) for _ in texts]
    assert_matches_reference(
        create_docs_df(spark, texts + texts[:20], ids + ids[:20]).repartition(5)
    )


@pytest.mark.parametrize("min_words", [1, 4, 13])
def test_matches_reference_with_two_word_vocabulary(spark, min_words):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)]
    assert_matches_reference(create_docs_df(spark, texts).repartition(3), min_words)


def test_hot_block_collapses_to_two_unresolved_probes_per_batch():
    probes = np.zeros(1000, substring_dedup._PROBE)
    probes["id"], probes["fingerprint"], probes["is_anchor"][7::7] = (
        np.arange(1000),
        5,
        True,
    )
    combined = substring_dedup._collapse_hot_probes(probes)
    assert combined[~combined["is_settled"]][["id", "is_anchor"]].tolist() == [
        (7, 1),
        (999, 0),
    ]


def test_keys_must_be_integers(spark):
    with pytest.raises(TypeError, match="integer"):
        remove_repeated_passages(create_docs_df(spark, ["a"]), key="text")


def test_job_matches_reference_sql(spark, sample_tables):
    result_df = jobs.dedup_document_passages(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, sql.WORDS_KEPT_AFTER_PASSAGE_DEDUP)
