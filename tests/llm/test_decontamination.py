import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from straypoint.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    Matcher,
    align,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_words,
    generate_text,
    collect_sorted_rows,
)

pytestmark = pytest.mark.filterwarnings("ignore:.* too short to look for")

SEQUENCES = st.lists(st.integers(0, 3), max_size=14).map(np.array)


def local_alignment_score(a, b):
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        diagonal_score = scores[i, j] + (MATCH if a[i] == b[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_full_matrix_smith_waterman(passage, item):
    score, start, end = align(passage, item)
    assert (
        score
        == local_alignment_score(passage, item)
        == local_alignment_score(passage[start:end], item)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_flags_edited_copies_but_not_clean_documents(spark, broadcasts, request):
    if not broadcasts:
        request.getfixturevalue("tiny_limits")
    instruction = generate_text(20, 99)
    items = [generate_text(40, n) for n in range(6)] + [
        generate_text(40, 0),
        None,
        "too short",
        generate_text(6, 50),
    ]
    items += [f"{instruction} {generate_text(15, 200 + n)}" for n in range(20)]
    words = items[2].split()
    leaks = {
        items[0].upper().replace(" ", ",\n"): 0,
        replace_random_words(items[1], 10, 1): 1,
        " ".join(words[:12] + words[15:30] + ["some", "new", "words"] + words[30:]): 2,
        " ".join(items[3].split()[10:26]): 3,
        f"{replace_random_words(items[4], 2, 2)} {generate_text(5000, 7)} {items[5]}": 5,
        items[9]: 9,
        items[17]: 17,
    }
    texts = [
        f"{generate_text(100, 300 + n)} {leak} {generate_text(50, 400 + n)}"
        for n, leak in enumerate(leaks)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 8),
        "too short",
        f"{instruction} {generate_text(15, 9)}",
    ]
    clean_texts += [" ".join(words[:8]), " ".join(reversed(words))]
    benchmark = create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = collect_sorted_rows(
        find_contamination(
            create_docs_df(spark, texts + clean_texts + texts[:1] * 90), benchmark
        )
    )

    assert [row["item_id"] for row in rows] == [
        *leaks.values(),
        *[None] * len(clean_texts),
        *[0] * 90,
    ]
    assert all(
        row["contaminated"] == (row["score"] > 0) == (row["n_items"] > 0)
        for row in rows
    )
    assert [rows[0][name] for name in ("score", "start_word", "end_word")] == [
        1,
        100,
        140,
    ]
    assert rows[0]["n_items"] == 1
    assert rows[3]["score"] == 16 / 40
    assert (rows[4]["n_items"], rows[4]["start_word"]) == (2, 5140)


def collect_contamination(spark, texts, items, matcher=None):
    benchmark = create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")
    return collect_sorted_rows(
        find_contamination(create_docs_df(spark, texts), benchmark, matcher=matcher)
    )


def test_finds_passages_shared_by_many_benchmark_items(spark):
    passages = {
        n_items: generate_text(120 + 70 * (n_items % 5), n_items)
        for n_items in (8, 9, 50)
    }
    items = [
        f"{text} {generate_text(6, 100 * n + m)}"
        for n, text in passages.items()
        for m in range(n)
    ]
    items += passages.values()
    texts = [
        f"{generate_text(40, n)} {item} {generate_text(40, 2 * n)}"
        for n, item in enumerate(items, 10**5)
    ]
    rows = collect_contamination(spark, texts, items)
    assert [(row["item_id"], row["score"]) for row in rows] == [
        (n, 1) for n in range(len(items))
    ]
    assert [row["n_items"] for row in rows[-3:]] == [9, 10, 51]


def test_handles_unsegmented_scripts_and_short_items(spark):
    rng = random.Random(0)
    question, filler = (
        "".join(map(chr, rng.sample(range(0x4E00, 0x5200), 80))) for _ in "ab"
    )
    items = [question, "who wrote this down", "two words", "lonely", None]
    texts = [
        filler + question + filler,
        filler,
        "So, who wrote this down?",
        "a Two words b",
        "lonely",
    ]
    with pytest.warns(UserWarning, match="3 benchmark items"):
        assert [
            row["item_id"] for row in collect_contamination(spark, texts, items)
        ] == [0, None, 1, None, None]
    rows = collect_contamination(spark, texts, items, Matcher(min_item_words=1))
    assert [row["item_id"] for row in rows] == [0, None, 1, 2, 3]


def test_recall_against_brute_force_alignment(spark):
    rng = random.Random(1)
    vocabulary = sorted(set(generate_words(400, 1)))

    def sample_word_ids(size):
        return rng.choices(
            range(len(vocabulary)), 1 / np.arange(1, len(vocabulary) + 1), k=size
        )

    def perturb_item(item, edit_rate):
        """Replace each word with 0-2 random words with probability ``edit_rate``, then pad."""
        parts = (
            sample_word_ids(rng.randrange(3)) if rng.random() < edit_rate else [word]
            for word in item
        )
        return (
            sample_word_ids(30)
            + [word for part in parts for word in part]
            + sample_word_ids(9)
        )

    items = [sample_word_ids(rng.randint(8, 60)) for _ in range(25)]
    docs = [perturb_item(rng.choice(items), n % 6 / 10) for n in range(150)]
    docs += [sample_word_ids(150) for _ in range(30)]
    scores = np.array(
        [[align(np.array(doc), item)[0] for item in items] for doc in docs]
    )
    expected = (
        scores >= [MATCH * max(7, min(len(item) / 2, 13)) for item in items]
    ).sum(axis=1)
    decoded_corpora = (
        [" ".join(vocabulary[n] for n in word_ids) for word_ids in corpus]
        for corpus in (docs, items)
    )
    actual = np.array(
        [row["n_items"] for row in collect_contamination(spark, *decoded_corpora)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() > 80
