import itertools
import random

import numpy as np
import pytest

from straypoint.llm import jobs, near_dedup
from straypoint.llm.minhash import find_prefix_candidates
from straypoint.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    connected_components,
    generate_text,
    collect_sorted_rows,
    load_sample_texts,
)


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def assert_matches_brute_force(rows, texts, shingle_words):
    shingle_sets = [shingle_set(text, shingle_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    expected = connected_components(len(texts), edges)
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == expected
    assert [row["kept"] for row in rows] == [
        doc_id == component_id for doc_id, component_id in enumerate(expected)
    ]


def generate_near_duplicate_corpus():
    """Generate duplicates, edits above and below the threshold, transitive matches and overlapping texts."""
    base = generate_text(150, 1)
    passage = generate_text(80, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 60,
        base.replace("a", "A").replace(" ", "\t\n"),
    ]
    texts += [replace_random_words(base, 1 + n % 7, n) for n in range(150)]
    chain_start = generate_text(99, 3)
    texts += itertools.accumulate(
        range(40),
        lambda text, seed: replace_random_words(text, 2, seed),
        initial=chain_start,
    )
    texts += [f"{passage} {generate_text(6 + n % 25, 100 + n)}" for n in range(120)]
    texts += [
        generate_text(30_000, 4),
        replace_random_words(generate_text(30_000, 4), 300, 5),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_matches_brute_force(spark):
    texts = generate_near_duplicate_corpus()
    assert_matches_brute_force(
        collect_sorted_rows(find_near_duplicates(create_docs_df(spark, texts))),
        texts,
        5,
    )


def test_matches_brute_force_with_small_leaf_and_tile_sizes(spark, tiny_limits):
    texts = generate_near_duplicate_corpus()
    result_df = find_near_duplicates(
        create_docs_df(spark, texts), shingle_words=4, leaf_rows=1, tile_rows=8
    )
    assert_matches_brute_force(collect_sorted_rows(result_df), texts, 4)


def test_finds_duplicates_among_many_pairs_just_below_threshold(spark):
    # Each text omits two of 200 shared words; only texts that omit the same two are near-duplicates.
    shared_words = generate_text(200, 1).split()
    gaps = [(2 * n, 2 * n + 1) for n in range(80)] + [
        (2 * n, 2 * n + 1) for n in range(0, 80, 4)
    ]
    texts = [
        " ".join(word for i, word in enumerate(shared_words) if i not in gap)
        + " "
        + generate_text(24, 500 + n)
        for n, gap in enumerate(gaps)
    ]
    rows = collect_sorted_rows(
        find_near_duplicates(create_docs_df(spark, texts), shingle_words=1)
    )
    assert sum(row["kept"] for row in rows) == 80
    assert_matches_brute_force(rows, texts, 1)


def test_handles_threshold_boundary_and_edge_case_keys(spark):
    texts = [
        "a b c d e",
        "a b c d",
        "p q r s",
        "p q r",
        "x y",
        "x y",
        "y x",
        "u",
        "x Y",
    ]
    docs_df = create_docs_df(spark, texts, ids=[-5, 1, 2, 3, 4, 4, 5, 5, None])
    rows = collect_sorted_rows(find_near_duplicates(docs_df, shingle_words=1))
    actual = {
        (row["doc_id"], row["text"]): (row["component_id"], row["kept"]) for row in rows
    }
    assert len(rows) == len(texts)
    assert actual == {
        (-5, "a b c d e"): (-5, True),
        (1, "a b c d"): (-5, False),
        (2, "p q r s"): (2, True),
        (3, "p q r"): (3, True),
        (4, "x y"): (4, True),
        (5, "y x"): (4, False),
        (5, "u"): (5, True),
        (None, "x Y"): (4, False),
    }


@pytest.mark.parametrize("n_rows", [3, 3000])
def test_candidate_count_scales_linearly_with_region_size(n_rows):
    zeros = np.zeros(n_rows, np.int64)
    pairs, _ = find_prefix_candidates(zeros, zeros, zeros + 10, leaf_rows=4)
    assert n_rows <= pairs.shape[1] <= 2 * n_rows


def test_job_on_sample_documents(spark, sample_tables):
    texts = load_sample_texts(sample_tables)
    assert_matches_brute_force(
        collect_sorted_rows(jobs.group_near_documents(spark, sample_tables)), texts, 4
    )


@pytest.mark.parametrize("n_families", [3, 12])
def test_avoids_all_pairs_comparison_between_similar_clusters(
    spark, monkeypatch, n_families
):
    pair_counts = []
    original_pairs_across_sides = near_dedup._PairSearch.pairs_across_sides

    def pairs_spy(search, prefixes):
        pair_counts.append(original_pairs_across_sides(search, prefixes).count())
        return original_pairs_across_sides(search, prefixes)

    # Each template replaces a different span of the base text.
    monkeypatch.setattr(near_dedup._PairSearch, "pairs_across_sides", pairs_spy)
    base = generate_text(400, 1).split()
    templates = [
        " ".join([*base[:n], generate_text(28, n), *base[n + 28 :]])
        for n in range(8, 380, 32)
    ]
    texts = [replace_random_words(templates[n % n_families], 1, n) for n in range(360)]
    rows = collect_sorted_rows(find_near_duplicates(create_docs_df(spark, texts)))
    assert_matches_brute_force(rows, texts, 5)
    assert sum(row["kept"] for row in rows) == n_families and sum(pair_counts) <= len(
        texts
    )
