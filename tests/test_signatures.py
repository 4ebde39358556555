"""Tests for Jaccard neighbor search on many sets drawn from a small tag vocabulary."""

import numpy as np
from pyspark.sql import functions as F

from straypoint.operators import jaccard
from straypoint.operators.signatures import SCHEMES
from tests import brute_force


def test_sets_within_scheme_hamming_threshold_share_a_cell(spark):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(300):
        tokens = set(rng.choice(30, 12, replace=False).tolist())
        perturbed_tokens = tokens ^ set(
            rng.choice(30, pair_id % 6, replace=False).tolist()
        )
        rows += [(pair_id, sorted(tokens)), (pair_id, sorted(perturbed_tokens))]
    sets_df = spark.createDataFrame(rows, "pair int, tokens array<bigint>")
    for scheme in SCHEMES:
        collisions_df = (
            scheme.in_cells(sets_df, 10**12)
            .groupBy("pair", "cell")
            .count()
            .filter("count = 2")
        )
        expected_pairs = {
            pair_id for pair_id in range(300) if pair_id % 6 <= scheme.n_differing
        }
        assert expected_pairs <= {row.pair for row in collisions_df.collect()}


def test_candidate_count_grows_subquadratically_with_exact_results(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_SHARED_CELL", 16)
    search_calls = []
    original_search = jaccard._search
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_search",
        lambda *args, **kwargs: search_calls.append(args)
        or original_search(*args, **kwargs),
    )
    for n_sets in (700, 2800):
        membership = (
            np.random.default_rng(n_sets).random((n_sets, 14)).argsort(axis=1) < 7
        )
        rows = [
            (n, np.flatnonzero(mask).astype(str).tolist())
            for n, mask in enumerate(membership)
        ]
        sets_df = spark.createDataFrame(rows, "id bigint, tags array<string>")
        edges = (
            jaccard.jaccard_neighbors(sets_df, 5)
            .orderBy("id", "neighbor_rank")
            .toArrow()
        )

        intersection_sizes = membership.astype(float) @ membership.T
        expected = np.concatenate(
            brute_force.find_neighbors(
                1 - intersection_sizes / (14 - intersection_sizes), 5
            )
        )
        assert edges["neighbor_id"].to_pylist() == expected.tolist()
        joined_dfs = (
            query_df.join(indexed_df.groupBy("cell").count(), "cell")
            for query_df, indexed_df, *_ in search_calls
        )
        candidate_counts.append(
            sum(df.agg(F.sum("count")).first()[0] or 0 for df in joined_dfs)
        )
        search_calls.clear()
    assert (
        candidate_counts[1] < 4**1.6 * candidate_counts[0]
        and candidate_counts[1] < 0.2 * 2800**2
    )
