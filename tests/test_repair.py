"""Tests for nearest-neighbor search and imputation on vectors with missing values."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from straypoint import repair_gaps
from straypoint.kernels.metric import Metric
from straypoint.kernels.partial_match import BOX_POINTS, find_nearest_on_known_axes
from straypoint.kernels.shortlists import TopKBuffer
from straypoint.operators import repair
from tests import brute_force
from tests.frames import create_points_df, values
from tests.test_kernels import (
    assert_neighbors_match,
    point_sets,
    deterministic_settings,
)

SKIP_MISSING_METRIC = Metric(skips_gaps=True)


def distances_ignoring_missing(queries, points):
    is_finite = np.isfinite(queries)
    rows = (
        brute_force.distance_matrix([q[mask]], points[:, mask])
        for q, mask in zip(queries, is_finite)
    )
    return np.vstack(list(rows))


def inject_missing_values(positions, rng):
    """Replace random values with NaN, keeping at least one value per vector."""
    draws = rng.random(positions.shape)
    return np.where(
        draws < np.minimum(draws.max(axis=1, keepdims=True), 0.5), np.nan, positions
    )


@deterministic_settings
@given(point_sets(), st.integers(0, 1000))
def test_partial_match_equals_brute_force(points, seed):
    rng = np.random.default_rng(seed)
    queries = points[rng.integers(0, len(points), 40)] * rng.choice(
        [1, 1.1, -3], (40, 1)
    )
    queries = inject_missing_values(queries, rng)
    k = rng.integers(1, 8, 40)
    distances = distances_ignoring_missing(queries, points)
    radius = np.where(k % 2, np.inf, np.sort(distances)[:, min(3, len(points) - 1)])
    ids = np.arange(len(points))
    actual = find_nearest_on_known_axes(
        queries.T, points.T, ids, k, SKIP_MISSING_METRIC, radius
    )
    candidates = enumerate(brute_force.find_neighbors(distances, 8, skip_self=False))
    expected = [
        neighbors[distances[row, neighbors] <= radius[row]][: k[row]]
        for row, neighbors in candidates
    ]
    assert_neighbors_match(actual, expected, distances)


def test_ties_on_known_axes_do_not_trigger_full_scan(monkeypatch):
    points = np.zeros((2, 50_000))
    candidate_counts = []
    original_offer = TopKBuffer.offer
    points[1] = np.random.default_rng(0).random(50_000)
    monkeypatch.setattr(
        TopKBuffer,
        "offer",
        lambda *args: (candidate_counts.append(len(args[1])), original_offer(*args)),
    )
    query = np.array([[1.0], [np.nan]])
    k = np.array([3])
    actual = find_nearest_on_known_axes(
        query, points, np.arange(50_000), k, SKIP_MISSING_METRIC, np.inf
    )
    assert actual.positions.tolist() == [0, 1, 2]
    assert sum(candidate_counts) <= 7 * BOX_POINTS


def test_missing_value_patterns_share_one_index(spark, tiny_limits, monkeypatch):
    rng = np.random.default_rng(1)
    searches = []
    original_search = repair.partial_match_search
    donors = rng.integers(0, 4, (600, 10)) * 10.0 ** rng.integers(-1, 2, 10)
    incomplete = inject_missing_values(
        donors[:400] + rng.integers(0, 2, (400, 10)), rng
    )
    assert len(np.unique(np.isnan(incomplete), axis=0)) > 200
    monkeypatch.setattr(
        repair,
        "partial_match_search",
        lambda *args: searches.append(original_search(*args)) or searches[0],
    )
    imputed_df = repair_gaps(
        create_points_df(spark, np.vstack([donors, incomplete])), 5
    )

    assert [search.index.points.count() for search in searches] == [len(donors)]
    neighbor_lists = brute_force.find_neighbors(
        distances_ignoring_missing(incomplete, donors), 5, skip_self=False
    )
    assert values(imputed_df, "nearest_id") == [
        neighbors[0] for neighbors in neighbor_lists
    ]
    expected = np.where(
        np.isnan(incomplete), donors[neighbor_lists].mean(axis=1), incomplete
    )
    assert_allclose(values(imputed_df, "features"), expected)


def test_imputation_handles_duplicate_donors_and_no_donors(spark, tiny_limits):
    vectors = [[1, 7]] * 200 + [[5, 9], [1, np.inf], [np.nan, 8.5], [np.nan, np.nan]]
    imputed_df = repair_gaps(create_points_df(spark, vectors), 2)
    assert values(imputed_df, "features") == [[1, 7], [3, 8.5], [None, None]]
    assert values(imputed_df, "nearest_id") == [0, 200, None]
    assert values(
        repair_gaps(create_points_df(spark, vectors[-3:]), 2), "n_donors"
    ) == [0, 0, 0]
