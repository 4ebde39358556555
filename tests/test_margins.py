"""Tests that searching the margin around a block resolves most queries with exact results."""

import numpy as np
import pytest

from straypoint.kernels import nearest as kernel
from straypoint.kernels.metric import Metric
from tests import brute_force

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "line": RNG.normal(size=(1500, 1)),
    "long tails": RNG.standard_cauchy((1500, 3)),
    "lattice": RNG.integers(0, 25, (1500, 2)) / 10,
    "far apart": RNG.normal(size=(1500, 2)) + RNG.integers(0, 7, (1500, 1)) * 1e9,
    "tiny": RNG.normal(size=(1500, 2)) * 1e-22,
    "huge": RNG.normal(size=(1500, 2)) * 10.0 ** RNG.integers(0, 40, (1500, 1)),
    "wide": RNG.normal(size=(1500, 3)) @ RNG.normal(size=(3, 15)),
}


@pytest.mark.parametrize(
    "ties, decimals", [("first", None), ("first", 2), ("include", None)]
)
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_neighbor_lists_match_brute_force(cloud, ties, decimals):
    points = POINT_CLOUDS[cloud].T.copy()
    ids = np.arange(1500)
    rule = kernel.NeighborRule(Metric(decimals=decimals), ties)
    actual = kernel.find_nearest(points, points, ids, 7, rule, ids)
    sort_keys = rule.metric.key(brute_force.distance_matrix(points.T, points.T))
    expected = brute_force.find_neighbors(sort_keys, 7, ties)
    assert actual.counts.tolist() == [len(neighbors) for neighbors in expected]
    assert np.array_equal(actual.positions, np.concatenate(expected))


def test_few_queries_fall_back_to_bounding_box_search(monkeypatch):
    query_counts = []
    shortlist = kernel._CandidateFilter.shortlist
    monkeypatch.setattr(
        kernel._CandidateFilter,
        "shortlist",
        lambda *args: query_counts.append(len(args[2])) or shortlist(*args),
    )
    points = np.random.default_rng(1).normal(size=(3, 20_000))
    ids = np.arange(20_000)
    kernel.find_nearest(points, points, ids, 20, kernel.NeighborRule(), ids)
    assert sum(query_counts) < 0.1 * len(ids)


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_external_queries_return_neighbors_within_radius(cloud):
    points, queries = np.split(POINT_CLOUDS[cloud], [1000])
    distances = brute_force.distance_matrix(queries, points)
    radius = np.sort(distances)[np.arange(500), np.arange(500) % 12]
    radius[::7], radius[::11] = np.inf, 0
    actual = kernel.find_nearest(
        queries.T, points.T, np.arange(1000), 7, kernel.NeighborRule(), radius=radius
    )
    candidates = enumerate(brute_force.find_neighbors(distances, 7, skip_self=False))
    expected = [
        neighbors[distances[row, neighbors] <= radius[row]]
        for row, neighbors in candidates
    ]
    assert actual.counts.tolist() == [len(neighbors) for neighbors in expected]
    assert np.array_equal(actual.positions, np.concatenate(expected))


@pytest.mark.parametrize("radius", [np.inf, 3.0])
def test_margins_expand_for_high_dimensional_points(monkeypatch, radius):
    monkeypatch.setattr(
        kernel._CandidateFilter, "shortlist", lambda *_: pytest.fail("no margin served")
    )
    points, queries = np.split(
        np.random.default_rng(2).normal(size=(12_100, 16)), [12_000]
    )
    actual = kernel.find_nearest(
        queries.T, points.T, np.arange(12_000), 20, kernel.NeighborRule(), radius=radius
    )
    expected = np.sort(brute_force.distance_matrix(queries, points))[:, :20]
    assert np.array_equal(actual.distances, expected[expected <= radius])


def test_one_dimensional_search_skips_bounding_boxes(monkeypatch):
    monkeypatch.setattr(
        kernel, "compact_blocks", lambda *_: pytest.fail("boxes were built")
    )
    points = np.random.default_rng(3).normal(0, 30, (1, 1500)).round()
    ids = np.arange(1500)
    actual = kernel.find_nearest(points, points, ids, 20, kernel.NeighborRule(), ids)
    expected = brute_force.find_neighbors(
        brute_force.distance_matrix(points.T, points.T), 20
    )
    assert np.array_equal(actual.positions, np.concatenate(expected))
