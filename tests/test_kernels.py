import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from straypoint.kernels import cell_tree
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import TIE_POLICIES, NeighborRule, find_nearest
from tests import brute_force

deterministic_settings = settings(
    max_examples=250, deadline=None, derandomize=True, database=None
)


def assert_neighbors_match(actual, expected, distances):
    rows = np.repeat(np.arange(len(expected)), actual.counts)
    assert actual.counts.tolist() == [len(neighbors) for neighbors in expected]
    assert actual.positions.tolist() == np.concatenate(expected).tolist()
    assert actual.distances.tolist() == distances[rows, actual.positions].tolist()


@st.composite
def point_sets(draw):
    """Generate lattices (for distance ties) or Gaussian clouds at extreme scales, with an optional outlier."""
    rng = np.random.default_rng(draw(st.integers(0, 1000)))
    shape = draw(st.sampled_from([1, 2, 7, 60, 400])), draw(
        st.sampled_from([1, 2, 3, 9, 30])
    )
    lattice_size = draw(st.sampled_from([None, 2, 9]))
    points = (
        rng.integers(0, lattice_size, shape) if lattice_size else rng.normal(size=shape)
    )
    points = points * draw(st.sampled_from([1.0, 0.1, 1e-9, 1e-165, 1e12, 1e200]))
    points += draw(st.sampled_from([0.0, 0.0, 1e6]))
    points[0] += draw(st.sampled_from([0.0, 1e10]))
    return points


@deterministic_settings
@given(
    point_sets(),
    st.sampled_from([1, 3, 20, 500]),
    st.sampled_from(TIE_POLICIES),
    st.sampled_from([Metric(), Metric("manhattan"), Metric(decimals=9)]),
)
def test_find_nearest_matches_brute_force(points, k, ties, metric):
    ids = np.arange(len(points))
    actual = find_nearest(
        points.T, points.T, ids, k, NeighborRule(metric, ties), own_ids=ids
    )
    distances = brute_force.distance_matrix(points, points, metric.name)
    assert_neighbors_match(
        actual, brute_force.find_neighbors(metric.key(distances), k, ties), distances
    )


@deterministic_settings
@given(point_sets(), st.integers(0, 1000))
def test_find_nearest_respects_per_query_k_and_radius(points, seed):
    rng = np.random.default_rng(seed)
    queries = points[rng.integers(0, len(points), 200)] * rng.choice(
        [1, 1.1, -3], (200, 1)
    )
    distances = brute_force.distance_matrix(queries, points)
    k = rng.integers(1, 8, 200)
    radius = np.sort(distances)[
        np.arange(200), rng.integers(0, min(9, len(points)), 200)
    ]
    radius[::7] /= 2
    actual = find_nearest(
        queries.T, points.T, np.arange(len(points)), k, NeighborRule(), radius=radius
    )
    candidates = enumerate(brute_force.find_neighbors(distances, 8, skip_self=False))
    expected = [
        neighbors[distances[row, neighbors] <= radius[row]][: k[row]]
        for row, neighbors in candidates
    ]
    assert_neighbors_match(actual, expected, distances)


def test_many_duplicates_are_searched_in_linear_time():
    points = np.zeros((2, 100_000))
    ids = np.arange(100_000)
    actual = find_nearest(points, points, ids, 3, NeighborRule(), own_ids=ids)
    assert actual.positions.reshape(-1, 3)[1].tolist() == [0, 2, 3]
    assert (actual.positions.reshape(-1, 3)[3:] == [0, 1, 2]).all()


def test_approximate_search_returns_k_neighbors_per_query():
    points = np.random.default_rng(0).normal(size=(4, 3000))
    ids = np.arange(3000)
    actual = find_nearest(
        points, points, ids, 20, NeighborRule(thoroughness=0.1), own_ids=ids
    )
    assert (actual.counts == 20).all()


def test_tree_splits_balance_cells_under_skewed_density():
    rng = np.random.default_rng(0)
    points = np.hstack(
        [rng.normal(size=(2, 30_000)) / 1000, rng.normal(size=(2, 60_000))]
    )
    tree = cell_tree.build_tree_from_sample(points[:, ::30], per_leaf=150)
    roots = np.zeros(90_000, np.int32)
    lengths = np.full(90_000, 2)
    leaves = cell_tree.assign_leaves(tree, roots, points.T.ravel(), lengths)
    sizes = np.unique(leaves, return_counts=True)[1]
    assert len(sizes) == 20
    assert sizes.max() < 1.5 * sizes.mean()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Metric("hamming"),
        lambda: NeighborRule(ties="last"),
        lambda: NeighborRule(thoroughness=0),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
