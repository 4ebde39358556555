"""Tests for cell pruning in approximate neighbor search."""

import numpy as np
import pytest

from straypoint.kernels import cell_tree
from straypoint.kernels.ball_shares import SearchBudget, find_candidate_leaves
from straypoint.kernels.nearest import NeighborRule, find_nearest

K = 20
DIMS = 16
N_POINTS = 131_072
N_QUERIES = 100


class Forest:
    """Points partitioned into 128 cells, plus queries from one cell and their local search radii."""

    def __init__(self):
        self.points = np.random.default_rng(0).normal(size=(DIMS, N_POINTS))
        splits = cell_tree.build_tree_from_sample(self.points[:, ::8], 128)
        roots = np.zeros(N_POINTS, np.int32)
        lengths = np.full(N_POINTS, DIMS)
        self.leaf = cell_tree.assign_leaves(
            splits, roots, self.points.T.ravel(), lengths
        )
        extents = [
            (leaf, axis, len(coords), coords.min(), coords.max())
            for leaf in np.unique(self.leaf)
            for axis, coords in enumerate(self.points[:, self.leaf == leaf])
        ]
        self.tree = (
            splits,
            cell_tree.aggregate_extents(splits, 1, *map(np.array, zip(*extents))),
            self.leaf[0],
        )
        member_ids = np.flatnonzero(self.leaf == self.leaf[0])
        self.ids, self.queries = (
            member_ids[:N_QUERIES],
            self.points[:, member_ids[:N_QUERIES]],
        )
        local_neighbors = find_nearest(
            self.queries,
            self.points[:, member_ids],
            member_ids,
            K,
            NeighborRule(),
            self.ids,
        )
        self.radius = local_neighbors.distances[K - 1 :: K]

    def visits(self, skip_fraction: float, order=slice(None)) -> set[tuple]:
        budget = SearchBudget(np.full(N_QUERIES, skip_fraction), DIMS)
        query_balls = self.queries[:, order], self.radius[order]
        rows, leaves, _ = find_candidate_leaves(*self.tree, *query_balls, budget)
        return set(zip(np.arange(N_QUERIES)[order][rows], leaves))


@pytest.fixture(scope="module")
def forest():
    return Forest()


def test_zero_budget_visits_all_cells_within_radius(forest):
    query_balls = forest.queries, np.full(N_QUERIES, np.inf), forest.radius
    rows, leaves, distances, _ = cell_tree.find_leaves_within_radius(
        *forest.tree, *query_balls, NeighborRule()
    )
    assert forest.visits(0.0) == set(zip(rows, leaves))

    budget = SearchBudget(np.full(N_QUERIES, 0.04), DIMS)
    *_, min_distances = find_candidate_leaves(
        *forest.tree, forest.queries, forest.radius, budget
    )
    assert (min_distances[rows] <= distances).all()


def test_pruning_skips_most_cells_and_keeps_high_recall(forest):
    visits = forest.visits(0.04)
    assert visits < forest.visits(0.0) and len(visits) < 0.3 * len(forest.visits(0.0))
    neighbors = find_nearest(
        forest.queries,
        forest.points,
        np.arange(N_POINTS),
        K,
        NeighborRule(),
        forest.ids,
    )
    required_visits = zip(
        np.arange(N_QUERIES).repeat(K), forest.leaf[neighbors.positions]
    )
    assert (
        np.mean(
            [pair in visits or pair[1] == forest.leaf[0] for pair in required_visits]
        )
        > 0.9
    )


def test_visited_cells_are_independent_of_query_order_and_batch_size(
    forest, monkeypatch
):
    visits = forest.visits(0.04)
    monkeypatch.setattr("straypoint.kernels.ball_shares.VALUES_PER_STEP", 2000)
    assert (
        forest.visits(0.04, np.random.default_rng(1).permutation(N_QUERIES)) == visits
    )
