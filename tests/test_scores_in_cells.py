"""Tests that scores depending on a single cell are computed locally and only the rest need joins."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint.operators import approximate, locations
from straypoint.operators.lof import local_outlier_factor
from straypoint.plans.limits import CONF_PREFIX
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, values


@pytest.fixture
def few_cells(spark):
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "400"}):
        yield


def test_most_sampled_points_are_scored_locally(spark, few_cells, monkeypatch):
    positions = np.random.default_rng(0).normal(size=(1500, 2)).round(2)
    query_dfs = []
    original_lists_for = approximate.NeighborSearch.lists_for
    monkeypatch.setattr(
        approximate.NeighborSearch,
        "lists_for",
        lambda *args, **kwargs: query_dfs.append(args[1])
        or original_lists_for(*args, **kwargs),
    )
    scores_df, _ = approximate.lof_of_sample(
        create_points_df(spark, positions), k=3, error=0.05
    )
    ids, lof = zip(*scores_df.collect())
    assert_allclose(lof, brute_force.lof(positions, 3)[list(ids)])
    assert len(set(ids)) == len(ids) > 600 and 0 < query_dfs[0].count() < 0.4 * len(ids)


@pytest.fixture
def stored_edges(monkeypatch):
    materialized = []
    original_materialize = locations.materialize_counted
    monkeypatch.setattr(
        locations,
        "materialize_counted",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    return materialized


@pytest.mark.parametrize("ties", ["include", "distinct"])
def test_lof_with_ties_materializes_edges_only_near_cell_boundaries(
    spark, few_cells, stored_edges, ties
):
    positions = np.random.default_rng(1).integers(0, 60, (1700, 2))
    scores_df = locations.lof_with_ties(create_points_df(spark, positions), 3, ties)
    assert_allclose(values(scores_df, "lof"), brute_force.lof(positions, 3, ties=ties))
    ((edges_df, _),) = stored_edges
    assert 0 < edges_df.select("id").distinct().count() < 0.5 * len(positions)


def test_weighted_lof_materializes_edges_only_near_cell_boundaries(
    spark, few_cells, stored_edges
):
    positions = np.random.default_rng(2).random((1200, 2))
    weights = 1 + np.arange(1200) % 3
    points_df = create_points_df(spark, positions).selectExpr(
        "*", "1 + id % 3 AS weight"
    )
    expected = brute_force.lof(positions.repeat(weights, axis=0), 4)[
        np.cumsum(weights) - 1
    ]
    assert_allclose(values(locations.weighted_lof(points_df, k=4), "lof"), expected)
    ((edges_df, _),) = stored_edges
    assert 0 < edges_df.select("id").distinct().count() < 0.5 * len(positions)


def test_neighbor_lists_are_returned_only_for_candidate_outliers(spark, few_cells):
    positions = np.random.default_rng(3).random((1200, 2))
    scores_df = local_outlier_factor(
        create_points_df(spark, positions), 3, keep_lists=True, lists_above=1.5
    )
    expected_lof = brute_force.lof(positions, 3)
    neighbor_lists = values(scores_df, "neighbor_ids")
    assert_allclose(values(scores_df, "lof"), expected_lof)
    expected_neighbors = list(
        brute_force.find_neighbors(brute_force.distance_matrix(positions, positions), 3)
    )
    outliers = np.flatnonzero(expected_lof > 1.5)
    assert [neighbor_lists[row] for row in outliers] == [
        list(expected_neighbors[row]) for row in outliers
    ]
    assert 0 < len(outliers) < sum(map(bool, neighbor_lists)) < 0.4 * len(positions)
