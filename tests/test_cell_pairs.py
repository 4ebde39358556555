"""Tests for high-dimensional neighbor search, which compares whole cells pairwise."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_set, lit, sort_array

from straypoint import neighbor_lists
from straypoint.kernels.both_ways import find_nearest_bidirectional
from straypoint.kernels.metric import Metric
from straypoint.operators import search
from straypoint.operators.cells import CellIndex
from tests import brute_force
from tests.frames import create_points_df, values
from tests.test_kernels import (
    assert_neighbors_match,
    point_sets,
    deterministic_settings,
)
from tests.test_neighbors import expected_neighbor_lists


@deterministic_settings
@given(
    point_sets(),
    st.sampled_from([1, 3, 500]),
    st.sampled_from([Metric(), Metric(decimals=9)]),
)
def test_bidirectional_search_matches_brute_force(points, k, metric):
    blocks = points, np.vstack([points[::-1] * 1.5, points[::3]])
    dist_matrix = brute_force.distance_matrix(*blocks)
    radii = [
        metric.key(np.sort(distances)[:, -1:][:, 0])
        for distances in (dist_matrix, dist_matrix.T)
    ]
    radii[0][::2], radii[1][::3] = np.inf, metric.key(dist_matrix.min(axis=0))[::3]
    results = find_nearest_bidirectional(
        tuple(block.T for block in blocks), radii, k, metric
    )
    for actual, distances, radius in zip(results, (dist_matrix, dist_matrix.T), radii):
        keys = metric.key(distances)
        exact_neighbors = enumerate(
            brute_force.find_neighbors(keys, k, skip_self=False)
        )
        assert_neighbors_match(
            actual,
            [ids[keys[n, ids] <= radius[n]] for n, ids in exact_neighbors],
            distances,
        )


def test_bidirectional_search_matches_brute_force_across_chunks(monkeypatch):
    monkeypatch.setattr("straypoint.kernels.both_ways.STRIPE", 512)
    blocks = np.split(
        np.random.default_rng(0).integers(0, 9, (1800, 4)).astype(float), [1100]
    )
    radii = [np.full(len(block), np.inf) for block in blocks]
    dist_matrix = brute_force.distance_matrix(*blocks)
    results = find_nearest_bidirectional(
        tuple(block.T for block in blocks), radii, 5, Metric()
    )
    for actual, distances in zip(results, (dist_matrix, dist_matrix.T)):
        assert_neighbors_match(
            actual, brute_force.find_neighbors(distances, 5, skip_self=False), distances
        )


def test_each_cell_pair_is_compared_once(spark, tiny_limits, monkeypatch):
    positions = np.random.default_rng(0).normal(size=(300, 64))
    captured_dfs = []
    index = CellIndex(
        search.prepare_for_search(create_points_df(spark, positions), 40), "k"
    )
    original_group_by_tile = search.group_by_tile
    monkeypatch.setattr(
        search,
        "group_by_tile",
        lambda *args: captured_dfs.append(args[0]) or original_group_by_tile(*args),
    )
    neighbors_df, _ = search.NeighborSearch(index).own_points()

    assert values(neighbors_df, "neighbor_ids") == expected_neighbor_lists(
        positions, positions, 40
    )
    _, pairs_df = captured_dfs
    cell_pairs = (
        pairs_df.groupBy("cell").agg(sort_array(collect_set("paired_cell"))).collect()
    )
    expected = itertools.combinations(range(index.n_cells), 2)
    assert index.n_cells > 5 and sorted(
        tuple(cells) for _, cells in cell_pairs
    ) == list(expected)


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_search_handles_mixed_paired_and_unpaired_cells(spark, tiny_limits, metric):
    rng = np.random.default_rng(1)
    cluster = rng.integers(-1, 2, (400, 30))
    distant_cluster = 50 + rng.normal(size=(50, 30))
    groups = [
        np.vstack([cluster, distant_cluster, cluster[[7] * 150]]),
        1 + rng.random((150, 2)),
    ]
    high_dim_df, low_dim_df = (
        create_points_df(spark, coords).withColumn("g", lit(n))
        for n, coords in enumerate(groups)
    )
    points_df = high_dim_df.union(low_dim_df).withColumn("tag", -col("id"))
    neighbors_df = neighbor_lists(points_df, 6, ["g"], metric=metric, fetch=["tag"])
    for group_id, coords in enumerate(groups):
        coords = (
            coords / np.linalg.norm(coords, axis=1, keepdims=True)
            if metric == "cosine"
            else coords
        )
        distances = brute_force.distance_matrix(coords, coords)
        distances = (distances**2 / 2).round(12) if metric == "cosine" else distances
        expected = [(-ids).tolist() for ids in brute_force.find_neighbors(distances, 6)]
        assert (
            values(neighbors_df.filter(f"g = {group_id}"), "neighbor_tag") == expected
        )
