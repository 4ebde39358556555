"""Tests for density-based clustering and noise detection."""

import numpy as np
import pytest

from straypoint import density_clusters
from straypoint.kernels.linking import find_spanning_edges
from straypoint.kernels.metric import Metric
from straypoint.operators.cells import CellIndex
from straypoint.operators.regions import build_patch_probes
from tests import brute_force
from tests.frames import create_points_df


def expected_rows(positions, radius: float, min_neighbors: int) -> list[tuple]:
    distances = brute_force.distance_matrix(positions, positions).round(9)
    core_ids = np.flatnonzero((distances <= radius).sum(axis=1) > min_neighbors)
    edges = core_ids[np.argwhere(distances[np.ix_(core_ids, core_ids)] <= radius)]
    cluster_by_core = brute_force.connected_components(
        core_ids.tolist(), edges.tolist()
    )
    nearest_cores = core_ids[distances[:, core_ids].argmin(axis=1)]
    cluster_ids = [
        cluster_by_core[core] if row[core] <= radius else None
        for row, core in zip(distances, nearest_cores)
    ]
    roles = [
        "core" if n in cluster_by_core else "border" for n in range(len(cluster_ids))
    ]
    return [
        (
            (n, "noise", None, None)
            if cluster_id is None
            else (n, roles[n], cluster_id, cluster_ids.count(cluster_id))
        )
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize(
    ("dims", "side", "radius"), [(1, 700, 3), (2, 60, 3.0), (3, 22, 2.5)]
)
def test_lattice_clusters_match_brute_force_near_percolation_threshold(
    spark, dims, side, radius
):
    positions = np.random.default_rng(dims).integers(-side // 2, side // 2, (450, dims))
    actual = sorted(
        density_clusters(create_points_df(spark, positions), radius, 3).collect()
    )
    assert actual == expected_rows(positions, radius, 3)


@pytest.mark.parametrize("dims", [2, 6])
def test_merges_duplicate_groups_connected_only_by_outermost_points(spark, dims):
    # Each point's nearest neighbors are its duplicates, and the first point in each grid cell
    # is the farthest from the cell it should connect to.
    locations = [(-0.4, 0), (2.45, 0), (0.4, 0), (2.4 + 4e-10, 0)]
    locations += [(10.4, 10), (10, 10.4), (11.8, 11.8)]
    positions = np.vstack(
        [np.repeat(locations, 5, axis=0), [[1e300, 0]] * 4, [[1e17 + 16, 0]]]
    )
    positions = np.pad(positions, [(0, 0), (0, dims - 2)])
    actual = sorted(
        density_clusters(create_points_df(spark, positions), 2, 3).collect()
    )
    assert actual == expected_rows(positions, 2, 3)
    assert {row.cluster_id for row in actual} == {0, 20, 30, 35, None}


def test_high_dimensional_clusters_match_brute_force_across_cells(spark, tiny_limits):
    # Each point's neighbor list stays within its blob, so only probes can connect two blobs.
    rng = np.random.default_rng(0)
    centres = rng.uniform(0, 22, (70, 2)) @ np.linalg.qr(rng.normal(size=(24, 2)))[0].T
    blobs = centres.repeat(5, axis=0) + rng.normal(0, 0.05, (350, 24))
    scattered_points = centres + rng.normal(0, 0.5, (70, 24))
    positions = rng.permutation(
        np.vstack([blobs, scattered_points, blobs[:1].repeat(200, axis=0)])
    )
    actual = sorted(
        density_clusters(create_points_df(spark, positions), 2.5, 3).collect()
    )
    assert actual == expected_rows(positions, 2.5, 3)
    assert {row.role for row in actual} == {"core", "border", "noise"}
    assert 5 < len({row.cluster_id for row in actual}) < 40


def test_high_dimensional_input_without_core_points_is_all_noise(spark):
    actual = sorted(
        density_clusters(create_points_df(spark, 3 * np.eye(5)), 1.0, 1).collect()
    )
    assert actual == [(n, "noise", None, None) for n in range(5)]


def test_only_points_outside_dominant_patch_generate_probes(spark, tiny_limits):
    points_df = create_points_df(spark, np.random.default_rng(0).normal(size=(400, 8)))
    index = CellIndex(
        points_df.selectExpr("*", "least(id, 3) AS patch"), 1, fold_piles=False
    )
    probe_counts_df = build_patch_probes(index, 100.0).groupBy("id").count()
    assert index.n_cells > 5
    assert sorted(probe_counts_df.collect()) == [(n, index.n_cells) for n in range(3)]


@pytest.mark.parametrize(
    ("dims", "radius"), [(1, 0.004), (5, 0.6), (32, 5.0), (32, 50.0)]
)
def test_spanning_edges_preserve_connected_components(dims, radius):
    rng = np.random.default_rng(dims)
    queries, points = rng.normal(size=(2, 1300, dims))
    query_groups, point_groups = rng.integers(0, 4000, (2, 1300))
    query_idx, point_idx = np.nonzero(
        brute_force.distance_matrix(queries, points) <= radius
    )
    groups = sorted({*query_groups.tolist(), *point_groups.tolist()})
    expected = brute_force.connected_components(
        groups, np.c_[query_groups[query_idx], point_groups[point_idx]].tolist()
    )
    edges = np.column_stack(
        find_spanning_edges(
            queries.T, query_groups, points.T, point_groups, radius, Metric()
        )
    )
    assert brute_force.connected_components(groups, edges.tolist()) == expected
    assert 0 < len(edges) == len(groups) - len(set(expected.values()))
