from collections import Counter

import numpy as np
import pytest

from straypoint.jobs.clusters import mutual_neighbor_clusters, outlier_groups
from straypoint.operators.graphs import (
    follow_to_roots,
    nearest_denser_neighbor,
    parent_candidates,
    with_component,
)
from straypoint.operators.lof import SMOOTHING
from straypoint.plans.limits import CONF_PREFIX
from straypoint.sources.tables import Tables
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions, values


@pytest.fixture(scope="module")
def plane(spark, odd_tables):
    """Return the points sorted by id and their kNN edges (k = 6) as pairs of row indices."""
    points = Tables(spark, odd_tables).points().orderBy("id").toPandas()
    distances = brute_force.distance_matrix(points[["x", "y"]], points[["x", "y"]])
    knn_lists = brute_force.find_neighbors(distances, 6)
    return points, {
        (row, neighbor)
        for row, neighbors in enumerate(knn_lists)
        for neighbor in neighbors
    }


def test_connected_components_of_long_path_star_and_isolated_node(spark, tiny_limits):
    edges = [(n, n + 1) for n in range(79)] + [(200, n) for n in range(80, 200)]
    nodes = with_component(
        spark.range(202), spark.createDataFrame(edges, ["id", "neighbor_id"])
    )
    assert values(nodes, "component") == [0] * 80 + [80] * 121 + [201]
    assert values(nodes, "component_size") == [80] * 80 + [121] * 121 + [1]


def test_long_parent_chain_resolves_to_root(spark):
    paths = follow_to_roots(
        spark.range(70).selectExpr("id", "if(id > 1, id - 1, NULL) parent_id")
    )
    assert values(paths, "root_id") == [0] + [1] * 69
    assert values(paths, "n_hops") == [0, *range(69)]


def test_mutual_neighbor_clusters_match_brute_force(spark, odd_tables, plane):
    points, edges = plane
    labels = brute_force.connected_components(
        points.index, [edge for edge in edges if edge[::-1] in edges]
    )
    sizes = Counter(labels.values())
    expected = [
        (points.id[row], points.id[root], sizes[root]) for row, root in labels.items()
    ]
    assert (
        sorted(mutual_neighbor_clusters(spark, odd_tables, k=6).collect()) == expected
    )


def test_outlier_groups_match_brute_force(spark, odd_tables, plane):
    points, edges = plane
    points = points.assign(lof=brute_force.lof(points[["x", "y"]], 6, SMOOTHING))
    outliers = points[points.lof.round(9) > 1.5]
    outlier_edges = [edge for edge in edges if set(edge) <= set(outliers.index)]
    groups = outliers.groupby(
        brute_force.connected_components(outliers.index, outlier_edges)
    ).agg(
        {"id": ["min", "count"], "lof": "max", "x": ["min", "max"], "y": ["min", "max"]}
    )
    assert 1 < len(groups) < len(outliers)
    np.testing.assert_allclose(
        sorted(outlier_groups(spark, odd_tables, k=6).collect()), groups
    )


def brute_force_parents(positions: np.ndarray, k: int) -> list[int | None]:
    distances = brute_force.distance_matrix(positions, positions)
    knn_lists = list(brute_force.find_neighbors(distances, k))
    ranks = [
        (distances[row, neighbors].max(), row)
        for row, neighbors in enumerate(knn_lists)
    ]
    return [
        next((n for n in neighbors if ranks[n] < rank), None)
        for rank, neighbors in zip(ranks, knn_lists)
    ]


def test_most_parents_are_resolved_within_their_cell(spark):
    positions = np.random.default_rng(0).integers(0, 150, (4000, 2))
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "1500"}):
        candidates = parent_candidates(create_points_df(spark, positions), 10)
    assert sum(map(len, values(candidates, "neighbor_ids"))) < 2.5 * len(positions)
    parents = values(nearest_denser_neighbor(candidates), "parent_id")
    assert parents == brute_force_parents(positions, 10)


def test_parents_match_brute_force_with_duplicates_and_many_cells(spark, tiny_limits):
    parents = nearest_denser_neighbor(
        parent_candidates(create_points_df(spark, generate_skewed_positions()), 4)
    )
    assert values(parents, "parent_id") == brute_force_parents(
        generate_skewed_positions(), 4
    )
