import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, lit

from straypoint import distances_to, inspect_surroundings
from straypoint.operators.cells import CellIndex
from straypoint.operators.locations import edges_with_ties
from straypoint.operators.neighbors import knn_join, neighbor_lists, reverse_lists
from straypoint.operators.search import NeighborSearch
from straypoint.plans.limits import CONF_PREFIX
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions, values


def expected_neighbor_lists(queries, points, k, ties="first", metric="euclidean"):
    distances = brute_force.distance_matrix(queries, points, metric)
    return [
        neighbors.tolist()
        for neighbors in brute_force.find_neighbors(
            distances, k, ties, queries is points
        )
    ]


@pytest.mark.parametrize(
    ("k", "ties", "metric"),
    [
        (4, "first", "euclidean"),
        (70, "first", "manhattan"),
        (4, "include", "euclidean"),
        (4, "distinct", "euclidean"),
    ],
)
def test_search_across_cells_matches_brute_force(spark, tiny_limits, k, ties, metric):
    positions = generate_skewed_positions()
    knn_lists = neighbor_lists(
        create_points_df(spark, positions), k, ties=ties, metric=metric
    )
    assert values(knn_lists, "neighbor_ids") == expected_neighbor_lists(
        positions, positions, k, ties, metric
    )


def test_knn_join_handles_many_distant_queries(spark, tiny_limits):
    points = generate_skewed_positions()
    queries = np.vstack([np.full((200, 2), -500.0), generate_skewed_positions(1)[:60]])
    knn_lists = knn_join(
        create_points_df(spark, queries), create_points_df(spark, points), 5
    )
    assert values(knn_lists, "neighbor_ids") == expected_neighbor_lists(
        queries, points, 5
    )


def test_search_stays_exact_when_cell_tree_reaches_size_limit(spark, tiny_limits):
    positions = np.random.default_rng(0).normal(size=(400, 3))
    points = create_points_df(spark, positions)
    limits_conf = {f"{CONF_PREFIX}tree_bytes": "440", f"{CONF_PREFIX}task_values": "1"}
    with session_settings(spark, limits_conf):
        index = CellIndex(points, 5)
        tile_sizes = index.points.groupBy("cell", "tile").count().collect()
        assert len({row.cell for row in tile_sizes}) <= 3 < len(tile_sizes)
        assert max(row["count"] for row in tile_sizes) <= index.task_rows
        knn_lists = neighbor_lists(points, 5)
        assert values(knn_lists, "neighbor_ids") == expected_neighbor_lists(
            positions, positions, 5
        )
        knn_lists = knn_join(create_points_df(spark, -positions), points, 5)
        assert values(knn_lists, "neighbor_ids") == expected_neighbor_lists(
            -positions, positions, 5
        )


def test_small_query_set_pushes_cell_filter_down_to_stored_index(
    spark, tiny_limits, capsys
):
    positions = np.random.default_rng(0).normal(size=(2500, 2))
    index = CellIndex(create_points_df(spark, positions), 5)
    index.store_by_cell()
    query_positions = np.array([[0.0, 0.0], [0.5, -1.0], [40.0, 3.0]])
    queries = create_points_df(spark, query_positions)

    candidates = index.points_for(index.place(queries))
    candidates.explain("formatted")
    assert "PushedFilters: [In(cell" in capsys.readouterr().out
    assert candidates.count() <= 3 * index.tile_rows
    knn_lists = NeighborSearch(index).lists_for(queries, 5)
    assert values(knn_lists, "neighbor_ids") == expected_neighbor_lists(
        query_positions, positions, 5
    )


def test_index_keeps_only_first_few_duplicates(spark, tiny_limits):
    index = CellIndex(create_points_df(spark, [0] * 500 + [1, 2]), 3)
    assert sorted(row.id for row in index.points.collect()) == [0, 1, 2, 3, 4, 500, 501]


def test_hub_reverse_list_can_be_split_into_chunks(spark, tiny_limits):
    knn_lists = spark.range(300).selectExpr(
        "id", "array(if(id = 0, 1L, 0L)) AS neighbor_ids", "array(1d) AS distances"
    )
    assert values(reverse_lists(knn_lists), "neighbor_ids")[:3] == [
        list(range(1, 300)),
        [0],
        [],
    ]
    chunks = values(
        reverse_lists(knn_lists, split_at=50).filter("id = 0"), "neighbor_ids"
    )
    assert sorted(sum(chunks, [])) == list(range(1, 300))
    assert max(map(len, chunks)) < 100


def test_edges_with_ties_pairs_all_duplicates_across_chunks(spark):
    edges = edges_with_ties(create_points_df(spark, [0] * 600 + [1]), 3)
    assert (
        edges.agg(count("*"), count_distinct("id", "neighbor_id")).first()
        == (360_000,) * 2
    )


@pytest.mark.parametrize(
    "positions", [[[1, 2], [3]], [[1, 2], [np.nan, 0]], [[np.inf]], [[]]]
)
def test_rejects_invalid_points(spark, positions):
    with pytest.raises(ValueError, match="features must be finite"):
        neighbor_lists(create_points_df(spark, positions), 1)


def test_rejects_reserved_column_name(spark):
    with pytest.raises(ValueError, match="radius"):
        neighbor_lists(create_points_df(spark, [0, 1]).withColumn("radius", lit(1)), 1)


def test_rejects_queries_with_mismatched_dimensions(spark):
    with pytest.raises(Exception, match="as many features"):
        knn_join(
            create_points_df(spark, [0]), create_points_df(spark, [(0, 0), (1, 1)]), 1
        )


@pytest.mark.parametrize("ties", ["first", "include"])
def test_partial_results_from_many_cells_are_merged_in_batches(
    spark, tiny_limits, monkeypatch, ties
):
    monkeypatch.setattr("straypoint.operators.search.LISTS_MERGED_AT_ONCE", 3)
    positions = np.random.default_rng(0).integers(0, 2, (400, 40))
    knn_lists = neighbor_lists(create_points_df(spark, positions), 5, ties=ties)
    expected = brute_force.find_neighbors(
        brute_force.distance_matrix(positions, positions), 5, ties
    )
    assert values(knn_lists, "neighbor_ids") == [
        neighbors.tolist() for neighbors in expected
    ]


def test_distances_to_targets_of_any_dimension(spark):
    distances = distances_to(
        create_points_df(spark, [(1, 2, 2)]), [(0, 0, 0), (1, -1, 6), (1, 2)]
    )
    assert values(distances, "dist", "target_no") == [3, 5, None]


def test_inspect_surroundings_matches_brute_force(spark, tiny_limits):
    positions, targets = np.split(
        np.random.default_rng(0).integers(0, 9, (560, 3)), [500]
    )
    points = create_points_df(spark, positions)
    report = inspect_surroundings(
        points, create_points_df(spark, 2 * targets), radius=5, k=6
    )
    within_radius = brute_force.distance_matrix(2 * targets, positions) < 5
    lof = brute_force.lof(positions, 6).round(9)
    assert values(report, "n_points") == within_radius.sum(axis=1).tolist()
    expected_top_ids = [
        (lof * row).argmax() if row.any() else None for row in within_radius
    ]
    assert values(report, "top_id") == expected_top_ids
