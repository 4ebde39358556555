"""Tests for approximate nearest neighbor search with NN-descent."""

import numpy as np
import pytest

from straypoint import SMOOTHING, estimate_lof_by_descent
from straypoint.jobs import embeddings, sql
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.operators import approximate, descent
from straypoint.plans.limits import CONF_PREFIX
from straypoint.plans.scratch import materialize
from straypoint.plans.tiles import group_by_tile
from tests import brute_force
from tests.comparing import run_sql
from tests.conftest import session_settings
from tests.frames import create_points_df, values


def generate_clustered_positions(n_points: int, dims: int = 24) -> np.ndarray:
    """Generate clusters of about 100 points, with 10% of all points at the same position."""
    rng = np.random.default_rng(n_points)
    centers = rng.normal(0, 2, (n_points // 100, dims))
    positions = rng.choice(centers, n_points) + rng.normal(size=(n_points, dims))
    positions[::10] = positions[0]
    return positions


def compute_recall(neighbors_df, positions: np.ndarray, k: int) -> float:
    ids = np.arange(len(positions))
    distances = np.array(values(neighbors_df, "distances"))
    exact = find_nearest(
        positions.T, positions.T, ids, k, NeighborRule(), ids
    ).distances.reshape(-1, k)
    neighbor_ids = np.array(values(neighbors_df, "neighbor_ids"))
    assert (
        distances.shape == exact.shape
        and (np.diff(np.sort(np.c_[ids, neighbor_ids])) > 0).all()
    )
    assert np.allclose(
        distances, np.linalg.norm(positions[neighbor_ids] - positions[:, None], axis=2)
    )
    return (distances <= exact[:, -1:]).mean()


def test_reaches_target_recall_with_bounded_shuffle_per_point(spark, monkeypatch):
    monkeypatch.setattr(descent, "TILE_ROWS", 64)
    monkeypatch.setattr(
        approximate, "_probed_lists", lambda *_: pytest.fail("descent stalled")
    )
    positions = generate_clustered_positions(4000)
    shuffle_counts = []
    original_group_by_tile = descent.group_by_tile
    monkeypatch.setattr(
        descent,
        "group_by_tile",
        lambda *args: shuffle_counts.append(args[2]) or original_group_by_tile(*args),
    )
    neighbors_df = approximate.approximate_neighbor_lists(
        create_points_df(spark, positions), 5
    )
    assert compute_recall(neighbors_df, positions, 5) >= 0.9
    assert shuffle_counts[0] == descent.FIRST_CURVES * 4000
    assert 1 < len(shuffle_counts) <= 4 and max(shuffle_counts) <= 33 * 4000


def test_falls_back_to_probing_when_descent_stalls(spark, monkeypatch):
    monkeypatch.setattr(descent, "TILE_ROWS", 64)
    monkeypatch.setattr(
        descent.NNDescent, "improved", lambda self, edges, round_no: edges
    )
    positions = np.random.default_rng(0).normal(size=(900, 40))
    neighbors_df = approximate.approximate_neighbor_lists(
        create_points_df(spark, positions), 5
    )
    assert compute_recall(neighbors_df, positions, 5) >= 0.85


def measure_first_round(
    spark, monkeypatch, positions: np.ndarray
) -> tuple[float, float]:
    """Return the number of vectors shuffled per point in the first round and the resulting recall."""
    shuffle_counts = []
    monkeypatch.setattr(
        descent,
        "group_by_tile",
        lambda *args: shuffle_counts.append(args[2]) or group_by_tile(*args),
    )
    search = descent.NNDescent.over(
        materialize(create_points_df(spark, positions)), len(positions), 16
    )
    edges_df = search.improved(materialize(search.first_edges()), 0)
    neighbors_df = materialize(
        approximate._edges_to_lists(edges_df.filter("neighbor_rank <= 5"))
    )
    return shuffle_counts[-1] / len(positions), compute_recall(
        neighbors_df, positions, 5
    )


def test_graph_aware_tiling_reduces_shuffle_and_improves_recall(spark, monkeypatch):
    monkeypatch.setattr(descent, "TILE_ROWS", 512)
    positions = generate_clustered_positions(8000)
    shuffle_volume, recall = measure_first_round(spark, monkeypatch, positions)
    # With no anchor edges, each point is its own anchor, so tiling ignores the graph.
    monkeypatch.setattr(descent, "ANCHOR_EDGES", 0)
    baseline_shuffle_volume, baseline_recall = measure_first_round(
        spark, monkeypatch, positions
    )
    assert shuffle_volume < 0.6 * baseline_shuffle_volume and recall > max(
        baseline_recall, 0.95
    )


def test_descent_approximates_exact_scores_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(descent, "TILE_ROWS", 200)
    positions = generate_clustered_positions(1600)
    rng = np.random.default_rng(1)
    positions[1::20] += rng.uniform(0.5, 3, (80, 1)) * rng.normal(size=(80, 24))
    exact = brute_force.lof(positions, 10, eps=SMOOTHING)
    scores_df = estimate_lof_by_descent(
        create_points_df(spark, positions), 10, eps=SMOOTHING
    )
    estimate = np.array(values(scores_df, "lof"))
    assert (abs(estimate / exact - 1) <= 0.05).mean() >= 0.99 and (
        exact > 1.5
    ).sum() > 30
    assert (
        (estimate[exact > 1.5] > 1.5).mean()
        >= 0.95
        <= (exact[estimate > 1.5] > 1.5).mean()
    )


@pytest.mark.parametrize("n_points", [0, 1])
def test_points_without_neighbors_have_null_scores(spark, n_points):
    points_df = spark.range(n_points).selectExpr("id", "array(1d, 2d) AS features")
    assert values(estimate_lof_by_descent(points_df, 3), "lof") == [None] * n_points


def test_edge_case_embedding_scores_match_brute_force(spark, odd_tables):
    valid_embeddings = run_sql(odd_tables, f"FROM {sql.EMBEDDINGS} ORDER BY id")
    exact = brute_force.lof(valid_embeddings["features"].to_pylist(), 20, eps=SMOOTHING)
    scores_df = embeddings.approx_lof_embeddings(spark, odd_tables)
    np.testing.assert_allclose(
        values(scores_df, "lof_estimate", "vec_id"), exact, rtol=1e-6
    )


def test_skips_rounds_that_would_shuffle_more_than_probing(spark, monkeypatch):
    monkeypatch.setattr(descent, "TILE_ROWS", 64)
    positions = np.random.default_rng(0).normal(size=(900, 40))
    shuffle_counts = []
    monkeypatch.setattr(
        descent,
        "group_by_tile",
        lambda *args: shuffle_counts.append(args[2]) or group_by_tile(*args),
    )
    with session_settings(spark, {f"{CONF_PREFIX}task_values": "100000"}):
        monkeypatch.setattr(approximate, "ROWS_PER_CENTRE", 50)
        neighbors_df = approximate.approximate_neighbor_lists(
            create_points_df(spark, positions), 5
        )
        assert compute_recall(neighbors_df, positions, 5) >= 0.88
    assert shuffle_counts == [descent.FIRST_CURVES * 900]
