"""Tests for distances and distance profiles from a table of targets to all points."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint import all_distances, distance_profiles
from straypoint.jobs import neighbors
from straypoint.operators import profiles
from straypoint.plans.limits import CONF_PREFIX
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_job_matches_reference_sql_with_mean_within_tolerance(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    actual = (
        neighbors.target_distance_profiles(spark, tables_dir)
        .toArrow()
        .sort_by("probe_id")
    )
    expected = run_sql(tables_dir, neighbors.EXACT_DISTANCE_PROFILES).sort_by(
        "probe_id"
    )
    assert_allclose(actual["mean_dist"], expected["mean_dist"], rtol=1e-3)
    assert_same_rows(actual.drop("mean_dist"), expected.drop("mean_dist"))


@pytest.mark.parametrize(
    ("points", "error"),
    [
        (generate_skewed_positions(), 1e-3),
        (np.random.default_rng(0).integers(0, 40, (1500, 2)) + 1e15, 1e-3),
        (np.random.default_rng(1).standard_t(2, (1500, 1)), 0.05),
        (np.random.default_rng(2).normal(size=(300, 20)), 1e-5),
    ],
)
def test_self_join_profiles_across_cells_match_brute_force(
    spark, tiny_limits, points, error
):
    points_df = create_points_df(spark, points)
    distances = brute_force.distance_matrix(points, points)
    actual = (
        distance_profiles(points_df, points_df, error)
        .toArrow()
        .sort_by("id")
        .to_pydict()
    )
    assert actual["n_points"] == [len(points)] * len(points)
    assert actual["min_dist"] == [0] * len(points)
    assert actual["max_dist"] == distances.max(axis=1).tolist()
    assert actual["farthest_id"] == distances.round(9).argmax(axis=1).tolist()
    assert_allclose(actual["mean_dist"], distances.mean(axis=1), rtol=error)


def test_handles_empty_points_or_targets(spark):
    point_df = create_points_df(spark, [(1, 2)])
    empty_df = create_points_df(spark, [])
    assert distance_profiles(point_df, empty_df).collect() == [
        (0, 0, None, None, None, None)
    ]
    assert (
        distance_profiles(empty_df, point_df).collect()
        == all_distances(point_df, empty_df).collect()
        == []
    )


def test_all_distances_across_blocks_match_brute_force(spark, tiny_limits):
    targets, points = np.split(np.random.default_rng(3).normal(size=(170, 3)), [70])
    actual = all_distances(
        create_points_df(spark, targets), create_points_df(spark, points)
    ).toArrow()
    actual = actual.sort_by([("id", "ascending"), ("point_id", "ascending")])
    assert (
        actual["dist"].to_pylist()
        == brute_force.distance_matrix(targets, points).ravel().tolist()
    )


def test_profiles_scan_few_cells_per_target(spark, monkeypatch):
    targets, points = np.split(np.random.default_rng(4).random((40_200, 2)), [200])
    query_counts = []
    original_meet_in_tiles = profiles.meet_in_tiles

    def spy_meet_in_tiles(queries, *args):
        query_counts.append(queries.count())
        return original_meet_in_tiles(queries, *args)

    monkeypatch.setattr(profiles, "meet_in_tiles", spy_meet_in_tiles)
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "1000"}):
        actual = distance_profiles(
            create_points_df(spark, targets), create_points_df(spark, points)
        )
    actual = actual.toArrow().sort_by("id")
    distances = brute_force.distance_matrix(targets, points)
    assert query_counts[0] < 6 * len(targets)
    assert actual["min_dist"].to_pylist() == distances.min(axis=1).tolist()
    assert actual["farthest_id"].to_pylist() == distances.argmax(axis=1).tolist()
    assert_allclose(actual["mean_dist"], distances.mean(axis=1), rtol=1e-3)
