from math import inf, nan

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint.jobs.clusters import peel_outliers
from straypoint.jobs.embeddings import top_embedding_outliers
from straypoint.operators.angles import abod
from straypoint.operators.locations import lof_by_location, lof_with_ties, weighted_lof
from straypoint.operators.lof import (
    SMOOTHING,
    attach_lof,
    local_outlier_factor,
    lof_sweep,
)
from straypoint.plans.scratch import materialize
from straypoint.sources.tables import Tables
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions, values


def test_lof_stages_match_worked_example(spark):
    scores = local_outlier_factor(
        create_points_df(spark, [0, 1, 3, 7, 20]), 2, keep_lists=True
    )
    assert values(scores, "neighbor_ids") == [[1, 2], [0, 2], [1, 0], [2, 1], [3, 2]]
    assert values(scores, "k_distance") == [3, 2, 3, 6, 17]
    assert_allclose(values(scores, "lrd"), [2 / 5, 1 / 3, 2 / 5, 1 / 5, 1 / 15])
    assert_allclose(values(scores, "lof"), [11 / 12, 6 / 5, 11 / 12, 11 / 6, 9 / 2])


@pytest.mark.parametrize(
    ("positions", "k", "eps", "expected"),
    [
        ([0, 1, 2, 4, 8], 2, 0, [7 / 8, 4 / 3, 7 / 8, 35 / 24, 8 / 3]),
        ([0, 0, 0, 5], 2, 0, [nan, nan, nan, inf]),
        ([0, 0, 0, 0, 5], 2, 0, [nan, nan, nan, nan, inf]),
        ([0, 0, 0, 5], 2, SMOOTHING, [1, 1, 1, 5e10]),
        ([0, 1, 3], 5, 0, [11 / 12, 6 / 5, 11 / 12]),
    ],
)
def test_lof_handles_ties_duplicates_and_small_inputs(
    spark, positions, k, eps, expected
):
    scores = local_outlier_factor(create_points_df(spark, positions), k, eps=eps)
    assert_allclose(values(scores, "lof"), expected)


@pytest.mark.parametrize(
    ("ties", "expected"),
    [
        ("include", [3 / 4, 7 / 6, 47 / 45, 5 / 4, 9 / 4]),
        ("distinct", [225 / 224, 329 / 360, 344 / 315, 225 / 224, 31 / 16]),
    ],
)
def test_lof_with_ties_includes_tied_neighbors(spark, ties, expected):
    scores = lof_with_ties(create_points_df(spark, [0, 1, 2, 4, 8]), 2, ties)
    assert_allclose(values(scores, "lof"), expected)


def test_duplicates_share_location_score_with_aqe_disabled(spark):
    points = create_points_df(spark, [0, 1, 3, 3, 0]).selectExpr(
        "id", "array(features[0]) AS features"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lof = values(lof_by_location(points, 2), "lof")
    assert_allclose(lof, [11 / 12, 6 / 5, 11 / 12, 11 / 12, 11 / 12])


def test_single_point_scores_null_and_empty_input_returns_no_rows(spark):
    assert local_outlier_factor(create_points_df(spark, [1])).collect() == [
        (0, None, None, None)
    ]
    assert local_outlier_factor(create_points_df(spark, [])).collect() == []


def test_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        local_outlier_factor(create_points_df(spark, [1, 2]), 0)


def test_lof_sweep_across_cells_matches_brute_force(spark, tiny_limits):
    positions = generate_skewed_positions()
    scores = materialize(lof_sweep(create_points_df(spark, positions), [2, 40]))
    for k in (2, 40):
        expected = brute_force.lof(positions, k)
        assert_allclose(values(scores.filter(f"k = {k}"), "lof"), expected, rtol=1e-12)


def test_lof_is_invariant_to_scale_translation_and_row_order(spark):
    positions = np.random.default_rng(3).integers(0, 30, (200, 3))
    scores = local_outlier_factor(create_points_df(spark, positions), 6)
    transformed = local_outlier_factor(
        create_points_df(spark, 2 * positions - 17).repartition(5), 6
    )
    assert values(transformed, "lof") == values(scores, "lof")
    assert values(transformed, "lrd") == [lrd / 2 for lrd in values(scores, "lrd")]


def test_finds_known_top_outliers_in_sample_embeddings(spark, sample_tables):
    top_outliers = (
        top_embedding_outliers(spark, sample_tables, n=3)
        .orderBy("score_rank")
        .collect()
    )
    assert [row.vec_id for row in top_outliers] == [205, 22, 394]
    assert_allclose(
        [row.lof for row in top_outliers], [1.004048, 1.003873, 1.003793], atol=1e-6
    )


def test_outlier_has_lowest_angle_variance(spark):
    points = create_points_df(spark, [(0, 0), (1, 0), (0, 1), (-1, 0), (5, 5)])
    expected = [0.210384078, 0.045644912, 0.067179050, 0.026038905, 0.000003548]
    assert_allclose(values(abod(points, 4), "abod"), expected, atol=1e-9)


def test_iterative_outlier_removal_stops_at_max_passes(spark, odd_tables):
    positions = np.array(values(Tables(spark, odd_tables).points(), "features"))
    expected_rounds, expected_lof = brute_force.remove_outliers_iteratively(
        positions, 20, 2, SMOOTHING
    )
    actual = peel_outliers(spark, odd_tables, max_passes=2)
    assert 2 in expected_rounds
    assert values(actual, "removed_round", "point_id") == expected_rounds
    assert_allclose(values(actual, "lof", "point_id"), expected_lof)


def test_attach_lof_supports_string_keys_and_tiny_feature_values(spark):
    keyed_rows = zip(["b", "a", None, "é", "B"], [x * 1e-10 for x in (0, 1, 3, 7, 20)])
    df = spark.createDataFrame(
        [*keyed_rows, ("gap", None)], "id string, features double"
    )
    scores = attach_lof(df, "id", k=2)
    assert values(scores, "id", "features") == ["b", "a", None, "é", "B", "gap"]
    expected = [11 / 12, 6 / 5, 11 / 12, 11 / 6, 9 / 2, None]
    assert values(scores, "lof", "features") == pytest.approx(expected)


def test_weights_are_equivalent_to_duplicate_points(spark):
    positions = np.array([[0.0], [1], [3], [7], [20]])
    weights = [2, 1, 3, 1, 2]
    points = create_points_df(spark, positions).selectExpr(
        "*", f"array{tuple(weights)}[id] AS n"
    )
    expected = brute_force.lof(positions.repeat(weights, axis=0), 3)[
        np.cumsum(weights) - 1
    ]
    assert_allclose(values(weighted_lof(points, "n", k=3), "lof"), expected)
