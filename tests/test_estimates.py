"""Tests that approximate jobs match the exact results within their error bounds."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint.jobs import embeddings, plots, scoring, sql
from straypoint.operators.approximate import (
    approximate_neighbor_lists,
    lof_of_sample,
    sample_size_for,
)
from straypoint.operators.lof import SMOOTHING
from tests import brute_force
from tests.comparing import run_sql
from tests.frames import create_points_df, values


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_knn_meets_recall_threshold(spark, tables_dir):
    valid_embeddings = run_sql(tables_dir, f"FROM {sql.EMBEDDINGS} ORDER BY id")
    ids = valid_embeddings["id"].to_numpy()
    vectors = valid_embeddings["features"].to_pylist()
    distances = brute_force.distance_matrix(vectors, vectors)
    knn_pdf = embeddings.approx_knn_embeddings(spark, tables_dir).toPandas()
    knn_pdf = knn_pdf.sort_values(["vec_id", "dist", "neighbor_id"])
    rows = np.searchsorted(ids, knn_pdf.vec_id)
    columns = np.searchsorted(ids, knn_pdf.neighbor_id)

    assert knn_pdf.neighbor_rank.tolist() == [1, 2, 3, 4, 5] * len(ids)
    assert (rows != columns).all() and not knn_pdf.duplicated(
        ["vec_id", "neighbor_id"]
    ).any()
    assert knn_pdf.dist.tolist() == distances[rows, columns].tolist()
    assert (knn_pdf.dist <= np.sort(distances)[rows, 5]).mean() >= 0.85


@pytest.mark.parametrize(
    ("positions", "expected"),
    [([0, 1, 3], [[1, 2], [0, 2], [1, 0]]), ([0], [[]]), ([], [])],
)
def test_returns_all_neighbors_with_fewer_than_k_points(spark, positions, expected):
    neighbors_df = approximate_neighbor_lists(create_points_df(spark, positions), 5)
    assert values(neighbors_df, "neighbor_ids") == expected


def test_plot_sample_keeps_all_outliers_and_two_percent_of_inliers(spark, tables_dir):
    query = f"SELECT id, score FROM {sql.POINTS} JOIN {sql.run_scores('current')} USING (id)"
    scored_pdf = run_sql(tables_dir, query).to_pandas()
    sample_pdf = plots.plot_sample(spark, tables_dir).toPandas()
    assert set(sample_pdf.point_id[sample_pdf.weight == 1]) == set(
        scored_pdf.id[scored_pdf.score > 1.5]
    )
    expected = (~(scored_pdf.score > 1.5)).sum() / 50
    assert abs((sample_pdf.weight == 50).sum() - expected) <= 4 * expected**0.5


def test_sampled_point_scores_match_brute_force(spark):
    positions = np.random.default_rng(2).normal(size=(900, 2))
    scores_df, n_points = lof_of_sample(
        create_points_df(spark, positions), k=3, error=0.385
    )
    ids, lof = zip(*scores_df.collect())
    assert n_points == 900 and 10 < len(ids) < 45
    assert_allclose(lof, brute_force.lof(positions, 3)[list(ids)])


def test_sampled_outlier_fractions_are_within_error_bound(spark, tables_dir):
    lof = run_sql(tables_dir, f"FROM {sql.scores(sql.POINTS, 50, SMOOTHING)}")[
        "lof"
    ].to_numpy()
    lof = lof.round(9)
    masks = {"at_least_1.0": lof >= 1, "above_1.2": lof > 1.2, "above_1.5": lof > 1.5}
    expected = {
        name: pytest.approx(mask.mean(), abs=0.01) for name, mask in masks.items()
    }
    estimates = scoring.estimate_outlier_share(spark, tables_dir).collect()
    assert estimates == [
        (name, len(lof), fraction) for name, fraction in expected.items()
    ]
    assert (
        sample_size_for(0.01, len(lof)) < len(lof)
        and sample_size_for(0.01, 10**12) < 40_000
    )
