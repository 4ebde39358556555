"""Isolation forest tests and a reference implementation that builds trees node by node."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint import IsolationForest
from straypoint.jobs import sql
from straypoint.kernels.isolation_trees import fit_trees
from tests.frames import create_points_df, values


def average_path_length(n_samples: int) -> float:
    return 2 * sum(1 / n for n in range(2, n_samples + 1))


def reference_isolation_scores(points: np.ndarray, n_trees: int = 300) -> np.ndarray:
    rng = np.random.default_rng(5)
    path_length_sums = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, rows: np.ndarray, depth: int
    ) -> None:
        varying_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(varying_axes):
            path_length_sums[rows] += depth + average_path_length(len(sample))
            return
        axis = varying_axes[rng.integers(len(varying_axes))]
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        for compare in (np.less, np.greater_equal):
            child_rows = rows[compare(points[rows, axis], threshold)]
            accumulate_path_lengths(
                sample[compare(sample[:, axis], threshold)], child_rows, depth + 1
            )

    for _ in range(n_trees):
        accumulate_path_lengths(
            rng.permutation(points)[:256], np.arange(len(points)), 0
        )
    return 2 ** (
        -path_length_sums / n_trees / average_path_length(min(256, len(points)))
    )


def test_mean_path_lengths_for_three_points():
    # The first split isolates 0 with probability 1/4 and 4 otherwise; the second isolates the rest.
    points = np.array([[0.0, 1, 4], [7, 7, 7]])
    path_lengths = fit_trees(points, 4000, 3, 8, seed=0).mean_paths(points)
    assert path_lengths == pytest.approx([1.75, 2, 1.25], abs=0.03)


def test_scores_are_independent_of_partitioning(spark, request):
    positions = np.vstack([np.random.default_rng(0).normal(size=(999, 2)), [[9, 9]]])
    points = create_points_df(spark, positions)
    options = {"n_trees": 50, "sample_size": 16}
    baseline_scores = values(
        IsolationForest.fit(points, **options).score(points), "score"
    )
    request.getfixturevalue("tiny_limits")
    tiled_scores = IsolationForest.fit(points.repartition(5), **options).score(points)
    assert (
        values(tiled_scores, "score") == baseline_scores
        and np.argmax(baseline_scores) == 999
    )


def test_empty_forest_returns_null_scores(spark):
    forest = IsolationForest.fit(create_points_df(spark, []))
    assert forest.score(create_points_df(spark, [1])).collect() == [(0, None)]
