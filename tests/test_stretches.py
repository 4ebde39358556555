"""Tests for matrix profiles and top discords against a brute-force reference."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import lit

from straypoint.operators import sequences
from straypoint.operators.sequences import matrix_profile, top_discords
from tests import brute_force
from tests.frames import create_points_df, values

SUBSEQUENCE_LENGTH = 4


def brute_force_matrix_profile(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    subsequences = sliding_window_view(series, SUBSEQUENCE_LENGTH, axis=0).reshape(
        len(series) - SUBSEQUENCE_LENGTH + 1, -1
    )
    distances = brute_force.distance_matrix(subsequences, subsequences)
    starts = np.arange(len(subsequences))
    distances = np.where(
        abs(starts - starts[:, None]) < SUBSEQUENCE_LENGTH, np.inf, distances.round(9)
    )
    return distances.min(axis=1), distances.argmin(axis=1)


def select_top_subsequences(series: np.ndarray, n: int) -> list[tuple]:
    (distances, match_ids), discords = brute_force_matrix_profile(series), []
    for start in np.argsort(-distances, kind="stable"):
        if distances[start] < np.inf and all(
            abs(start - other_start) >= SUBSEQUENCE_LENGTH
            for other_start, *_ in discords
        ):
            discords.append(
                (
                    start,
                    start + SUBSEQUENCE_LENGTH - 1,
                    match_ids[start],
                    pytest.approx(distances[start]),
                )
            )
    return discords[:n]


@pytest.fixture
def small_blocks(monkeypatch):
    sizes = {
        "BLOCK_ROWS": 100,
        "SHARE_GROWTH": 4,
        "TILE_STRETCHES": 200,
        "TILE_PIECES": 5,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(sequences, name, size)


def test_matrix_profile_returns_earliest_nearest_match(spark, small_blocks):
    series = np.random.default_rng(0).integers(0, 3, (900, 2))
    profile_df = matrix_profile(
        create_points_df(spark, series), ["id"], [], SUBSEQUENCE_LENGTH
    )
    assert (
        values(profile_df, "match_id", "position")
        == brute_force_matrix_profile(series)[1].tolist()
    )


def test_prunes_most_subsequences_and_returns_exact_top_discords(spark, small_blocks):
    rng = np.random.default_rng(1)
    series_by_name = {
        "noise": rng.normal(size=(1500, 2)),
        "stuck": np.ones((900, 1)),
        "ties": rng.integers(0, 2, (500, 3)),
        "short": rng.normal(size=(9, 2)),
        None: np.tile(rng.normal(size=(250, 1)), (3, 1)),
    }
    points_df = create_points_df(spark, [1, 2]).withColumn("name", lit("too short"))
    for name, series in series_by_name.items():
        points_df = points_df.union(
            create_points_df(spark, series).withColumn("name", lit(name))
        )
    profile_df = matrix_profile(
        points_df, ["id"], ["name"], SUBSEQUENCE_LENGTH, n_picks=3
    )
    actual = {}
    for row in (
        top_discords(profile_df, ["name"], SUBSEQUENCE_LENGTH, 3)
        .orderBy("stretch_rank")
        .collect()
    ):
        actual.setdefault(row.name, []).append(
            (row.first_id, row.last_id, row.match_id, row.dist)
        )
    assert actual == {
        name: select_top_subsequences(series, 3)
        for name, series in series_by_name.items()
    }
    assert profile_df.filter("name IN ('noise', 'stuck')").count() < 0.1 * 2400
