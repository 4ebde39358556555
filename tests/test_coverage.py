"""Tests for approximate LOF, which skips refinement when a search ball is mostly covered."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from straypoint import estimate_lof
from straypoint.kernels.densities import Tolerance, compute_resolved_densities
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.operators.cells import CellIndex
from straypoint.operators.lof import SMOOTHING
from straypoint.operators.search import NeighborSearch, prepare_for_search
from straypoint.plans.limits import CONF_PREFIX
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, values


def assert_within_bounds(estimate, exact, close=0.95):
    assert (abs(estimate / exact - 1) <= 0.05).mean() >= close
    assert (
        (estimate[exact > 1.5] > 1.5).mean()
        >= 0.9
        <= (exact[estimate > 1.5] > 1.5).mean()
    )


@pytest.mark.parametrize(
    ("tolerance", "expected"),
    [
        (Tolerance(), [[0], [0, 1], [0, 1, 2]]),
        (Tolerance(0.1), [[0], [0, 1], [0, 1]]),
        (Tolerance(0.2), [[0], [0], [0]]),
        (Tolerance(0.4), [[], [], []]),
        (Tolerance(0.4, up_to_lof=1.2), [[0], [0, 1], [0, 1]]),
    ],
)
def test_uncertainty_propagates_one_hop_per_stage_and_decays(tolerance, expected):
    coords, ids = np.arange(7.0)[None], np.arange(7)
    neighbors = find_nearest(coords, coords, ids, 2, NeighborRule(), ids)
    uncovered_fraction = 0.6 * (ids == 0)
    stages = compute_resolved_densities(
        neighbors, uncovered_fraction, 1, 0.0, tolerance
    ).values()
    assert [np.flatnonzero(np.isnan(stage)).tolist() for stage in stages] == expected


def test_cross_cell_search_refines_boundary_scores_despite_duplicates(spark):
    positions = np.random.default_rng(0).standard_t(3, size=(3000, 2))
    positions[::3] = 0.25
    exact = brute_force.lof(positions, 10, eps=SMOOTHING)
    points_df = create_points_df(spark, positions)
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "256"}):
        unrefined, refined = (
            np.array(
                values(estimate_lof(points_df, 10, eps=SMOOTHING, **options), "lof")
            )
            for options in ({"uncovered": 0.499, "up_to_lof": np.inf}, {})
        )
    assert (abs(unrefined / exact - 1) <= 0.05).mean() < 0.95
    assert_within_bounds(refined, exact, close=0.97)


@pytest.mark.parametrize("dims", [5, 10, 16, 64])
def test_bounds_hold_for_heavy_tails_in_small_cells(spark, dims):
    positions = np.random.default_rng(dims).standard_t(2, size=(1200, dims))
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "128"}):
        estimate = values(
            estimate_lof(create_points_df(spark, positions), 20, eps=SMOOTHING), "lof"
        )
    assert_within_bounds(
        np.array(estimate), brute_force.lof(positions, 20, eps=SMOOTHING)
    )


def test_scores_are_independent_of_core_and_partition_counts(spark, monkeypatch):
    monkeypatch.setattr("straypoint.operators.cells.MIN_CELL_ROWS", 64)
    monkeypatch.setattr("straypoint.operators.cells.QUICK_CELL_ROWS", 512)
    points_df = create_points_df(
        spark, np.random.default_rng(2).standard_t(3, size=(3000, 3))
    )
    results = []
    for n_cores, n_partitions in ((4, 2), (128, 7)):
        monkeypatch.setattr(
            "straypoint.operators.cells.core_count", lambda _, n=n_cores: n
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            results.append(
                values(estimate_lof(points_df.repartition(n_partitions), 10), "lof")
            )
    assert results[0] == results[1]


def test_tolerance_reduces_unresolved_points(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(3).normal(size=(12_000, 3))
    )
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "3000"}):
        index = CellIndex(prepare_for_search(points_df, 10), "k", portable=True)
    exact_unresolved_df, approx_unresolved_df = (
        NeighborSearch(index, tolerance=tolerance)
        .own_points(eps=0.0)[0]
        .filter("neighbor_lrd IS NULL")
        for tolerance in (Tolerance(), Tolerance(0.04, 1.25))
    )
    assert approx_unresolved_df.count() < 0.6 * exact_unresolved_df.count()


def test_cells_exceeding_task_limit_match_brute_force(spark):
    positions = np.random.default_rng(1).normal(size=(300, 2))
    limits = {f"{CONF_PREFIX}tree_bytes": "200", f"{CONF_PREFIX}task_values": "200"}
    with session_settings(spark, limits):
        scores_df = estimate_lof(create_points_df(spark, positions), 3)
        assert scores_df.columns == ["id", "lof"]
        assert_allclose(values(scores_df, "lof"), brute_force.lof(positions, 3))


@pytest.mark.parametrize(
    ("positions", "expected"), [([], []), ([0], [None]), ([0, 1], [1, 1])]
)
def test_handles_fewer_than_k_points(spark, positions, expected):
    assert (
        values(estimate_lof(create_points_df(spark, positions), 5), "lof") == expected
    )
