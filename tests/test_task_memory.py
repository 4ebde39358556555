"""Tests that a task's peak memory stays close to the size of its input and output."""

import tracemalloc
from collections import deque
from operator import length_hint

import numpy as np
import pyarrow as pa

from straypoint.kernels.cell_search import TileSearch
from straypoint.kernels.columns import flatten_list_column, build_list_column, vectors
from straypoint.kernels.densities import Tolerance
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.kernels.probes import probe_tile


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_random_tile(n_rows: int, dims: int, **columns) -> pa.Table:
    features = build_list_column(
        np.random.default_rng(0).random(n_rows * dims), np.full(n_rows, dims)
    )
    columns = {name: np.resize(value, n_rows) for name, value in columns.items()}
    return pa.table({"id": np.arange(n_rows), "features": features, **columns})


def test_search_copies_high_dimensional_points_at_most_twice():
    points = np.random.default_rng(0).random((64, 40_000))
    queries = points[:, :200]
    ids = np.arange(points.shape[1])
    assert (
        measure_peak_bytes(
            lambda: find_nearest(queries, points, ids, 5, NeighborRule())
        )
        < 2.7 * points.nbytes
    )


def test_probe_peak_memory_stays_below_tile_size():
    tile = generate_random_tile(
        40_000, 64, is_query=np.arange(1000) == 0, k=5, radius=np.inf, centre=0
    )
    tile = tile.append_column("centres", pa.array([[0]] * len(tile)))
    assert (
        measure_peak_bytes(lambda: deque(probe_tile(tile.to_batches()), 0))
        < tile.nbytes
    )


def test_neighbor_lists_are_buffered_once_and_emitted_in_batches():
    tile = generate_random_tile(30_000, 2, cell=-1, n_tiles=1, k=100)
    task = TileSearch(NeighborRule(), ["id"])

    def search():
        return task.among_themselves(tile, (), 0.0, True, Tolerance())

    positions = vectors(tile["features"])
    ids = tile["id"].to_numpy()
    expected = find_nearest(positions, positions, ids, 100, NeighborRule(), ids)
    assert measure_peak_bytes(lambda: deque(search(), 0)) < 1.5 * sum(
        array.nbytes for array in expected
    )
    neighbor_lists = pa.concat_tables(search())
    assert np.array_equal(neighbor_lists["id"], ids)
    assert np.array_equal(
        flatten_list_column(neighbor_lists["neighbor_ids"])[0], expected.positions
    )


def test_weighted_scoring_does_not_buffer_all_distances():
    tile = generate_random_tile(30_000, 2, cell=-1, n_tiles=1, k=100, n_copies=1)
    task = TileSearch(NeighborRule(), ["id"])
    scored_batches = []
    weighted_batches = task.among_themselves(
        tile, (), 0.0, False, Tolerance(), "n_copies"
    )
    assert measure_peak_bytes(
        lambda: scored_batches.extend(weighted_batches)
    ) < 9 * 100 * len(tile)
    unweighted_scores = pa.concat_tables(
        task.among_themselves(tile, (), 0.0, False, Tolerance())
    )
    assert (
        pa.concat_tables(scored_batches).select(unweighted_scores.column_names)
        == unweighted_scores
    )


def test_search_without_scoring_does_not_buffer_all_distances():
    tile = generate_random_tile(30_000, 2, cell=-1, n_tiles=1, k=100)
    task = TileSearch(NeighborRule(), ["id"])

    def search(eps):
        return task.among_themselves(tile, (), eps, True, Tolerance())

    assert measure_peak_bytes(lambda: deque(search(None), 0)) < 7 * 100 * len(tile)
    neighbor_lists = pa.concat_tables(search(None))
    assert neighbor_lists == pa.concat_tables(search(0.0)).select(
        neighbor_lists.column_names
    )


def test_cell_pair_search_avoids_copying_high_dimensional_cells():
    tile = generate_random_tile(24_000, 64, paired_cell=[0, 1], k=20, radius=2.4)
    task = TileSearch(NeighborRule(), ["id"])
    assert measure_peak_bytes(lambda: deque(task.in_pair(tile), 0)) < 1.6 * tile.nbytes


def test_results_are_emitted_before_all_query_batches_are_consumed():
    tile = generate_random_tile(
        60_000, 16, is_query=np.arange(60_000) >= 30, k=20, radius=np.inf
    )
    rule = NeighborRule(Metric("manhattan"))
    input_batches = iter(tile.to_batches(10_000))
    result_batches = TileSearch(rule, ["id"]).on_visit(input_batches)
    first_batch = next(result_batches)
    assert length_hint(input_batches) > 0
    neighbor_lists = pa.concat_tables([first_batch, *result_batches])
    positions = vectors(tile["features"])
    expected = find_nearest(
        positions[:, 30:], positions[:, :30], np.arange(30), 20, rule
    )
    assert np.array_equal(
        flatten_list_column(neighbor_lists["neighbor_ids"])[0], expected.positions
    )
