"""Tests for reverse neighbor lists, including those too large for a single row."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from straypoint.jobs.point_files import generate_and_score
from straypoint.jobs.scoring import score_vectors
from straypoint.operators import neighbors
from straypoint.operators.lof import local_outlier_factor
from straypoint.operators.neighbors import PIECE_ENTRIES, chunked_reverse_lists
from straypoint.plans.limits import CONF_PREFIX
from straypoint.sources.neighbor_files import read_neighbor_lists, write_neighbor_lists
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions, values


def read_output_lines(output_dir) -> list[str]:
    assert (output_dir / "_SUCCESS").exists() and not list(output_dir.glob("_part*"))
    return sorted(line for file in output_dir.glob("part-*") for line in file.open())


def test_score_vectors_output_is_unchanged_by_chunking(spark, tmp_path):
    points = create_points_df(spark, generate_skewed_positions())
    output_dir = tmp_path / "résumé 100%"
    with session_settings(spark, {f"{CONF_PREFIX}list_entries": "5"}):
        score_vectors(points, str(output_dir))
    chunked_output = read_output_lines(output_dir / "reverse")
    assert list(output_dir.glob("reverse/part-long-*"))
    score_vectors(points, str(output_dir))
    assert not list(output_dir.glob("reverse/part-long-*"))
    assert (
        chunked_output == read_output_lines(output_dir / "reverse")
        and len(chunked_output) == 300
    )


@pytest.mark.parametrize("n_copies", [70_000, 280_000])
def test_row_size_stays_bounded_as_duplicate_count_grows(spark, tmp_path, n_copies):
    duplicates = spark.range(n_copies).selectExpr(
        "id", "array(if(id = 5, 0L, 5L)) AS neighbor_ids", "array(0d) AS distances"
    )
    reverse_lists, chunks = chunked_reverse_lists(duplicates)
    max_lengths = [
        df.agg(F.max(size("neighbor_ids"))).first()[0] for df in (reverse_lists, chunks)
    ]
    assert max_lengths == [2, PIECE_ENTRIES]

    write_neighbor_lists(reverse_lists, f"{tmp_path}/reverse", pieces=chunks)
    lines = read_output_lines(tmp_path / "reverse")
    expected_ids = [5, *np.delete(np.arange(n_copies), 5)]
    assert len(lines) == n_copies
    assert (
        max(lines, key=len)
        == "5[" + ",".join(f"({n},0.0)" for n in expected_ids) + "]\n"
    )


@pytest.fixture
def shuffled_edges(monkeypatch):
    counts, original_gather = [], neighbors._gathered
    monkeypatch.setattr(
        neighbors,
        "_gathered",
        lambda edges, *args: counts.append(edges.count())
        or original_gather(edges, *args),
    )
    return counts


def assert_reverse_neighbors_match_brute_force(
    spark, positions: np.ndarray, k: int
) -> None:
    knn_lists = local_outlier_factor(
        create_points_df(spark, positions), k, keep_lists=True, listers=True
    )
    reverse_lists, _ = chunked_reverse_lists(knn_lists)
    distances = brute_force.distance_matrix(positions, positions)
    expected = [[] for _ in positions]
    for row, neighbor_ids in enumerate(brute_force.find_neighbors(distances, k)):
        for neighbor_id in neighbor_ids:
            expected[neighbor_id].append((distances[row, neighbor_id], row))
    actual = map(
        zip, values(reverse_lists, "distances"), values(reverse_lists, "neighbor_ids")
    )
    assert list(map(list, actual)) == [
        [(0, row), *sorted(entries)] for row, entries in enumerate(expected)
    ]


def test_most_neighbor_lists_are_reversed_within_their_cell(spark, shuffled_edges):
    lattice = np.random.default_rng(0).integers(0, 90, (3000, 2))
    positions = np.vstack([lattice, generate_skewed_positions()])
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "1200"}):
        assert_reverse_neighbors_match_brute_force(spark, positions, 5)
    assert 0 < sum(shuffled_edges) < 0.4 * 6 * len(positions)


def test_reverse_neighbors_with_many_cells_and_collapsed_duplicates(spark, tiny_limits):
    assert_reverse_neighbors_match_brute_force(spark, generate_skewed_positions(), 2)


def test_generate_and_score_builds_reverse_lists_without_shuffling_all_edges(
    spark, tmp_path, shuffled_edges
):
    disc_spec = (
        "id spec_id",
        "'disc' shape",
        "0d center_x",
        "0d center_y",
        "5d spread",
        "3000L n_points",
    )
    spark.range(1).selectExpr(*disc_spec).write.parquet(
        f"{tmp_path}/cluster_specs.parquet"
    )
    with session_settings(spark, {f"{CONF_PREFIX}cell_rows": "1200"}):
        generate_and_score(spark, str(tmp_path), f"{tmp_path}/run", k=5)
    forward_edges, reverse_edges = (
        neighbors.to_edges(read_neighbor_lists(spark, f"{tmp_path}/run/{name}"))
        for name in ("kneighbors", "reverse")
    )
    edges = sorted(forward_edges.select("id", "neighbor_id", "dist").collect())
    assert edges == sorted(reverse_edges.select("neighbor_id", "id", "dist").collect())
    assert len(edges) == 6 * 3000 and 0 < sum(shuffled_edges) < 0.4 * len(edges)
