import numpy as np
import pytest

from straypoint.llm import embedding_dedup
from straypoint.llm.embedding_dedup import find_near_duplicate_embeddings
from straypoint.llm.lattice import (
    NEIGHBOR_OFFSETS,
    LatticeHash,
    normalize_vectors,
    first_collision_key,
    nearest_e8,
)
from tests.llm.corpus import connected_components, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(NEIGHBOR_OFFSETS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOR_OFFSETS.T <= 1).all()


@pytest.mark.parametrize("n_vectors", [100, 100_000])
def test_pairs_at_threshold_collide_and_unrelated_pairs_rarely_do(n_vectors):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.normal(size=(1000, 48)))
    hasher = LatticeHash.tuned(0.93, 0.999, n_vectors)
    cells = hasher.cells(unit_vectors)
    neighbor_cells = hasher.cells(generate_vectors_at_cosine(unit_vectors, 0.93, rng))
    no_collision = np.iinfo(np.int64).max
    assert (first_collision_key(cells, neighbor_cells) != no_collision).mean() > 0.99
    assert (
        first_collision_key(cells, neighbor_cells[::-1]) != no_collision
    ).mean() < 0.02


@pytest.mark.parametrize("tile_rows", [16, 512])
def test_matches_brute_force(spark, tile_rows, request):
    if tile_rows == 16:
        request.getfixturevalue("tiny_limits")
    rng = np.random.default_rng(2)
    centers = normalize_vectors(rng.normal(size=(63, 32)))
    vectors = rng.permutation(
        np.vstack(
            [
                centers,
                centers[[0] * 40],
                generate_vectors_at_cosine(centers[[0] * 150], 0.995, rng) * 3,
                generate_vectors_at_cosine(centers[[0] * 20], 0.935, rng),
                generate_vectors_at_cosine(centers[[1] * 60 + [2] * 5], 0.965, rng),
                generate_vectors_at_cosine(
                    centers[3:], rng.uniform(0.92, 0.94, (60, 1)), rng
                ),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = spark.createDataFrame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = find_near_duplicate_embeddings(
        df, by=["label"], recall=1 - 1e-6, tile_rows=tile_rows
    )
    result = collect_sorted_rows(result, "vec_id")
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    assert [row["n_links"] for row in result] == (adjacency.sum(axis=1) - 1).tolist()
    components = connected_components(len(labels), np.argwhere(adjacency))
    assert [row["component_id"] for row in result] == components


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 0)]
    rows += [
        (15, [1e-300, 2e-300], 0),
        (16, [1e300, 2e300], 0),
        *[(17, [1.0, 2.0], 0)] * 2,
    ]
    rows += [(None, [2.0, 4.0], 0)]
    result = find_near_duplicate_embeddings(
        spark.createDataFrame(rows, SCHEMA), by=["label"]
    )
    result = collect_sorted_rows(result, "vec_id")
    assert [row["n_links"] for row in result] == [0] * 15 + [4] * 5
    assert [row["component_id"] for row in result] == [*range(15), *[15] * 5]
    assert [row["kept"] for row in result] == [True] * 16 + [False] * 4


def test_compares_each_pair_in_loose_cluster_about_once(spark, monkeypatch):
    comparison_counts = []
    original_contested_tiles = embedding_dedup.contested_tiles

    def spy_contested_tiles(members, tile_rows):
        rows = original_contested_tiles(members, tile_rows).toPandas()
        pairs = rows[rows.as_query].merge(rows[rows.as_point], on=["cell", "tile"])
        comparison_counts.append(
            len(pairs.query("side_x != side_y and (is_major_y or node_x < node_y)"))
        )
        return original_contested_tiles(members, tile_rows)

    monkeypatch.setattr(embedding_dedup, "contested_tiles", spy_contested_tiles)
    rng = np.random.default_rng(3)
    vectors = generate_vectors_at_cosine(
        normalize_vectors(rng.normal(size=(1, 64)))[[0] * 400], 0.95**0.5, rng
    )
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    result = collect_sorted_rows(
        find_near_duplicate_embeddings(df, tile_rows=128), "vec_id"
    )
    assert [row["n_links"] + 1 for row in result] == (vectors @ vectors.T >= 0.93).sum(
        1
    ).tolist()
    assert sum(comparison_counts) <= 1.05 * 400 * 399 / 2


def test_batched_hash_tables_give_same_cells_as_single_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(4)
    unit_vectors = normalize_vectors(rng.normal(size=(40, 32)))
    vectors = np.vstack(
        [unit_vectors, generate_vectors_at_cosine(unit_vectors, 0.93, rng)]
    ).tolist()
    df = spark.createDataFrame(
        list(enumerate(vectors)), "id bigint, vector array<double>"
    )
    valid_df = df.selectExpr("*", "id AS content_a", "id AS content_b", "0L AS group")
    hasher = LatticeHash.tuned(0.93, 0.999, 1_000_000)
    nodes = embedding_dedup._build_hashed_nodes(valid_df, hasher)

    def collect_cell_members(keys_per_batch):
        monkeypatch.setattr(embedding_dedup, "KEYS_PER_WAVE", keys_per_batch)
        return sorted(embedding_dedup._get_cell_members(nodes, hasher).collect())

    single_batch_members = collect_cell_members(10_000)
    assert (
        len({row.node for row in single_batch_members}) == 80
        and collect_cell_members(125) == single_batch_members
    )
