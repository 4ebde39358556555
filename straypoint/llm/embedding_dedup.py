"""Group near-duplicate embeddings by cosine similarity, using lattice-based LSH.

1. Identical vectors collapse into one *node*, which is hashed to a home cell and a few
   neighbouring cells in each hash table.
2. Nodes within half the threshold angle of their cell's leader form a *core*. By the triangle
   inequality they are all linked, so their links are counted without pairwise comparison.
3. Other nodes that collide in a cell are compared by cosine similarity, in tiles of bounded size.
   A pair is counted only in the first cell in which it collides, so tasks return link counts and
   a spanning forest instead of pairs.
4. A loose cluster would collide with itself in every table. It is compared once instead, as a
   dense *region*, with one matrix multiplication per tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    xxhash64,
)

from straypoint.llm.arrays import (
    bounded_slices,
    union_sets,
    build_list_array,
    unpack_list_array,
    concat_ranges,
    row_numbers,
    run_offsets,
    split_tile_roles,
)
from straypoint.llm.components import (
    find_dense_cells,
    find_dense_regions,
    find_component_roots,
    with_component_id,
)
from straypoint.llm.frames import SizedTable, attach, contested_tiles, digest
from straypoint.llm.lattice import LatticeHash, normalize_vectors, first_collision_key
from straypoint.llm.texts import column, with_computed_columns
from straypoint.plans.limits import max_partitions

TILE_ROWS = 512
# Batch size, in vector coordinates, for hashing and for gathering vectors to compare.
VALUES_AT_ONCE = 1 << 17
# Cell keys per vector in one shuffle. Larger inputs need more keys, and therefore more batches.
KEYS_PER_WAVE = 128

_LINKS = "node bigint, other bigint, n_links bigint"


def find_near_duplicate_embeddings(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    by: Sequence[str] = (),
    threshold: float = 0.93,
    recall: float = 0.999,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they match on the ``by`` columns and their cosine similarity, in double
    precision, is at least ``threshold``. Pairs below the threshold are never linked. A pair exactly
    at it is found with probability ``recall``, and closer pairs with higher probability.
    ``n_links`` counts a row's links, ``component_id`` is the minimum key in its connected
    component, and ``kept`` flags the row with that key.

    A row has no links if any ``by`` column is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows link to each other and are kept or dropped together. A null key is never the minimum.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector_col = column(vector)
    group_hash = xxhash64(size(vector_col), *map(column, by))
    content_keys = dict(
        zip(("content_a", "content_b"), digest("content", group_hash, vector_col))
    )
    is_valid = _is_finite_nonzero(vector_col)
    for name in by:
        is_valid &= column(name).isNotNull()
    valid_df = rows.filter(is_valid).select(
        column(key).alias("id"),
        vector_col.alias("vector"),
        group_hash.alias("group"),
        *content_keys.values(),
    )
    results = SizedTable.computed(
        rows.sparkSession,
        lambda: _link_similar_vectors(valid_df, threshold, recall, tile_rows),
        "nvl(octet_length(string(component_id)), 0)",
    ).select("*", "true AS is_usable")
    component_id = coalesce("component_id", column(key))
    return attach(rows, results, {**content_keys, "is_usable": is_valid}).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(column(key)),
        }
    )


def _is_finite_nonzero(values: Column) -> Column:
    is_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(values, lambda value: value != 0)


def _link_similar_vectors(
    valid_df: DataFrame, threshold: float, recall: float, tile_rows: int
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per content hash, for vectors that have a link."""
    max_group_size = valid_df.groupBy("group").count().agg(F.max("count")).first()[0]
    hasher = LatticeHash.tuned(threshold, recall, max_group_size or 0)
    nodes = _build_hashed_nodes(valid_df, hasher)
    members = _get_cell_members(nodes, hasher)
    cores = SizedTable.of(_assign_cores(members, nodes, threshold))

    member_sides = cores.numbers("node", "core").joined_to(members, "node", how="left")
    member_sides = SizedTable.of(
        member_sides.selectExpr("cell", "node", "nvl(core, node) AS side")
    ).rows
    verified_links = SizedTable.of(
        _compare_members(member_sides, nodes, hasher, threshold, tile_rows)
    ).rows

    core_sizes = cores.rows.groupBy("core").agg(F.sum("n_rows").alias("core_rows"))
    core_links = (
        SizedTable(core_sizes, cores.n_rows, 2)
        .joined_to(cores.rows, "core")
        .selectExpr("node", "core AS other", "core_rows - n_rows AS n_links")
    )
    links = verified_links.unionByName(core_links).filter("n_links > 0")
    link_counts = SizedTable(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), nodes.n_rows, 2
    )
    components = with_component_id(
        nodes.numbers("node", "id", "n_rows", "content_a", "content_b"),
        find_component_roots(
            links.filter("node != other").select("node", "other").distinct(),
            nodes.n_rows,
        ),
    )
    return link_counts.joined_to(components, "node", how="left").selectExpr(
        "content_a",
        "content_b",
        "nvl(n_links, 0) + n_rows - 1 AS n_links",
        "component_id",
    )


def _build_hashed_nodes(valid_df: DataFrame, hasher: LatticeHash) -> SizedTable:
    """Return one row per distinct vector, with a ``node`` id and its LSH keys in ``cells``."""
    n_cells = hasher.tables * (1 + hasher.probes)

    def hash_slice(vectors: pa.Array) -> tuple:
        cells = np.empty((len(vectors), n_cells), np.int64)
        for indices, unit_vectors in _iter_unit_vectors_by_dim(vectors):
            cells[indices] = hasher.cells(unit_vectors).reshape(-1, n_cells)
        return (build_list_array(cells.ravel(), n_cells * np.arange(len(vectors) + 1)),)

    deduplicated_df = valid_df.groupBy("content_a", "content_b", "group").agg(
        F.min("id").alias("id"),
        count("*").alias("n_rows"),
        F.first("vector").alias("vector"),
    )
    hashed_df = with_computed_columns(
        deduplicated_df,
        col("vector"),
        hash_slice,
        "cells array<bigint>",
        VALUES_AT_ONCE,
    ).withColumns(
        {
            "cells": transform("cells", lambda cell: cell.bitwiseXOR(col("group"))),
            "node": monotonically_increasing_id(),
        }
    )
    return SizedTable.of(hashed_df, "8 * (size(vector) + size(cells))")


def _iter_unit_vectors_by_dim(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    values, offsets = unpack_list_array(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_vectors(
            values[offsets[indices, None] + np.arange(dim)].astype(np.float64)
        )


def _get_cell_members(nodes: SizedTable, hasher: LatticeHash) -> DataFrame:
    """Return ``cell, node, is_home, leader`` for the cells in which nodes collide."""
    batch_starts = range(0, hasher.tables * (1 + hasher.probes), KEYS_PER_WAVE)
    batch_fns = (
        partial(_get_members_in_batch, nodes, hasher, start) for start in batch_starts
    )
    spark = nodes.rows.sparkSession
    return reduce(
        DataFrame.union,
        (SizedTable.computed(spark, batch_fn).rows for batch_fn in batch_fns),
    )


def _get_members_in_batch(
    nodes: SizedTable, hasher: LatticeHash, first: int
) -> DataFrame:
    """Return the cell members of the hash tables that start within one batch of keys.

    ``first`` is the offset of the batch. No cell spans two hash tables.
    """
    keys_per_table = 1 + hasher.probes
    start, end = (
        math.ceil(pos / keys_per_table) * keys_per_table
        for pos in (first, first + KEYS_PER_WAVE)
    )
    explode_expr = (
        f"posexplode(slice(cells, {start + 1}, {end - start})) AS (slot, cell)"
    )
    entries = nodes.rows.selectExpr("node", "content_a", explode_expr)
    entries = entries.withColumn("is_home", col("slot") % keys_per_table == 0)
    shared_cells = (
        entries.groupBy("cell")
        .agg(
            expr("count(*) AS n"),
            expr("min_by(node, if(is_home, content_a, NULL)) leader"),
        )
        .filter("n > 1 AND leader IS NOT NULL")
    )
    members = SizedTable.of(shared_cells.drop("n")).joined_to(entries, "cell")
    return members.select("cell", "node", "is_home", "leader")


def _assign_cores(members: DataFrame, nodes: SizedTable, threshold: float) -> DataFrame:
    """Assign each node to a leader of its home cells that is within half the threshold angle.

    Returns ``node, n_rows, core``, where ``core`` is the qualifying leader with the smallest
    ``content_a``. Nodes without a qualifying leader are omitted.
    """

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0d, (s, p) -> s + p)"

    pairs = members.filter("is_home").select("node", "leader").distinct()
    pairs = nodes.select("node", "n_rows", "vector").joined_to(pairs, "node")
    leaders = nodes.select("node AS leader", "vector AS centre", "content_a")
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    return (
        leaders.joined_to(pairs, "leader")
        .selectExpr(
            "*", f"{dot('vector', 'vector')} AS vv", f"{dot('centre', 'centre')} AS cc"
        )
        # These sums lose precision at extreme magnitudes; leave such vectors to pairwise comparison.
        .filter("vv BETWEEN 1e-100 AND 1e100 AND cc BETWEEN 1e-100 AND 1e100")
        .filter(
            expr(dot("vector", "centre")) >= half_angle_cosine * expr("sqrt(vv * cc)")
        )
        .groupBy("node", "n_rows")
        .agg(min_by("leader", "content_a").alias("core"))
    )


def _compare_members(
    members: DataFrame,
    nodes: SizedTable,
    hasher: LatticeHash,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Find the links between cell members, comparing each dense region separately.

    Within cells, all nodes of a region then share one ``side``, so they are not compared again.
    """

    def build_tiles(rows: DataFrame, *columns: str) -> DataFrame:
        node_attributes = nodes.select("node", "n_rows", "vector", *columns)
        return node_attributes.joined_to(contested_tiles(rows, tile_rows), "node")

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_region(tile, threshold)

    dense_cells = find_dense_cells(members)
    if not dense_cells.n_rows:
        return _compare_tiles(build_tiles(members, "cells"), hasher, threshold)
    with_regions = find_dense_regions(members, dense_cells, nodes.n_rows).joined_to(
        members, "side", how="left"
    )
    cell_members = with_regions.selectExpr("cell", "node", "nvl(region, side) AS side")
    region_members = with_regions.filter("region IS NOT NULL").selectExpr(
        "region AS cell", "node", "side"
    )
    tiles = build_tiles(SizedTable.of(region_members.distinct()).rows)
    tiles = tiles.repartition(max_partitions(tiles.sparkSession), "cell", "tile")
    region_links = tiles.groupBy("cell", "tile").applyInArrow(compare_tile, _LINKS)
    return region_links.union(
        _compare_tiles(build_tiles(cell_members, "cells"), hasher, threshold)
    )


def _find_links_in_region(tile: pa.Table, threshold: float) -> pa.Table:
    (_, unit_vectors), *_ = _iter_unit_vectors_by_dim(tile["vector"].combine_chunks())
    queries, points, is_candidate = split_tile_roles(tile)
    is_linked = is_candidate & (
        unit_vectors[queries] @ unit_vectors[points].T >= threshold
    )
    node = tile["node"].to_numpy()
    n_rows = tile["n_rows"].to_numpy()
    n_links, (left, right) = np.zeros(len(tile), np.int64), np.nonzero(is_linked)
    n_links[queries] += is_linked @ n_rows[points]
    n_links[points] += n_rows[queries] @ is_linked
    roots = union_sets(np.arange(len(tile)), np.stack([queries[left], points[right]]))
    return pa.table({"node": node, "other": node[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _compare_tiles(
    tiles: DataFrame, hasher: LatticeHash, threshold: float
) -> DataFrame:
    """Return the link count and a connected ``other`` node for each linked node in each tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            for indices, unit_vectors in _iter_unit_vectors_by_dim(batch["vector"]):
                yield _find_links_in_tiles(
                    batch.take(indices), unit_vectors, hasher.tables, threshold
                )

    return (
        tiles.repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(compare_partition, _LINKS)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last tile over to the next batch, so that no tile is split."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_tile_start = run_offsets(
            batch["cell"].to_numpy(), batch["tile"].to_numpy()
        )[-2]
        yield batch[:last_tile_start]
        carryover = [batch[last_tile_start:]]
    yield from carryover


def _find_links_in_tiles(
    batch: pa.RecordBatch, unit_vectors: np.ndarray, n_tables: int, threshold: float
) -> pa.RecordBatch:
    cell, node, side, n_rows = (
        batch[c].to_numpy() for c in ("cell", "node", "side", "n_rows")
    )
    is_major = batch["is_major"].to_numpy(zero_copy_only=False)
    cells = unpack_list_array(batch["cells"])[0].reshape(len(batch), n_tables, -1)
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in _iter_tile_pairs(
        batch, max(16 * VALUES_AT_ONCE // unit_vectors.shape[1], 1)
    ):
        is_candidate = (side[left] != side[right]) & (
            is_major[right] | (node[left] < node[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= threshold
        )
        left, right = left[is_similar], right[is_similar]
        is_first_collision = (
            first_collision_key(cells[left], cells[right]) == cell[left]
        )
        edges = np.stack([left[is_first_collision], right[is_first_collision]])
        np.add.at(n_links, edges, n_rows[edges[::-1]])
        roots = union_sets(roots, edges)
    linked = np.flatnonzero(n_links)
    return pa.record_batch(
        {"node": node[linked], "other": node[roots[linked]], "n_links": n_links[linked]}
    )


def _iter_tile_pairs(
    batch: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's (query, point) pairs, about ``chunk_size`` at a time."""
    offsets = run_offsets(batch["cell"].to_numpy(), batch["tile"].to_numpy())
    queries, points = (np.flatnonzero(batch[role]) for role in ("as_query", "as_point"))
    point_offsets = np.searchsorted(points, offsets)
    query_tiles = row_numbers(offsets)[queries]
    starts = point_offsets[query_tiles]
    counts = np.diff(point_offsets)[query_tiles]
    for chunk in bounded_slices(counts, chunk_size):
        yield np.repeat(queries[chunk], counts[chunk]), points[
            concat_ranges(starts[chunk], counts[chunk])
        ]
