"""Compute distance statistics from each target to all points without evaluating every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    nvl,
    posexplode,
    struct,
    try_divide,
)

from straypoint.functions.numbers import (
    SCORE_DECIMALS,
    round_to_single_precision,
    round_distance,
)
from straypoint.kernels.cell_tree import LEAF, SplitTree
from straypoint.kernels.columns import (
    build_list_column,
    split_queries_and_points,
    vectors,
    with_columns,
)
from straypoint.kernels.metric import Metric
from straypoint.kernels.moments import (
    QueryBounds,
    MomentTree,
    build_balanced_tree,
    compute_box_moments,
    compute_tile_distance_profiles,
    split_query_blocks,
)
from straypoint.operators.cells import WHOLE_GROUP, CellIndex
from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import Limits, partitions_for
from straypoint.plans.scratch import materialize, materialize_counted
from straypoint.plans.tiles import ROWS_PER_TASK, group_by_tile, meet_in_tiles

PAIRS_PER_BATCH = 1 << 20
# Rows from each table per tile when computing all pairwise distances.
BLOCK_ROWS = 4096
# Size budget (boxes times dimensions, across all cells) for the boxes broadcast to plan probes.
BOX_AXES = 1 << 15
MIN_BOX_POINTS = 8

_PARTS = "id bigint, total double, min_dist double, max_dist double, farthest_id bigint"


def distance_profiles(
    targets: DataFrame, points: DataFrame, error: float = 1e-3
) -> DataFrame:
    """Return ``id, n_points, min_dist, mean_dist, max_dist`` and ``farthest_id`` for each target.

    Both inputs have ``id, features`` of the same dimension. They can be any size and may be the
    same DataFrame. The mean is guaranteed to be within the relative ``error``; the other statistics
    are exact. Ties for the farthest point after rounding go to the lowest id. If ``points`` is
    empty, all statistics except the count are null.

    Distant cells are approximated by their moments, and nearer cells by the moments of their
    sub-boxes, so a target probes only nearby cells and those that may contain its farthest point.
    The same approximation is applied recursively within each cell.
    """
    if not 1e-6 <= error < 1:
        raise ValueError(f"error must lie between 1e-6 and 1, not {error}")
    # A cell may use the larger of the target's slack and its own, so each gets under half the error.
    error_budget = 0.45 * error
    targets = _as_points(targets)
    unique_points = _as_points(points).groupBy("features")
    unique_points = unique_points.agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    index = CellIndex(materialize(unique_points), 1, fold_piles=False, portable=True)
    n_points = index.points.agg(F.sum("weight")).first()[0] or 0

    def profile_tile(tile: pa.Table) -> pa.Table:
        queries, points = split_queries_and_points(tile.sort_by("id"))
        if not len(queries) or not len(points):
            ids, empty = queries["id"][:0], np.zeros(0)
            names = [field.split()[0] for field in _PARTS.split(", ")]
            return pa.table([ids, empty, empty, empty, ids], names)
        bounds = QueryBounds(
            *(queries[name].to_numpy().copy() for name in QueryBounds._fields)
        )
        positions = _validate_targets(queries, len(points["features"][0])), vectors(
            points["features"]
        )
        weights = points["weight"].to_numpy()
        metric = Metric(decimals=SCORE_DECIMALS)
        with np.errstate(over="ignore", invalid="ignore"):
            stats = compute_tile_distance_profiles(
                *positions, weights, bounds, error_budget, metric
            )
        farthest_ids = points["id"].to_numpy().take(stats.pop("farthest"), mode="clip")
        return with_columns(queries, ["id"], **stats, farthest_id=farthest_ids)

    probe_plan = _with_probe_cells(targets, index, error_budget)
    probes = probe_plan.withColumn("cell", explode("cells")).drop("cells", "total")
    indexed_points = index.points.drop("tile", "n_tiles")
    tiles = meet_in_tiles(
        probes, indexed_points, [], index.tile_rows // 2 + 1, index.tile_rows
    )
    partial_stats = tiles.applyInArrow(profile_tile, _PARTS)
    farthest_key = struct(-round_distance(nvl("max_dist", lit(-1.0))), "farthest_id")
    return (
        partial_stats.unionByName(
            probe_plan.select("id", "total"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            lit(n_points).cast("long").alias("n_points"),
            F.min("min_dist").alias("min_dist"),
            round_to_single_precision(try_divide(F.sum("total"), lit(n_points))).alias(
                "mean_dist"
            ),
            F.max("max_dist").alias("max_dist"),
            F.min(farthest_key)["farthest_id"].alias("farthest_id"),
        )
    )


def all_distances(targets: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``id, point_id, dist`` for every target-point pair, computed in blocks."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries, points = split_queries_and_points(pa.Table.from_batches(batches))
        positions = vectors(points["features"])
        ids = points["id"].to_numpy()
        for batch in (
            queries.to_batches(PAIRS_PER_BATCH // len(ids) + 1) if len(ids) else []
        ):
            query_positions = _validate_targets(batch, len(positions))
            offsets = (
                axis - query_axis[:, None]
                for axis, query_axis in zip(positions, query_positions)
            )
            with np.errstate(over="ignore"):
                dist = np.sqrt(Metric().total(offsets)).ravel()
            pairs = [
                batch["id"].to_numpy().repeat(len(ids)),
                np.tile(ids, len(batch)),
                dist,
            ]
            yield pa.record_batch(pairs, ["id", "point_id", "dist"])

    block_rows = min(BLOCK_ROWS, Limits.of(points.sparkSession).cell_rows)
    inputs = (_as_points(df).withColumn("cell", lit(0)) for df in (targets, points))
    tiles = meet_in_tiles(*inputs, [], block_rows, block_rows)
    return tiles.applyInArrow(
        compute_distances, "id bigint, point_id bigint, dist double"
    )


def _as_points(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "bigint(id) AS id", "CAST(features AS array<double>) AS features"
    )


def _validate_targets(targets: pa.Table | pa.RecordBatch, dims: int) -> np.ndarray:
    positions = vectors(targets["features"])
    if len(positions) != dims or not np.isfinite(positions).all():
        raise ValueError(
            "targets must be finite and have as many features as the points"
        )
    return positions


def _with_probe_cells(targets: DataFrame, index: CellIndex, error: float) -> DataFrame:
    """Add the ``cells`` to probe, the ``total`` distance to points in all other cells, and bounds."""
    if index.cell_map is None:
        defaults = {
            "cells": [WHOLE_GROUP],
            "total": 0.0,
            "near": np.inf,
            "far": 0.0,
            "slack": 0.0,
        }
        return targets.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    spark = targets.sparkSession
    tree, cell_of_node = _with_boxes(_cell_moments(index), index)
    broadcast_tree = spark.sparkContext.broadcast((tuple(tree), cell_of_node))

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = MomentTree(*broadcast_tree.value[0])
        cell_of_node = broadcast_tree.value[1]
        blocks = (
            b[part]
            for b in batches
            for part in split_query_blocks(len(b), 8 * tree.centre.size)
        )
        for block in blocks:
            bounds = QueryBounds.unknown(len(block))
            positions = _validate_targets(block, len(tree.centre))
            with np.errstate(over="ignore", invalid="ignore"):
                total, rows, cells = tree.cells_to_visit(
                    positions, bounds, error, cell_of_node
                )
            cells = build_list_column(
                cells.astype(np.int32), np.bincount(rows, minlength=len(block))
            )
            probe_columns = {"cells": cells, "total": total, **bounds._asdict()}
            yield pa.record_batch(
                {"id": block["id"], "features": block["features"], **probe_columns}
            )

    targets, n_targets = materialize_counted(targets)
    partitioned = targets.repartition(
        partitions_for(spark, n_targets, ROWS_PER_TASK), "id"
    )
    probe_schema = (
        "cells array<int>, total double, near double, far double, slack double"
    )
    return materialize(
        partitioned.mapInArrow(
            plan_probes, f"id bigint, features array<double>, {probe_schema}"
        )
    )


def _cell_moments(index: CellIndex) -> MomentTree:
    """Build the cell moment tree, about as large as the cell map (bounded by ``Limits.tree_bytes``)."""
    agg_exprs = (
        "sum(weight)",
        "sum(weight * col) / sum(weight)",
        "min(col)",
        "max(col)",
    )
    coordinates = index.points.select("cell", "weight", posexplode("features"))
    boxes = coordinates.groupBy("cell", "pos").agg(*map(expr, agg_exprs))
    boxes = materialize(boxes.toDF("cell", "pos", "count", "centre", "low", "high"))
    moments = (
        lookup_join(
            coordinates, boxes, ["cell", "pos"], table_rows=index.n_cells * index.dims
        )
        .groupBy(boxes.columns)
        .agg(expr("sum(weight * pow(col - centre, 2)) / sum(weight) AS spread"))
        .toArrow()
        .sort_by([("pos", "ascending"), ("cell", "ascending")])
    )
    cell, _, count, centre, low, high, variance = (
        column.to_numpy().reshape(index.dims, -1) for column in moments.columns
    )
    splits, _, leaves = index.cell_map.value
    left = np.where(SplitTree(*splits).axis == LEAF, LEAF, SplitTree(*splits).left)
    with np.errstate(over="ignore", invalid="ignore"):
        leaf_moments = count[0], variance.sum(axis=0), centre, low, high
        return MomentTree.from_leaves(left, leaves[cell[0]], *leaf_moments)


def _with_boxes(tree: MomentTree, index: CellIndex) -> tuple[MomentTree, np.ndarray]:
    """Split cells that fit in one task into boxes; return the extended tree and each node's cell."""
    cell_nodes = np.flatnonzero(tree.left == LEAF)
    cell_of_node = np.where(tree.left == LEAF, np.cumsum(tree.left == LEAF) - 1, -1)
    n_boxes = 1 << (BOX_AXES // (index.n_cells * index.dims) // 2).bit_length()
    if n_boxes == 1:
        return tree, cell_of_node

    def compute_cell_boxes(cell: pa.Table) -> pa.Table:
        cell, box_size = cell.sort_by("id"), max(
            -(-len(cell) // n_boxes), MIN_BOX_POINTS
        )
        with np.errstate(over="ignore", invalid="ignore"):
            *_, moments = compute_box_moments(
                vectors(cell["features"]), cell["weight"].to_numpy(), box_size
            )
        count, variance, *axis_stats = moments
        axis_stats = [
            build_list_column(v.T.ravel(), np.full(len(count), len(v)))
            for v in axis_stats
        ]
        key_columns = np.full(len(count), cell["cell"][0].as_py()), np.arange(
            len(count)
        )
        return pa.table(
            [*key_columns, count, variance, *axis_stats],
            ["cell", "box", *MomentTree._fields[1:]],
        )

    schema = (
        "cell bigint, box bigint, count double, spread double, centre array<double>,"
        " low array<double>, high array<double>"
    )
    single_tile_cells = group_by_tile(
        index.points.filter("n_tiles = 1"), [], index.n_points
    )
    boxes = single_tile_cells.applyInArrow(compute_cell_boxes, schema).toArrow()
    if not len(boxes := boxes.sort_by([("cell", "ascending"), ("box", "ascending")])):
        return tree, cell_of_node

    left = [tree.left.copy()]
    node_cells = [cell_of_node]
    leaves = []
    n_nodes = len(tree.left)
    for cell, count in zip(*np.unique(boxes["cell"], return_counts=True)):
        subtree = build_balanced_tree(count)
        nodes = np.append(cell_nodes[cell], n_nodes + np.arange(len(subtree) - 1))
        subtree = np.where(subtree == LEAF, LEAF, nodes[subtree])
        left[0][cell_nodes[cell]], n_nodes = subtree[0], n_nodes + len(subtree) - 1
        left.append(subtree[1:])
        node_cells.append(np.full(len(subtree) - 1, cell))
        leaves.append(nodes[-count:])
    unsplit_nodes = np.delete(cell_nodes, boxes["cell"].to_numpy())
    moments = [*map(np.asarray, boxes.columns[2:4]), *map(vectors, boxes.columns[4:])]
    moments = (
        np.append(new, old[..., unsplit_nodes], -1)
        for new, old in zip(moments, tree[1:])
    )
    left = np.concatenate(left)
    leaves = np.concatenate([*leaves, unsplit_nodes])
    with np.errstate(over="ignore", invalid="ignore"):
        return MomentTree.from_leaves(left, leaves, *moments), np.concatenate(
            node_cells
        )
