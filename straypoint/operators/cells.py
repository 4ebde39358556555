"""Spatially partition point sets into cells so that neighbour searches can run locally.

Splits use sample medians, so cell sizes stay balanced even when the density is skewed. Only the
splits and one bounding box per cell are collected and broadcast, capped by ``Limits.tree_bytes``.
No split can separate duplicate points, so large duplicate groups are collapsed to their first few
rows. Cells that are still oversized are hash-partitioned into tiles by id.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, col, count, expr, lit

from straypoint.functions.numbers import deterministic_uniform
from straypoint.functions.vectors import all_finite
from straypoint.kernels import cell_tree
from straypoint.kernels.cell_tree import (
    NodeExtents,
    SplitTree,
    assign_leaves,
    find_leaves_within_radius,
    build_tree_from_sample,
)
from straypoint.kernels.columns import flatten_list_column, build_list_column, vectors
from straypoint.kernels.nearest import NeighborRule
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits, core_count
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, materialize_counted, store
from straypoint.plans.skipping import among

WHOLE_GROUP = -1
MIN_CELL_ROWS = 2048
QUICK_CELL_ROWS = 32_768
CELLS_PER_CORE = 4
PORTABLE_CELLS = 1024
SAMPLES_PER_CELL = 128
MAX_FAN_OUT = 512
MANY_CELLS = 64

# Per-cell size in the cell map: two tree nodes, each with a bounding box.
CELL_BYTES = 80
CELL_BYTES_PER_AXIS = 32


class _CollapsedDuplicates(NamedTuple):
    copies: DataFrame
    stand_ins: DataFrame
    n_piles: int


class CellIndex:
    """A reusable spatial index that assigns each point to a ``cell``.

    A group that fits in one task is not partitioned; its cell is ``WHOLE_GROUP``.

    Args:
        points: points with finite feature vectors of equal length within each group.
        k: the maximum number of neighbours to query, or a column that holds it for each group.
        by: grouping columns that identify independent point sets.
        fold_piles: collapse duplicates that can never be selected as neighbours. Requires ties to
            be broken by lowest id.
        cell_map: the splits, extents and leaves of one point set that already has its ``cell``.
        alike: additional columns that must match for points to count as duplicates.
        portable: size cells from the data alone, so that partitioning is the same on any cluster.

    Attributes:
        points: all points except collapsed duplicates, with ``cell``, ``tile`` and their cell's
            ``n_tiles``.
        cell_map: the broadcast bounding boxes of all cells, or None if no group is partitioned.
        cell_rows: the target number of points per cell.
        tile_rows: the number of points above which a cell is split into tiles.
        task_rows: the number of points that fit into one task's memory.
        most_tiles: an upper bound on the number of tiles that a query probes in one cell.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int | str,
        by: Sequence[str] = (),
        fold_piles: bool = True,
        cell_map: tuple | None = None,
        *,
        alike: Sequence[str] = (),
        portable: bool = False,
    ):
        self.by = list(by)
        self.cell_map: Broadcast | None = None
        self.n_cells = 0
        self._pile_key = ["features", *alike]
        self._portable = portable
        self._spark = points.sparkSession
        self._roots: DataFrame | None = None
        self._folded: _CollapsedDuplicates | None = None

        if cell_map is None:
            assigned_points, max_cell_rows = self._lay_out(points, k)
            may_be_oversized = lit(True)
        else:
            assigned_points, (may_be_oversized, max_cell_rows) = points, self._adopt(
                k, cell_map
            )
        self.most_tiles = math.ceil(max_cell_rows / self.tile_rows)
        self.points = _with_single_tile(assigned_points)
        if max_cell_rows > self.tile_rows:
            tiled = self._cut_into_tiles(assigned_points.filter(may_be_oversized))
            tiled = self._fold_piles(tiled) if fold_piles else tiled
            self.points = tiled.unionByName(self.points.filter(~may_be_oversized))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row to a ``cell`` based on its ``features``."""
        if self.cell_map is None:
            return df.withColumn("cell", lit(WHOLE_GROUP))
        return (
            self._with_root(df)
            .withColumn("cell", assign_cell(self.cell_map))
            .drop("root")
        )

    def store_by_cell(self) -> None:
        """Write a large index to disk sorted by cell, so that small searches skip most pages."""
        if self.n_cells >= MANY_CELLS:
            sorted_points = self.points.repartitionByRange("cell").sortWithinPartitions(
                "cell"
            )
            self.points = store(self._spark, sorted_points)

    def points_for(self, queries: DataFrame) -> DataFrame:
        """Return ``points``, pruning unqueried cells if the queries reference few enough cells."""
        if self.n_cells < MANY_CELLS:
            return self.points
        max_cells = self.n_cells // 2
        query_cells = (
            queries.select("cell")
            .distinct()
            .limit(max_cells + 1)
            .toArrow()[0]
            .to_pylist()
        )
        return (
            self.points
            if len(query_cells) > max_cells
            else in_cells(self.points, query_cells)
        )

    def unfold(self, results: DataFrame, is_stored: bool = False) -> DataFrame:
        """Add collapsed duplicates back to ``results``, using their representative's values."""
        if self._folded is None:
            return results
        duplicates, representatives, n_duplicate_groups = self._folded
        results = results if is_stored else materialize(results)
        per_row_columns = [
            name for name in duplicates.columns if name not in (*self.by, "stand_in")
        ]
        representative_results = lookup_join(
            results.withColumnRenamed("id", "stand_in").drop(*per_row_columns),
            representatives,
            ["stand_in"],
            self.by,
            table_rows=n_duplicate_groups,
        )
        width = len(representative_results.columns) + 2 * self.max_k
        duplicate_results = lookup_join(
            duplicates, representative_results, ["stand_in"], self.by, table_width=width
        )
        return results.union(duplicate_results.select(results.columns))

    def _lay_out(self, points: DataFrame, k: int | str) -> tuple[DataFrame, int]:
        """Return the points with a ``cell`` column, and an upper bound on cell size."""
        group_stats, summary = self._measure_groups(points, k)
        self.n_points, self.max_k, self.dims = summary.n_points, summary.k, summary.dims
        self._choose_sizes(summary.n_values)
        if summary.largest > self.cell_rows:
            return self._divide(points, group_stats, summary.largest)
        return self.place(points), summary.largest

    def _adopt(self, k: int, cell_map: tuple) -> tuple[Column, int]:
        """Initialize the index from an existing cell map.

        Return a predicate for oversized cells, so scans can skip the rest, and the maximum cell size.
        """
        splits = SplitTree(*cell_map[0])
        extents = NodeExtents(*cell_map[1])
        nodes = cell_map[2]
        cells = np.flatnonzero(splits.axis[nodes] == cell_tree.LEAF)
        self.n_points, self.max_k = int(extents.count[0]), k
        self.dims = max(len(extents.low) // len(extents.count), 1)
        self._choose_sizes(self.n_points * self.dims)
        self.cell_map, self.n_cells = self._spark.sparkContext.broadcast(cell_map), len(
            cells
        )
        sizes = extents.count[nodes[cells]]
        return among("cell", cells[sizes > self.tile_rows].tolist()), int(sizes.max())

    def _measure_groups(self, points: DataFrame, k: int | str):
        group_stats = points.groupBy(*self.by).agg(
            expr("count(*) AS n_points"),
            expr("min(size(features)) AS min_dims"),
            expr("max(size(features)) AS dims"),
            bool_and(all_finite("features")).alias("is_finite"),
            F.max(k if isinstance(k, str) else lit(k)).alias("k"),
        )
        summary = group_stats.selectExpr(
            "coalesce(sum(n_points), 0) AS n_points",
            "coalesce(max(n_points), 0) AS largest",
            "coalesce(sum(n_points * dims), 0) AS n_values",
            "coalesce(max(dims), 1) AS dims",
            "coalesce(max(least(k, n_points)), 1) AS k",
            "count_if(NOT is_finite OR min_dims != dims OR dims < 1) AS n_invalid",
        ).first()
        if summary.n_invalid:
            raise ValueError(
                "features must be finite, not empty, and equally long in each group"
            )
        return group_stats, summary

    def _choose_sizes(self, n_values: int) -> None:
        limits = Limits.of(self._spark)
        self.task_rows = limits.task_rows(self.dims, self.max_k)
        rows_per_core = max(self.n_points // core_count(self._spark), MIN_CELL_ROWS)
        target_rows = min(
            rows_per_core, max(rows_per_core // CELLS_PER_CORE, QUICK_CELL_ROWS)
        )
        if self._portable:
            target_rows = max(self.n_points // PORTABLE_CELLS, QUICK_CELL_ROWS)
        worst_case_map_bytes = (
            CELL_BYTES * self.n_points + CELL_BYTES_PER_AXIS * n_values
        )
        self.cell_rows = max(
            min(limits.cell_rows, self.task_rows // 2, target_rows),
            math.ceil(worst_case_map_bytes / limits.tree_bytes),
        )
        self.tile_rows = min(2 * self.cell_rows, self.task_rows)

    def _divide(
        self, points: DataFrame, group_stats: DataFrame, max_group_rows: int
    ) -> tuple[DataFrame, int]:
        """Partition points into cells and broadcast the cells' bounding boxes.

        Return the assigned points and an upper bound on cell size.
        """
        n_roots = 1
        if self.by:
            # Safe to collect: at most n_points / cell_rows groups match, which the tree budget bounds.
            large_groups = (
                group_stats.filter(col("n_points") > self.cell_rows)
                .select(self.by)
                .toArrow()
            )
            n_roots = len(large_groups)
            large_groups = large_groups.append_column(
                "root", pa.array(np.arange(n_roots, dtype=np.int32))
            )
            self._roots = self._spark.createDataFrame(large_groups)

        points_with_root = self._with_root(points)
        splits = self._grow_trees(
            points_with_root.filter("root >= 0"), n_roots, max_group_rows
        )
        leaves = np.flatnonzero(splits.axis == cell_tree.LEAF)
        broadcast = self._spark.sparkContext.broadcast
        cell = assign_cell(broadcast((tuple(splits), (), leaves)))
        assigned_points = materialize(
            points_with_root.withColumn("cell", cell).drop("root")
        )
        extents = self._measure_cells(assigned_points, splits, n_roots, leaves)
        self.cell_map = broadcast((tuple(splits), tuple(extents), leaves))
        self.n_cells = len(leaves)
        return assigned_points, max(
            int(extents.count[leaves].max()), self.cell_rows if self.by else 0
        )

    def _with_root(self, df: DataFrame) -> DataFrame:
        if not self.by:
            return df.withColumn("root", lit(0))
        joined = join_within_groups(df, self._roots, [], self.by, "left", "broadcast")
        return joined.fillna({"root": WHOLE_GROUP})

    def _grow_trees(
        self, points: DataFrame, n_roots: int, max_group_rows: int
    ) -> SplitTree:
        """Build the trees by splitting leaves in multiple passes with increasing sampling rates."""
        leaf_size = min(SAMPLES_PER_CELL, self.cell_rows)
        fan_out = max(2, min(MAX_FAN_OUT, self.tile_rows // leaf_size))
        n_passes = math.ceil(math.log(max_group_rows / self.cell_rows, fan_out))

        splits = cell_tree.create_root_nodes(n_roots)
        for passes_left in reversed(range(n_passes)):
            sample_rate = leaf_size / self.cell_rows / fan_out**passes_left
            sample = points.filter(
                deterministic_uniform("id", lit("cuts")) < sample_rate
            )
            leaves = np.flatnonzero(splits.axis == cell_tree.LEAF)
            if passes_left == n_passes - 1:
                sample = sample.selectExpr("root AS cell", "features")
            else:
                cell = assign_cell(
                    self._spark.sparkContext.broadcast((tuple(splits), (), leaves))
                )
                sample = sample.select(cell.alias("cell"), "features").distinct()
            splits = split_leaves(splits, leaves, sample, leaf_size)
        return splits

    def _measure_cells(
        self,
        assigned_points: DataFrame,
        splits: SplitTree,
        n_roots: int,
        leaves: np.ndarray,
    ):
        bounding_boxes = (
            assigned_points.filter("cell >= 0")
            .selectExpr("cell", "posexplode(features) AS (axis, value)")
            .groupBy("cell", "axis")
            .agg(count("*"), F.min("value"), F.max("value"))
            .toArrow()
        )
        cells, *stats = (values.to_numpy() for values in bounding_boxes.columns)
        return cell_tree.aggregate_extents(splits, n_roots, leaves[cells], *stats)

    def _cut_into_tiles(self, assigned_points: DataFrame) -> DataFrame:
        oversized_cells, n_oversized = materialize_counted(
            assigned_points.groupBy(*self.by, "cell")
            .agg(count("*").alias("n_points"), F.min("id").alias("first_id"))
            .filter(col("n_points") > self.tile_rows)
            .withColumn("n_tiles", expr(f"int(ceil(2 * n_points / {self.tile_rows}))"))
            .drop("n_points")
        )
        if not n_oversized:
            return _with_single_tile(assigned_points)
        # External queries start in tile 0, so pin the cell's first point there to keep it non-empty.
        tile_expr = (
            "CASE WHEN id = first_id THEN 0 ELSE int(pmod(xxhash64(id), n_tiles)) END"
        )
        return (
            lookup_join(
                assigned_points,
                oversized_cells,
                ["cell"],
                self.by,
                "left",
                table_rows=n_oversized,
            )
            .fillna({"n_tiles": 1})
            .withColumn("tile", expr(tile_expr))
            .drop("first_id")
        )

    def _fold_piles(self, tiled: DataFrame) -> DataFrame:
        """Collapse each duplicate group in an oversized cell to its first k + 2 rows.

        Only the first k + 1 can be selected as neighbours. The last retained row, like all later
        duplicates, is never selected, so it serves as their representative.
        """
        max_duplicates = self.max_k + 2
        dedup_key = [*self.by, *self._pile_key]
        oversized_cell_points = tiled.filter("n_tiles > 1").drop("tile", "n_tiles")
        representatives, n_duplicate_groups = materialize_counted(
            top_rows(
                oversized_cell_points.select(*dedup_key, "id"),
                max_duplicates,
                ["id"],
                "copy_no",
                dedup_key,
            )
            .filter(col("copy_no") == max_duplicates)
            .select(*dedup_key, col("id").alias("stand_in"))
        )
        if not n_duplicate_groups:
            return tiled
        size_hints = {
            "table_rows": n_duplicate_groups,
            "table_width": self.dims + len(dedup_key),
        }
        joined = materialize(
            lookup_join(
                oversized_cell_points,
                representatives,
                self._pile_key,
                self.by,
                "left",
                **size_hints,
            )
        )
        duplicates = joined.filter("id > stand_in").drop("features", "cell", "k")
        self._folded = _CollapsedDuplicates(
            duplicates, representatives.drop(*self._pile_key), n_duplicate_groups
        )
        retained_points = joined.filter("(id > stand_in) IS NOT TRUE").drop("stand_in")
        return tiled.filter("n_tiles = 1").unionByName(
            self._cut_into_tiles(retained_points)
        )


def split_leaves(
    splits: SplitTree, leaves: np.ndarray, sample: DataFrame, leaf_size: int
) -> SplitTree:
    """Split each ``cell`` of a sample into leaves of ``leaf_size`` rows, one task per cell."""

    def split_leaf(sample: pa.Table) -> pa.Table:
        subtree = build_tree_from_sample(vectors(sample["features"]), leaf_size)
        list_columns = {name: [values] for name, values in subtree._asdict().items()}
        return pa.table({"cell": sample["cell"][:1], **list_columns})

    schema = "cell int, axis array<int>, cut array<double>, left array<int>"
    subtree_table = (
        sample.groupBy("cell")
        .applyInArrow(split_leaf, schema)
        .toArrow()
        .sort_by("cell")
    )
    subtrees, sizes = zip(
        *(flatten_list_column(subtree_table[name]) for name in SplitTree._fields)
    )
    return cell_tree.attach_subtrees(
        splits, leaves[subtree_table["cell"].to_numpy()], SplitTree(*subtrees), sizes[0]
    )


def _with_single_tile(points: DataFrame) -> DataFrame:
    return points.selectExpr("*", "0 AS tile", "1 AS n_tiles")


def assign_cell(cell_map: Broadcast) -> Column:
    """Return the cell containing ``features`` in the tree identified by ``root``."""

    @arrow_udf("int")
    def find_cells(roots: pa.Array, features: pa.Array) -> pa.Array:
        splits, _, leaves = cell_map.value
        nodes = assign_leaves(
            SplitTree(*splits), roots.to_numpy(), *flatten_list_column(features)
        )
        cells = np.where(nodes < 0, WHOLE_GROUP, np.searchsorted(leaves, nodes))
        return pa.array(cells, pa.int32())

    return find_cells("root", "features")


def cells_within(cell_map: Broadcast, radius: Column) -> Column:
    """Return the cells of one point set whose bounding boxes are within ``radius`` of ``features``."""

    @arrow_udf("array<int>")
    def find_cells_in_radius(features: pa.Array, radii: pa.Array) -> pa.Array:
        splits, extents, leaves = cell_map.value
        rows = nodes = np.zeros(0, np.int64)
        if NodeExtents(*extents).count[0]:
            unlimited = np.full(len(radii), np.inf)
            tree = (SplitTree(*splits), NodeExtents(*extents))
            query_vectors = vectors(features)
            radii = radii.to_numpy()
            rows, nodes, *_ = find_leaves_within_radius(
                *tree, -1, query_vectors, unlimited, radii, NeighborRule()
            )
        cells = np.searchsorted(leaves, nodes).astype(np.int32)
        return build_list_column(cells, np.bincount(rows, minlength=len(radii)))

    return find_cells_in_radius("features", radius.cast("double"))


def in_cells(df: DataFrame, cells: Collection[int]) -> DataFrame:
    """Filter to ``cells`` with a predicate that enables data skipping; other cells' rows may remain."""
    return df.filter(among("cell", cells))
