"""A cell index persisted across runs, so that an update reads only the affected cells."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
)

from straypoint.functions.numbers import deterministic_uniform
from straypoint.kernels import cell_tree
from straypoint.kernels.cell_tree import SplitTree
from straypoint.kernels.columns import flatten_list_column
from straypoint.operators.cells import (
    CELL_BYTES,
    CELL_BYTES_PER_AXIS,
    PORTABLE_CELLS,
    QUICK_CELL_ROWS,
    SAMPLES_PER_CELL,
    CellIndex,
    assign_cell,
    cells_within,
    in_cells,
    split_leaves,
)
from straypoint.plans.limits import Limits
from straypoint.plans.skipping import MAX_IN_LIST_VALUES

# Per cell and axis: the bounding box of the points, and the wider one of their neighbourhoods.
_BOX_COLUMNS = (
    "cell",
    "box_axis",
    "n_points",
    "low",
    "high",
    "reach_low",
    "reach_high",
)
# Safety factor on distances, large enough to absorb rounding error.
SLACK = 1.001

SCHEMA = (
    "axis array<int>, cut array<double>, left array<int>, cell array<int>, box_axis array<int>,"
    " n_points array<bigint>, low array<double>, high array<double>, reach_low array<double>,"
    " reach_high array<double>, sizes array<bigint>"
)


@dataclass(frozen=True)
class StoredCells:
    """An incrementally updated split tree and bounding boxes, capped by ``Limits.tree_bytes``.

    A cell's id is its node index in the tree, so splitting one cell leaves all others unchanged.

    Attributes:
        cell_rows, tree_bytes: the limits of the first run. They are persisted so that a batch
            replayed with different settings splits the same cells.
    """

    splits: SplitTree
    boxes: pa.Table
    cell_rows: int
    tree_bytes: int

    @classmethod
    def cut(cls, points: DataFrame, k: int) -> StoredCells:
        """Fit a split tree to the points; cells count as empty until :meth:`measured` is called."""
        index = CellIndex(points, k, fold_piles=False)
        splits = (
            SplitTree(*index.cell_map.value[0])
            if index.cell_map
            else cell_tree.create_root_nodes(1)
        )
        boxes = pa.table({name: [] for name in _BOX_COLUMNS})
        return cls(
            splits, boxes, index.cell_rows, Limits.of(points.sparkSession).tree_bytes
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> StoredCells:
        columns = {name: flatten_list_column(row[name])[0] for name in row.column_names}
        splits = SplitTree(*(columns[name] for name in SplitTree._fields))
        boxes = pa.table({name: columns[name] for name in _BOX_COLUMNS})
        return cls(splits, boxes, *columns["sizes"].tolist())

    def to_row(self) -> pa.Table:
        """Serialize to a single row matching ``SCHEMA``."""
        columns = self.splits._asdict() | {
            n: self.boxes[n].to_numpy() for n in _BOX_COLUMNS
        }
        columns["sizes"] = [self.cell_rows, self.tree_bytes]
        return pa.table({name: [values] for name, values in columns.items()})

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a ``cell`` based on its ``features``."""
        broadcast_tree = rows.sparkSession.sparkContext.broadcast(
            (tuple(self.splits), (), self._nodes())
        )
        return (
            rows.withColumn("root", lit(0))
            .withColumn("cell", assign_cell(broadcast_tree))
            .drop("root")
        )

    def measured(
        self, rows: DataFrame, radius: Column, cells: Collection[int] | None
    ) -> StoredCells:
        """Return a copy with the counts and bounding boxes of ``cells`` (None for all) recomputed.

        ``radius`` gives the neighbourhood radius of each row.
        """
        boxes = (
            (rows if cells is None else in_cells(rows, cells))
            .select("cell", (radius * SLACK).alias("reach"), posexplode("features"))
            .groupBy("cell", "pos")
            .agg(
                count("*"),
                *map(
                    expr,
                    ("min(col)", "max(col)", "min(col - reach)", "max(col + reach)"),
                ),
            )
            .toArrow()
            .rename_columns(_BOX_COLUMNS)
        )
        if cells is not None:
            unchanged = self.boxes.filter(~np.isin(self.boxes["cell"], list(cells)))
            updated = boxes.filter(np.isin(boxes["cell"], list(cells)))
            boxes = pa.concat_tables([updated, unchanged.cast(updated.schema)])
        return replace(self, boxes=boxes)

    def n_points(self, cells: Collection[int] | None = None) -> int:
        """Return the last recorded number of points in ``cells`` (None for all)."""
        return int(self._sizes()[slice(None) if cells is None else list(cells)].sum())

    def overgrown(self, previous: StoredCells) -> list[int]:
        """Return the cells that have grown since ``previous`` and exceed twice the target size."""
        is_oversized = self._sizes() > np.maximum(
            previous._sizes(), 2 * self._wanted_rows()
        )
        return np.flatnonzero(is_oversized)[:MAX_IN_LIST_VALUES].tolist()

    def split(
        self, points: DataFrame, cells: Collection[int]
    ) -> tuple[StoredCells, list[int]]:
        """Split ``cells`` to fit their ``points``; return an updated copy and the cells split.

        New cells count as empty until :meth:`measured` is called. A cell that contains only
        duplicates of one point is not split.
        """
        samples_per_leaf = min(SAMPLES_PER_CELL, self._wanted_rows())
        sample = points.filter(
            deterministic_uniform("id", lit("cuts"))
            < samples_per_leaf / self._wanted_rows()
        )
        sample = sample.select("cell", "features").distinct()
        splits = split_leaves(self.splits, self._nodes(), sample, samples_per_leaf)
        return replace(self, splits=splits), [
            n for n in cells if splits.axis[n] != cell_tree.LEAF
        ]

    def index(self, points: DataFrame, k: int) -> CellIndex:
        """Index points without a scan. They must have a ``cell`` and match the bounding boxes."""
        return CellIndex(points, k, cell_map=self._cell_map("low", "high"))

    def around(self, rows: DataFrame, radius: Column) -> list[int]:
        """Return the rows' cells and all cells with a neighbourhood within ``radius`` of a row."""
        broadcast_map = rows.sparkSession.sparkContext.broadcast(
            self._cell_map("reach_low", "reach_high")
        )
        cells = array_append(cells_within(broadcast_map, radius * SLACK), col("cell"))
        return rows.select(explode(cells)).distinct().toArrow()[0].to_pylist()

    def _nodes(self) -> np.ndarray:
        return np.arange(len(self.splits.axis))

    def _wanted_rows(self) -> int:
        """Return the target rows per cell, which increases as an initially small table grows."""
        n_points = self._sizes().sum()
        n_values = self.boxes["n_points"].to_numpy().sum()
        min_rows_for_budget = (
            CELL_BYTES * n_points + CELL_BYTES_PER_AXIS * n_values
        ) // self.tree_bytes
        min_rows_per_task = min(n_points // PORTABLE_CELLS, QUICK_CELL_ROWS)
        return int(max(self.cell_rows, min_rows_per_task, min_rows_for_budget))

    def _sizes(self) -> np.ndarray:
        sizes = np.zeros(len(self.splits.axis), np.int64)
        sizes[self.boxes["cell"].to_numpy().astype(int)] = self.boxes["n_points"]
        return sizes

    def _cell_map(self, low_col: str, high_col: str) -> tuple:
        cells, *box_stats = (
            self.boxes[name].to_numpy()
            for name in (*_BOX_COLUMNS[:3], low_col, high_col)
        )
        extents = cell_tree.aggregate_extents(self.splits, 1, cells, *box_stats)
        return tuple(self.splits), tuple(extents), self._nodes()
