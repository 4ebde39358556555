"""Find the other cells that intersect the search balls of a tile's queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from straypoint.kernels.ball_shares import SearchBudget, find_candidate_leaves
from straypoint.kernels.cell_tree import (
    NodeExtents,
    SplitTree,
    find_leaves_within_radius,
)
from straypoint.kernels.columns import build_list_column
from straypoint.kernels.nearest import NeighborRule

# Exposure of a ball that only touches another cell. Nonzero because a point there could win a tie.
LEAST_EXPOSURE = 1e-12

VISIT_SCHEMA = (
    "n_visits bigint, visits array<struct<first: int, last: int>>, radius double,"
    " features array<double>, paired_cell int"
)


class CandidateCells(NamedTuple):
    """(query row, cell) pairs to search for neighbours, with a radius and exposure per query.

    Attributes:
        radius: upper bound on the distance to any neighbour.
        exposure: fraction of the search radius that extends past the nearest candidate cell's
            boundary. The rest of the ball is *covered*: all its points have been searched.
    """

    rows: np.ndarray
    cells: np.ndarray
    radius: np.ndarray
    exposure: np.ndarray

    def visits(self, coords: np.ndarray, is_pending: np.ndarray | None = None) -> dict:
        """Build the ``VISIT_SCHEMA`` columns that route pending queries to their candidate cells."""
        selected = slice(None) if is_pending is None else is_pending[self.rows]
        rows = self.rows[selected]
        n_rows = len(self.radius)
        n_visits = np.bincount(rows, minlength=n_rows)
        has_visits = n_visits > 0
        return {
            "n_visits": n_visits,
            "visits": _cell_ranges(rows, self.cells[selected], n_rows),
            "radius": self.radius,
            "features": build_list_column(
                coords.T[has_visits].ravel(), has_visits * len(coords)
            ),
            "paired_cell": pa.nulls(n_rows, pa.int32()),
        }


class HomeCell(NamedTuple):
    """The cell that a tile's queries searched locally, and whether it spans multiple tiles."""

    cell_map: Broadcast | None
    cell: int
    is_part: bool

    @classmethod
    def of(
        cls, cell_map: Broadcast | None, queries: pa.Table, points: pa.Table
    ) -> HomeCell:
        cell = queries["cell"][0].as_py() if len(queries) else -1
        return cls(cell_map, cell, len(points) > 0 and points["n_tiles"][0].as_py() > 1)

    def reach(
        self, coords: np.ndarray, k: np.ndarray, radius: np.ndarray, rule: NeighborRule
    ) -> CandidateCells:
        """Find the cells that may contain neighbours of each query.

        A tile holding only part of its cell guarantees no coverage, so the home cell is then
        included as a candidate too.
        """
        rows = cells = np.zeros(0, np.int64)
        exposure = np.zeros(len(k))
        if self.cell >= 0:
            splits, extents, leaves = self.cell_map.value
            rows, nodes, gaps, tightened_radius = find_leaves_within_radius(
                SplitTree(*splits),
                NodeExtents(*extents),
                leaves[self.cell],
                coords,
                k,
                radius,
                rule,
            )
            np.maximum.at(exposure, rows, _compute_exposure(gaps, radius[rows]))
            cells = np.searchsorted(leaves, nodes)
            radius = tightened_radius
        if self.is_part:
            rows = np.append(rows, np.arange(len(k)))
            exposure = np.ones(len(k))
            cells = np.append(cells, np.full(len(k), self.cell))
            if rule.thoroughness < 1:
                # Drop the radius bound: an approximate search may not find the same points again.
                radius = np.full_like(radius, np.inf)
        return CandidateCells(rows, cells, radius, exposure)

    def likely_reach(
        self, coords, k, radius, rule: NeighborRule, budget: SearchBudget
    ) -> CandidateCells:
        """Like :meth:`reach`, but prune the cells that each query's ``budget`` allows it to skip."""
        is_approx = (budget.shares > 0) & (radius < np.inf)
        if self.cell < 0 or self.is_part or not is_approx.any():
            return self.reach(coords, k, radius, rule)
        strict_rows = np.flatnonzero(~is_approx)
        approx_rows = np.flatnonzero(is_approx)
        strict_result = self.reach(
            coords[:, strict_rows], k[strict_rows], radius[strict_rows], rule
        )
        splits, extents, leaves = self.cell_map.value
        tree = SplitTree(*splits), NodeExtents(*extents), leaves[self.cell]
        rows, nodes, gaps = find_candidate_leaves(
            *tree, coords[:, approx_rows], radius[approx_rows], budget.of(approx_rows)
        )
        inverse_order = np.argsort(np.append(strict_rows, approx_rows))
        return CandidateCells(
            np.append(strict_rows[strict_result.rows], approx_rows[rows]),
            np.append(strict_result.cells, np.searchsorted(leaves, nodes)),
            np.append(strict_result.radius, radius[approx_rows])[inverse_order],
            np.append(
                strict_result.exposure,
                _compute_exposure(gaps, radius[approx_rows]) * (gaps < np.inf),
            )[inverse_order],
        )

    def peers(self) -> np.ndarray:
        """Return the other non-empty cells of the same point set."""
        _, extents, leaves = self.cell_map.value
        root, count, *_ = extents
        peers = np.flatnonzero(
            (root[leaves] == root[leaves[self.cell]]) & (count[leaves] > 0)
        )
        return peers[peers != self.cell]

    def visits_to_all(self, coords: np.ndarray, radius: np.ndarray) -> dict:
        """Build the ``VISIT_SCHEMA`` columns that route every query in the cell to all its peers."""
        peers, (dims, n_rows) = self.peers(), coords.shape
        return {
            "n_visits": np.full(n_rows, len(peers)),
            "visits": _cell_ranges(np.zeros_like(peers), peers, 1).take(
                np.zeros(n_rows, int)
            ),
            "radius": radius,
            "features": build_list_column(coords.T.ravel(), np.full(n_rows, dims)),
            "paired_cell": np.full(n_rows, self.cell, np.int32),
        }


def _compute_exposure(gaps: np.ndarray, radius: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.maximum(np.nan_to_num(1 - gaps / radius, nan=1.0), LEAST_EXPOSURE)


def _cell_ranges(rows: np.ndarray, cells: np.ndarray, n_rows: int) -> pa.Array:
    """Encode each row's cells as inclusive ranges from ``first`` to ``last``.

    The encoding stays compact even if a row visits every cell.
    """
    order = np.lexsort((cells, rows))
    rows = rows[order]
    cells = cells[order].astype(np.int32)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (np.diff(rows) != 0) | (np.diff(cells) != 1)
    endpoints = [cells[is_boundary[:-1]], cells[is_boundary[1:]]]
    ranges = pa.StructArray.from_arrays(endpoints, ["first", "last"])
    return build_list_column(
        ranges, np.bincount(rows[is_boundary[:-1]], minlength=n_rows)
    )
