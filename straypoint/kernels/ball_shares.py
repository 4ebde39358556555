"""Estimate the fraction of a search ball's volume in each cell and prune negligible cells.

In high dimensions a ball intersects nearly every cell, but along each axis its volume is roughly
normally distributed around the centre, with standard deviation radius / sqrt(dimensions). Each tree
split therefore assigns a known fraction of the volume to either child, and cells several splits
away contain almost none of it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from straypoint.kernels.cell_tree import LEAF, VALUES_PER_STEP, NodeExtents, SplitTree
from straypoint.kernels.metric import Metric

# Fractions are summed as fixed-point integers, so that totals don't depend on point order.
FRACTION_SCALE = 1 << 36
# A query may use 1 / LEVEL_PARTS of its remaining budget per level, and the rest at the leaves.
LEVEL_PARTS = 16


class SearchBudget(NamedTuple):
    """Pruning budget for an approximate neighbour search.

    Attributes:
        shares: the fraction of each point's search ball that may be left unsearched.
        dims: the intrinsic dimensionality of the points.
    """

    shares: np.ndarray
    dims: float

    def of(self, rows: np.ndarray) -> SearchBudget:
        return self._replace(shares=self.shares[rows])


def find_candidate_leaves(
    tree: SplitTree,
    extents: NodeExtents,
    query_leaf: int,
    queries,
    radius,
    budget: SearchBudget,
) -> tuple[np.ndarray, ...]:
    """Find the other leaves to search for the queries in ``query_leaf``.

    Each query's Euclidean ball is covered except for the fraction that ``budget`` allows. Whole
    subtrees are pruned during traversal, so most leaves are never visited.

    Returns parallel arrays of query rows and candidate leaves, plus each query's minimum distance
    to any other leaf within its radius, including pruned ones.
    """
    (dims, n_queries), metric = queries.shape, Metric()
    stddev = np.maximum(radius / np.sqrt(budget.dims), 1e-300)
    remaining = (budget.shares * FRACTION_SCALE).astype(np.int64)
    min_gap = np.full(n_queries, np.inf)
    roots = np.full(n_queries, extents.root[query_leaf])
    stack = [(np.arange(n_queries), roots, np.ones(n_queries), np.zeros(n_queries))]
    candidates = []
    while stack:
        rows, nodes, fractions, gaps = frontier = stack.pop()
        if len(rows) * dims > VALUES_PER_STEP and rows.min() < rows.max():
            in_first_half = rows <= (rows.min() + rows.max()) // 2
            stack += [
                [array[mask] for array in frontier]
                for mask in (in_first_half, ~in_first_half)
            ]
            continue
        is_internal = tree.axis[nodes] != LEAF
        query_idx = rows[is_internal]
        parents = nodes[is_internal]
        with np.errstate(over="ignore"):
            left_frac = _normal_cdf(
                (tree.cut[parents] - queries[tree.axis[parents], query_idx])
                / stddev[query_idx]
            )
            query_idx, children = np.tile(query_idx, 2), np.append(
                tree.left[parents], tree.left[parents] + 1
            )
            coords, bounds_idx = (
                queries[:, query_idx],
                extents.start[children] + np.arange(dims)[:, None],
            )
            child_gaps = metric.gap(
                coords, coords, extents.low[bounds_idx], extents.high[bounds_idx]
            )
        in_range = (
            (child_gaps <= radius[query_idx])
            & (extents.count[children] > 0)
            & (children != query_leaf)
        )
        expanded = (
            query_idx,
            children,
            np.tile(fractions[is_internal], 2) * np.append(left_frac, 1 - left_frac),
            child_gaps,
        )
        is_other_leaf = ~is_internal & (nodes != query_leaf)
        frontier = [
            np.append(old[is_other_leaf], new[in_range])
            for old, new in zip(frontier, expanded)
        ]

        rows, nodes, fractions, gaps = frontier
        is_done = np.bincount(rows[tree.axis[nodes] != LEAF], minlength=n_queries) == 0
        costs = np.where(
            gaps > 0, 1 + fractions * FRACTION_SCALE, FRACTION_SCALE
        ).astype(np.int64)
        is_pruned = _select_within_budget(
            rows, nodes, costs, np.where(is_done, remaining, remaining // LEVEL_PARTS)
        )
        np.subtract.at(remaining, rows[is_pruned], costs[is_pruned])
        is_terminal = is_pruned | is_done[rows]
        np.minimum.at(min_gap, rows[is_terminal], gaps[is_terminal])
        candidates.append(
            (rows[is_terminal & ~is_pruned], nodes[is_terminal & ~is_pruned])
        )
        if not is_terminal.all():
            stack.append([array[~is_terminal] for array in frontier])
    return *map(np.concatenate, zip(*candidates)), min_gap


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return (1 + np.tanh(np.sqrt(2 / np.pi) * z * (1 + 0.044715 * z * z))) / 2


def _select_within_budget(
    rows, nodes, costs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return a mask of each row's lowest-cost entries whose cumulative cost fits its budget."""
    order = np.lexsort((nodes, rows * 2 * FRACTION_SCALE + costs))
    cumulative_cost = np.cumsum(costs[order])
    cumulative_cost -= (cumulative_cost - costs[order])[
        np.searchsorted(rows[order], rows[order])
    ]
    is_selected = np.zeros(len(rows), bool)
    is_selected[order] = cumulative_cost <= budgets[rows[order]]
    return is_selected
