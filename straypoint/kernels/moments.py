"""Min, mean and max distances to a point set, using a tree of bounding boxes and moments."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from straypoint.kernels.cell_tree import LEAF
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import compact_blocks

LEAF_POINTS = 32
VALUES_PER_STEP = 1 << 24
# Distances within this tolerance of the maximum may tie with it after rounding.
TIE_MARGIN = 2e-9

_EUCLIDEAN = Metric()


class QueryBounds(NamedTuple):
    """Running bounds for each query, tightened in place during tree traversal.

    Attributes:
        near: upper bound on the distance to the nearest point.
        far: lower bound on the distance to the farthest point.
        slack: absolute error tolerance for each distance in the query's mean.
    """

    near: np.ndarray
    far: np.ndarray
    slack: np.ndarray

    @classmethod
    def unknown(cls, n_queries: int) -> QueryBounds:
        return cls(np.full(n_queries, np.inf), np.zeros(n_queries), np.zeros(n_queries))


class MomentTree(NamedTuple):
    """A binary tree rooted at node 0, where ``left`` holds each node's left child, or ``LEAF``.

    Each node stores the ``count``, centroid and bounding box of its points. ``spread`` is their
    mean squared distance from the centroid.
    """

    left: np.ndarray
    count: np.ndarray
    spread: np.ndarray
    centre: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_leaves(
        cls, left: np.ndarray, leaves: np.ndarray, *leaf_stats: np.ndarray
    ) -> MomentTree:
        """Build the tree bottom-up from the field values of ``leaves``. Other leaves are empty."""
        shapes = [(*values.shape[:-1], len(left)) for values in leaf_stats]
        tree = cls(left, *map(np.full, shapes, (0.0, 0.0, 0.0, np.inf, -np.inf)))
        for field, values in zip(tree[1:], leaf_stats):
            field[..., leaves] = values
        levels, nodes = [], np.zeros(1, np.int64)
        while len(nodes := nodes[left[nodes] != LEAF]):
            levels.append(nodes)
            nodes = np.append(left[nodes], left[nodes] + 1)
        for nodes in reversed(levels):
            children = left[nodes] + np.arange(2)[:, None]
            tree.count[nodes] = tree.count[children].sum(axis=0)
            weights = tree.count[children] / np.maximum(tree.count[nodes], 1)
            tree.centre[:, nodes] = (weights * tree.centre[:, children]).sum(axis=1)
            sq_dist = np.square(
                tree.centre[:, children] - tree.centre[:, None, nodes]
            ).sum(axis=0)
            tree.spread[nodes] = (weights * (tree.spread[children] + sq_dist)).sum(
                axis=0
            )
            tree.low[:, nodes] = tree.low[:, children].min(axis=1)
            tree.high[:, nodes] = tree.high[:, children].max(axis=1)
        return tree

    def walk(
        self,
        queries: np.ndarray,
        bounds: QueryBounds,
        rtol: float,
        pruned: list | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's distance sum over pruned nodes, and the rows and leaves to scan.

        A node's mean distance lies between the distance D to its centroid and sqrt(D^2 + spread).
        The node is pruned if the midpoint's error is within ``bounds.slack`` and its box contains
        neither the nearest nor the farthest point. The slack is ``rtol`` times a lower bound on
        the mean over the whole tree. The rows, nodes and contributions that make up the sums are
        appended to ``pruned``, if given.
        """
        n_queries = queries.shape[1]
        rows, nodes = np.arange(n_queries), np.zeros(n_queries, np.int64)
        total = np.zeros(n_queries)
        min_total = np.zeros(n_queries)
        leaf_visits = []
        while len(rows):
            coords = queries.take(rows, axis=1)
            count = self.count[nodes]
            centroid, *box = (values.take(nodes, axis=1) for values in self[3:])
            min_dist = _EUCLIDEAN.gap(coords, coords, *box)
            max_dist = _EUCLIDEAN.span(coords, *box)
            np.minimum.at(bounds.near, rows, max_dist)
            np.maximum.at(bounds.far, rows, min_dist)
            sq_dist = _EUCLIDEAN.total(coords - centroid)
            lower = np.sqrt(sq_dist)
            upper = np.sqrt(sq_dist + self.spread[nodes])
            roundoff = 1e-14 * abs(centroid).sum(axis=0)
            min_sums = count * np.fmax(lower - roundoff, min_dist)
            min_mean = (
                min_total + np.bincount(rows, min_sums, n_queries)
            ) / self.count[0]
            np.maximum(bounds.slack, rtol * min_mean, out=bounds.slack)

            is_pruned = (upper - lower) / 2 + roundoff <= bounds.slack[rows]
            is_pruned &= (min_dist > bounds.near[rows]) & (
                max_dist < bounds.far[rows] - TIE_MARGIN
            )
            contributions = (count * (lower + upper) / 2)[is_pruned]
            total += np.bincount(rows[is_pruned], contributions, n_queries)
            if pruned is not None:
                pruned.append((rows[is_pruned], nodes[is_pruned], contributions))
            min_total += np.bincount(rows[is_pruned], min_sums[is_pruned], n_queries)
            rows, nodes = rows[~is_pruned], nodes[~is_pruned]
            is_leaf = self.left[nodes] == LEAF
            leaf_visits.append((rows[is_leaf], nodes[is_leaf]))
            nodes = (self.left[nodes[~is_leaf], None] + np.arange(2)).ravel()
            rows = rows[~is_leaf].repeat(2)
            is_nonempty = self.count[nodes] > 0
            rows, nodes = rows[is_nonempty], nodes[is_nonempty]
        return total, *map(np.concatenate, zip(*leaf_visits))

    def cells_to_visit(
        self,
        queries: np.ndarray,
        bounds: QueryBounds,
        rtol: float,
        node_cells: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`walk`, but reaching a leaf selects its entire cell for scanning.

        ``node_cells`` maps each node to its cell, or to -1 for nodes above the cell level. Rows are
        returned in ascending order.
        """
        pruned, stride = [], int(node_cells.max()) + 2
        _, rows, nodes = self.walk(queries, bounds, rtol, pruned)
        visits = np.unique(rows * stride + node_cells[nodes])
        rows, nodes, contributions = map(np.concatenate, zip(*pruned))
        is_unvisited = ~np.isin(rows * stride + node_cells[nodes], visits)
        total = np.bincount(
            rows[is_unvisited], contributions[is_unvisited], queries.shape[1]
        )
        return total.astype(float), *np.divmod(visits, stride)


def compute_box_moments(
    points: np.ndarray, weights: np.ndarray, box_size: int
) -> tuple:
    """Group nearby points into boxes of up to ``box_size`` points.

    Returns each box's point indices, weights, coordinates and moments.
    """
    boxes = compact_blocks(points, box_size)
    weights = np.where(boxes < points.shape[1], weights.take(boxes, mode="wrap"), 0.0)
    boxes = boxes % points.shape[1]
    coords = points[:, boxes]
    normalized_weights = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    centroid = (normalized_weights * coords).sum(axis=2)
    spread = (normalized_weights * np.square(coords - centroid[:, :, None])).sum(
        axis=(0, 2)
    )
    box_stats = (
        weights.sum(axis=1),
        spread,
        centroid,
        coords.min(axis=2),
        coords.max(axis=2),
    )
    return boxes, weights, coords, box_stats


def build_balanced_tree(n_leaves: int) -> np.ndarray:
    """Return the ``left`` child array for a tree over the boxes of :func:`compute_box_moments`."""
    return np.append(2 * np.arange(n_leaves - 1) + 1, np.full(n_leaves, LEAF))


def compute_tile_distance_profiles(
    queries: np.ndarray,
    points: np.ndarray,
    weights,
    bounds: QueryBounds,
    rtol: float,
    metric: Metric,
) -> dict[str, np.ndarray]:
    """Return each query's weighted distance sum, exact min and max distance, and farthest point.

    Ties for the farthest point are broken by lowest index.
    """
    boxes, weights, coords, leaf_stats = compute_box_moments(
        points, weights, LEAF_POINTS
    )
    n_queries, n_leaves = queries.shape[1], len(boxes)
    left = build_balanced_tree(n_leaves)
    tree = MomentTree.from_leaves(left, n_leaves - 1 + np.arange(n_leaves), *leaf_stats)

    total = np.zeros(n_queries)
    farthest = np.full(n_queries, points.shape[1])
    min_dist = np.full(n_queries, np.inf)
    max_dist = np.full(n_queries, -1.0)
    for block in split_query_blocks(n_queries, coords.size):
        block_bounds = QueryBounds(*(values[block] for values in bounds))
        total[block], rows, nodes = tree.walk(queries[:, block], block_bounds, rtol)
        rows, leaves = rows + block.start, nodes - n_leaves + 1
        offsets = (
            axis[leaves] - query_axis[rows, None]
            for axis, query_axis in zip(coords, queries)
        )
        distances = metric.distance(metric.total(offsets))
        np.add.at(
            total,
            rows,
            (distances * weights[leaves]).sum(axis=1, where=weights[leaves] > 0),
        )
        np.minimum.at(min_dist, rows, distances.min(axis=1))
        np.maximum.at(max_dist, rows, distances.max(axis=1))
        is_tied = metric.key(distances) == metric.key(max_dist[rows, None])
        np.minimum.at(
            farthest, rows, boxes[leaves].min(1, where=is_tied, initial=points.shape[1])
        )
    return {
        "total": total,
        "min_dist": min_dist,
        "max_dist": max_dist,
        "farthest": farthest,
    }


def split_query_blocks(n_queries: int, values_per_query: int) -> list[slice]:
    """Split queries into blocks whose traversal fits in memory even if no node is pruned."""
    block_size = max(VALUES_PER_STEP // values_per_query, 1)
    return [
        slice(start, start + block_size) for start in range(0, n_queries, block_size)
    ]
