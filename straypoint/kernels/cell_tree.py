"""The k-d trees that map points to cells, stored as flat arrays that are cheap to broadcast."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from straypoint.kernels.columns import concat_ranges
from straypoint.kernels.nearest import VALUES_PER_STEP, NeighborRule

LEAF = -1


class SplitTree(NamedTuple):
    """Node ``i`` routes points below ``cut[i]`` on ``axis[i]`` to ``left[i]``, and the rest to
    ``left[i] + 1``. The first nodes are the roots. Leaves are the cells, in node order.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray


class NodeExtents(NamedTuple):
    """Each node's root, and the point count and bounding box of its subtree.

    Trees differ in dimension, so the boxes are concatenated, with each node's offset in ``start``.
    """

    root: np.ndarray
    count: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def create_root_nodes(count: int) -> SplitTree:
    return SplitTree(
        np.full(count, LEAF, np.int32), np.zeros(count), np.zeros(count, np.int32)
    )


def build_tree_from_sample(sample: np.ndarray, per_leaf: int) -> SplitTree:
    """Build a tree with about ``per_leaf`` distinct sample points in each leaf."""
    sample = np.unique(sample + 0.0, axis=1)
    partitions = [(sample, round(sample.shape[1] / per_leaf))]
    nodes = []
    for points, n_leaves in partitions:
        if n_leaves <= 1 or points.shape[1] == 1:
            nodes.append((LEAF, 0.0, 0))
            continue
        sorted_coords = np.sort(points, axis=1)
        trim = points.shape[1] // 10
        spread = sorted_coords[:, -1 - trim] / 2 - sorted_coords[:, trim] / 2
        axis = np.where(sorted_coords[:, -1] > sorted_coords[:, 0], spread, -1).argmax()
        values = sorted_coords[axis]
        threshold = max(
            values[len(values) * (n_leaves // 2) // n_leaves],
            values[values > values[0]][0],
        )
        is_left = points[axis] < threshold
        left_leaves = min(max(round(n_leaves * is_left.mean()), 1), n_leaves - 1)
        nodes.append((axis, threshold, len(partitions)))
        partitions += [
            (points[:, is_left], left_leaves),
            (points[:, ~is_left], n_leaves - left_leaves),
        ]
    axis, threshold, left = zip(*nodes)
    return SplitTree(
        np.array(axis, np.int32), np.array(threshold), np.array(left, np.int32)
    )


def attach_subtrees(
    tree: SplitTree, leaves: np.ndarray, subtrees: SplitTree, sizes: np.ndarray
) -> SplitTree:
    """Replace ``leaves`` with the concatenated ``subtrees``, whose node counts are ``sizes``."""
    starts = np.cumsum(sizes) - sizes
    shift = np.repeat(len(tree.axis) + starts - np.arange(len(sizes)) - 1, sizes)
    subtrees = subtrees._replace(left=(subtrees.left + shift).astype(np.int32))
    merged = SplitTree(
        *(np.append(old, np.delete(new, starts)) for old, new in zip(tree, subtrees))
    )
    for array, new in zip(merged, subtrees):
        array[leaves] = new[starts]
    return merged


def assign_leaves(
    tree: SplitTree, roots: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the leaf of each vector in the flattened ``values``. Negative roots pass through."""
    nodes = roots.copy()
    starts = np.cumsum(lengths) - lengths
    rows = np.flatnonzero(nodes >= 0)
    while len(rows := rows[tree.axis[nodes[rows]] != LEAF]):
        current = nodes[rows]
        nodes[rows] = tree.left[current] + (
            values[starts[rows] + tree.axis[current]] >= tree.cut[current]
        )
    return nodes


def aggregate_extents(
    tree: SplitTree, n_roots: int, leaves, axes, counts, lows, highs
) -> NodeExtents:
    """Compute the extents of all nodes from statistics per leaf and axis."""
    root = np.arange(len(tree.axis), dtype=np.int32)
    levels, nodes = [], np.arange(n_roots)
    while len(nodes := nodes[tree.axis[nodes] != LEAF]):
        left = tree.left[nodes]
        root[left] = root[left + 1] = root[nodes]
        levels.append((nodes, left))
        nodes = np.append(left, left + 1)

    dims = np.zeros(n_roots, np.int64)
    np.maximum.at(dims, root[leaves], axes + 1)
    dims = dims[root]
    start = np.cumsum(dims) - dims
    count = np.zeros(len(root), np.int64)
    low = np.full(dims.sum(), np.inf)
    high = np.full(dims.sum(), -np.inf)
    count[leaves], low[start[leaves] + axes], high[start[leaves] + axes] = (
        counts,
        lows,
        highs,
    )
    for nodes, left in reversed(levels):
        parent_idx, left_idx, right_idx = (
            concat_ranges(start[ids], dims[ids]) for ids in (nodes, left, left + 1)
        )
        count[nodes] = count[left] + count[left + 1]
        low[parent_idx] = np.minimum(low[left_idx], low[right_idx])
        high[parent_idx] = np.maximum(high[left_idx], high[right_idx])
    return NodeExtents(root, count, start, low, high)


def find_leaves_within_radius(
    tree: SplitTree,
    extents: NodeExtents,
    home_leaf: int,
    queries,
    k,
    radius,
    rule: NeighborRule,
):
    """Find the other leaves that may contain neighbours of the queries in ``home_leaf``.

    Returns ascending query rows, a leaf and the minimum distance to its bounding box for each, and
    the radii. The radii shrink during traversal, since a box with more than k points bounds the
    distance to the k-th nearest neighbour.
    """
    dims, n_queries = queries.shape
    radius = radius.copy()
    may_shrink = rule.ties != "distinct" and rule.thoroughness == 1
    stack = [(np.arange(n_queries), np.full(n_queries, extents.root[home_leaf]))]
    candidates = []
    while stack:
        rows, nodes = stack.pop()
        if len(rows) > 1 and len(rows) * dims > VALUES_PER_STEP:
            stack += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
            continue
        coords = queries.take(rows, axis=1)
        box_idx = extents.start[nodes] + np.arange(dims)[:, None]
        box = (extents.low[box_idx], extents.high[box_idx])
        count = extents.count[nodes]
        with np.errstate(over="ignore"):
            min_dist = rule.metric.gap(coords, coords, *box)
            if may_shrink:
                max_dist = np.where(
                    count > k[rows], rule.metric.span(coords, *box), np.inf
                )
                np.minimum.at(radius, rows, max_dist)
        is_candidate = (
            (min_dist <= radius[rows] * rule.thoroughness)
            & (count > 0)
            & (nodes != home_leaf)
        )
        is_leaf = tree.axis[nodes] == LEAF
        candidates.append(
            [array[is_candidate & is_leaf] for array in (rows, nodes, min_dist)]
        )
        if (should_expand := is_candidate & ~is_leaf).any():
            children = tree.left[nodes[should_expand], None] + np.arange(2)
            stack.append((rows[should_expand].repeat(2), children.ravel()))
    rows, nodes, min_dist = map(np.concatenate, zip(*candidates))
    selected = np.flatnonzero(min_dist <= radius[rows])
    selected = selected[np.argsort(rows[selected], kind="stable")]
    return rows[selected], nodes[selected], min_dist[selected], radius
