"""Find connected groups of points within the rows of a single task."""

from __future__ import annotations

import numpy as np

from straypoint.kernels.metric import Metric

LEAF_POINTS = 256
QUERIES_PER_BATCH = 1024


def find_spanning_edges(
    queries, query_groups, points, point_groups, radius: float, metric: Metric
):
    """Return spanning edges that connect groups having a query and a point within ``radius``.

    There are always fewer edges than groups, however many points are close. The points are bisected
    recursively, and a query is pruned from any subset that is out of range or already connected
    to it.
    """
    group_ids, nodes = np.unique(
        np.concatenate([query_groups, point_groups]), return_inverse=True
    )
    query_nodes, point_nodes = np.split(nodes, [len(query_groups)])
    forest = _UnionFind(len(group_ids))
    stack = (
        [(np.arange(len(query_nodes)), np.arange(len(point_nodes)))]
        if len(query_nodes) * len(point_nodes)
        else []
    )
    with np.errstate(over="ignore", invalid="ignore"):
        while stack:
            rows, members = stack.pop()
            roots = forest.roots(point_nodes[members])
            if (roots == roots[0]).all():
                rows = rows[forest.roots(query_nodes[rows]) != roots[0]]
            query_coords, subset = queries[:, rows], points[:, members]
            box = subset.min(axis=1, keepdims=True), subset.max(axis=1, keepdims=True)
            rows = rows[metric.gap(query_coords, query_coords, *box) <= radius]
            if len(rows) and len(members) > LEAF_POINTS:
                sorted_members = members[np.argsort(subset[(box[1] - box[0]).argmax()])]
                stack += [(rows, half) for half in np.array_split(sorted_members, 2)]
            elif len(rows):
                for batch in np.split(
                    rows, range(QUERIES_PER_BATCH, len(rows), QUERIES_PER_BATCH)
                ):
                    is_disconnected = forest.roots(query_nodes[batch])[
                        :, None
                    ] != forest.roots(point_nodes[members])
                    query_idx, point_idx = _find_pairs_within_radius(
                        queries[:, batch], subset, is_disconnected, radius, metric
                    )
                    forest.unite(
                        query_nodes[batch[query_idx]], point_nodes[members[point_idx]]
                    )
    roots = group_ids[forest.roots(np.arange(len(group_ids)))]
    return group_ids[group_ids != roots], roots[group_ids != roots]


def _find_pairs_within_radius(
    queries, points, pair_mask, radius: float, metric: Metric
) -> tuple:
    """Prefilter ``pair_mask`` with a matrix product, then check exact distances for the rest."""
    query_offsets = queries - points[:, :1]
    point_offsets = points - points[:, :1]
    sq_norms = np.square(query_offsets).sum(axis=0)[:, None] + np.square(
        point_offsets
    ).sum(axis=0)
    is_far = sq_norms * (
        1 - 1e-12
    ) - 2 * query_offsets.T @ point_offsets > metric.total_limit(radius)
    query_idx, point_idx = np.nonzero(pair_mask & ~(is_far & np.isfinite(sq_norms)))
    total = metric.total(
        axis[point_idx] - query_axis[query_idx]
        for axis, query_axis in zip(points, queries)
    )
    is_close = metric.key(metric.distance(total)) <= radius
    return query_idx[is_close], point_idx[is_close]


class _UnionFind:
    """Disjoint-set forest with vectorized find and union operations."""

    def __init__(self, n_nodes: int):
        self.parent = np.arange(n_nodes)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        while ((parents := self.parent[nodes]) != nodes).any():
            self.parent[nodes] = self.parent[parents]
            nodes = self.parent[nodes]
        return nodes

    def unite(self, nodes: np.ndarray, other_nodes: np.ndarray) -> None:
        root_pairs = self.roots(np.stack([nodes, other_nodes]))
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self.parent, root_pairs.max(axis=0), root_pairs.min(axis=0))
            root_pairs = self.roots(root_pairs)
