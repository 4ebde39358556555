"""Reverse nearest neighbors of a tile's points, using only the data in that tile.

Most neighbors are mutual, so one flag per neighbor list entry encodes nearly all reverse edges.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from straypoint.kernels.columns import build_list_column
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborLists

REVERSE_NEIGHBORS_SCHEMA = (
    "listers struct<is_mutual: array<boolean>, ids: array<bigint>, distances: array<double>,"
    " is_counted: boolean, is_inner: boolean>"
)


def find_reverse_neighbors_in_tile(
    neighbors: NeighborLists,
    ids: np.ndarray,
    stages: Mapping[str, np.ndarray],
    metric: Metric,
) -> pa.StructArray:
    """Build the ``REVERSE_NEIGHBORS_SCHEMA`` column.

    The neighbor lists must have equal length and break ties by lowest id.

    ``is_counted`` marks lists that are final and have a positive k-distance. This excludes heavily
    duplicated points, whose copies all share the same few neighbors. A point appears in the counted
    lists of its ``is_mutual`` neighbors and of the points in its ``ids`` field. ``is_inner`` marks
    points far enough from the tile boundary that they rarely appear in any other list.
    """
    indices, distances = (
        values.reshape(len(ids), neighbors.counts[0]) for values in neighbors[:2]
    )
    is_counted = stages["k_distance"] > 0
    kth_key = np.where(is_counted, metric.key(stages["k_distance"]), np.nan)
    kth_id = ids[indices[:, -1]] if indices.size else ids
    is_mutual = np.empty(indices.shape, bool)
    for rows, _ in neighbors.parts():
        keys = metric.key(distances[rows])
        neighbor_kth_keys = kth_key[indices[rows]]
        wins_tie = (keys == neighbor_kth_keys) & (
            ids[rows, None] <= kth_id[indices[rows]]
        )
        is_mutual[rows] = ((keys < neighbor_kth_keys) | wins_tie) & is_counted[
            rows, None
        ]

    non_mutual = np.nonzero(~is_mutual & is_counted[:, None])
    order = np.argsort(indices[non_mutual])
    counts = np.bincount(indices[non_mutual], minlength=len(ids))
    fields = {
        "is_mutual": build_list_column(is_mutual.ravel(), neighbors.counts),
        "ids": build_list_column(ids[non_mutual[0][order]], counts),
        "distances": build_list_column(distances[non_mutual][order], counts),
        "is_counted": pa.array(is_counted),
        "is_inner": pa.array(is_counted & ~np.isnan(stages["neighbor_lrd"])),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
