"""Inverted-file (IVF) search within one task: scan the points assigned to each query's centres."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from straypoint.kernels.columns import (
    flatten_list_column,
    build_list_column,
    split_queries_and_points,
    vectors,
)
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.kernels.shortlists import TopKBuffer

POINTS_PER_BATCH = 4096
PROBE_RESULT_SCHEMA = (
    "id bigint, k int, neighbor_ids array<bigint>, distances array<double>"
)


def probe_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each query's ``k`` nearest points within its ``radius``, probing only its ``centres``.

    Points are searched in chunks because each search makes several temporary copies of them.
    """
    query_tables, points = zip(
        *(split_queries_and_points(pa.table(batch)) for batch in batches)
    )
    points = pa.concat_tables(points).sort_by("id")
    if not len(points):
        return
    ids = points["id"].to_numpy()
    point_centres = points["centre"].to_numpy()
    point_coords = flatten_list_column(points["features"])[0].reshape(len(ids), -1).T
    for queries in filter(len, query_tables):
        query_ids, k, radius = (
            queries[name].to_numpy() for name in ("id", "k", "radius")
        )
        probe_centres, counts = flatten_list_column(queries["centres"])
        probe_rows = np.arange(len(query_ids)).repeat(counts)
        query_coords = vectors(queries["features"])
        top_k = TopKBuffer(query_coords, point_coords, k, Metric(), radius)
        for centre in np.unique(point_centres):
            rows = probe_rows[probe_centres == centre]
            point_rows = np.flatnonzero(point_centres == centre)
            for chunk in np.array_split(
                point_rows, 1 + len(point_rows) // POINTS_PER_BATCH
            ):
                inputs = query_coords.take(rows, axis=1), np.ascontiguousarray(
                    point_coords[:, chunk]
                )
                neighbors = find_nearest(
                    *inputs,
                    ids[chunk],
                    k[rows],
                    NeighborRule(),
                    query_ids[rows],
                    top_k.radius[rows],
                )
                with np.errstate(over="ignore"):
                    top_k.offer(
                        rows.repeat(neighbors.counts), chunk[neighbors.positions]
                    )
        neighbors = top_k.cut()
        list_columns = (
            build_list_column(v, neighbors.counts)
            for v in (ids[neighbors.positions], neighbors.distances)
        )
        result = pa.record_batch(
            [query_ids, k, *list_columns], ["id", "k", "neighbor_ids", "distances"]
        )
        yield result.filter(neighbors.counts > 0)
