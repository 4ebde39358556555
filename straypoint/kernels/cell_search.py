"""Per-tile neighbour search tasks, which take an Arrow table and yield small Arrow tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from straypoint.kernels.ball_shares import SearchBudget
from straypoint.kernels.both_ways import find_nearest_bidirectional
from straypoint.kernels.columns import (
    build_list_column,
    stream_queries_and_points,
    split_queries_and_points,
    vectors,
    vectors_zero_copy,
    with_columns,
)
from straypoint.kernels.copies import compute_weighted_densities
from straypoint.kernels.densities import Tolerance, compute_resolved_densities
from straypoint.kernels.lean_lists import CompactNeighborLists
from straypoint.kernels.listers import find_reverse_neighbors_in_tile
from straypoint.kernels.nearest import NeighborLists, NeighborRule, find_nearest
from straypoint.kernels.partial_match import find_nearest_on_known_axes
from straypoint.kernels.reach import HomeCell
from straypoint.kernels.spent_lists import TrimFunction

# A cell uses pairwise search if it has at least this many dimensions and a sample of this size
# needs to search more than this fraction of all cells.
PAIRED_DIMS = 12
PAIRED_SAMPLE = 128
PAIRED_SHARE = 0.6
# Approximate search keeps only the expensive remote queries, so pairwise search pays off sooner.
APPROX_PAIRED_FRACTION = 0.25
# Batch size for remote queries, counted in coordinates and neighbour list entries.
REMOTE_QUERY_BATCH_VALUES = 1 << 21


@dataclass(frozen=True)
class TileSearch:
    """Neighbour search configuration passed to each task.

    Attributes:
        carried: query columns passed through to the output.
        fetched: point columns to collect for each query, as ``neighbor_<column>``.
        skip_self: whether to exclude the point with the same id as the query.
        cell_map: splits, extents and each cell's node, as plain tuples that any worker can load.
    """

    rule: NeighborRule
    carried: Sequence[str]
    fetched: Sequence[str] = ()
    skip_self: bool = True
    cell_map: Broadcast | None = None

    def among_themselves(
        self,
        tile: pa.Table,
        sweep: Sequence[int],
        eps: float | None,
        keep_lists: bool | TrimFunction,
        tolerance: Tolerance,
        copies: str | None = None,
        listers: bool = False,
    ) -> Iterator[pa.Table]:
        """Run a k-NN self-join on a tile, once for each k in ``sweep`` if given.

        With ``eps``, also compute every density that other tiles cannot change beyond
        ``tolerance``. Neighbour lists that are no longer needed are then dropped, unless
        ``keep_lists`` is true or a function that selects entries. ``copies`` names a column of
        duplicate counts used to weight the densities. With ``listers``, the densities come with
        the column from :func:`find_reverse_neighbors_in_tile`.
        """
        home_cell = HomeCell.of(self.cell_map, tile, tile)
        coords = vectors(tile["features"])
        ids = tile["id"].to_numpy()
        point_k = tile["k"].to_numpy()
        is_read_in_batches = (copies or eps is None) and not (
            listers or tolerance.uncovered
        )
        if is_read_in_batches and self.rule.ties == "first":
            all_neighbors = CompactNeighborLists.among(coords, ids, point_k, self.rule)
        else:
            all_neighbors = self._nearest(tile, tile, coords)
        for k in [np.full_like(point_k, sweep_k) for sweep_k in sweep] or [point_k]:
            neighbors = all_neighbors.first(k) if sweep else all_neighbors
            radius = _search_radius(neighbors, k, self.rule)
            neighbors = neighbors.first(0) if home_cell.is_part else neighbors
            budget = tolerance.allowance(neighbors, len(coords), eps or 0.0)
            is_paired = not sweep and self._suits_pairs(
                home_cell, tile, coords, radius, budget
            )
            if not is_paired:
                overlap = home_cell.likely_reach(coords, k, radius, self.rule, budget)
            densities, reverse_neighbors, is_unresolved = {}, {}, None
            if eps is not None:
                exposure = np.ones(len(k)) if is_paired else overlap.exposure
                if copies:
                    weighted_args = neighbors, tile[copies].to_numpy(), exposure
                    densities = compute_weighted_densities(
                        *weighted_args, int(k[0]), self.rule.ties, eps
                    )
                else:
                    densities = compute_resolved_densities(
                        neighbors, exposure, len(coords), eps, tolerance
                    )
                is_unresolved = np.isnan(densities["k_distance"])
                if listers:
                    reverse_neighbors = {
                        "listers": find_reverse_neighbors_in_tile(
                            neighbors, ids, densities, self.rule.metric
                        )
                    }
                if callable(keep_lists):
                    neighbors = keep_lists(neighbors, ids, densities)
                elif not keep_lists:
                    neighbors = neighbors.first(
                        neighbors.counts * np.isnan(densities["neighbor_lrd"])
                    )
            if is_paired:
                columns = home_cell.visits_to_all(coords, radius)
            else:
                columns = overlap.visits(coords, is_unresolved)
            columns |= {
                name: pa.array(v, from_pandas=True) for name, v in densities.items()
            }
            yield from self._report(
                tile, tile, neighbors, k=k, **columns, **reverse_neighbors
            )

    def at_home(self, tile: pa.Table) -> Iterator[pa.Table]:
        """Find neighbours of external queries in their home cell, and the cells left to search."""
        queries, points = split_queries_and_points(tile)
        neighbors = self._nearest(queries, points, vectors(points["features"]))
        k = queries["k"].to_numpy()
        home_cell = HomeCell.of(self.cell_map, queries, points)
        coords = vectors(queries["features"])
        overlap = home_cell.reach(
            coords, k, _search_radius(neighbors, k, self.rule), self.rule
        )
        neighbors = neighbors.first(0) if home_cell.is_part else neighbors
        return self._report(queries, points, neighbors, k=k, **overlap.visits(coords))

    def on_visit(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Find neighbours within each remote query's ``radius``, omitting queries with no match."""
        remote_queries, points = stream_queries_and_points(batches)
        points = pa.concat_tables(points)
        coords = vectors(points["features"])
        points = points.select(list({"id", *self.fetched}))
        for queries in batch_remote_queries(remote_queries, len(coords)):
            neighbors = self._nearest(
                queries, points, coords, queries["radius"].to_numpy()
            )
            yield from self._findings(queries, points, neighbors)

    def in_pair(self, tile: pa.Table) -> Iterator[pa.Table]:
        """Like :meth:`on_visit`, but search two whole cells against each other."""
        tile = tile.sort_by([("paired_cell", "ascending"), ("id", "ascending")])
        cells = tile["paired_cell"].to_numpy()
        left = tile[: (cells == cells[0]).sum()]
        right = tile[(cells == cells[0]).sum() :]
        forward, backward = find_nearest_bidirectional(
            (vectors_zero_copy(left["features"]), vectors_zero_copy(right["features"])),
            (left["radius"].to_numpy(), right["radius"].to_numpy()),
            tile["k"][0].as_py(),
            self.rule.metric,
        )
        yield from self._findings(left, right, forward)
        yield from self._findings(right, left, backward)

    def _suits_pairs(
        self,
        home_cell: HomeCell,
        tile: pa.Table,
        coords,
        radius: np.ndarray,
        budget: SearchBudget,
    ) -> bool:
        """Return whether bounding boxes prune so little that comparing whole cells is cheaper."""
        rule = self.rule
        if (
            rule.ties != "first"
            or not rule.metric.is_squared
            or len(coords) < PAIRED_DIMS
        ):
            return False
        if home_cell.cell < 0 or home_cell.is_part:
            return False
        sample = np.argsort(tile["id"].to_numpy())[
            :: max(len(tile) // PAIRED_SAMPLE, 1)
        ]
        sample_queries = coords[:, sample], tile["k"].to_numpy()[sample], radius[sample]
        overlap = home_cell.likely_reach(*sample_queries, rule, budget.of(sample))
        min_fraction = APPROX_PAIRED_FRACTION if budget.shares.any() else PAIRED_SHARE
        return len(overlap.rows) > min_fraction * len(sample) * len(home_cell.peers())

    def _nearest(
        self, queries: pa.Table, points: pa.Table, coords, radius=np.inf
    ) -> NeighborLists:
        query_coords = coords if points is queries else vectors(queries["features"])
        ids = points["id"].to_numpy()
        k = queries["k"].to_numpy()
        if self.rule.metric.skips_gaps:
            return find_nearest_on_known_axes(
                query_coords, coords, ids, k, self.rule.metric, radius
            )
        query_ids = queries["id"].to_numpy() if self.skip_self else None
        return find_nearest(query_coords, coords, ids, k, self.rule, query_ids, radius)

    def _findings(
        self, queries: pa.Table, points: pa.Table, neighbors: NeighborLists
    ) -> Iterator[pa.Table]:
        matched_queries = queries.select([*self.carried, "k"]).filter(
            neighbors.counts > 0
        )
        neighbors = neighbors._replace(counts=neighbors.counts[neighbors.counts > 0])
        return self._report(matched_queries, points, neighbors, k=matched_queries["k"])

    def _report(
        self, queries: pa.Table, points: pa.Table, neighbors: NeighborLists, **columns
    ) -> Iterator[pa.Table]:
        """Materialise the neighbour lists in batches, with their ids and fetched columns."""
        sources = {
            "neighbor_ids": "id",
            **{f"neighbor_{name}": name for name in self.fetched},
        }
        sources = {
            name: points[source].combine_chunks() for name, source in sources.items()
        }
        for rows, batch in neighbors.parts():
            list_columns = {
                name: build_list_column(values.take(batch.positions), batch.counts)
                for name, values in sources.items()
            }
            yield with_columns(
                queries[rows],
                self.carried,
                neighbor_ids=list_columns.pop("neighbor_ids"),
                distances=build_list_column(batch.distances, batch.counts),
                **list_columns,
                **{name: values[rows] for name, values in columns.items()},
            )


def batch_remote_queries(
    remote_queries: Iterable[pa.Table], dims: int
) -> Iterator[pa.Table]:
    """Combine remote queries into batches of about ``REMOTE_QUERY_BATCH_VALUES`` values."""
    buffer, n_values = [], 0
    for queries in remote_queries:
        buffer.append(queries)
        n_values += dims * len(queries) + 2 * int(queries["k"].to_numpy().sum())
        if n_values >= REMOTE_QUERY_BATCH_VALUES:
            yield pa.concat_tables(buffer)
            buffer, n_values = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _search_radius(
    neighbors: NeighborLists | CompactNeighborLists, k: np.ndarray, rule: NeighborRule
) -> np.ndarray:
    """Return the distance key of each query's last neighbour, or infinity with fewer than k."""
    radius = np.empty(len(k))
    for rows, batch in neighbors.parts():
        radius[rows] = _get_last_neighbor_keys(batch, k[rows], rule)
    return radius


def _get_last_neighbor_keys(
    neighbors: NeighborLists, k: np.ndarray, rule: NeighborRule
) -> np.ndarray:
    counts = neighbors.counts
    ends = np.cumsum(neighbors.counts)
    if rule.ties == "distinct":
        keys = rule.metric.key(neighbors.distances)
        rows = np.repeat(np.arange(len(k)), neighbors.counts)
        is_duplicate = (keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])
        counts = counts - np.bincount(rows[1:][is_duplicate], minlength=len(k))
    radius = np.full(len(k), np.inf)
    radius[counts >= k] = rule.metric.key(neighbors.distances[ends[counts >= k] - 1])
    return radius
