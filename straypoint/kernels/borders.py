"""Message exchange between tiles to resolve the scores of points near tile boundaries.

Each step receives the messages for one tile, sorted by kind. It keeps that tile's points or
neighbour lists in memory and streams the messages from other tiles one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from straypoint.kernels.cell_search import TileSearch, batch_remote_queries
from straypoint.kernels.columns import (
    flatten_list_column,
    build_list_column,
    concat_ranges,
    vectors,
    with_columns,
)
from straypoint.kernels.densities import STAGES
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule, find_nearest
from straypoint.kernels.parcels import Address, Message

# Resolved rows; all points of a tile; unresolved rows with their neighbour lists.
SCORES, POINTS, LISTS = range(3)
# Remote queries sent to another cell; the neighbours found for them in that cell.
VISITORS, FINDINGS = range(3, 5)
# The k-distances or densities of neighbours; the ids for which another tile requests them.
VALUES, WISHES = range(5, 7)

_KNOWN_COLUMNS = ["id", "k_distance", "lrd"]


def at_home(tile: pa.Table, task: TileSearch, **options) -> Iterator[Message]:
    """Run :meth:`TileSearch.among_themselves` and emit remote queries for unresolved points."""
    address = Address(tile["cell"][0].as_py(), tile["tile"][0].as_py())
    columns = [*task.carried, "k", *STAGES]
    batches = []
    for rows in task.among_themselves(tile, sweep=(), keep_lists=False, **options):
        is_resolved = pc.or_(rows["neighbor_lrd"].is_valid(), address.cell < 0)
        yield Message(
            SCORES, address, address, rows.select(columns).filter(is_resolved)
        )
        lists = rows.select([*columns, "neighbor_ids", "distances"])
        yield Message(LISTS, address, address, lists.filter(pc.invert(is_resolved)))
        neighbor_ids = pc.unique(pc.list_flatten(lists["neighbor_ids"]))
        batches.append(
            (rows.select([*_KNOWN_COLUMNS, "k", "radius", "visits"]), neighbor_ids)
        )
    if address.cell < 0:
        return
    tables, neighbor_ids = zip(*batches)
    points = pa.concat_tables(tables).append_column("features", tile["features"])
    is_neighbor = pc.is_in(points["id"], pa.concat_arrays(neighbor_ids))
    yield Message(
        VALUES, address, address, points.select(_KNOWN_COLUMNS).filter(is_neighbor)
    )
    yield Message(
        POINTS, address, address, points.select([*_KNOWN_COLUMNS, "features"])
    )

    points = points.filter(pc.greater(pc.list_value_length(points["visits"]), 0))
    cell_ranges = points["visits"].combine_chunks()
    first, last = (bounds.to_numpy() for bounds in cell_ranges.flatten().flatten())
    rows = cell_ranges.value_parent_indices().to_numpy()
    queries = points.select(["id", "k", "radius", "features"]).combine_chunks()
    starts, ends = np.unique([first, last], axis=1)
    for cell in np.unique(concat_ranges(starts, ends + 1 - starts)).tolist():
        cell_queries = queries.take(rows[(first <= cell) & (cell <= last)])
        yield Message(VISITORS, Address(cell, 0), address, cell_queries)


def on_visit(parcels: Iterable[Message], rule: NeighborRule) -> Iterator[Message]:
    """Answer remote queries with neighbours and resolved values; queue requests for the rest."""
    local, remaining = _split_leading_messages(POINTS, parcels)
    if not local:
        return
    address = local[0].sender
    points = pa.concat_tables([local.pop().rows for _ in range(len(local))])
    coords = vectors(points["features"])
    points = points.select(_KNOWN_COLUMNS).combine_chunks()
    ids = points["id"].to_numpy()
    for queries in batch_remote_queries(
        map(_add_sender_columns, remaining), len(coords)
    ):
        query_coords, queries = vectors(queries["features"]), queries.drop_columns(
            "features"
        )
        query_ids, k, radius, cells, tiles = (
            values.to_numpy() for values in queries.columns
        )
        for rows, batch in find_nearest(
            query_coords, coords, ids, k, rule, query_ids, radius
        ).parts():
            for requester in map(
                Address._make, set(zip(cells[rows].tolist(), tiles[rows].tolist()))
            ):
                is_from_requester = (cells[rows] == requester.cell) & (
                    tiles[rows] == requester.tile
                )
                neighbor_idx, distances, counts = batch.first(
                    batch.counts * is_from_requester
                )
                results = {
                    "id": query_ids[rows],
                    "neighbor_ids": build_list_column(ids[neighbor_idx], counts),
                    "distances": build_list_column(distances, counts),
                }
                yield Message(
                    FINDINGS, requester, address, pa.table(results).filter(counts > 0)
                )
                yield Message(
                    VALUES,
                    requester,
                    address,
                    neighbors := points.take(np.unique(neighbor_idx)),
                )
                unresolved = neighbors.select(["id"]).filter(neighbors["lrd"].is_null())
                yield Message(WISHES, address, requester, unresolved)


def with_findings(
    parcels: Iterable[Message], metric: Metric, max_k: int
) -> Iterator[Message]:
    """Merge remote search results into the neighbour lists and emit the resolved k-distances."""
    local, remaining = _split_leading_messages(LISTS, parcels)
    address = local[0].to
    lists = _PendingNeighborLists(local, metric, max_k)
    for kind, group in groupby(remaining, lambda message: message.kind):
        if kind == WISHES:
            yield from _build_responses(group, lists.k_distances())
        else:
            for message in group:
                lists.merge(message.rows)
    yield Message(VALUES, address, address, lists.k_distances())
    yield from (Message(LISTS, address, address, rows) for rows in lists.tables())


def with_densities(parcels: Iterable[Message], eps: float) -> Iterator[Message]:
    """Compute and emit the densities of unresolved points once all k-distances are known."""
    local, remaining = _split_leading_messages(LISTS, parcels)
    k_distance = _ValueLookup(local, "k_distance")
    requests = k_distance.read(remaining)
    resolved = []
    for _, address, _, rows in local:
        distances, counts = flatten_list_column(rows["distances"])
        reach_dist = np.maximum(
            distances, k_distance.of(pc.list_flatten(rows["neighbor_ids"]))
        )
        with np.errstate(divide="ignore", over="ignore"):
            lrd = 1 / (eps + _compute_list_means(reach_dist, counts))
        rows = _fill_unresolved_stage(rows.drop_columns("distances"), "lrd", lrd)
        resolved.append(rows.select(["id", "lrd"]))
        yield Message(LISTS, address, address, rows)
    yield Message(VALUES, address, address, values := pa.concat_tables(resolved))
    yield from _build_responses(requests, values)


def with_scores(parcels: Iterable[Message]) -> Iterator[Message]:
    """Compute the mean neighbour density of unresolved points once all densities are known."""
    local, remaining = _split_leading_messages(LISTS, parcels)
    lrd = _ValueLookup(local, "lrd")
    lrd.read(remaining)
    for _, address, _, rows in local:
        neighbor_ids, counts = flatten_list_column(rows["neighbor_ids"])
        rows = _fill_unresolved_stage(
            rows, "neighbor_lrd", _compute_list_means(lrd.of(neighbor_ids), counts)
        )
        yield Message(SCORES, address, address, rows.drop_columns("neighbor_ids"))


class _PendingNeighborLists:
    """A tile's neighbour lists, stored as NaN-padded rows. The constructor empties ``messages``."""

    def __init__(self, messages: list[Message], metric: Metric, max_k: int):
        shape = sum(len(message.rows) for message in messages), min(
            messages[0].rows["k"][0].as_py(), max_k
        )
        self._near = np.zeros(shape, np.int64)
        self._distances = np.empty(shape)
        self._metric, self._parts, start = metric, [], 0
        while messages:
            rows = messages.pop().rows
            row_slice = slice(start, start := start + len(rows))
            self._near[row_slice], self._distances[row_slice] = self._padded(rows)
            # Copy the other columns, or they would keep the whole message in memory.
            other_columns = rows.drop_columns(["neighbor_ids", "distances"]).take(
                np.arange(len(rows))
            )
            self._parts.append((row_slice, other_columns))
        self._points = pa.concat_tables(rows for _, rows in self._parts)
        self._by_id = np.argsort(ids := self._points["id"].to_numpy())
        self._ids = ids[self._by_id]

    def merge(self, results: pa.Table) -> None:
        rows = self._by_id[np.searchsorted(self._ids, results["id"].to_numpy())]
        current = self._near[rows], self._distances[rows]
        neighbor_ids, distances = map(np.hstack, zip(current, self._padded(results)))
        top_k = np.lexsort((neighbor_ids, self._metric.key(distances)))[
            :, : self._near.shape[1]
        ]
        self._near[rows] = np.take_along_axis(neighbor_ids, top_k, axis=1)
        self._distances[rows] = np.take_along_axis(distances, top_k, axis=1)

    def k_distances(self) -> pa.Table:
        return self._with_k_distance(self._points, slice(None)).select(
            ["id", "k_distance"]
        )

    def tables(self) -> Iterator[pa.Table]:
        for row_slice, rows in self._parts:
            counts = (is_filled := ~np.isnan(self._distances[row_slice])).sum(axis=1)
            yield with_columns(
                self._with_k_distance(rows, row_slice),
                rows.column_names,
                neighbor_ids=build_list_column(
                    self._near[row_slice][is_filled], counts
                ),
                distances=build_list_column(
                    self._distances[row_slice][is_filled], counts
                ),
            )

    def _with_k_distance(self, rows: pa.Table, row_slice: slice) -> pa.Table:
        return _fill_unresolved_stage(
            rows, "k_distance", np.fmax.reduce(self._distances[row_slice], axis=1)
        )

    def _padded(self, lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = flatten_list_column(lists["neighbor_ids"])
        is_filled = np.arange(self._near.shape[1]) < counts[:, None]
        neighbor_ids = np.zeros(is_filled.shape, np.int64)
        distances = np.full(is_filled.shape, np.nan)
        neighbor_ids[is_filled], distances[is_filled] = (
            ids,
            flatten_list_column(lists["distances"])[0],
        )
        return neighbor_ids, distances


class _ValueLookup:
    """Lookup by id of one ``VALUES`` column, for the points in the given neighbour lists."""

    def __init__(self, messages: list[Message], column_name: str):
        ids = [
            pc.unique(pc.list_flatten(rows["neighbor_ids"])).to_numpy()
            for *_, rows in messages
        ]
        self._ids = pd.Index(pd.unique(np.concatenate(ids)))
        self._name, self._values = column_name, np.full(len(self._ids), np.nan)

    def read(self, parcels: Iterator[Message]) -> Iterator[Message]:
        """Load the leading ``VALUES`` messages and return the remaining messages."""
        for message in parcels:
            if message.kind != VALUES:
                return chain([message], parcels)
            indices = self._ids.get_indexer(message.rows["id"].to_numpy())
            values = message.rows[self._name].to_numpy()
            should_update = (indices >= 0) & ~np.isnan(values)
            self._values[indices[should_update]] = values[should_update]
        return iter(())

    def of(self, ids) -> np.ndarray:
        return self._values[self._ids.get_indexer(np.asarray(ids))]


def _split_leading_messages(
    kind: int, parcels: Iterable[Message]
) -> tuple[list[Message], Iterator[Message]]:
    """Return the leading messages of ``kind`` and a lazy iterator over the rest."""
    leading, parcels = [], iter(parcels)
    for message in parcels:
        if message.kind != kind:
            return leading, chain([message], parcels)
        leading.append(message)
    return leading, parcels


def _add_sender_columns(parcel: Message) -> pa.Table:
    sender = {
        name: np.full(len(parcel.rows), value)
        for name, value in parcel.sender._asdict().items()
    }
    return with_columns(parcel.rows, parcel.rows.column_names, **sender)


def _build_responses(
    requests: Iterable[Message], values: pa.Table
) -> Iterator[Message]:
    values = values.sort_by("id").combine_chunks()
    ids = values["id"].to_numpy()
    for _, address, requester, rows in requests:
        yield Message(
            VALUES,
            requester,
            address,
            values.take(np.searchsorted(ids, rows["id"].to_numpy())),
        )


def _fill_unresolved_stage(rows: pa.Table, stage: str, values: np.ndarray) -> pa.Table:
    """Fill the nulls in the ``stage`` column from ``values``."""
    filled = pc.coalesce(rows[stage], pa.array(values, from_pandas=True))
    return rows.set_column(rows.column_names.index(stage), stage, filled)


def _compute_list_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the mean of each list, summing nearest first to match the order used within a cell."""
    with np.errstate(invalid="ignore"):
        return (
            np.bincount(np.arange(len(counts)).repeat(counts), values, len(counts))
            / counts
        )
