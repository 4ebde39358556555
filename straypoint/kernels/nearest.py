"""Exact k-nearest-neighbour search over the points of a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from straypoint.kernels.columns import runs, concat_ranges
from straypoint.kernels.line import find_candidates_1d
from straypoint.kernels.margins import Boxes, MarginSearch
from straypoint.kernels.metric import Metric
from straypoint.kernels.selection import stable_sort_rows

TIE_POLICIES = ("first", "include", "distinct")

QUERY_BLOCK = 160
POINT_BLOCK = 32
# Target neighbour entries per block, so queries with a small k share a margin in larger blocks.
BLOCK_ENTRIES = 10_000
PAIRS_PER_STEP = 1 << 17
# Number of coordinates or list entries copied into temporary arrays at a time.
VALUES_PER_STEP = 1 << 18
MAX_PRUNABLE_DIMS = 24
LARGEST_SAFE_VALUE = 1e140


@dataclass(frozen=True)
class NeighborRule:
    """Settings for neighbour selection.

    ``ties`` is ``first`` (exactly k, ties broken by lowest id), ``include`` (all that tie with the
    k-th) or ``distinct`` (all within the k smallest distinct distances). A ``thoroughness`` below 1
    prunes boxes beyond that fraction of the search radius, which makes the search approximate.
    """

    metric: Metric = Metric()
    ties: str = "first"
    thoroughness: float = 1.0

    def __post_init__(self):
        if self.ties not in TIE_POLICIES:
            raise ValueError(f"ties must be one of {TIE_POLICIES}, not {self.ties!r}")
        if not 0 < self.thoroughness <= 1:
            raise ValueError("thoroughness must be above 0 and at most 1")


class NeighborLists(NamedTuple):
    """Flattened neighbour lists, with ``counts`` entries per query sorted by distance.

    ``positions`` are indices into the searched points.
    """

    positions: np.ndarray
    distances: np.ndarray
    counts: np.ndarray

    def first(self, limits) -> NeighborLists:
        """Truncate each query's list to its first ``limits`` neighbours."""
        counts = np.minimum(self.counts, limits)
        if np.array_equal(counts, self.counts):
            return self
        entries = concat_ranges(np.cumsum(self.counts) - self.counts, counts)
        return NeighborLists(self.positions[entries], self.distances[entries], counts)

    def parts(
        self, size: int = VALUES_PER_STEP
    ) -> Iterator[tuple[slice, NeighborLists]]:
        """Yield zero-copy chunks of consecutive queries, about ``size`` neighbours per chunk."""
        starts = np.append(0, np.cumsum(self.counts))
        for rows in runs(self.counts, size):
            entries = slice(starts[rows.start], starts[rows.stop])
            yield rows, NeighborLists(
                self.positions[entries], self.distances[entries], self.counts[rows]
            )


def find_nearest(
    queries, points, point_ids, k, rule: NeighborRule, own_ids=None, radius=np.inf
) -> NeighborLists:
    """Find each query's ``k`` nearest points within ``radius``; both may differ by query.

    If given, ``own_ids`` holds each query's id and is used to exclude self-matches.
    """
    n_queries = queries.shape[1]
    counts = np.zeros(n_queries, np.int64)
    if not n_queries or not len(point_ids):
        return NeighborLists(np.zeros(0, np.int32), np.zeros(0), counts)
    k = np.broadcast_to(np.minimum(k, len(point_ids)), n_queries)

    # Preallocate the output when the list lengths are known in advance.
    can_preallocate = (
        rule.ties == "first"
        and len(point_ids) > k.max() + 1
        and np.min(radius) == np.inf
    )
    builder = _NeighborListBuilder(k if can_preallocate else None)
    for rows, neighbors in find_nearest_in_blocks(
        queries, points, point_ids, k, rule, own_ids, radius
    ):
        counts[rows] = neighbors.counts
        builder.add(rows, neighbors.counts, neighbors.positions, neighbors.distances)
    return builder.found(counts)


def find_nearest_in_blocks(
    queries, points, point_ids, k, rule: NeighborRule, own_ids=None, radius=np.inf
) -> Iterator[tuple[np.ndarray, NeighborLists]]:
    """Stream :func:`find_nearest` results as ``(rows, neighbors)``. Inputs must be non-empty."""
    if len(queries) != len(points) or not np.isfinite(queries).all():
        raise ValueError(
            "queries must be finite and have as many features as the points"
        )
    k = np.broadcast_to(np.minimum(k, len(point_ids)), queries.shape[1])
    radius = np.broadcast_to(radius, queries.shape[1])
    metric = rule.metric
    min_candidates = int(k.max()) + 1

    id_order, is_self_join = np.argsort(point_ids).astype(np.int32), queries is points
    if rule.ties == "first":
        frequent = np.flatnonzero(_is_frequent(points[0, id_order], min_candidates))
        if len(frequent):
            is_first = _mask_first_duplicates(
                points.take(id_order[frequent], axis=1), min_candidates
            )
            id_order = np.delete(id_order, frequent[~is_first])
    points, point_ids = points.take(id_order, axis=1), point_ids[id_order]
    max_abs_value = max(points.max(), -points.min(), queries.max(), -queries.min())
    candidate_filter = _CandidateFilter(points, min_candidates, rule, max_abs_value)
    candidate_blocks = candidate_filter.shortlists(
        queries, radius, id_order if is_self_join else None
    )

    @np.errstate(over="ignore", invalid="ignore")
    def search_next_block() -> tuple[np.ndarray, NeighborLists] | None:
        rows, candidates = next(candidate_blocks, (None, None))
        if rows is None:
            return None
        block = queries.take(rows, axis=1)
        offsets = (p.take(candidates) - q[:, None] for p, q in zip(points, block))
        distances = metric.distance(metric.total(offsets))
        keys = metric.key(distances)
        is_excluded = (candidates < 0) | (keys > radius[rows, None])
        if own_ids is not None:
            is_excluded |= point_ids.take(candidates) == own_ids[rows, None]
        order, keys = stable_sort_rows(np.where(is_excluded, np.nan, keys))
        counts = _count_neighbors(keys, k[rows], rule.ties)
        if (counts == counts[0]).all():
            order = order[:, : counts[0]].ravel()
        else:
            order = order[np.arange(order.shape[1]) < counts[:, None]]
        return rows, NeighborLists(
            id_order.take(candidates.take(order)), distances.take(order), counts
        )

    return iter(search_next_block, None)


class _NeighborListBuilder:
    """Flattens lists that arrive in any order, without buffering if ``capacities`` are known."""

    def __init__(self, capacities: np.ndarray | None):
        self._waiting, self._laid = [], None
        if capacities is not None:
            self._make_room(capacities)

    def add(self, rows: np.ndarray, counts: np.ndarray, positions, distances) -> None:
        if self._laid is None:
            self._waiting.append((rows, counts, positions, distances))
        elif self._width and len(positions) == self._width * len(rows):
            for output, values in zip(self._laid, (positions, distances)):
                output.reshape(-1, self._width)[rows] = values.reshape(-1, self._width)
        else:
            entries = concat_ranges(self._starts[rows], counts)
            self._laid.positions[entries], self._laid.distances[entries] = (
                positions,
                distances,
            )

    def found(self, counts: np.ndarray) -> NeighborLists:
        if self._laid is None:
            self._make_room(counts)
        while self._waiting:
            self.add(*self._waiting.pop())
        return self._laid.first(counts)

    def _make_room(self, capacities: np.ndarray) -> None:
        capacities = capacities.astype(np.int64)
        self._starts = np.cumsum(capacities) - capacities
        self._width = (
            int(capacities[0]) if (capacities == capacities[0]).all() else None
        )
        self._laid = NeighborLists(
            np.empty(capacities.sum(), np.int32), np.empty(capacities.sum()), capacities
        )


def _is_frequent(values: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of the values that occur more than ``limit`` times."""
    sorted_values = np.sort(values)
    frequent = np.append(
        np.unique(
            sorted_values[limit:][sorted_values[limit:] == sorted_values[:-limit]]
        ),
        np.inf,
    )
    return frequent[np.searchsorted(frequent, values)] == values


def _mask_first_duplicates(points: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of each point's first ``limit`` copies; later ones can never be selected."""
    order = np.lexsort(points)
    keep = np.zeros(len(order), bool)
    keep[order[:limit]] = True
    for axes in _split_axes(points):
        sorted_coords = axes.take(order, axis=1)
        keep[order[limit:]] |= (
            sorted_coords[:, limit:] != sorted_coords[:, :-limit]
        ).any(axis=0)
    return keep


def _split_axes(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, min(1 + points.size // VALUES_PER_STEP, len(points)))


def compact_blocks(points: np.ndarray, size: int) -> np.ndarray:
    """Split points at the median of the highest-variance axis until blocks hold at most ``size``.

    Returns one row of point indices per block. Rows are padded to equal length with a few
    out-of-range indices, which wrap around to the first points.
    """
    n_points = points.shape[1]
    levels = (-(-n_points // size) - 1).bit_length()
    blocks = np.arange(n_points + -n_points % (1 << levels))[None, :]
    for _ in range(levels):
        chunks = (
            axes.take(blocks, axis=1, mode="wrap") for axes in _split_axes(points)
        )
        split_dims = np.vstack([coords.var(axis=2) for coords in chunks]).argmax(axis=0)
        half = blocks.shape[1] // 2
        order = np.argpartition(
            points[split_dims[:, None], blocks % n_points], half, axis=1
        )
        blocks = np.take_along_axis(blocks, order, axis=1).reshape(-1, half)
    return blocks


def iter_spatial_blocks(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Iterate over the blocks of :func:`compact_blocks` with the padding removed."""
    blocks = compact_blocks(points, size) if points.shape[1] else ()
    return filter(len, (rows[rows < points.shape[1]] for rows in blocks))


def _iter_selected_blocks(
    points: np.ndarray, is_selected: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    selected = np.flatnonzero(is_selected)
    points = points if is_selected.all() else points.take(selected, axis=1)
    return (selected[rows] for rows in iter_spatial_blocks(points, size))


class _CandidateFilter:
    """Selects candidate neighbours for each query, to be ranked by exact distance.

    Bounding boxes are scanned nearest first while they lie within a query's shrinking radius.
    A matrix product estimates the metric totals, and comparisons allow for its rounding error.
    """

    def __init__(
        self,
        points: np.ndarray,
        min_candidates: int,
        rule: NeighborRule,
        max_abs_value: float,
    ):
        self.enough, self.rule = min_candidates, rule
        self.use_product = rule.metric.is_squared and max_abs_value < LARGEST_SAFE_VALUE
        self.relative_error = 1e-15 * (len(points) + 4)
        self._points = points

    @cached_property
    def boxes(self) -> Boxes:
        positions = compact_blocks(self._points, POINT_BLOCK)
        points = self._points.take(positions, axis=1, mode="wrap")
        positions[positions >= self._points.shape[1]] = -1
        return Boxes(points, positions, points.min(axis=2), points.max(axis=2))

    def shortlists(
        self, queries, radius, point_query_rows: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield query rows and their candidates, trying a fast path before :meth:`shortlist`.

        If the points are also queries, ``point_query_rows`` maps each point to its query row.
        """
        size = QUERY_BLOCK if len(queries) <= MAX_PRUNABLE_DIMS else 3 * QUERY_BLOCK
        is_pending = np.ones(len(radius), bool)
        for rows, candidates in self._quick_shortlists(
            queries, radius, point_query_rows, size
        ):
            is_pending[rows] = False
            yield rows, candidates
        for rows in _iter_selected_blocks(queries, is_pending, size):
            yield rows, self.shortlist(queries.take(rows, axis=1), radius[rows])

    def _quick_shortlists(
        self, queries, radius, point_query_rows, size: int
    ) -> Iterator[tuple]:
        rule, (dims, n_points) = self.rule, self._points.shape
        if not self.use_product or rule.ties == "distinct" or rule.thoroughness < 1:
            return
        if dims == 1 and n_points >= self.enough:
            yield from find_candidates_1d(
                queries[0], self._points[0], self.enough, rule.metric
            )
        elif n_points >= self.enough:
            margin_search = MarginSearch(self.boxes, self.enough, rule.metric)
            size = min(max(BLOCK_ENTRIES // self.enough, size), 3 * QUERY_BLOCK)
            for rows in self._blocks(queries, point_query_rows, size):
                if result := margin_search.shortlists(
                    queries.take(rows, axis=1), radius[rows]
                ):
                    yield rows[result[0]], result[1]

    def _blocks(self, queries, point_query_rows, size: int) -> Iterator[np.ndarray]:
        """Yield spatial blocks of query rows, reusing the boxes for queries that are also points."""
        is_unassigned, positions = np.ones(queries.shape[1], bool), self.boxes.positions
        if point_query_rows is not None:
            is_unassigned[point_query_rows] = False
            while len(positions) > 1 and 2 * positions.shape[1] <= size:
                positions = positions.reshape(len(positions) // 2, -1)
            yield from filter(
                len,
                (
                    point_query_rows[block[block >= 0]].astype(int)
                    for block in positions
                ),
            )
        yield from _iter_selected_blocks(queries, is_unassigned, size)

    def shortlist(self, block: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a superset of each query's neighbours as sorted point indices, padded with -1."""
        bounds = block.min(axis=1, keepdims=True), block.max(axis=1, keepdims=True)
        gaps = self.rule.metric.gap(*bounds, self.boxes.low, self.boxes.high)
        # Centre on the block's median, since rounding error grows with distance from the origin.
        origin = np.sort(block)[:, len(radius) // 2, None]
        error = np.zeros(len(radius))
        if self.use_product:
            error += (
                2 * self.relative_error * np.square(block - origin).sum(axis=0) + 1e-300
            )

        all_rows = rows = np.arange(len(radius))
        candidates = np.zeros((len(rows), 0), np.int64)
        totals = np.zeros((len(rows), 0))
        pending = np.argsort(gaps)
        n_points = 2 * (self.enough + len(rows))
        while len(pending):
            boxes, pending = np.split(
                pending, [1 + n_points // self.boxes.positions.shape[1]]
            )
            if len(block) <= MAX_PRUNABLE_DIMS and radius.min() < np.inf:
                rows, boxes = self._within_reach(block, rows, boxes, radius)
            if len(rows):
                positions = self.boxes.positions[boxes].ravel()
                estimates = self._estimate(block[:, rows], boxes, origin)
                estimates[:, positions < 0] = np.inf
                if not candidates.size:
                    radius[rows] = np.minimum(
                        radius[rows], self._radius(estimates, error[rows])
                    )
                matches = _filter_within_limit(
                    self._limit(radius, error), rows, positions, estimates
                )
                if not candidates.size:
                    candidates, totals = matches
                elif matches[0].size:
                    candidates = np.hstack([candidates, matches[0]])
                    totals = np.hstack([totals, matches[1]])
                    radius = np.minimum(radius, self._radius(totals, error))
                    limit = self._limit(radius, error)
                    candidates, totals = _filter_within_limit(
                        limit, all_rows, candidates, totals
                    )
            pruning_radius = radius * self.rule.thoroughness
            pending = pending[gaps[pending] <= pruning_radius.max()]
            rows = np.flatnonzero(
                pruning_radius >= gaps[pending[:1]].min(initial=np.inf)
            )
            n_points = PAIRS_PER_STEP // np.clip(len(rows), 8, QUERY_BLOCK)
        return np.sort(candidates, axis=1)

    def _within_reach(
        self, block, rows, boxes, radius
    ) -> tuple[np.ndarray, np.ndarray]:
        coords = block[:, rows, None]
        low, high = (
            bound.take(boxes[None], axis=1)
            for bound in (self.boxes.low, self.boxes.high)
        )
        gaps = self.rule.metric.gap(coords, coords, low, high)
        in_range = gaps <= radius[rows, None] * self.rule.thoroughness
        return rows[in_range.any(axis=1)], boxes[in_range.any(axis=0)]

    def _estimate(self, queries, boxes, origin) -> np.ndarray:
        points = self.boxes.points.take(boxes, axis=1).reshape(len(queries), -1)
        if not self.use_product:
            return self.rule.metric.total(
                p - q[:, None] for q, p in zip(queries, points)
            )
        queries, points = queries - origin, points - origin
        left = np.ones((len(queries) + 2, queries.shape[1]))
        right = np.ones((len(points) + 2, points.shape[1]))
        left[:-2], left[-2] = -2 * queries, np.einsum("ij,ij->j", queries, queries)
        right[:-2], right[-1] = points, np.einsum("ij,ij->j", points, points)
        return left.T @ right

    def _radius(self, totals: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Return a distance key per query that is guaranteed to enclose ``self.enough`` points."""
        if totals.shape[1] < self.enough:
            return np.full(len(totals), np.inf)
        metric = self.rule.metric

        def compute_max_key(estimates: np.ndarray) -> np.ndarray:
            total = estimates * (1 + self.relative_error) + error[:, None]
            return metric.key(metric.distance(total))

        if self.rule.ties == "distinct":
            totals = np.sort(totals, axis=1)
            tie_limits = metric.total_limit(compute_max_key(totals)) * (
                1 + self.relative_error
            )
            totals[:, 1:][totals[:, 1:] <= tie_limits[:, :-1] + error[:, None]] = np.inf
        cutoff = np.partition(totals, self.enough - 1, axis=1)[:, self.enough - 1, None]
        return compute_max_key(cutoff)[:, 0]

    def _limit(self, radius: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Return an upper bound on the estimate for any point within the radius."""
        return self.rule.metric.total_limit(radius) * (1 + self.relative_error) + error


def _filter_within_limit(
    limit, rows, positions, totals
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the totals of ``rows`` by ``limit``; return padded positions and totals for all queries."""
    matches = np.flatnonzero(totals <= limit[rows, None])
    counts = np.zeros(len(limit), np.int64)
    counts[rows] = np.diff(
        np.searchsorted(matches, np.arange(len(rows) + 1) * totals.shape[1])
    )
    is_valid = np.arange(counts.max()) < counts[:, None]
    padded = np.full(is_valid.shape, -1), np.full(is_valid.shape, np.inf)
    padded[0][is_valid], padded[1][is_valid] = positions.take(
        matches % positions.size
    ), totals.take(matches)
    return padded


def _count_neighbors(keys: np.ndarray, k: np.ndarray, ties: str) -> np.ndarray:
    """Count the neighbours in each row of ascending keys; NaN marks excluded points."""
    is_valid = ~np.isnan(keys)
    if ties == "first":
        return np.minimum(is_valid.sum(axis=1), k)
    is_new_key = np.ones(keys.shape, bool)
    is_new_key[:, 1:] = keys[:, 1:] != keys[:, :-1]
    if ties == "distinct":
        rank = is_new_key.cumsum(axis=1)
    else:
        rank = np.maximum.accumulate(
            is_new_key * np.arange(1, keys.shape[1] + 1), axis=1
        )
    return (is_valid & (rank <= k[:, None])).sum(axis=1)
