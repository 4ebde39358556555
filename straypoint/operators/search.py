"""Distributed nearest-neighbour search.

The search runs in two phases. Each query first searches its own cell, which gives an upper bound on
the distance to its k-th neighbour. Only queries whose search radius overlaps other cells' bounding
boxes go on to probe those cells, and the partial results are merged into their neighbour lists. In
low dimensions most queries finish in the first phase, so the cost is linear.

In high dimensions the bounding boxes prune little and the cost approaches an all-pairs comparison.
A cell that detects this is marked as *paired*: two such cells are compared once, in full, and a
single pass over their distances serves both. In either case, a task returns only the nearest
candidates for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from straypoint.functions.vectors import unit_vector
from straypoint.kernels.cell_search import TileSearch
from straypoint.kernels.densities import Tolerance
from straypoint.kernels.listers import REVERSE_NEIGHBORS_SCHEMA
from straypoint.kernels.nearest import NeighborRule
from straypoint.kernels.reach import VISIT_SCHEMA
from straypoint.kernels.spent_lists import TrimFunction
from straypoint.operators.cells import CellIndex
from straypoint.plans.joins import join_within_groups
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from straypoint.plans.tiles import (
    union_queries_and_points,
    group_by_tile,
    map_tiles,
    meet_in_tiles,
)

RESERVED_COLUMNS = frozenset(
    "cell distances entries found is_query k keys n_tiles n_visits neighbor_ids paired_cell"
    " radius root stand_in task tile visits".split()
)

LISTS_MERGED_AT_ONCE = 32
# Pending lists are read several times. Below this fraction of a large index, materialize them separately.
OPEN_SHARE = 0.1

VISIT_COLUMNS = ("n_visits", "visits", "radius", "features", "paired_cell")
_DENSITIES = "k_distance double, lrd double, neighbor_lrd double"


def check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def prepare_for_search(
    points: DataFrame, k: int | str, rule: NeighborRule = NeighborRule()
) -> DataFrame:
    """Convert points or queries to the search schema and add a ``k`` column."""
    if not isinstance(k, str):
        check_k(k)
    if conflicts := RESERVED_COLUMNS.intersection(points.columns) - {k}:
        raise ValueError(
            f"the search needs these column names for itself: {sorted(conflicts)}"
        )
    features = col("features").cast("array<double>")
    return points.withColumns(
        {
            "id": col("id").cast("long"),
            "features": (
                unit_vector(features) if rule.metric.name == "cosine" else features
            ),
            "k": (col(k) if isinstance(k, str) else lit(k)).cast("int"),
        }
    )


@dataclass(frozen=True)
class NeighborSearch:
    """Nearest-neighbour search over the points of an index.

    Attributes:
        fetched: point columns returned with each neighbour list as ``neighbor_<column>``.
            This is much cheaper than joining them to the edges afterwards.
        tolerance: allows indexed points to keep the neighbour lists and densities computed within
            their own cell.
        listers: whether to also return each indexed point's reverse neighbours within its cell
            when computing densities.
    """

    index: CellIndex
    rule: NeighborRule = NeighborRule()
    fetched: Sequence[str] = ()
    tolerance: Tolerance = Tolerance()
    listers: bool = False

    def own_points(
        self,
        sweep: Sequence[int] = (),
        eps: float | None = None,
        keep_lists: bool | TrimFunction = True,
        copies: str | None = None,
    ) -> tuple[DataFrame, bool]:
        """Return neighbour lists for ``index.points`` and whether any point had to probe other tiles.

        See :meth:`TileSearch.among_themselves` for the arguments.
        """
        index = self.index
        task = self.task(index.points, skip_self=True)
        tiles = group_by_tile(index.points, index.by, index.n_points)
        options = {
            "sweep": sweep,
            "eps": eps,
            "keep_lists": keep_lists,
            "copies": copies,
        }
        options |= {"tolerance": self.tolerance, "listers": self.listers}
        search_fn = partial(task.among_themselves, **options)
        extra_fields = VISIT_SCHEMA if eps is None else f"{VISIT_SCHEMA}, {_DENSITIES}"
        extra_fields += ", n_neighbors double" if copies else ""
        extra_fields += (
            f", {REVERSE_NEIGHBORS_SCHEMA}" if self.listers and eps is not None else ""
        )
        local_lists = _search_tiles(
            tiles,
            search_fn,
            f"{_output_schema(task, index.points, index.points)}, {extra_fields}",
        )
        return self._finish_elsewhere(local_lists, skip_self=True)

    def lists_for(
        self, queries: DataFrame, k: int, skip_self: bool = False
    ) -> DataFrame:
        """Return neighbour lists for any queries. ``skip_self`` excludes the point with the query's id."""
        index = self.index
        queries, n_queries = materialize_counted(
            index.place(prepare_for_search(queries, k, self.rule))
        )
        task = self.task(queries, skip_self)
        points = index.points_for(queries).filter("tile = 0")
        points = points.select(*self._point_columns(), "n_tiles")
        tiles = self._meet(queries, n_queries, points, max_points=None)
        schema = f"{_output_schema(task, queries, points)}, {VISIT_SCHEMA}"
        neighbors, _ = self._finish_elsewhere(
            _search_tiles(tiles, task.at_home, schema), skip_self
        )
        return neighbors.drop("k")

    def visited_tiles(self, probes: DataFrame, n_visits: int) -> GroupedData:
        """Co-locate each row of ``probes`` with all points in its ``cell``, grouped into tiles."""
        points = self.index.points_for(probes).filter("cell >= 0 OR n_tiles > 1")
        points = points.select(self._point_columns())
        return self._meet(probes, n_visits, points, self.index.tile_rows)

    def _finish_elsewhere(
        self, local_lists: DataFrame, skip_self: bool
    ) -> tuple[DataFrame, bool]:
        local_lists, metrics = materialize_with_metrics(
            local_lists,
            n_visits=F.sum("n_visits"),
            n_open=expr("count_if(n_visits > 0)"),
            most_visits=F.max("n_visits"),
            paired=collect_set("paired_cell"),
            n_unpaired=expr("count_if(n_visits > 0 AND paired_cell IS NULL)"),
        )
        n_visits = metrics["n_visits"]
        paired_cells = list(metrics["paired"] or ())
        if not n_visits:
            return local_lists.drop(*VISIT_COLUMNS), False

        index = self.index
        pending = local_lists.filter("n_visits > 0")
        if (
            index.n_points > index.task_rows
            and metrics["n_open"] < OPEN_SHARE * index.n_points
        ):
            pending = materialize(pending)
        task = TileSearch(self.rule, [*index.by, "id"], self.fetched, skip_self)
        schema = _output_schema(task, local_lists, index.points)
        partial_lists = []
        probes = explode_visits(pending)
        if paired_cells:
            both_paired = f"paired_cell IS NOT NULL AND cell IN ({', '.join(map(str, paired_cells))})"
            pairs = probes.filter(both_paired).withColumns(
                {"cell": cell_pair_index(), "tile": lit(0)}
            )
            pairs = pairs.select(
                *self._point_columns(), "tile", "paired_cell", "k", "radius"
            )
            partial_lists += [
                _search_tiles(
                    group_by_tile(pairs, index.by, n_visits), task.in_pair, schema
                )
            ]
            probes = probes.filter(f"NOT ({both_paired})")
        if metrics["n_unpaired"] or len(paired_cells) < index.n_cells:
            probes = probes.select(*index.by, "id", "k", "features", "radius", "cell")
            partial_lists += [
                map_tiles(self.visited_tiles(probes, n_visits), task.on_visit, schema)
            ]

        pending_lists = pending.drop(*VISIT_COLUMNS)
        partial_lists = reduce(DataFrame.union, partial_lists)
        merged = merge_partial_lists(
            pending_lists,
            partial_lists,
            task,
            metrics["most_visits"] * index.most_tiles,
        )
        finished = local_lists.filter("n_visits = 0").drop(*VISIT_COLUMNS)
        return finished.unionByName(materialize(merged)), True

    def _meet(
        self,
        queries: DataFrame,
        n_queries: int,
        points: DataFrame,
        max_points: int | None,
    ) -> GroupedData:
        index = self.index
        if index.n_points <= index.task_rows and n_queries <= 2 * index.tile_rows:
            # No cell can exceed a task's row limit, so skip the per-cell row counts.
            return group_by_tile(
                union_queries_and_points(queries, points),
                index.by,
                index.n_points + n_queries,
            )
        return meet_in_tiles(queries, points, index.by, index.tile_rows, max_points)

    def task(self, queries: DataFrame, skip_self: bool) -> TileSearch:
        """Build the :class:`TileSearch` that each task runs for these queries."""
        passthrough_columns = [
            name
            for name in queries.columns
            if name not in {"features", *RESERVED_COLUMNS}
        ]
        return TileSearch(
            self.rule, passthrough_columns, self.fetched, skip_self, self.index.cell_map
        )

    def _point_columns(self) -> list[str]:
        return list(
            dict.fromkeys([*self.index.by, "cell", "id", "features", *self.fetched])
        )


def explode_visits(queries: DataFrame) -> DataFrame:
    """Explode the ranges in ``visits`` into one row per query and ``cell``."""
    cell_ranges = queries.withColumn("visits", explode("visits"))
    return cell_ranges.withColumn(
        "cell", expr("explode(sequence(visits.first, visits.last))")
    )


def cell_pair_index() -> Column:
    """Return the triangular index of the unordered pair of ``cell`` and ``paired_cell``."""
    row = greatest("cell", "paired_cell").cast("long")
    return shiftright(row * (row - 1), 1) + least("cell", "paired_cell")


def merge_partial_lists(
    local_lists: DataFrame, partial_lists: DataFrame, task: TileSearch, max_tiles: int
) -> DataFrame:
    """Merge the partial neighbour lists from other tiles into each query's local list.

    Each query must probe at most ``max_tiles`` tiles and never be compared with the same point
    twice. Partial lists are merged with bounded fan-in, and each merged list is truncated according
    to its ``k`` column.
    """
    *by, _ = task.carried
    array_columns = [
        "neighbor_ids",
        "distances",
        *(f"neighbor_{name}" for name in task.fetched),
    ]
    collect_expr = collect_list(struct(*array_columns)).alias("found")
    while max_tiles > LISTS_MERGED_AT_ONCE:
        max_tiles = math.ceil(max_tiles / LISTS_MERGED_AT_ONCE)
        salt = pmod(F.hash("neighbor_ids", lit(max_tiles)), max_tiles).alias("tile")
        candidates = partial_lists.groupBy(*by, "id", "k", salt).agg(collect_expr)
        partial_lists = _keep_nearest(
            candidates,
            {name: f"flatten(found.{name})" for name in array_columns},
            task.rule,
        )
    partial_lists = partial_lists.groupBy(*by, "id", "k").agg(collect_expr)
    candidates = join_within_groups(local_lists, partial_lists, ["id", "k"], by, "left")
    array_exprs = {
        name: f"{name} || nvl(flatten(found.{name}), array())" for name in array_columns
    }
    return _keep_nearest(candidates, array_exprs, task.rule)


def _keep_nearest(
    candidates: DataFrame, array_exprs: Mapping[str, str], rule: NeighborRule
) -> DataFrame:
    """Build the array columns from ``array_exprs`` and keep only their nearest entries."""
    return (
        candidates.withColumns({name: expr(sql) for name, sql in array_exprs.items()})
        .withColumn("keys", expr(_distance_keys_sql(rule)))
        .withColumn("entries", sort_array(arrays_zip("keys", *array_exprs)))
        .withColumn("entries", expr(f"slice(entries, 1, {_kept_count_sql(rule)})"))
        .withColumns({name: col(f"entries.{name}") for name in array_exprs})
        .drop("found", "keys", "entries")
    )


def _distance_keys_sql(rule: NeighborRule) -> str:
    """Return the SQL equivalent of :meth:`Metric.key`, matching NumPy's rounding."""
    if rule.metric.decimals is None:
        return "distances"
    scale = f"1e{rule.metric.decimals}"
    return f"transform(distances, d -> rint(d * {scale}) / {scale})"


def _kept_count_sql(rule: NeighborRule) -> str:
    if rule.ties == "first":
        return "least(k, size(entries))"
    ranked_keys = (
        "array_distinct(entries.keys)" if rule.ties == "distinct" else "entries.keys"
    )
    cutoff_key = f"array_max(slice({ranked_keys}, 1, k))"
    return f"size(entries) + 1 - int(nvl(array_position(reverse(entries.keys), {cutoff_key}), 1))"


def _search_tiles(tiles: GroupedData, search_fn: Callable, schema: str) -> DataFrame:
    return map_tiles(
        tiles, lambda batches: search_fn(pa.Table.from_batches(batches)), schema
    )


def _output_schema(task: TileSearch, queries: DataFrame, points: DataFrame) -> str:
    query_types = dict(queries.dtypes)
    point_types = dict(points.dtypes)
    columns = [f"`{name}` {query_types[name]}" for name in task.carried]
    columns += ["neighbor_ids array<bigint>", "distances array<double>"]
    columns += [f"neighbor_{name} array<{point_types[name]}>" for name in task.fetched]
    return ", ".join([*columns, "k int"])
