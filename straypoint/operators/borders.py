"""Compute densities over a partitioned index without exploding to edges or joining on id.

Neighbour lists stay in the same tile as their points. Tiles exchange queries, search results,
k-distances and densities as messages in four shuffles. Each value is sent once to every tile that
has its point as a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from straypoint.kernels import borders
from straypoint.kernels.borders import (
    FINDINGS,
    LISTS,
    POINTS,
    SCORES,
    VALUES,
    VISITORS,
    WISHES,
)
from straypoint.kernels.densities import STAGES
from straypoint.kernels.parcels import (
    MESSAGE_SCHEMA,
    serialize_messages,
    deserialize_messages,
)
from straypoint.operators.search import NeighborSearch
from straypoint.plans.joins import lookup_join
from straypoint.plans.scratch import materialize, materialize_with_metrics
from straypoint.plans.tiles import group_by_tile, map_tiles

# A cell's incoming queries are split across multiple tasks when they exceed this size.
VISITOR_BYTES = 16 << 20


def supports_border_exchange(search: NeighborSearch) -> bool:
    """Return whether the search can use the border exchange.

    Requires a partitioned index whose tiles all belong to numbered cells, ``ties="first"``, and
    no extra output columns.
    """
    index = search.index
    has_borders = index.cell_map is not None and index.cell_rows <= index.tile_rows
    return (
        has_borders
        and search.rule.ties == "first"
        and not (search.fetched or search.listers)
    )


def exchange_densities(search: NeighborSearch, eps: float) -> DataFrame:
    """Return ``index.points`` with ``k_distance``, ``lrd`` and ``neighbor_lrd`` columns.

    The result is backed by materialized data, so it is cheap to reuse.
    """
    index = search.index
    task = search.task(search.index.points, skip_self=True)
    options = {"task": task, "eps": eps, "tolerance": search.tolerance}

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return serialize_messages(
            borders.at_home(pa.Table.from_batches(batches), **options)
        )

    def run_exchange(handler: Callable, *messages: DataFrame) -> DataFrame:
        tiles = group_by_tile(
            reduce(DataFrame.union, messages), [], index.n_points, "kind"
        )
        return materialize(
            map_tiles(
                tiles,
                lambda batches: serialize_messages(
                    handler(deserialize_messages(batches))
                ),
                MESSAGE_SCHEMA,
            )
        )

    tiles = group_by_tile(index.points, index.by, index.n_points)
    local_results, metrics = materialize_with_metrics(
        map_tiles(tiles, search_tile, MESSAGE_SCHEMA),
        n_open=count_if(col("kind") == LISTS),
    )
    scores = _filter_by_kind(local_results, SCORES)
    if metrics["n_open"]:
        probe_tiles = _build_probe_tiles(local_results, index.n_cells)
        probe_results = run_exchange(
            partial(borders.on_visit, rule=search.rule), probe_tiles
        )
        merge = partial(
            borders.with_findings, metric=search.rule.metric, max_k=index.max_k
        )
        merged = run_exchange(
            merge,
            _filter_by_kind(local_results, LISTS),
            _filter_by_kind(probe_results, FINDINGS, WISHES),
        )
        compute_densities = partial(borders.with_densities, eps=eps)
        local_values = _filter_by_kind(local_results, VALUES)
        lrd = run_exchange(
            compute_densities,
            merged,
            local_values,
            _filter_by_kind(probe_results, VALUES, WISHES),
        )
        scores = scores.union(
            run_exchange(
                borders.with_scores,
                lrd,
                local_values,
                _filter_by_kind(probe_results, VALUES),
            )
        )

    types = dict(index.points.dtypes) | dict.fromkeys(STAGES, "double")
    columns = (f"`{name}` {types[name]}" for name in (*task.carried, "k", *STAGES))
    return scores.mapInArrow(_unpack_batches, ", ".join(columns))


def _filter_by_kind(messages: DataFrame, *kinds: int) -> DataFrame:
    return messages.filter(col("kind").isin(*kinds))


def _build_probe_tiles(messages: DataFrame, n_cells: int) -> DataFrame:
    """Replicate points and queries across tiles so each query-point pair in a cell occurs once."""
    messages = _filter_by_kind(messages, POINTS, VISITORS)
    query_bytes = f"sum(length(content)) FILTER (WHERE kind = {VISITORS})"
    cell_stats = messages.groupBy("cell").agg(
        expr("max(tile) + 1 AS n_tiles"),
        expr(f"int(ceil({query_bytes} / {VISITOR_BYTES})) AS n"),
    )
    tile_expr = f"""explode(CASE WHEN kind = {POINTS}
        THEN sequence(tile * n, tile * n + n - 1)
        ELSE sequence(int(pmod(xxhash64(content), n)), n_tiles * n - 1, n)
    END)"""
    probe_messages = lookup_join(
        messages, cell_stats.filter("n > 0"), ["cell"], table_rows=n_cells
    )
    return probe_messages.withColumn("tile", expr(tile_expr)).select(messages.columns)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for message in deserialize_messages(batches):
        yield from message.rows.to_batches()
