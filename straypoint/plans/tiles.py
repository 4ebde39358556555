"""Co-locate queries and points with matching keys in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, when

from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import partitions_for

ROWS_PER_TASK = 8192


def group_by_tile(
    rows: DataFrame, by: Sequence[str], n_rows: int, order: str = "is_query"
) -> GroupedData:
    """Group rows by ``by``, ``cell`` and ``tile``, for compute-heavy work.

    Non-negative cells are assigned to partitions round-robin, and negative ones by hash. If the
    ``order`` column exists, each group is sorted by it. The default puts points first, so that a
    group's queries need not all be held in memory at once.
    """
    n_partitions = partitions_for(rows.sparkSession, n_rows, ROWS_PER_TASK)
    offset = when(col("cell") >= 0, col("cell")).otherwise(F.hash("cell", *by))
    partition_id = pmod(offset.cast("long") + col("tile"), n_partitions).cast("int")
    partitioned = rows.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    group_keys = ["task", *by, "cell", "tile"]
    if order in rows.columns:
        partitioned = partitioned.sortWithinPartitions(*group_keys, order)
    return partitioned.groupBy(*group_keys)


def map_tiles(tiles: GroupedData, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each tile's batches, streaming its output tables to Spark one at a time."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in func(batches):
            yield from table.to_batches()

    return tiles.applyInArrow(process_tile, schema)


def union_queries_and_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_query`` flag, treating each cell as a single tile."""
    return queries.selectExpr("*", "true AS is_query", "0 AS tile").unionByName(
        points.selectExpr("*", "false AS is_query", "0 AS tile"),
        allowMissingColumns=True,
    )


def meet_in_tiles(
    queries: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    max_queries: int,
    max_points: int | None,
) -> GroupedData:
    """Group both inputs so that each query shares one tile with each point in its ``cell``.

    A cell with too many queries or points is split into a grid of tiles by hashing ``id``. A tile
    may have no queries or no points. Pass None for ``max_points`` only if each cell's points are
    known to fit in one task.
    """
    combined = union_queries_and_points(queries, points)
    point_parts_sql = (
        f"ceil(count_if(NOT is_query) / {max_points})" if max_points else "1L"
    )
    cell_sizes = combined.groupBy(*by, "cell").agg(
        expr("count(*) AS n_rows"),
        expr(f"ceil(count_if(is_query) / {max_queries}) AS query_parts"),
        expr(f"greatest({point_parts_sql}, 1) AS point_parts"),
    )
    stats = cell_sizes.selectExpr(
        "count_if(query_parts > 0) AS asked_cells",
        "count_if(query_parts * point_parts > 1) AS split_cells",
        "coalesce(sum(n_rows) FILTER (WHERE query_parts > 0), 0) AS asked_rows",
        "coalesce(sum(n_rows) FILTER (WHERE query_parts = 0), 0) AS idle_rows",
    ).first()
    if stats.split_cells == 0 and stats.idle_rows <= max(stats.asked_rows, max_queries):
        return group_by_tile(combined, by, stats.asked_rows)

    queried_cells = cell_sizes.filter("query_parts > 0").drop("n_rows")
    tile_sql = """explode(CASE WHEN is_query
        THEN sequence(pmod(xxhash64(id), query_parts) * point_parts,
                      (pmod(xxhash64(id), query_parts) + 1) * point_parts - 1)
        ELSE sequence(pmod(xxhash64(id), point_parts), query_parts * point_parts - 1, point_parts)
    END)"""
    tiled = (
        lookup_join(combined, queried_cells, ["cell"], by, table_rows=stats.asked_cells)
        .withColumn("tile", expr(tile_sql))
        .drop("query_parts", "point_parts")
    )
    return group_by_tile(tiled, by, stats.asked_rows)
