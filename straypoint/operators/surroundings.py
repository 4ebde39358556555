"""Summaries of the scored points within a radius of given targets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from straypoint.functions.numbers import round_score
from straypoint.kernels.columns import split_queries_and_points, vectors
from straypoint.kernels.within import sum_within_radius
from straypoint.operators.cells import WHOLE_GROUP, CellIndex, cells_within
from straypoint.operators.decisions import is_outlier
from straypoint.operators.lof import DEFAULT_K, local_outlier_factor
from straypoint.plans.joins import join_within_groups
from straypoint.plans.scratch import materialize
from straypoint.plans.tiles import meet_in_tiles

_COUNTS = ("n_points", "n_outliers")


def inspect_surroundings(
    points: DataFrame, targets: DataFrame, radius: float, k: int = DEFAULT_K
) -> DataFrame:
    """Score the points and aggregate those strictly within ``radius`` of each target.

    Returns ``id, n_points, n_outliers, max_lof`` and ``top_id``, the smallest id with that score.
    Only cells within a target's radius are searched, and tasks return aggregates, never pairs.
    """
    scored = local_outlier_factor(
        points.selectExpr("id", "features", "features AS position"), k
    )
    sort_key = -round_score("lof")
    top_point = when(sort_key.isNotNull(), struct(sort_key.alias("lead"), "id", "lof"))
    locations = scored.groupBy(
        col("position").cast("array<double>").alias("features")
    ).agg(
        F.min("id").alias("id"),
        count("*").alias("n_points"),
        count_if(is_outlier()).alias("n_outliers"),
        F.min(top_point).alias("worst"),
    )
    index = CellIndex(materialize(locations), 1, fold_piles=False)
    cells = (
        cells_within(index.cell_map, lit(radius))
        if index.cell_map
        else lit([WHOLE_GROUP])
    )
    targets = targets.select("id", col("features").cast("array<double>"))
    target_cells = targets.withColumn("cell", explode(cells))

    def aggregate_tile(tile: pa.Table) -> pa.Table:
        queries, points = split_queries_and_points(tile)
        sort_key, top_id, _ = points["worst"].flatten()
        points = points.take(
            np.lexsort((top_id.fill_null(0), sort_key.fill_null(np.inf)))
        )
        counts = np.column_stack([points[name] for name in _COUNTS])
        positions = vectors(queries["features"]), vectors(points["features"])
        totals, first_match = sum_within_radius(*positions, counts, radius)
        top_point = points["worst"].take(
            pa.array(first_match, mask=first_match == len(points))
        )
        return pa.table(
            {"id": queries["id"], **dict(zip(_COUNTS, totals.T)), "worst": top_point}
        )

    points = index.points.drop("tile", "n_tiles")
    totals = (
        meet_in_tiles(target_cells, points, [], index.tile_rows, index.tile_rows)
        .applyInArrow(aggregate_tile, locations.drop("features").schema.toNullable())
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            F.min("worst").alias("worst"),
        )
    )
    return join_within_groups(targets, totals, ["id"], how="left").selectExpr(
        "id",
        *(f"nvl({n}, 0) {n}" for n in _COUNTS),
        "worst.lof AS max_lof",
        "worst.id AS top_id",
    )
