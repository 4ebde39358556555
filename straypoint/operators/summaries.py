"""Summary tables for datasets that are too large to draw as scatter plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, when

from straypoint.functions.numbers import exceeds_threshold, deterministic_uniform
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.scratch import materialize, materialize_with_metrics

GRID_BINS = 64
BUCKETS_PER_AXIS = 64


def grid_summary(
    rows: DataFrame, points: DataFrame, *aggregates: Column, bins: int = GRID_BINS
) -> DataFrame:
    """Aggregate rows by ``x`` and ``y`` on a uniform grid over the bounding box of ``points``."""
    bounds = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()

    def bin_axis(axis: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return lit(0).alias(f"cell_{axis}")
        bin_index = floor(bins * (col(axis) - low) / (high - low))
        return least(bin_index, lit(bins - 1)).cast("int").alias(f"cell_{axis}")

    binned = rows.select("*", bin_axis("x", *bounds[:2]), bin_axis("y", *bounds[2:]))
    return binned.groupBy("cell_x", "cell_y").agg(*aggregates)


def extent() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group."""
    return [
        expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in "xy"
        for agg in ("min", "max")
    ]


def in_region(
    x_min: float | None = None,
    x_max: float | None = None,
    y_min: float | None = None,
    y_max: float | None = None,
) -> Column:
    """Return a predicate that checks whether ``x`` and ``y`` lie strictly inside the bounds.

    Filter after scoring: a point's neighbours can lie outside its region.
    """
    predicate = lit(True)
    for axis, low, high in (("x", x_min, x_max), ("y", y_min, y_max)):
        if low is not None:
            predicate &= col(axis) > low
        if high is not None:
            predicate &= col(axis) < high
    return predicate


def downsample_for_plot(
    scored: DataFrame, threshold: float, downsample_factor: int
) -> DataFrame:
    """Keep rows that score above ``threshold`` and sample the rest at ``1 / downsample_factor``.

    ``weight`` is the number of input rows that a row represents. Sampling depends only on ``id``.
    """
    weight = when(exceeds_threshold("score", threshold), 1).otherwise(downsample_factor)
    weighted = scored.withColumn("weight", weight)
    return weighted.filter(deterministic_uniform("id", lit("plot")) * col("weight") < 1)


def summarize_boxes(scored: DataFrame, boxes: DataFrame, threshold: float) -> DataFrame:
    """Return each box's point count, outlier count (score >= ``threshold``) and top-scoring point.

    The plane is bucketed into a grid by quantiles. Cells fully inside a box use pre-aggregated
    totals, so individual points are joined only for the cells on the box's boundary.

    Args:
        scored: ``id``, finite ``x`` and ``y``, and a ``score`` that is not NaN.
        boxes: ``box_id`` and exclusive bounds ``x_min, x_max, y_min, y_max``; null is unbounded.
    """
    scored = materialize(scored)
    probabilities = [step / BUCKETS_PER_AXIS for step in range(BUCKETS_PER_AXIS + 1)]
    splits = dict(
        zip(
            "xy",
            scored.approxQuantile(["x", "y"], probabilities, 0.25 / BUCKETS_PER_AXIS),
        )
    )
    bucketed = scored.selectExpr(
        "x",
        "y",
        *(f"{_bucket_index_sql(axis, splits[axis])} AS slab_{axis}" for axis in "xy"),
        "1L AS n_points",
        f"bigint(score >= {threshold}) AS n_outliers",
        "struct(-score AS negated_score, id) AS top",
    )
    aggregates = [expr(f"sum({name}) AS {name}") for name in ("n_points", "n_outliers")]
    aggregates.append(expr("min(top) AS top"))

    covered, metrics = materialize_with_metrics(
        _covered_cells(boxes, splits), n_crossed=expr("count_if(NOT is_inner)")
    )
    bucket_cols = ["slab_x", "slab_y"]
    interior_totals = lookup_join(
        covered.filter("is_inner"),
        bucketed.groupBy(*bucket_cols).agg(*aggregates),
        bucket_cols,
        table_rows=(BUCKETS_PER_AXIS + 2) ** 2,
    )
    boundary_points = lookup_join(
        bucketed,
        covered.filter("NOT is_inner"),
        bucket_cols,
        table_rows=metrics["n_crossed"],
    ).filter("x_min < x AND x < x_max AND y_min < y AND y < y_max")
    box_totals = (
        interior_totals.unionByName(boundary_points.drop("x", "y"))
        .groupBy("box_id")
        .agg(*aggregates)
    )
    return join_within_groups(
        boxes.select("box_id"), box_totals, ["box_id"], how="left"
    ).selectExpr(
        "box_id",
        "coalesce(n_points, 0) AS n_points",
        "coalesce(n_outliers, 0) AS n_outliers",
        "-top.negated_score AS max_score",
        "top.id AS top_id",
    )


def _covered_cells(boxes: DataFrame, splits: dict[str, list[float]]) -> DataFrame:
    cells = boxes.withColumn("is_inner", lit(True))
    for axis in "xy":
        low, high = f"{axis}_min", f"{axis}_max"
        cells = (
            cells.withColumns(
                {
                    low: expr(f"coalesce({low}, double('-Infinity'))"),
                    high: expr(f"coalesce({high}, double('Infinity'))"),
                }
            )
            .filter(f"{low} < {high} AND NOT isnan({high})")
            .selectExpr(
                "*",
                f"{_bucket_index_sql(low, splits[axis])} first",
                f"{_bucket_index_sql(high, splits[axis])} last",
            )
            .withColumn(f"slab_{axis}", expr("explode(sequence(first, last))"))
            .withColumn(
                "is_inner", expr(f"is_inner AND slab_{axis} NOT IN (first, last)")
            )
            .drop("first", "last")
        )
    return cells


def _bucket_index_sql(value: str, splits: Sequence[float], offset: int = 0) -> str:
    """Return SQL that counts, by binary search, the ascending ``splits`` at or below ``value``."""
    if not splits:
        return str(offset)
    middle = len(splits) // 2
    left_sql = _bucket_index_sql(value, splits[:middle], offset)
    right_sql = _bucket_index_sql(value, splits[middle + 1 :], offset + middle + 1)
    return f"if({value} < double('{splits[middle]!r}'), {left_sql}, {right_sql})"
