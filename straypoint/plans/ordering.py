"""Positions, running sums and quantiles over a total order, without a single-partition window.

Rows are range-partitioned and materialized, which keeps every row in its partition even if tasks
are retried. Each partition is then processed independently and offset by the totals of the
preceding ones. Only those totals, one row per partition and group, go through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, row_number

from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import max_partitions
from straypoint.plans.scratch import materialize

Order = Sequence[Column | str]

# The quantile sketch has relative rank error 1 / SKETCH_ACCURACY and SKETCH_STEPS intervals.
SKETCH_ACCURACY, SKETCH_STEPS = 500, 128


def in_ranges(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort; add the partition id ``_range`` and its row counter ``_serial``."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _preceding_sum(total: str, by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(total).over(window), lit(0))


def _join_ranges(
    partitioned: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    max_rows = None if by else max_partitions(partitioned.sparkSession)
    return lookup_join(partitioned, offsets, ["_range"], by, table_rows=max_rows)


def with_position(rows: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the zero-based row number in each group, and the group size ``n_rows``."""
    partitioned = in_ranges(rows, [*by, *order])
    partition_stats = partitioned.groupBy(*by, "_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    offsets = partition_stats.select(
        *by,
        "_range",
        (_preceding_sum("size", by) - col("first_serial")).alias("_shift"),
        F.sum("size").over(Window.partitionBy(*by)).alias("n_rows"),
    )
    return (
        _join_ranges(partitioned, offsets, by)
        .withColumn("position", expr("_serial + _shift"))
        .drop("_range", "_serial", "_shift")
    )


def with_running_sums(
    rows: DataFrame, order: Order, sums: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add the column's inclusive running sum as ``name``.

    Also adds the group total as ``total_<column>``.
    """
    partitioned = in_ranges(rows, [*by, *order])
    partition_sums = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(v).alias(v) for v in sums.values())
    )
    offsets = partition_sums.select(
        *by,
        "_range",
        *(_preceding_sum(value, by).alias(name) for name, value in sums.items()),
        *(
            F.sum(v).over(Window.partitionBy(*by)).alias(f"total_{v}")
            for v in sums.values()
        ),
    )
    running_window = Window.partitionBy(*by, "_range").orderBy("_serial")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _join_ranges(partitioned, offsets, by)
        .withColumns(
            {
                name: col(name) + F.sum(v).over(running_window)
                for name, v in sums.items()
            }
        )
        .drop("_range", "_serial")
    )


def split_into_overlapping_blocks(
    rows: DataFrame,
    order: Order,
    by: Sequence[str],
    overlap: int,
    block_rows: int = 4096,
) -> DataFrame:
    """Split ordered groups into blocks, each prefixed with copies of the previous ``overlap`` rows.

    Adds ``position``, ``block`` and ``is_context``, which marks the copies. Computations with a
    fixed lookback can then be grouped by block, regardless of group size.
    """
    size = max(block_rows, overlap)
    blocks_sql = f"sequence(position div {size}, least(position + {overlap}, n_rows - 1) div {size})"
    return (
        with_position(rows, order, by)
        .withColumn("block", explode(expr(blocks_sql)))
        .withColumn("is_context", expr(f"block != position div {size}"))
        .drop("n_rows")
    )


def exact_quantile(
    rows: DataFrame, value: str, share: float | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the linearly interpolated ``quantile`` of each group's non-null values.

    Spark's ``percentile`` gives the same result, but collects all of a group's values in one task.
    Here a sketch bounds the quantile, and only the distinct values within the bounds are sorted,
    with their counts. ``share`` is the quantile probability: a number, or the name of a column
    that is constant within a group.
    """
    share = col(share) if isinstance(share, str) else lit(share)
    values = rows.select(*by, col(value).alias("value"), share.alias("share"))
    values = values.filter("value IS NOT NULL")
    probabilities = ", ".join(
        f"{step / SKETCH_STEPS}d" for step in range(SKETCH_STEPS + 1)
    )
    bounds = (
        values.groupBy(*by)
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(share) * (count(*) - 1) AS target"),
            expr(
                f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) AS sketch"
            ),
        )
        .filter("n_rows > 0")
        .selectExpr(
            *by,
            "target",
            f"get(sketch, int(floor({SKETCH_STEPS} * (target - 2) / n_rows)) - 1) AS lowest",
            f"get(sketch, int(ceil({SKETCH_STEPS} * (target + 3) / n_rows)) + 1) AS highest",
        )
    )
    if by:
        values = lookup_join(values, bounds, [], by)
    else:
        global_bounds = zip(bounds.columns, bounds.first() or (0.0, None, None))
        values = values.withColumns({name: lit(bound) for name, bound in global_bounds})
    # Clamp out-of-range values to the bounds, which preserves the ranks of those in range.
    clamped = expr("least(greatest(value, lowest), highest) AS value")
    counts = values.groupBy(*by, "target", clamped).agg(count("*").alias("n"))
    return (
        with_running_sums(counts, ["value"], {"so_far": "n"}, by)
        .filter("so_far > floor(target) AND so_far - n <= ceil(target)")
        .groupBy(*by)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            expr("max(target - floor(target)) AS fraction"),
        )
        .select(
            *by, expr("if(low = high, low, low + (high - low) * fraction) AS quantile")
        )
    )


def top_rows(
    rows: DataFrame, n: int, order: Order, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Each partition is limited to ``n`` rows per group before the shuffle.
    """
    if not by:
        rows = rows.orderBy(*order).limit(n)
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n)
