"""Generate random point clusters on the executors.

Every coordinate is derived from a hash of the seed, spec ID and point number, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, cos, expr, lit, log, sin, sqrt, when

from straypoint.functions.numbers import is_finite, deterministic_uniform
from straypoint.plans.limits import default_partitions
from straypoint.plans.ordering import with_running_sums

SHAPES = ("disc", "blob")
POINTS_PER_CHUNK = 4096


def filter_valid_specs(specs: DataFrame, shapes: Sequence[str] = SHAPES) -> DataFrame:
    """Keep specs of the given shapes with a finite centre, finite spread > 0 and count > 0."""
    has_finite_params = (
        is_finite("center_x") & is_finite("center_y") & is_finite("spread")
    )
    has_positive_size = expr("spread > 0 AND n_points > 0")
    return specs.filter(
        col("shape").isin(*shapes) & has_finite_params & has_positive_size
    )


def generate_points(specs: DataFrame, seed: int) -> DataFrame:
    """Explode each valid spec into ``n_points`` rows, adding ``point_no, x, y`` and ``features``.

    A ``disc`` is uniform by area within radius ``spread``. A ``blob`` is Gaussian with standard
    deviation ``spread`` on both axes. Large specs are split across multiple tasks.
    """
    point_numbers_sql = (
        f"sequence(first_no, least(first_no + {POINTS_PER_CHUNK}, n_points) - 1)"
    )
    hash_keys = lit(seed).cast("long"), "spec_id", "point_no"
    angle = 2 * math.pi * deterministic_uniform(*hash_keys, lit("angle"))
    uniform = deterministic_uniform(*hash_keys, lit("radius"))
    squared_radius = when(col("shape") == "disc", uniform).otherwise(-2 * log(uniform))
    radius = col("spread") * sqrt(squared_radius)
    return (
        specs.selectExpr(
            "*", f"explode(sequence(0L, n_points - 1, {POINTS_PER_CHUNK})) first_no"
        )
        .repartition(default_partitions(specs.sparkSession), "spec_id", "first_no")
        .selectExpr(*specs.columns, f"explode({point_numbers_sql}) AS point_no")
        .withColumn("x", col("center_x") + radius * cos(angle))
        .withColumn("y", col("center_y") + radius * sin(angle))
        .withColumn("features", array("x", "y"))
    )


def generate_mixture(specs: DataFrame, seed: int) -> DataFrame:
    """Generate one dataset from all specs, with a consecutive zero-based ``id`` in spec order."""
    with_offsets = with_running_sums(specs, ["spec_id"], {"end_id": "n_points"})
    points = generate_points(with_offsets, seed).withColumn(
        "id", expr("end_id - n_points + point_no")
    )
    return points.select("id", "spec_id", "x", "y", "features")
