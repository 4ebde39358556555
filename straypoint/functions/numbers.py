"""Arithmetic and comparisons that are safe for null, NaN and infinite scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

SCORE_DECIMALS = 9


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null.

    Supports predicate pushdown to Parquet scans.
    """
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null to exclude it from comparisons and aggregates.

    Spark otherwise sorts NaN above Infinity.
    """
    return nanvl(column(value), lit(None).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity for x/0 and NaN for 0/0 where Spark would raise."""
    numerator = column(numerator)
    denominator = column(denominator)
    return when(denominator == 0, numerator * math.inf).otherwise(
        numerator / denominator
    )


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise, converting NaN to null."""
    return F.round(nan_to_null(score), SCORE_DECIMALS)


def round_distance(distance: Column | str) -> Column:
    """Round a distance to remove floating-point noise, matching a search with ``decimals``."""
    return rint(column(distance) * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS


def round_to_single_precision(estimate: Column | str) -> Column:
    """Round a positive estimate to about seven digits to mask summation-order differences."""
    estimate = column(estimate)
    in_float_range = estimate.between(1e-30, 1e30)
    return when(in_float_range, estimate.cast("float").cast("double")).otherwise(
        estimate
    )


def round_significant(value: Column | str, digits: int) -> Column:
    return when(
        column(value).isNotNull(),
        format_string(f"%.{digits - 1}e", value).cast("double"),
    )


def exceeds_threshold(
    score: Column | str, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Check whether a score exceeds a threshold. The result is never null, and false for NaN."""
    score = nan_to_null(score)
    return coalesce(score >= threshold if inclusive else score > threshold, lit(False))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in (0, 1), independent of partitioning and retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
