"""Bounded-size predicates on integer columns that enable page skipping in sorted Parquet files."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

MAX_IN_LIST_VALUES = 10_000
MAX_RANGES = 64
COARSENING_BITS = 6


def among(col_name: str, values: Collection[int]) -> Column:
    """Build a predicate that matches all of ``values``.

    Above ``MAX_IN_LIST_VALUES`` values, it excludes only the largest gaps between them, so it may
    also match other values.
    """
    if len(values) <= MAX_IN_LIST_VALUES:
        return expr(
            f"{col_name} IN ({', '.join(map(str, values))})" if values else "false"
        )
    sorted_values = np.sort(np.fromiter(values, np.int64))
    return _merged_range_filter(col_name, sorted_values, sorted_values)


def build_skipping_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate like :func:`among` from a column of a materialized DataFrame.

    The values need not fit in driver memory: they are aggregated into progressively coarser
    ranges until there are few enough to collect.
    """
    for bits in range(0, 64, COARSENING_BITS):
        ranges = df.groupBy(shiftright(col_name, bits)).agg(
            F.min(col_name), F.max(col_name)
        )
        if (
            len(ranges := ranges.dropna().limit(MAX_IN_LIST_VALUES + 1).toArrow())
            <= MAX_IN_LIST_VALUES
        ):
            break
    if not bits:
        return among(col_name, ranges[1].to_pylist())
    return _merged_range_filter(col_name, np.sort(ranges[1]), np.sort(ranges[2]))


def _merged_range_filter(col_name: str, lows: np.ndarray, highs: np.ndarray) -> Column:
    """Merge sorted, disjoint ranges into a filter of up to ``MAX_RANGES``, smallest gaps first."""
    gaps = lows[1:].astype(np.uint64) - highs[:-1].astype(np.uint64)
    splits = np.sort(np.argsort(gaps, kind="stable")[::-1][: MAX_RANGES - 1])
    splits = splits[gaps[splits] > 1]
    return expr(
        _range_predicate_sql(
            col_name, lows[np.append(0, splits + 1)], highs[np.append(splits, -1)]
        )
    )


def _range_predicate_sql(col_name: str, lows: np.ndarray, highs: np.ndarray) -> str:
    """Build a range predicate nested as a binary search tree to limit comparisons per row."""
    if len(lows) == 1:
        return f"{col_name} >= {lows[0]} AND {col_name} <= {highs[0]}"
    mid = len(lows) // 2
    left = _range_predicate_sql(col_name, lows[:mid], highs[:mid])
    right = _range_predicate_sql(col_name, lows[mid:], highs[mid:])
    return f"({col_name} < {lows[mid]} AND ({left})) OR ({col_name} >= {lows[mid]} AND ({right}))"
