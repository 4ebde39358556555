"""Equi-joins that stay balanced when join keys are skewed.

Every join has an explicit strategy hint. Spark's size estimates ignore rows added by ``explode`` or
a Python function, so without a hint it could broadcast a very large table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from straypoint.plans.limits import Limits, max_partitions, shuffle_partitions
from straypoint.plans.scratch import materialize_counted

# Any key beyond this limit has too small a fraction of the rows to skew a shuffle.
MAX_HOT_KEYS = 100_000
HOT_KEY_SAMPLE_HITS = 50

# Hot key hashes, grouped by their number of salt buckets.
HotKeys = dict[int, list[int]]


def join_within_groups(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join on the keys ``on`` and, with null-safe equality, the grouping columns ``by``.

    Intended for keys with few rows on both sides; for skewed keys, see :func:`lookup_join`.
    """
    right = right.hint(strategy)
    if not by:
        return left.join(right, list(on), how)
    aliases = {name: f"_right_{name}" for name in (*by, *on)}
    conditions = [f"`{name}` <=> `{aliases[name]}`" for name in by]
    conditions += [f"`{name}` = `{aliases[name]}`" for name in on]
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    how: str = "inner",
    *,
    table_rows: int | None = None,
    table_width: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with one or a few rows per key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    are salted to spread them across tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        table_rows: upper bound on the row count. If omitted, the table is materialized and counted.
        table_width: numeric values per table row, if arrays make that exceed the column count.
    """
    if table_rows is None:
        table, table_rows = materialize_counted(table)
    table_bytes = table_rows * 8 * (table_width or len(table.columns))
    broadcast_threshold = Limits.of(rows.sparkSession).broadcast_bytes
    if table_bytes <= broadcast_threshold:
        return join_within_groups(rows, table, on, by, how, "broadcast")

    can_hash_join = table_bytes <= broadcast_threshold * shuffle_partitions(
        rows.sparkSession
    )
    strategy = "shuffle_hash" if can_hash_join else "merge"
    return salted_join(
        rows, table, on, find_hot_keys(rows, [*by, *on]), by, how, strategy
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    by: Sequence[str] = (),
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle join, salting keys from :func:`find_hot_keys` and replicating their table rows."""
    if not hot_keys:
        return join_within_groups(rows, table, on, by, how, strategy)
    keys = [*by, *on]
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), _salt_bucket_count(keys, hot_keys) - 1))
    )
    salted = with_salt(rows, keys, hot_keys)
    return join_within_groups(
        salted, replicated, [*on, "_salt"], by, how, strategy
    ).drop("_salt")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample, assigning more salt buckets to more frequent keys."""
    spark = rows.sparkSession
    hot_key_counts = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .sample(min(1.0, HOT_KEY_SAMPLE_HITS / Limits.of(spark).hot_key_rows), seed=1)
        .groupBy("key_hash")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= HOT_KEY_SAMPLE_HITS)
        .orderBy(desc("hits"))
        .take(MAX_HOT_KEYS)
    )
    hot_keys, max_buckets = {}, max_partitions(spark)
    for key_hash, hits in hot_key_counts:
        n_buckets = min(4 << (hits // HOT_KEY_SAMPLE_HITS).bit_length(), max_buckets)
        hot_keys.setdefault(n_buckets, []).append(key_hash)
    return hot_keys


def with_salt(rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Add ``_salt``, which spreads hot keys across buckets and is 0 for all other keys.

    The salt depends only on the row's values, so a retried task sends it to the same partition.
    """
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return rows.withColumn(
        "_salt", pmod(F.hash(*hashable_cols), _salt_bucket_count(keys, hot_keys))
    )


def _salt_bucket_count(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    cases = (
        f"if({key_hash} IN ({', '.join(map(str, hot_keys[n]))}), {n}, NULL)"
        for n in hot_keys
    )
    return coalesce(*map(expr, cases), lit(1))
