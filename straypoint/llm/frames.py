"""Join helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, xxhash64

from straypoint.llm.texts import column, clean_text_column
from straypoint.plans.joins import lookup_join
from straypoint.plans.scratch import new_folder, scratch_scope, store


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with size statistics, used to decide whether to broadcast it."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, extra_bytes: str = "0", path: str | None = None
    ) -> SizedTable:
        """Materialize ``df`` and record its size.

        ``extra_bytes`` is a SQL expression for the size of a row's strings and arrays.
        """
        stats = Observation()
        observed_df = df.observe(
            stats, expr("count(*) n"), expr(f"avg({extra_bytes}) extra")
        )
        stored_df = store(df.sparkSession, observed_df, path)
        return cls(
            stored_df,
            stats.get["n"],
            len(df.columns) + ceil((stats.get["extra"] or 0) / 8),
        )

    @classmethod
    def computed(
        cls,
        spark: SparkSession,
        compute: Callable[[], DataFrame],
        extra_bytes: str = "0",
    ) -> SizedTable:
        """Materialize the result of ``compute`` and delete its intermediate tables."""
        path = new_folder(spark, "table")
        with scratch_scope(spark):
            return cls.of(compute(), extra_bytes, path)

    def select(self, *expressions: str) -> SizedTable:
        """Select and optionally rename columns, keeping the size statistics."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def numbers(self, *expressions: str) -> SizedTable:
        """Like :meth:`select`, for fixed-width columns (no strings or arrays); updates ``width``."""
        return replace(self.select(*expressions), width=len(expressions))

    def joined_to(self, df: DataFrame, *on: str, how: str = "inner") -> DataFrame:
        """Join this lookup table to ``df``, which may have skewed join keys."""
        return lookup_join(
            df, self.rows, on, how=how, table_rows=self.n_rows, table_width=self.width
        )


def digest(name: str, *values: Column | str) -> list[Column]:
    """Return a 128-bit hash as the columns ``<name>_a`` and ``<name>_b``.

    A 64-bit hash would have collisions in a large corpus.
    """
    return [xxhash64(lit(suffix), *values).alias(f"{name}_{suffix}") for suffix in "ab"]


def document_keys(key: str, text: str) -> dict[str, Column]:
    """Return join keys based on both id and text, so null and duplicate ids are handled safely."""
    return {
        "id_hash": xxhash64(column(key)),
        "text_hash": xxhash64(clean_text_column(text)),
    }


def select_keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``id``, ``text`` and the :func:`document_keys`, dropping all other columns."""
    key_cols = [value.alias(name) for name, value in document_keys(key, text).items()]
    return docs.select(
        column(key).alias("id"), clean_text_column(text).alias("text"), *key_cols
    )


def attach(
    df: DataFrame, results: SizedTable, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join the non-key columns of ``results`` onto ``df``; unmatched rows get nulls.

    ``join_keys`` maps each key column of ``results`` to the expression that computes it from
    ``df``. Input columns with the same name as an added column are replaced; no other name can
    conflict.
    """
    unique_id = uuid.uuid4().hex
    temp_names = [f"own_{unique_id}_{i}" for i in range(len(df.columns))]
    keyed_df = df.select("*", *join_keys.values()).toDF(*temp_names, *join_keys)
    added_cols = [name for name in results.rows.columns if name not in join_keys]
    input_cols = [
        col(temp).alias(name)
        for temp, name in zip(temp_names, df.columns)
        if name.lower() not in added_cols
    ]
    return results.joined_to(keyed_df, *join_keys, how="left").select(
        *input_cols, *added_cols
    )


def contested_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Split each ``cell`` into tiles that cover every pair of members with a different ``side``.

    Cells with a single side are dropped, and a cell's largest side is never compared with itself,
    so a large cluster of near-duplicates takes linear work. The remaining pairs are hash-partitioned
    by ``node`` into tiles of about ``tile_rows`` by ``tile_rows`` members. Adds ``tile``,
    ``is_major`` and two role flags: each member outside the largest side is ``as_query`` in exactly
    one tile in which any given member of its cell is ``as_point``.
    """
    cell_stats = (
        members.groupBy("cell", "side")
        .agg(count("*").alias("n"))
        .groupBy("cell")
        .agg(
            expr("max_by(side, n) AS major"),
            expr(f"ceil((sum(n) - max(n)) / {tile_rows}) AS query_parts"),
            expr(f"ceil(sum(n) / {tile_rows}) AS point_parts"),
        )
    )
    grid_row = "pmod(xxhash64(node), query_parts)"
    grid_col = "pmod(xxhash64(node), point_parts)"
    query_tiles = (
        f"sequence({grid_row} * point_parts, ({grid_row} + 1) * point_parts - 1)"
    )
    point_tiles = f"sequence({grid_col}, query_parts * point_parts - 1, point_parts)"
    tiles_expr = (
        f"if(side = major, {point_tiles}, array_union({point_tiles}, {query_tiles}))"
    )
    return (
        SizedTable.of(cell_stats.filter("query_parts > 0"))
        .joined_to(members, "cell")
        .withColumn("tile", explode(expr(tiles_expr)))
        .selectExpr(
            *members.columns,
            "tile",
            "side = major AS is_major",
            f"side != major AND tile div point_parts = {grid_row} AS as_query",
            f"tile % point_parts = {grid_col} AS as_point",
        )
    )
