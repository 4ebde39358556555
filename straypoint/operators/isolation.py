"""Isolation forests (Liu, Ting and Zhou, ICDM 2008), which need no distances or feature scaling.

Random splits isolate an anomalous vector sooner than a normal one. A score near 1 indicates an
outlier, and a score of 0.5 or less does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from straypoint.functions.numbers import deterministic_uniform
from straypoint.kernels.columns import split_queries_and_points, vectors, with_columns
from straypoint.kernels.isolation_trees import (
    IsolationTrees,
    fit_trees,
    average_path_lengths,
)
from straypoint.operators.cells import WHOLE_GROUP
from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.scratch import materialize
from straypoint.plans.tiles import group_by_tile, meet_in_tiles

# Trees subsample from a uniform sample of their group, this many times the size of one subsample.
DRAWS_PER_POOL = 32

_TREE_SCHEMA = (
    "dims int, n_drawn int, axis array<int>, cut array<double>, path array<double>"
)
_TREE_COLUMNS = ("dims", "n_drawn", *IsolationTrees._fields)


@dataclass(frozen=True)
class IsolationForest:
    """One forest per group, stored as one row per tree and never collected to the driver."""

    trees: DataFrame

    @property
    def by(self) -> list[str]:
        return [name for name in self.trees.columns if name not in _TREE_COLUMNS]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        by: Sequence[str] = (),
        n_trees: int = 128,
        sample_size: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on ``sample_size`` of its group's points, or all if there are fewer.

        Features must be finite and of equal length within a group. Depth is limited to that of a
        balanced tree. The same points and seed give the same trees, regardless of partitioning.
        """
        if n_trees < 1 or sample_size < 2:
            raise ValueError("a forest needs a tree, and a sample at least two points")
        by, depth = list(by), (sample_size - 1).bit_length()

        def fit_group(pool: pa.Table) -> pa.Table:
            coords = vectors(pool.sort_by("id")["features"])
            n_samples = min(sample_size, len(pool))
            trees = fit_trees(coords, n_trees, n_samples, depth, seed)
            sizes = {"dims": len(coords), "n_drawn": n_samples}
            return with_columns(
                pool.take([0] * n_trees),
                by,
                **{
                    name: np.full(n_trees, size, np.int32)
                    for name, size in sizes.items()
                },
                **{name: list(rows) for name, rows in trees._asdict().items()},
            )

        points = _with_single_cell(points.select(*by, "id", "features"))
        sample_rate = lit(DRAWS_PER_POOL * sample_size) / col("count")
        with_counts = lookup_join(
            points, points.groupBy(*by, "cell").count(), ["cell"], by
        )
        pools = with_counts.filter(
            deterministic_uniform("id", lit(seed)) < sample_rate
        ).withColumn("tile", lit(0))
        schema = ", ".join(
            filter(None, [points.select(by).schema.toDDL(), _TREE_SCHEMA])
        )
        return cls(
            materialize(group_by_tile(pools, by, 0).applyInArrow(fit_group, schema))
        )

    def save(self, path: str, mode: str = "errorifexists") -> None:
        self.trees.write.mode(mode).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        return cls(spark.read.parquet(path))

    def score(self, points: DataFrame) -> DataFrame:
        """Return the group columns, ``id`` and ``score`` of each point.

        The score is null if the group had fewer than two training points. A large group is scored
        in many tiles, each with a copy of its forest.
        """
        key_cols = [*self.by, "id"]

        def score_tile(tile: pa.Table) -> pa.Table:
            queries, forest = split_queries_and_points(tile)
            n_samples = forest["n_drawn"][0].as_py() if len(forest) else 0
            if n_samples < 2 or not len(queries):
                return with_columns(
                    queries, key_cols, score=pa.nulls(len(queries), pa.float64())
                )
            coords = vectors(queries["features"])
            if (
                len(coords) != forest["dims"][0].as_py()
                or not np.isfinite(coords).all()
            ):
                raise ValueError(
                    "points must be finite and have as many features as were fitted"
                )
            trees = [vectors(forest[name]).T for name in IsolationTrees._fields]
            # Sort the trees so that the sum over them rounds identically in every tile.
            order = np.lexsort(trees[1].T)
            path_lengths = IsolationTrees(
                *(values[order] for values in trees)
            ).mean_paths(coords)
            return with_columns(
                queries,
                key_cols,
                score=2 ** (-path_lengths / average_path_lengths(n_samples)[-1]),
            )

        limits = Limits.of(points.sparkSession)
        dims = self.trees.agg(F.max("dims")).first()[0] or 1
        max_queries = min(limits.cell_rows, limits.task_rows(dims, 1))
        queries = _with_single_cell(points.select(*key_cols, "features"))
        forests = self.trees.select(
            "*", lit(WHOLE_GROUP).alias("cell"), lit(0).alias("id")
        )
        schema = f"{queries.select(key_cols).schema.toDDL()}, score double"
        return meet_in_tiles(queries, forests, self.by, max_queries, None).applyInArrow(
            score_tile, schema
        )


def _with_single_cell(points: DataFrame) -> DataFrame:
    features = col("features").cast("array<double>")
    return points.withColumns(
        {"id": col("id").cast("long"), "features": features, "cell": lit(WHOLE_GROUP)}
    )
