"""Novelty detection: score new points against a fixed training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, isnotnull, lit, when, zip_with

from straypoint.functions.numbers import ratio
from straypoint.functions.vectors import mean
from straypoint.operators.cells import CellIndex
from straypoint.operators.lof import SMOOTHING, local_outlier_factor
from straypoint.operators.search import NeighborSearch
from straypoint.plans.scratch import materialize

_SETTINGS_SCHEMA = "k int, eps double, by array<string>"


class NoveltyModel:
    """A fitted LOF model. New points are scored independently and never update the model.

    Args:
        training_points: ``id, features, k_distance, lrd`` for each training point.
    """

    def __init__(
        self, training_points: DataFrame, k: int, eps: float, by: Sequence[str]
    ):
        self.k, self.eps = k, eps
        self._search = NeighborSearch(
            CellIndex(training_points, k, by), fetched=["k_distance", "lrd"]
        )

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        k: int,
        by: Sequence[str] = (),
        eps: float = SMOOTHING,
        save_to: str | None = None,
        mode: str = "errorifexists",
    ) -> NoveltyModel:
        """Compute the training densities. If ``save_to`` is set, save the model there and reload it."""
        points = points.select(*by, "id", "features", col("features").alias("position"))
        scores = local_outlier_factor(points, k, by, eps=eps)
        training_points = scores.withColumnRenamed("position", "features").drop("lof")
        if save_to is None:
            return cls(materialize(training_points), k, eps, by)

        spark = points.sparkSession
        training_points.write.mode(mode).parquet(f"{save_to}/points")
        settings = lit(k), lit(eps), lit(list(by)).cast("array<string>")
        settings_df = (
            spark.range(1, numPartitions=1).select(*settings).toDF("k", "eps", "by")
        )
        settings_df.write.mode(mode).json(f"{save_to}/settings")
        return cls.load(spark, save_to)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NoveltyModel:
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        return cls(spark.read.parquet(f"{path}/points"), *settings)

    def expect_small_batches(self) -> None:
        """Partition the index by cell with a one-off shuffle, so batches read only nearby points."""
        self._search.index.store_by_cell()

    def score(self, queries: DataFrame, skip_self: bool = False) -> DataFrame:
        """Score each query, replacing ``features`` with ``nearest_id``, ``lrd`` and ``lof``.

        Scores are null if the query's group has fewer than two training points. If ``skip_self`` is
        set, the training point with the same id as the query is excluded from its neighbours.
        """
        mean_lrd = mean("neighbor_lrd")
        mean_reach_dist = mean(
            zip_with("distances", "neighbor_k_distance", lambda a, b: greatest(a, b))
        )
        return (
            self._search.lists_for(queries, self.k, skip_self)
            .withColumns(
                {"nearest_id": get("neighbor_ids", 0), "neighbor_lrd": mean_lrd}
            )
            .withColumn(
                "lrd",
                when(
                    isnotnull("neighbor_lrd"),
                    ratio(lit(1.0), self.eps + mean_reach_dist),
                ),
            )
            .withColumn("lof", ratio("neighbor_lrd", "lrd"))
            .drop("neighbor_ids", "distances", "neighbor_k_distance", "neighbor_lrd")
        )
