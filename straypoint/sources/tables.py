"""Schemas, readers and row validation for the Parquet input tables of the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, size

from straypoint.functions.numbers import is_finite
from straypoint.functions.vectors import all_finite
from straypoint.plans.joins import lookup_join
from straypoint.plans.scratch import materialize
from straypoint.sources.score_files import latest_scores

EMBEDDING_DIMS = 64

SCHEMAS = {
    "points": "point_id bigint, x double, y double",
    "point_lines": "file_name string, line_no bigint, line_text string",
    "score_lines": "run_name string, file_name string, line_no bigint, line_text string",
    "neighbor_lines": "file_name string, line_no bigint, line_text string",
    "probes": "probe_id bigint, x double, y double, observed_at timestamp",
    "point_edits": (
        "edit_id bigint, point_id bigint, is_delete boolean, x double, y double,"
        " edited_at timestamp"
    ),
    "point_reviews": "review_id bigint, point_id bigint, is_outlier boolean",
    "feed_vectors": (
        "vector_id bigint, feed_id bigint, observed_at timestamp, received_at timestamp,"
        " features array<double>"
    ),
    "feeds": "feed_id bigint, feed_name string, dims int, n_neighbors int, contamination double",
    "tag_sets": "set_id bigint, tags array<string>",
    "cluster_specs": (
        "spec_id bigint, shape string, center_x double, center_y double, spread double,"
        " n_points bigint"
    ),
    "view_boxes": "box_id bigint, x_min double, x_max double, y_min double, y_max double",
    "weighted_points": "site_id bigint, x double, y double, weight bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one ``<name>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def points(self) -> DataFrame:
        """Return ``id, x, y, features`` for points with finite coordinates."""
        return plane_points(self.read("points"), "point_id")

    def bare_points(self) -> DataFrame:
        """Return only ``id, features``, for jobs that do not need the coordinate columns."""
        return self.points().select("id", "features")

    def probes(self) -> DataFrame:
        """Return deduplicated probes, validated like :meth:`points`, with ``observed_at``."""
        return plane_points(self.read("probes").distinct(), "probe_id")

    def feeds(self) -> Feeds:
        return Feeds(self.read("feeds"))

    def feed_vectors(self, *extra_cols: str) -> DataFrame:
        """Return ``id, feed_id, features`` and ``extra_cols`` for valid vectors, one row per ID."""
        valid_vectors = self.feeds().usable(self.read("feed_vectors"))
        vectors = valid_vectors.select("id", "feed_id", "features", *extra_cols)
        return materialize(vectors.dropDuplicates(["id"]))

    def embeddings(self) -> DataFrame:
        """Return ``id, label, features`` for finite embeddings of length ``EMBEDDING_DIMS``."""
        df = self.read("embeddings").selectExpr(
            "vec_id AS id", "label", "CAST(embedding AS array<double>) AS features"
        )
        return df.filter((size("features") == EMBEDDING_DIMS) & all_finite("features"))

    def scores(self, run_name: str) -> DataFrame:
        """Return the latest ``id, score`` rows for one exported run."""
        return latest_scores(
            self.read("score_lines").filter(col("run_name") == run_name)
        )


def plane_points(df: DataFrame, id_column: str) -> DataFrame:
    """Convert rows with finite ``x`` and ``y`` to points with ``id`` and ``features``."""
    finite_rows = df.filter(is_finite("x") & is_finite("y"))
    return finite_rows.withColumnRenamed(id_column, "id").withColumn(
        "features", array("x", "y")
    )


class Feeds:
    """Lookup table of per-feed settings: ``feed_id, dims, n_neighbors, contamination``."""

    def __init__(self, settings: DataFrame):
        self._settings = settings.drop("feed_name")
        self._count = settings.count()

    def attach(self, vectors: DataFrame, how: str = "inner") -> DataFrame:
        """Join vectors with their feed settings on ``feed_id``."""
        return lookup_join(
            vectors, self._settings, ["feed_id"], how=how, table_rows=self._count
        )

    def usable(self, vectors: DataFrame) -> DataFrame:
        """Keep vectors from known feeds with exactly ``dims`` finite values, keyed by ``id``."""
        valid_vectors = self.attach(vectors).filter(
            has_feed_width() & all_finite("features")
        )
        return valid_vectors.withColumnRenamed("vector_id", "id")


def has_feed_width() -> Column:
    return expr("features IS NOT NULL AND size(features) = dims")
