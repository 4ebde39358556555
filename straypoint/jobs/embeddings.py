"""Jobs on high-dimensional embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from straypoint.functions.numbers import round_score
from straypoint.jobs import sql
from straypoint.operators.approximate import (
    approximate_neighbor_lists,
    estimate_lof_by_descent,
)
from straypoint.operators.features import Projection
from straypoint.operators.lof import DEFAULT_K, SMOOTHING, local_outlier_factor
from straypoint.operators.neighbors import to_edges
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, new_folder
from straypoint.sources.tables import EMBEDDING_DIMS, Tables


def top_embedding_outliers(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n: int = 20
) -> DataFrame:
    """Return the ``n`` embeddings with the highest LOF, computed over all dimensions."""
    scores = local_outlier_factor(Tables(spark, tables_dir).embeddings(), k)
    scores = scores.filter("lof IS NOT NULL AND NOT isnan(lof)")
    top_outliers = top_rows(scores, n, [round_score("lof").desc(), "id"], "score_rank")
    return top_outliers.selectExpr("id AS vec_id", "label", "lof", "score_rank")


def lof_cosine_per_label(
    spark: SparkSession, tables_dir: str, k: int = 20
) -> DataFrame:
    """Compute LOF within each label using cosine distance, excluding zero vectors."""
    embeddings = Tables(spark, tables_dir).embeddings()
    nonzero = embeddings.filter("array_min(features) != 0 OR array_max(features) != 0")
    scores = local_outlier_factor(nonzero, k, ["label"], eps=SMOOTHING, metric="cosine")
    return scores.selectExpr("id AS vec_id", "label", "lof")


def approx_knn_embeddings(
    spark: SparkSession, tables_dir: str, k: int = 5
) -> DataFrame:
    """Find each embedding's approximate nearest neighbors, avoiding a quadratic exact search."""
    neighbors = approximate_neighbor_lists(Tables(spark, tables_dir).embeddings(), k)
    return to_edges(neighbors).selectExpr(
        "id AS vec_id", "neighbor_rank", "neighbor_id", "dist"
    )


def approx_lof_embeddings(
    spark: SparkSession, tables_dir: str, k: int = 20
) -> DataFrame:
    """Estimate each embedding's LOF without comparing all pairs."""
    scores = estimate_lof_by_descent(
        Tables(spark, tables_dir).embeddings(), k, eps=SMOOTHING
    )
    return scores.selectExpr("id AS vec_id", "lof AS lof_estimate")


def projected_lof(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Fit and save a 2D projection of the embeddings, then compute LOF in the projected space."""
    embeddings = Tables(spark, tables_dir).embeddings()
    projection = Projection.fit(embeddings, EMBEDDING_DIMS)
    projection.save(
        spark, f"{output_dir or new_folder(spark, 'output')}/projection", "overwrite"
    )
    points = materialize(embeddings.select("id", projection.apply().alias("features")))
    points = points.withColumns({"x": col("features")[0], "y": col("features")[1]})
    scores = local_outlier_factor(points, k, eps=SMOOTHING)
    return scores.selectExpr("id AS vec_id", "x", "y", "lof")


TOP_EMBEDDING_OUTLIERS_SQL = f"""
SELECT id AS vec_id, label, lof,
    row_number() OVER (ORDER BY round(lof, 9) DESC, id)::INT AS score_rank
FROM {sql.scores(sql.EMBEDDINGS, 50)} WHERE NOT isnan(lof) QUALIFY score_rank <= 20"""

_EMBEDDINGS_BY_LABEL = f"""(
    SELECT * REPLACE (coalesce(label::VARCHAR, '') AS grp)
    FROM {sql.EMBEDDINGS} WHERE list_min(features) <> 0 OR list_max(features) <> 0)"""
_COSINE = "round(1 - list_cosine_similarity(a.features, b.features), 12)"

LOF_COSINE_PER_LABEL_SQL = f"""
SELECT id AS vec_id, label, lof FROM {sql.scores(_EMBEDDINGS_BY_LABEL, 20, SMOOTHING, distance=_COSINE)}"""
