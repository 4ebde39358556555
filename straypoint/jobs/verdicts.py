"""Jobs that evaluate scores against human review labels or train models on those labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, lit

from straypoint.functions.numbers import round_score
from straypoint.jobs import sql
from straypoint.jobs.scoring import SWEPT_SCORES_SQL, DEFAULT_K_VALUES
from straypoint.operators.decisions import AUTO_THRESHOLD
from straypoint.operators.evaluation import (
    best_threshold,
    latest_labels,
    ranking_quality,
)
from straypoint.operators.graphs import propagate_values
from straypoint.operators.learning import (
    apply_isotonic,
    classify,
    fit_isotonic,
    train_classifier,
)
from straypoint.operators.lof import SMOOTHING, local_outlier_factor, lof_sweep
from straypoint.operators.neighbors import neighbor_lists
from straypoint.plans.joins import join_within_groups
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, new_folder
from straypoint.sources.tables import Tables

CANDIDATE_K_VALUES = (5, 20, 50)

# Hold out every fifth id as the test set; its labels are never used for training.
_IS_TEST = "id % 5 = 0 AS is_test"


def _get_labelled_scores(tables: Tables, k_values: Sequence[int]) -> DataFrame:
    scores = lof_sweep(tables.bare_points(), k_values, eps=SMOOTHING)
    labels = latest_labels(tables.read("point_reviews"))
    labelled = join_within_groups(scores.filter("lof IS NOT NULL"), labels, ["id"])
    return labelled.select("k", "id", round_score("lof").alias("score"), "label")


def evaluate_against_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate LOF scores against review labels for each k in ``DEFAULT_K_VALUES``."""
    labelled = _get_labelled_scores(Tables(spark, tables_dir), DEFAULT_K_VALUES)
    k_values = spark.range(1).select(explode(lit(list(DEFAULT_K_VALUES))).alias("k"))
    metrics = ranking_quality(labelled, AUTO_THRESHOLD, ["k"])
    return join_within_groups(k_values, metrics, ["k"], how="left").fillna(
        {"n_labelled": 0}
    )


def tune_k_and_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune k and the score threshold by training F1, and evaluate them on the test set."""
    labelled = _get_labelled_scores(
        Tables(spark, tables_dir), CANDIDATE_K_VALUES
    ).selectExpr("*", _IS_TEST)
    best_per_k = best_threshold(labelled, ["k"])
    ranked = top_rows(
        best_per_k, len(CANDIDATE_K_VALUES), [desc("train_f1"), "k"], "place"
    )
    return ranked.selectExpr(*best_per_k.columns, "place = 1 AS is_best")


def calibrate_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply an isotonic mapping of ``current`` run scores to outlier probability."""
    tables = Tables(spark, tables_dir)
    model_dir = f"{output_dir or new_folder(spark, 'output')}/calibration"
    scores = materialize(tables.scores("current").filter("NOT isnan(score)"))
    calibration = fit_isotonic(
        join_within_groups(scores, latest_labels(tables.read("point_reviews")), ["id"])
    )
    calibration.write.mode("overwrite").parquet(model_dir)
    calibrated = apply_isotonic(
        scores, spark.read.schema(calibration.schema).parquet(model_dir)
    )
    return calibrated.withColumnRenamed("id", "point_id")


def learn_outlier_classifier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Train and save a classifier on neighbourhood features, and score every point with it."""
    tables = Tables(spark, tables_dir)
    model_dir = f"{output_dir or new_folder(spark, 'output')}/classifier"
    scores = local_outlier_factor(tables.bare_points(), k, eps=SMOOTHING)
    scores = materialize(scores.selectExpr("*", _IS_TEST))
    labels = latest_labels(tables.read("point_reviews"))
    model = train_classifier(
        join_within_groups(scores.filter("NOT is_test"), labels, ["id"])
    )
    model.write().overwrite().save(model_dir)
    predictions = classify(scores, LogisticRegressionModel.load(model_dir))
    return predictions.selectExpr("id AS point_id", "is_test", "probability")


def spread_review_labels(
    spark: SparkSession, tables_dir: str, k: int = 5, n_steps: int = 10
) -> DataFrame:
    """Propagate review labels over the k-NN graph to find points similar to confirmed outliers."""
    tables = Tables(spark, tables_dir)
    neighbors = neighbor_lists(tables.bare_points(), k)
    labels = latest_labels(tables.read("point_reviews"))
    seeds = labels.selectExpr("id", "double(label) AS fixed_value")
    propagated = propagate_values(
        join_within_groups(neighbors, seeds, ["id"], how="left"), n_steps
    )
    return propagated.selectExpr(
        "id AS point_id", "is_fixed AS is_labelled", "value AS suspicion"
    )


_LABELLED = f"""(
    SELECT k, round(lof, 9) AS score, label, id % 5 = 0 AS is_test
    FROM ({SWEPT_SCORES_SQL}) JOIN {sql.LABELS} USING (id) WHERE lof IS NOT NULL)"""

EVALUATE_AGAINST_REVIEWS_SQL = f"""
WITH labelled AS MATERIALIZED {_LABELLED},
pairs AS (
    SELECT k, avg((sign(t.score - f.score) + 1) / 2) AS roc_auc
    FROM labelled t JOIN labelled f USING (k) WHERE t.label AND NOT f.label GROUP BY k)
SELECT k, count(label) AS n_labelled, roc_auc,
    avg(label::INT) FILTER (score > 1.5) AS flag_precision,
    avg((score > 1.5)::INT) FILTER (label) AS flag_recall
FROM (SELECT unnest({list(DEFAULT_K_VALUES)}) AS k) LEFT JOIN labelled USING (k) LEFT JOIN pairs USING (k)
GROUP BY ALL"""

TUNE_K_AND_THRESHOLD_SQL = f"""
WITH labelled AS MATERIALIZED (FROM {_LABELLED} WHERE k IN {CANDIDATE_K_VALUES}),
trials AS (
    SELECT k, threshold, is_test, 2 * (score >= threshold AND label)::INT AS hits,
        (score >= threshold)::INT + label::INT AS tries
    FROM (SELECT DISTINCT k, score AS threshold FROM labelled WHERE NOT is_test)
    JOIN labelled USING (k)),
best AS (
    SELECT k, threshold,
        sum(hits) FILTER (NOT is_test) / sum(tries) FILTER (NOT is_test) AS train_f1,
        coalesce(sum(hits) FILTER (is_test) / nullif(sum(tries) FILTER (is_test), 0), 0) AS test_f1
    FROM trials GROUP BY k, threshold
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY train_f1 DESC, threshold DESC) = 1)
SELECT *, row_number() OVER (ORDER BY train_f1 DESC, k) = 1 AS is_best FROM best"""

SPREAD_REVIEW_LABELS_SQL = f"""
WITH RECURSIVE graph AS MATERIALIZED (
    SELECT id, label, coalesce(neighbor_id, id) AS neighbor_id
    FROM {sql.POINTS} LEFT JOIN {sql.LABELS} USING (id)
    LEFT JOIN {sql.edges(sql.POINTS, 5)} USING (id)),
spread AS (
    SELECT DISTINCT 0 AS step, id, label, coalesce(label::DOUBLE, 0) AS value FROM graph
    UNION ALL
    SELECT step + 1, g.id, g.label, coalesce(g.label::DOUBLE, avg(value))
    FROM graph g JOIN spread s ON s.id = g.neighbor_id WHERE step < 10 GROUP BY step, g.id, g.label)
SELECT id AS point_id, label IS NOT NULL AS is_labelled, value AS suspicion
FROM spread WHERE step = 10"""
