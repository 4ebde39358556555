"""Supervised models trained on labels from human reviews."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, desc, exp, lit

from straypoint.functions.numbers import SCORE_DECIMALS
from straypoint.kernels.columns import with_columns
from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.ordering import with_position, with_running_sums
from straypoint.plans.scratch import materialize, materialize_with_metrics

BLOCKS_MERGED_AT_ONCE = 16
LOG_LOF_RANGE = -1.0, 3.0
LOG_DISTANCE_RANGE = -10.0, 20.0


def fit_isotonic(labelled: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function of ``score`` to the boolean ``label``.

    Returns one row per step: its minimum ``score`` and its ``probability``. Adjacent violators are
    pooled in parallel within blocks of consecutive scores, then neighbouring blocks are merged and
    pooled repeatedly. More data never undoes pooling, so the result is the exact least-squares fit.
    """
    block_rows = Limits.of(labelled.sparkSession).cell_rows
    counts = labelled.groupBy("score").agg(
        F.expr("count_if(label) n_true"), F.expr("count(*) n")
    )
    steps = with_position(counts, ["score"]).selectExpr(
        f"position div {block_rows} AS block", "score", "n_true", "n"
    )
    while True:
        pooled = steps.groupBy("block").applyInArrow(_pool_violators, steps.schema)
        steps, metrics = materialize_with_metrics(pooled, last_block=F.max("block"))
        if not metrics["last_block"]:
            return steps.selectExpr("score", "n_true / n AS probability")
        steps = steps.withColumn("block", F.expr(f"block div {BLOCKS_MERGED_AT_ONCE}"))


def _pool_violators(block: pa.Table) -> pa.Table:
    """Pool adjacent violators, all runs at once, until the positive rate is strictly increasing."""
    block = block.sort_by("score")
    first_idx = np.arange(len(block))
    n_true = block["n_true"].to_numpy()
    n = block["n"].to_numpy()
    while not (is_increasing := np.diff(n_true / n, prepend=-1) > 0).all():
        run_starts = np.flatnonzero(is_increasing)
        first_idx = first_idx[run_starts]
        n_true = np.add.reduceat(n_true, run_starts)
        n = np.add.reduceat(n, run_starts)
    return with_columns(block.take(first_idx), ["block", "score"], n_true=n_true, n=n)


def apply_isotonic(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``probability`` of the last step at or below each ``score``, or of the first step."""
    spark = scores.sparkSession
    n_steps = steps.count()
    if n_steps == 0:
        return scores.withColumn("probability", lit(None).cast("double"))
    if 16 * n_steps <= Limits.of(spark).broadcast_bytes:
        steps_bc = spark.sparkContext.broadcast(steps.toArrow().sort_by("score"))

        @arrow_udf("double")
        def lookup_probability(score: pa.Array) -> pa.Array:
            insert_idx = np.searchsorted(steps_bc.value["score"], score, side="right")
            return (
                steps_bc.value["probability"]
                .take(np.maximum(insert_idx - 1, 0))
                .combine_chunks()
            )

        return scores.withColumn("probability", lookup_probability("score"))

    merged = scores.withColumn("is_step", lit(0)).unionByName(
        steps.selectExpr("score", "1 AS is_step"), allowMissingColumns=True
    )
    binned_scores = (
        with_running_sums(
            merged, ["score", desc("is_step"), "id"], {"passed": "is_step"}
        )
        .filter("is_step = 0")
        .select(*scores.columns, F.expr("greatest(passed - 1, 0) AS position"))
    )
    indexed_steps = with_position(steps, ["score"]).select("position", "probability")
    return lookup_join(
        binned_scores, indexed_steps, ["position"], table_rows=n_steps
    ).drop("position")


def _neighborhood_measures() -> list[Column]:
    """Return logs of ``lof``, ``k_distance`` and ``1 / lrd``, clipped so duplicates cannot dominate."""

    def clipped_log(expr: str, low: float, high: float) -> Column:
        return F.expr(
            f"least(greatest(ln(coalesce({expr}, 1) + 1e-300), {low}d), {high}d)"
        )

    return [
        clipped_log("lof", *LOG_LOF_RANGE),
        clipped_log("k_distance", *LOG_DISTANCE_RANGE),
        clipped_log("try_divide(1, lrd)", *LOG_DISTANCE_RANGE),
    ]


def train_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of the boolean ``label`` on a point's scores.

    Two low-weight pseudo-observations encode the prior that a high outlier factor means an outlier.
    They keep the model well defined and sensible when labels are scarce, single-class or absent.
    """
    prior = labelled.sparkSession.sql(
        "VALUES (1d, 1d, 1d, 0d, 0.5d), (3d, 1d, 1d, 1d, 0.5d)"
        " AS prior(lof, k_distance, lrd, label, weight)"
    )
    examples = labelled.selectExpr(
        "lof", "k_distance", "lrd", "double(label)", "1d AS weight"
    )
    features = array_to_vector(array(*_neighborhood_measures())).alias("measures")
    training_data = examples.unionByName(prior).select(features, "label", "weight")
    estimator = LogisticRegression(
        featuresCol="measures", weightCol="weight", regParam=1e-3
    )
    return estimator.fit(materialize(training_data))


def classify(scores: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the ``probability`` that each scored point is an outlier."""
    terms = zip(_neighborhood_measures(), model.coefficients.toArray().tolist())
    margin = sum((feature * weight for feature, weight in terms), lit(model.intercept))
    return scores.withColumn(
        "probability", F.round(1 / (1 + exp(-margin)), SCORE_DECIMALS)
    )
