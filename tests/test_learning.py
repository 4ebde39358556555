import shutil

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from straypoint.jobs import embeddings, sql, verdicts
from straypoint.operators.learning import (
    apply_isotonic,
    classify,
    fit_isotonic,
    train_classifier,
)
from straypoint.operators.lof import SMOOTHING, local_outlier_factor
from straypoint.operators.modes import score_by_mode
from straypoint.sources.tables import Tables
from tests import brute_force
from tests.comparing import run_sql
from tests.frames import create_points_df, values


def check_calibration(spark, tables_dir):
    """Assert that calibrated probabilities match exact isotonic regression.

    The least-squares fit at a score is the max-min of the mean labels over ranges containing it.
    """
    query = f"""SELECT id, score, label::DOUBLE AS label FROM {sql.run_scores("current")}
        LEFT JOIN {sql.LABELS} USING (id) WHERE NOT isnan(score) ORDER BY id"""
    scored = run_sql(tables_dir, query).to_pandas()
    label_stats = scored.dropna().groupby("score").label.agg(["sum", "count"])
    sums, counts = (np.append(0, label_stats[name].cumsum()) for name in label_stats)
    fitted = [
        ((sums[n:] - sums[:n, None]) / (counts[n:] - counts[:n, None]))
        .min(axis=1)
        .max()
        for n in range(1, len(sums))
    ]
    step_indices = np.maximum(
        np.searchsorted(label_stats.index, scored.score, side="right") - 1, 0
    )
    calibrated = verdicts.calibrate_scores(spark, tables_dir)
    assert_allclose(
        values(calibrated, "probability", "point_id"), np.array(fitted)[step_indices]
    )


def test_calibration_matches_exact_isotonic_fit(spark, odd_tables):
    check_calibration(spark, odd_tables)


def test_calibration_across_blocks_matches_exact_isotonic_fit(
    spark, sample_tables, tiny_limits
):
    check_calibration(spark, sample_tables)


def test_calibration_without_labels_returns_nulls(spark):
    scores = spark.range(2).selectExpr("id", "double(id) AS score", "true AS label")
    assert (
        values(apply_isotonic(scores, fit_isotonic(scores.limit(0))), "probability")
        == [None] * 2
    )


def test_classifier_held_out_auc_is_comparable_to_lof(spark, sample_tables):
    predictions = verdicts.learn_outlier_classifier(spark, sample_tables).toPandas()
    scores = local_outlier_factor(
        Tables(spark, sample_tables).points(), 20, eps=SMOOTHING
    )
    labeled = (
        run_sql(sample_tables, f"FROM {sql.LABELS}")
        .to_pandas()
        .merge(scores.toPandas())
    )
    held_out = labeled.merge(
        predictions[predictions.is_test], left_on="id", right_on="point_id"
    )
    assert predictions.probability.between(0, 1).all()
    baseline_auc = brute_force.roc_auc(held_out.lof, held_out.label)
    assert (
        brute_force.roc_auc(held_out.probability, held_out.label) >= baseline_auc - 0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_tables, tmp_path):
    shutil.copy(f"{odd_tables}/points.parquet", tmp_path)
    reviews = pd.read_parquet(f"{odd_tables}/point_reviews.parquet")
    reviews.loc[reviews.point_id % 5 == 0, "is_outlier"] = True
    reviews.to_parquet(tmp_path / "point_reviews.parquet")
    original_probs, relabeled_probs = (
        values(
            verdicts.learn_outlier_classifier(spark, tables_dir),
            "probability",
            "point_id",
        )
        for tables_dir in (odd_tables, str(tmp_path))
    )
    assert original_probs == relabeled_probs


def test_probability_increases_with_score_without_labels(spark):
    scores = spark.range(1, 4).selectExpr(
        "id", "double(id) lof", "1d k_distance", "1d lrd"
    )
    model = train_classifier(scores.selectExpr("*", "true AS label").limit(0))
    low, middle, high = values(classify(scores, model), "probability")
    assert 0 < low < middle < high < 1


def test_finds_modes_missing_from_initial_sample(spark, tiny_limits):
    points = create_points_df(spark, [0.1] * 400 + [5, 9]).selectExpr(
        "*", "1 AS feed_id"
    )
    scores, _ = score_by_mode(points, ["feed_id"])
    assert values(scores, "cluster_no") == [0] * 400 + [1, 2]
    assert set(values(scores, "score")) == {None}
