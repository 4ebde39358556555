"""Compare scores with labels and with other scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, when

from straypoint.functions.numbers import exceeds_threshold, is_finite
from straypoint.plans.joins import join_within_groups
from straypoint.plans.ordering import with_running_sums


def latest_labels(reviews: DataFrame) -> DataFrame:
    """Return ``id`` and ``label`` from each point's latest review, ignoring undecided ones."""
    return (
        reviews.filter("is_outlier IS NOT NULL")
        .groupBy(col("point_id").alias("id"))
        .agg(max_by("is_outlier", "review_id").alias("label"))
    )


def ranking_quality(
    labelled: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC, precision and recall of ``score`` against the boolean ``label``.

    ``roc_auc`` is the exact fraction of (positive, negative) pairs in which the positive scores
    higher, with ties counting half; it uses running counts, so no pairs are generated. Precision
    and recall are for flagging scores above ``threshold``. A zero denominator gives null.
    """
    counts = labelled.groupBy(*by, "score").agg(
        expr("count_if(label) AS n_true"), expr("count_if(NOT label) AS n_false")
    )
    u_statistic = "sum(n_true * (false_so_far - n_false / 2))"
    true_positives = f"sum(if(score > {threshold}, n_true, 0))"
    flagged = f"sum(if(score > {threshold}, n_true + n_false, 0))"
    return (
        with_running_sums(counts, ["score"], {"false_so_far": "n_false"}, by)
        .groupBy(*by)
        .agg(
            expr("sum(n_true + n_false) AS n_labelled"),
            expr(
                f"try_divide({u_statistic}, double(sum(n_true)) * sum(n_false)) AS roc_auc"
            ),
            expr(f"try_divide({true_positives}, {flagged}) AS flag_precision"),
            expr(f"try_divide({true_positives}, sum(n_true)) AS flag_recall"),
        )
    )


def best_threshold(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the training score that maximizes F1 as a threshold; ties go to the highest score.

    ``labelled`` has ``score``, ``label`` and ``is_test``. Scores at or above the threshold are
    flagged. One pass in descending order gives ``train_f1`` and ``test_f1`` for every candidate.
    """
    counts = labelled.groupBy(*by, "score").agg(
        expr("count_if(NOT is_test) AS n_train"),
        expr("count_if(NOT is_test AND label) AS true_train"),
        expr("count_if(is_test) AS n_test"),
        expr("count_if(is_test AND label) AS true_test"),
    )
    splits = "train", "test"
    sums = {f"flagged_{s}": f"n_{s}" for s in splits} | {
        f"hits_{s}": f"true_{s}" for s in splits
    }
    f1 = [
        f"nvl(try_divide(2 * hits_{s}, flagged_{s} + total_true_{s}), 0) {s}_f1"
        for s in splits
    ]
    return (
        with_running_sums(counts, [desc("score")], sums, by)
        .filter("n_train > 0")
        .selectExpr("*", *f1)
        .groupBy(*by)
        .agg(expr("max(struct(train_f1, score AS threshold, test_f1)) AS best"))
        .select(*by, "best.threshold", "best.train_f1", "best.test_f1")
    )


def compare_scores(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Reconcile two tables of ``id, score`` and return a single summary row.

    Differences and correlation are over ids with two finite scores. ``n_flags_differ`` counts
    ids that reach ``threshold`` on exactly one side.
    """
    left = left.selectExpr("id", "score AS a")
    right = right.selectExpr("id", "score AS b")
    joined = join_within_groups(left, right, ["id"], how="full")
    finite = is_finite("a") & is_finite("b")
    flag_a, flag_b = (
        exceeds_threshold(side, threshold, inclusive=True) for side in "ab"
    )
    flags_differ = flag_a != flag_b
    correlation = "try_divide(covar_pop(fa, fb), stddev_pop(fa) * stddev_pop(fb))"
    return joined.withColumns(
        {
            "fa": when(finite, col("a")),
            "fb": when(finite, col("b")),
            "differ": flags_differ,
        }
    ).selectExpr(
        "count(a, b) AS n_both",
        "count_if(b IS NULL) AS n_only_left",
        "count_if(a IS NULL) AS n_only_right",
        "count(fa) AS n_finite",
        "max(abs(fa - fb)) AS max_abs_diff",
        f"if(min(fa) < max(fa) AND min(fb) < max(fb), {correlation}, NULL) AS correlation",
        "count_if(differ AND a IS NOT NULL AND b IS NOT NULL) AS n_flags_differ",
    )


def verify_scores(
    computed: DataFrame, exported: DataFrame, tolerance: float
) -> DataFrame:
    """Check exported ``score`` values against computed ``lof`` values for each id.

    ``status`` is ``missing`` without a score, ``unexpected`` without a point, ``match`` within
    the relative ``tolerance`` or if both are NaN or both Infinity, and ``differs`` otherwise.
    """
    points = computed.selectExpr("id", "lof", "true AS is_point")
    is_close = is_finite("lof") & (
        F.abs(col("score") - col("lof")) <= tolerance * col("lof")
    )
    status = (
        when(col("score").isNull(), "missing")
        .when(col("is_point").isNull(), "unexpected")
        .when(is_close | (col("score") == col("lof")), "match")
        .otherwise("differs")
    )
    joined = join_within_groups(
        points, exported.select("id", "score"), ["id"], how="full"
    )
    return joined.select("id", "lof", "score", status.alias("status"))
