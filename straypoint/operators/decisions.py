"""Convert scores to ranks, flags and labels. NaN and null are never ranked or flagged."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when

from straypoint.functions.numbers import (
    column,
    round_score,
    exceeds_threshold,
    nan_to_null,
)
from straypoint.plans.joins import lookup_join
from straypoint.plans.ordering import exact_quantile, with_position
from straypoint.plans.scratch import materialize, materialize_counted

# Default score thresholds, and the top fraction of the ranking that a report flags.
AUTO_THRESHOLD = 1.5
MANUAL_THRESHOLD = 1.2
LISTING_THRESHOLD = 1.0
TOP_FRACTION = 0.005


def is_outlier(
    lof: Column | str = "lof", cutoff: Column | float = AUTO_THRESHOLD
) -> Column:
    """Return whether a computed score is strictly above the cutoff."""
    return exceeds_threshold(
        round_score(lof), round_score(cutoff) if isinstance(cutoff, Column) else cutoff
    )


def prediction(outlier: Column | str) -> Column:
    """Return the conventional estimator label: -1 for outliers and 1 otherwise."""
    return when(column(outlier), -1).otherwise(1)


def negative_outlier_factor(lof: Column | str = "lof") -> Column:
    """Return the negated score, for the convention where lower is more abnormal."""
    return (-column(lof)).alias("negative_outlier_factor")


def filter_outliers(
    scores: DataFrame, threshold: float = LISTING_THRESHOLD, score: str = "score"
) -> DataFrame:
    """Return the rows that score at least ``threshold``."""
    return scores.filter(exceeds_threshold(score, threshold, inclusive=True))


def flag_contamination(
    scores: DataFrame, contamination: float | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cutoff``, the ``1 - contamination`` quantile of ``lof``, and ``is_outlier``.

    ``contamination`` is a number or the name of a column with one value per group. Groups where it
    is null get ``AUTO_THRESHOLD`` as their cutoff.
    """
    if not isinstance(contamination, str) and not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )
    outlier_rate = (
        col(contamination) if isinstance(contamination, str) else lit(contamination)
    )
    scores = materialize(scores).withColumns(
        {"_share": 1 - outlier_rate, "_lof": nan_to_null("lof")}
    )
    quantiles = exact_quantile(
        scores.filter("_share IS NOT NULL"), "_lof", "_share", by
    )
    if by:
        scores = lookup_join(scores, quantiles, [], by, "left")
    else:
        scores = scores.withColumn(
            "quantile", lit(quantiles.first().quantile).cast("double")
        )
    cutoff = when(col("_share").isNull(), AUTO_THRESHOLD).otherwise(col("quantile"))
    return (
        scores.withColumn("cutoff", cutoff)
        .withColumn("is_outlier", is_outlier("lof", col("cutoff")))
        .drop("_share", "_lof", "quantile")
    )


def rank_and_flag(
    df: DataFrame, fraction: float = TOP_FRACTION, **scores: Column
) -> DataFrame:
    """Add ``<name>_rank`` and ``<name>_out`` for each named score, where higher is more anomalous.

    The flag is 1 if the dense rank is strictly below ``fraction`` times the number of rows.
    """
    df, n_rows = materialize_counted(
        df.withColumns({f"_{n}": s for n, s in scores.items()})
    )
    unpivoted = df.unpivot([], [f"_{name}" for name in scores], "name", "score")
    distinct_scores = unpivoted.filter(
        "NOT isnan(score) AND score IS NOT NULL"
    ).distinct()
    ranks = with_position(distinct_scores, [desc("score")], ["name"])
    rank_cutoff = lit(Decimal(str(fraction)) * n_rows)
    for name in scores:
        rank_lookup = ranks.filter(col("name") == f"_{name}").select(
            col("score").alias(f"_{name}"), (col("position") + 1).alias(f"{name}_rank")
        )
        df = (
            lookup_join(df, rank_lookup, [f"_{name}"], how="left", table_rows=n_rows)
            .withColumn(
                f"{name}_out", when(col(f"{name}_rank") < rank_cutoff, 1).otherwise(0)
            )
            .drop(f"_{name}")
        )
    return df
