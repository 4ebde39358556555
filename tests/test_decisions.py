from math import inf, nan

import pytest
from pyspark.sql.functions import col

from straypoint.operators.decisions import (
    filter_outliers,
    flag_contamination,
    is_outlier,
    rank_and_flag,
)
from tests.frames import values


def create_scores_df(spark, scores):
    return spark.createDataFrame(list(enumerate(scores)), "id bigint, lof double")


@pytest.fixture
def scores(spark):
    return create_scores_df(spark, [11 / 12, 1.2 + 1e-15, 11 / 12, 11 / 6, 9 / 2])


def test_filters_outliers_by_threshold(scores):
    assert sorted(row.id for row in filter_outliers(scores, score="lof").collect()) == [
        1,
        3,
        4,
    ]
    assert sorted(
        row.id for row in scores.filter(is_outlier(cutoff=1.2)).collect()
    ) == [3, 4]


@pytest.mark.parametrize(
    ("share", "cutoff", "n_flagged"), [(0.1, 3.433333, 1), (0.3, 1.706667, 2)]
)
def test_contamination_interpolates_the_cutoff(scores, share, cutoff, n_flagged):
    flagged_df = flag_contamination(scores, share)
    assert values(flagged_df, "cutoff") == pytest.approx([cutoff] * 5)
    assert (
        values(flagged_df, "is_outlier")
        == [False] * (5 - n_flagged) + [True] * n_flagged
    )


def test_contamination_out_of_range_raises(scores):
    with pytest.raises(ValueError, match="contamination"):
        flag_contamination(scores, 0.6)


def test_ranks_are_dense_and_skip_nan_and_null(spark, tiny_limits):
    scores_df = create_scores_df(spark, [2.0, nan, inf, None, 0.0, -0.0] + [1.0] * 94)
    ranked_df = rank_and_flag(scores_df, 0.03, high=col("lof"), low=-col("lof"))
    assert values(ranked_df, "high_rank") == [2, None, 1, None, 4, 4] + [3] * 94
    assert values(ranked_df, "high_out") == [1, 0, 1] + [0] * 97
    assert values(ranked_df, "low_rank") == [3, None, 4, None, 1, 1] + [2] * 94


def test_top_fraction_is_exclusive_despite_floating_point_error(spark):
    ranked_df = rank_and_flag(
        create_scores_df(spark, map(float, range(100))), 0.07, lof=col("lof")
    )
    assert sum(values(ranked_df, "lof_out")) == 6
