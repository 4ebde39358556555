import datetime
import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit

from straypoint.functions import vectors
from straypoint.functions.numbers import ratio, round_significant
from straypoint.jobs.scoring import attach_lof
from tests.frames import values


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_distances(spark):
    a = lit([3.0, 0.0])
    b = lit([0.0, 4.0])
    longer = lit([1.0, 1.0, 1.0])
    metrics = (
        vectors.euclidean_distance,
        vectors.manhattan_distance,
        vectors.cosine_distance,
    )
    assert evaluate(spark, *(metric(a, b) for metric in metrics)) == [5, 7, 1]
    assert evaluate(spark, *(metric(a, longer) for metric in metrics)) == [None] * 3


def test_jaccard_distance(spark):
    def to_tag_array(text):
        return lit(list(text)).cast("array<string>")

    pairs = ("aab", "bc"), ("a", "b"), ("", "")
    distances = evaluate(
        spark,
        *(vectors.jaccard_distance(to_tag_array(a), to_tag_array(b)) for a, b in pairs)
    )
    assert distances == pytest.approx([2 / 3, 1, 0])


def test_division_by_zero_follows_floating_point_semantics(spark):
    pairs = (1.0, 0.0), (0.0, 0.0), (math.inf, math.inf), (1.0, 4.0)
    quotients = evaluate(spark, *(ratio(lit(a), lit(b)) for a, b in pairs))
    assert quotients == pytest.approx([math.inf, math.nan, math.nan, 0.25], nan_ok=True)


def test_rounding_to_significant_digits(spark):
    numbers = lit(1.23456e-20), lit(98765.0), lit(None).cast("double")
    assert evaluate(spark, *(round_significant(n, 3) for n in numbers)) == [
        1.23e-20,
        98800,
        None,
    ]


def test_assembles_features_from_numeric_array_and_vector_columns(spark):
    df = spark.createDataFrame([(1, "a", 2.5, [3, 4], Vectors.dense(5))], list("ktnav"))
    included_features = vectors.assemble_features(df, include=["v", "a", "k"])
    remaining_features = vectors.assemble_features(df, exclude=["k"])
    assert list(df.select(included_features, remaining_features).first()) == [
        [5, 3, 4, 1],
        [2.5],
    ]
    with pytest.raises(ValueError, match="no feature"):
        vectors.assemble_features(df, exclude=["k", "n"])


def test_attach_lof_ignores_excluded_columns(spark):
    rows = [(n, "text", n * n, x) for n, x in enumerate([0.0, 1.0, 3.0, None])]
    df = spark.createDataFrame(rows, "key int, note string, other int, x double")
    scored_df = attach_lof(df, "key", exclude=["other"], k=2)
    assert scored_df.dtypes == [*df.dtypes, ("lof", "double")]
    assert values(scored_df, "lof", "key") == pytest.approx(
        [11 / 12, 6 / 5, 11 / 12, None]
    )
