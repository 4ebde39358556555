"""Feature vectors as ``array<double>`` columns, and distances between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_union,
    col,
    concat,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, NumericType

from straypoint.functions.numbers import column


def assemble_features(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> Column:
    """Assemble a feature vector from the ``include`` columns, skipping those in ``exclude``.

    ``include`` defaults to all numeric columns. Included columns can be numbers, arrays of numbers
    or MLlib vectors.
    """
    if include is None:
        include = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    feature_arrays = []
    for name in (name for name in include if name not in exclude):
        data_type = df.schema[name].dataType
        if isinstance(data_type, VectorUDT):
            feature_arrays.append(vector_to_array(col(name)))
        else:
            values = col(name) if isinstance(data_type, ArrayType) else array(name)
            feature_arrays.append(values.cast("array<double>"))
    if not feature_arrays:
        raise ValueError("no feature columns are left")
    return concat(*feature_arrays)


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite values. Never returns null."""
    # Three scans are far cheaper than arrays_overlap, which builds a hash set for every row.
    has_nan, has_inf, has_neg_inf = (
        array_contains(vector, float(x)) for x in ("nan", "inf", "-inf")
    )
    return (has_nan | has_inf | has_neg_inf).eqNullSafe(False)


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty or contains a null."""
    return try_divide(_sum(column(values)), size(values))


def dot(a: Column | str, b: Column | str) -> Column:
    return _sum(zip_with(a, b, lambda x, y: x * y))


def difference(a: Column | str, b: Column | str) -> Column:
    return zip_with(a, b, lambda x, y: x - y)


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance. Like all vector distances, it is null if lengths differ."""
    return sqrt(_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def manhattan_distance(a: Column | str, b: Column | str) -> Column:
    return _sum(zip_with(a, b, lambda x, y: F.abs(x - y)))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """Return the cosine distance, or null if either vector is all zeros."""
    return 1 - try_divide(dot(a, b), sqrt(dot(a, a)) * sqrt(dot(b, b)))


def jaccard_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Jaccard distance between two arrays treated as sets, or 0 if both are empty."""
    union_size = size(array_union(a, b))
    return when(union_size == 0, 0.0).otherwise(
        1 - size(array_intersect(a, b)) / union_size
    )


def unit_vector(vector: Column | str) -> Column:
    """L2-normalize a vector. A zero vector produces an array of nulls."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_sq: transform(column(vector), lambda x: try_divide(x, sqrt(sum_sq))),
    )
