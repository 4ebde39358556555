"""Impute missing values from the k nearest complete vectors (Troyanskaya et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, get, transform, when

from straypoint.functions.numbers import is_finite
from straypoint.functions.vectors import all_finite, mean
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule
from straypoint.operators.cells import CellIndex
from straypoint.operators.search import NeighborSearch, prepare_for_search


def partial_match_search(
    points: DataFrame, k: int, by: Sequence[str] = ()
) -> NeighborSearch:
    """Build a search over complete points for queries that may be NaN in any dimension.

    Results include the neighbours' features. Each point is indexed once. A query follows both
    branches of any split on a missing dimension, and distances to cell bounding boxes use only its
    observed dimensions. With s of d dimensions observed, it probes about c^(1 - s/d) of c cells,
    regardless of the number of missing-value patterns.
    """
    index = CellIndex(
        prepare_for_search(points.select(*by, "id", "features"), k), k, by
    )
    return NeighborSearch(
        index, NeighborRule(Metric(skips_gaps=True)), fetched=["features"]
    )


def repair_gaps(vectors: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the incomplete vectors, imputing each null, NaN or infinite value with the donor mean.

    Donors are the ``k`` nearest complete vectors in the group, compared on the observed dimensions;
    ties go to the lower id. Adds ``is_gap``, ``n_donors`` and ``nearest_id``. A vector with no
    observed values has no donors, and missing values become null when there are no donors.
    """
    df = vectors.select(
        *by, "id", col("features").cast("array<double>").alias("vector")
    )
    is_missing = transform("vector", lambda value: ~is_finite(value).eqNullSafe(True))
    incomplete = df.filter(~all_finite("vector")).withColumn("is_gap", is_missing)
    has_observed_value = array_contains("is_gap", False)
    masked_features = expr(
        "zip_with(vector, is_gap, (value, gap) -> if(gap, double('NaN'), value))"
    )
    search = partial_match_search(vectors.filter(all_finite("features")), k, by)
    queries = (
        incomplete.filter(has_observed_value)
        .withColumn("features", masked_features)
        .drop("is_gap")
    )
    neighbors = search.lists_for(queries, k).withColumn("is_gap", is_missing)

    def impute_value(value, position):
        donor_mean = mean(
            transform("neighbor_features", lambda values: values[position])
        )
        return when(col("is_gap")[position], donor_mean).otherwise(value)

    return neighbors.unionByName(
        incomplete.filter(~has_observed_value), allowMissingColumns=True
    ).select(
        *by,
        "id",
        transform("vector", impute_value).alias("features"),
        "is_gap",
        expr("nvl(array_size(neighbor_ids), 0) AS n_donors"),
        get("neighbor_ids", 0).alias("nearest_id"),
    )
