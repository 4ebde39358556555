"""Angle-based outlier detection over nearest neighbours (Kriegel, Schubert and Zimek, KDD 2008).

A point inside a cluster has neighbours in all directions, while an outlier's neighbours all lie
on one side. Its angle variance is therefore small, so a *low* score indicates an outlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from straypoint.kernels.columns import flatten_list_column, vectors
from straypoint.operators.lof import local_outlier_factor
from straypoint.operators.neighbors import neighbor_lists

VALUES_PER_STEP = 1 << 15


def abod(points: DataFrame, k: int, with_lof: bool = False) -> DataFrame:
    """Compute ABOD scores, replacing ``features`` with ``n_pairs`` and ``abod``.

    For each pair of the ``k`` neighbours at non-zero offsets u and v, the value is
    ``dot(u, v) / (|u|^2 |v|^2)`` and the weight is ``1 / (|u| |v|)``. The score is the weighted
    variance of the values, or null if there are no pairs. ``with_lof`` adds the density-based
    scores, reusing the same neighbour search.
    """

    @arrow_udf("n_pairs int, abod double")
    def compute_abod(position: pa.Array, neighbors: pa.Array) -> pa.Array:
        query_vectors, (values, _) = vectors(position), flatten_list_column(
            neighbors.flatten()
        )
        neighbor_vectors = values.reshape(
            len(position), len(values) // query_vectors.size, len(query_vectors)
        ).transpose(2, 0, 1)
        return _angle_variances(neighbor_vectors - query_vectors[:, :, None])

    points = points.withColumn("position", col("features"))
    if with_lof:
        lists = local_outlier_factor(points, k, keep_lists=True, fetch=["features"])
    else:
        lists = neighbor_lists(points, k, fetch=["features"])
    scored = lists.withColumn("angles", compute_abod("position", "neighbor_features"))
    temp_columns = (
        "angles",
        "position",
        "neighbor_ids",
        "distances",
        "neighbor_features",
    )
    return scored.select("*", "angles.*").drop(*temp_columns)


def _angle_variances(offsets: np.ndarray) -> pa.StructArray:
    """Compute pair counts and weighted angle variances from ``offsets[axis, point, neighbor]``.

    All neighbour lists within a point set have the same length.
    """
    first, second = np.triu_indices(offsets.shape[2], 1)
    n_chunks = 1 + offsets.shape[1] * len(first) // VALUES_PER_STEP
    counts, variances = [], []
    with np.errstate(all="ignore"):
        for chunk in np.array_split(offsets, n_chunks, axis=1):
            squared_norms = sum(axis * axis for axis in chunk)
            is_valid_pair = (squared_norms[:, first] > 0) & (
                squared_norms[:, second] > 0
            )
            scale = squared_norms[:, first] * squared_norms[:, second]
            value = sum(axis[:, first] * axis[:, second] for axis in chunk) / scale
            # Subtract the minimum so that equal values give a variance of exactly 0.
            min_value = value.min(
                axis=1, keepdims=True, where=is_valid_pair, initial=np.inf
            )
            value = np.where(is_valid_pair, value - min_value, 0.0)
            weight = np.where(is_valid_pair, 1 / np.sqrt(scale), 0.0)
            weight /= weight.sum(axis=1, keepdims=True)
            value -= (weight * value).sum(axis=1, keepdims=True)
            counts.append(is_valid_pair.sum(axis=1))
            variances.append((weight * value * value).sum(axis=1))
    n_pairs = np.concatenate(counts).astype(np.int32)
    scores = pa.array(np.concatenate(variances), mask=n_pairs == 0)
    return pa.StructArray.from_arrays([pa.array(n_pairs), scores], ["n_pairs", "abod"])
