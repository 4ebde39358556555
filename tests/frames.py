"""Helpers for creating and collecting small test DataFrames."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def create_points_df(spark: SparkSession, positions) -> DataFrame:
    """Create a points DataFrame with IDs starting at 0. Scalars are treated as 1D points."""
    rows = [
        (i, np.atleast_1d(position).astype(float).tolist())
        for i, position in enumerate(positions)
    ]
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def values(df: DataFrame, column: str, sort_key: str = "id") -> list:
    """Collect a column into a list, ordered by ``sort_key``."""
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def generate_skewed_positions(seed: int = 0) -> np.ndarray:
    """Generate duplicates (a third of all points), a grid, two Gaussian clusters and an outlier."""
    rng = np.random.default_rng(seed)
    parts = [
        np.full((100, 2), 3.0),
        rng.integers(0, 9, (80, 2)),
        rng.normal(30, 0.1, (60, 2)),
        rng.normal(20, 25, (59, 2)),
        [[1e7, -1e7]],
    ]
    return rng.permutation(np.vstack(parts))
