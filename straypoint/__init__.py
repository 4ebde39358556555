"""Local outlier detection for large tables, on Spark."""

import sys

from pyspark import cloudpickle

from straypoint.functions.vectors import (
    assemble_features,
    cosine_distance,
    euclidean_distance,
    jaccard_distance,
    manhattan_distance,
)
from straypoint.operators.angles import abod
from straypoint.operators.approximate import estimate_lof_by_descent
from straypoint.operators.coverage import estimate_lof
from straypoint.operators.decisions import flag_contamination, is_outlier, rank_and_flag
from straypoint.operators.isolation import IsolationForest
from straypoint.operators.jaccard import jaccard_lof, jaccard_neighbors
from straypoint.operators.locations import lof_by_location, lof_with_ties, weighted_lof
from straypoint.operators.lof import (
    SMOOTHING,
    attach_lof,
    local_outlier_factor,
    lof_sweep,
)
from straypoint.operators.neighbors import (
    distances_to,
    knn_join,
    neighbor_lists,
    reverse_lists,
    to_edges,
)
from straypoint.operators.novelty import NoveltyModel
from straypoint.operators.profiles import all_distances, distance_profiles
from straypoint.operators.regions import density_clusters
from straypoint.operators.repair import repair_gaps
from straypoint.operators.surroundings import inspect_surroundings
from straypoint.session import get_session
from straypoint.sources.point_files import read_points, write_points

__all__ = [
    "SMOOTHING",
    "IsolationForest",
    "NoveltyModel",
    "abod",
    "all_distances",
    "assemble_features",
    "attach_lof",
    "cosine_distance",
    "density_clusters",
    "distance_profiles",
    "distances_to",
    "estimate_lof",
    "estimate_lof_by_descent",
    "euclidean_distance",
    "flag_contamination",
    "get_session",
    "inspect_surroundings",
    "is_outlier",
    "jaccard_distance",
    "jaccard_lof",
    "jaccard_neighbors",
    "knn_join",
    "local_outlier_factor",
    "lof_by_location",
    "lof_sweep",
    "lof_with_ties",
    "manhattan_distance",
    "neighbor_lists",
    "rank_and_flag",
    "read_points",
    "repair_gaps",
    "reverse_lists",
    "to_edges",
    "weighted_lof",
    "write_points",
]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
