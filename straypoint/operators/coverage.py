"""Approximate LOF that searches neighbouring cells only where it is likely to affect the result.

An exact score depends on other cells as soon as any search ball within three neighbour hops
intersects one. Here each point checks how much of its search ball its own cell covers. If it is
unlikely to have missed a neighbour, its neighbour list is final, and if the same holds for the
points around it, so is its score. Every other point searches the cells that overlap the rest of its
ball, except for the fraction it may leave unsearched; a likely outlier searches all of them. In
high dimensions most intersecting cells hold a negligible part of a ball, so the more cells there
are, the more searches are skipped. There is no cap on the search: where few cells can be skipped,
the estimate converges to the exact score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from straypoint.functions.numbers import round_to_single_precision
from straypoint.kernels.densities import Tolerance
from straypoint.operators.cells import CellIndex
from straypoint.operators.lof import DEFAULT_K, score_own_points
from straypoint.operators.search import NeighborSearch, prepare_for_search


def estimate_lof(
    points: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = (),
    *,
    eps: float = 0.0,
    uncovered: float = 0.04,
    up_to_lof: float = 1.25,
) -> DataFrame:
    """Replace each point's ``features`` with an estimate of its Euclidean ``lof``.

    Results are reproducible across clusters: the cells depend only on the data, and estimates are
    rounded to single precision, which masks differences in summation order.

    Args:
        uncovered: the fraction of a search ball's volume that may be left unsearched; 0 is exact.
        up_to_lof: a point that scores higher within its own cell always gets its exact neighbours,
            which keeps errors away from the thresholds used to flag outliers.
    """
    index = CellIndex(prepare_for_search(points, k), "k", by, portable=True)
    scores = score_own_points(
        NeighborSearch(index, tolerance=Tolerance(uncovered, up_to_lof)), eps
    )
    return scores.drop("k", "k_distance", "lrd").withColumn(
        "lof", round_to_single_precision("lof")
    )
