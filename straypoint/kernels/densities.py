"""Compute the density stages within one tile and identify the values other cells cannot change."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from straypoint.kernels.ball_shares import SearchBudget
from straypoint.kernels.nearest import NeighborLists

STAGES = ("k_distance", "lrd", "neighbor_lrd")
# In more dimensions a search ball overlaps so many cells that the nearest one is a poor estimate.
MAX_DIMS = 12


@dataclass(frozen=True)
class Tolerance:
    """Limits for accepting a cell-local value that other cells could change. Exact by default.

    Attributes:
        uncovered: the fraction of a search ball's volume that may be left unsearched.
        up_to_lof: points with a higher LOF within their own cell are searched exactly.
    """

    uncovered: float = 0.0
    up_to_lof: float = np.inf

    def __post_init__(self):
        if not 0 <= self.uncovered < 0.5:
            raise ValueError(
                f"uncovered must be at least 0 and below 0.5, not {self.uncovered}"
            )

    def allowance(
        self, neighbors: NeighborLists, dims: int, eps: float
    ) -> SearchBudget:
        """Return the fraction each point may leave unsearched, based on its tile-local neighbours.

        The intrinsic dimension is estimated from the growth rate of the neighbour distances
        (Levina and Bickel, NIPS 2004).
        """
        if not self.uncovered or not neighbors.counts[0]:
            return SearchBudget(np.zeros(len(neighbors.counts)), 1.0)
        _, lrd, neighbor_lrd = _compute_stages(neighbors, eps)
        distances = neighbors.distances.reshape(len(neighbors.counts), -1).T
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            is_inlier = neighbor_lrd / lrd <= self.up_to_lof
            log_ratio_sums = np.nan_to_num(
                np.log(distances[-1] / distances).sum(axis=0), nan=np.inf
            )
            intrinsic_dims = np.nan_to_num(
                (len(distances) - 2) / np.median(log_ratio_sums)
            )
        return SearchBudget(
            self.uncovered * is_inlier, np.clip(intrinsic_dims, 1, dims)
        )


def compute_resolved_densities(
    neighbors: NeighborLists,
    exposure: np.ndarray,
    dims: int,
    eps: float,
    tolerance: Tolerance,
) -> dict[str, np.ndarray]:
    """Compute the ``STAGES``, with NaN where a value's search balls overlap other cells too much.

    A k-distance depends on the point's own search ball. Each later stage depends on the previous
    stage, both at the point itself and averaged over its neighbours.
    """
    k = neighbors.counts[0]
    if k == 0:
        return dict.fromkeys(STAGES, np.full(len(exposure), np.nan))
    fractions, intrinsic_dims = tolerance.allowance(neighbors, dims, eps)
    # In d dimensions, a cap whose height is a fraction e of the radius holds about
    # e^((d + 1) / 2) / 2 of the ball's volume.
    max_exposure = (2 * fractions) ** (2 / (min(intrinsic_dims, MAX_DIMS) + 1))
    exposures = [exposure]
    for _ in STAGES[1:]:
        index_batches = (
            batch.positions.reshape(-1, k) for _, batch in neighbors.parts()
        )
        neighbor_exposure = np.concatenate(
            [exposures[-1].take(idx).mean(axis=1) for idx in index_batches]
        )
        exposures.append(np.maximum(exposures[-1], neighbor_exposure))
    stages = zip(STAGES, _compute_stages(neighbors, eps), exposures)
    return {
        name: np.where(stage_exposure > max_exposure, np.nan, value)
        for name, value, stage_exposure in stages
    }


def _compute_stages(neighbors: NeighborLists, eps: float) -> tuple[np.ndarray, ...]:
    """Compute the ``STAGES``, summing nearest neighbour first so that rounding matches Spark's."""
    k = neighbors.counts[0]
    neighbor_idx = neighbors.positions.reshape(-1, k).T
    distances = neighbors.distances.reshape(-1, k).T

    def compute_neighbor_mean(values: np.ndarray) -> np.ndarray:
        return sum(values[idx] for idx in neighbor_idx) / k

    k_distance = distances.max(axis=0)
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        reach_dist_sum = sum(
            np.maximum(dist, k_distance[idx])
            for idx, dist in zip(neighbor_idx, distances)
        )
        lrd = 1 / (eps + reach_dist_sum / k)
        return k_distance, lrd, compute_neighbor_mean(lrd)
