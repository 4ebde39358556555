"""Distances between dense vectors, and between vectors and bounding boxes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

METRIC_NAMES = ("euclidean", "manhattan", "cosine")
COSINE_DECIMALS = 12


@dataclass(frozen=True)
class Metric:
    """A distance that is monotonic in the *total*, the sum of squared or absolute per-axis offsets.

    ``cosine`` expects unit vectors, for which it equals half the squared Euclidean distance.
    With ``decimals``, neighbors are ranked by rounded distance so that floating-point noise
    cannot break a tie; the reported distances stay unrounded. With ``skips_gaps``, axes on
    which a query is NaN are ignored in distances to both points and boxes.

    Axes are always summed in order. Every step is then monotonic in floating point, which makes
    the distance to a box an exact bound for the distances to the points inside it.
    """

    name: str = "euclidean"
    decimals: int | None = None
    skips_gaps: bool = False

    def __post_init__(self):
        if self.name not in METRIC_NAMES:
            raise ValueError(f"metric must be one of {METRIC_NAMES}, not {self.name!r}")

    @property
    def is_squared(self) -> bool:
        return self.name != "manhattan"

    def total(self, offsets) -> np.ndarray:
        """Sum squared or absolute offsets, given as one array per axis. Overwrites the inputs."""
        term_fn = np.square if self.is_squared else np.abs
        terms = (term_fn(offset, out=offset) for offset in offsets)
        if self.skips_gaps:
            terms = (np.fmax(term, 0.0, out=term) for term in terms)
        total = next(terms)
        for term in terms:
            total += term
        return total

    def distance(self, total: np.ndarray) -> np.ndarray:
        if self.name == "cosine":
            return np.round(total / 2, COSINE_DECIMALS)
        return np.sqrt(total) if self.is_squared else total

    def key(self, distance: np.ndarray) -> np.ndarray:
        """Return the sort key used to rank neighbors."""
        return distance if self.decimals is None else np.round(distance, self.decimals)

    def total_limit(self, key: np.ndarray) -> np.ndarray:
        """Return an upper bound on the total of any pair whose sort key is at most ``key``."""
        distance = key if self.decimals is None else key + 10.0**-self.decimals
        if self.name == "cosine":
            return 2 * (distance + 10.0**-COSINE_DECIMALS)
        return (np.square(distance) if self.is_squared else distance) * (
            1 + 1e-14
        ) + 1e-300

    def gap(self, low, high, box_low, box_high) -> np.ndarray:
        """Return the minimum distance key between two boxes. For a point, pass ``low == high``."""
        offsets = np.maximum(np.maximum(box_low - high, low - box_high), 0.0)
        return self.key(self.distance(self.total(offsets)))

    def span(self, point, box_low, box_high) -> np.ndarray:
        """Return the maximum distance key between a point and any location in a box."""
        offsets = np.maximum(box_high - point, point - box_low)
        return self.key(self.distance(self.total(offsets)))
