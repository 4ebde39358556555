"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jégou et al., ICASSP 2008).

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are more spherical than cubes, so for the same cell volume,
nearby vectors fall into different cells less often.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

from straypoint.llm.arrays import mix64

# Inputs and projections are rounded to multiples of this. All products and sums are then exact, so
# a vector hashes to the same cells in every batch and on every machine.
QUANTIZATION_STEP = 2.0**-16
# After projection, a pair at the threshold differs by this much per coordinate, in lattice units.
PAIR_SPREAD = 0.15
MAX_SCALE = 64.0
TRIAL_PAIRS = 512
TRIAL_TABLES = 16
TRIAL_DIMS = 64


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    use_integer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer_points, half_integer_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_sum_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_sum_rows] - rounded[odd_sum_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_sum_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_sum_rows)), max_error_dims]
    )
    return rounded


def _neighbor_offsets() -> np.ndarray:
    """Return the 240 shortest lattice vectors, which are the offsets to adjacent cells."""
    candidates = (
        itertools.product(values, repeat=8) for values in ((-1, 0, 1), (-0.5, 0.5))
    )
    points = np.array(list(itertools.chain(*candidates)))
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


NEIGHBOR_OFFSETS = _neighbor_offsets()


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that maps unit vectors of any dimension to lattice cells.

    Attributes:
        scale: standard deviation of the projections; larger values give smaller cells.
        blocks: number of lattice points, of eight projections each, combined into a cell key.
        tables: number of hash tables, each with independent projections.
        probes: number of neighbouring cells probed per vector in each table, nearest first.
    """

    scale: float
    blocks: int
    tables: int
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(cls, threshold: float, recall: float, n_vectors: int) -> LatticeHash:
        """Return a hasher tuned so that a pair at ``threshold`` collides with probability ``recall``.

        Closer pairs are more likely to collide. Each block makes random collisions about 25 times
        rarer, so the block count grows with the logarithm of ``n_vectors``, and additional tables
        compensate for the lost recall.
        """
        distance = math.sqrt(2 - 2 * threshold)
        scale = PAIR_SPREAD / max(distance, PAIR_SPREAD / MAX_SCALE)
        trial_hasher = cls(
            scale, max(2, math.ceil(math.log(n_vectors + 1, 25))), TRIAL_TABLES
        )
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, TRIAL_PAIRS, TRIAL_DIMS)
        )
        left = normalize_vectors(left)
        orthogonal = normalize_vectors(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        in_left_home, in_right_home = _home_cell_matches(
            trial_hasher.cells(left), trial_hasher.cells(right)
        )
        collision_prob = np.clip((in_left_home | in_right_home).mean(), 1e-3, 0.9)
        return replace(
            trial_hasher,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys per vector and table: the home cell first, then the probed cells."""
        n_vectors, dims = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dims])
        unit_vectors = _quantize(unit_vectors)
        keys = np.empty((n_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            projection = _quantize(rng.normal(0, self.scale, (dims, 8 * self.blocks)))
            shift = _quantize(rng.uniform(0, 2, 8 * self.blocks))
            multipliers = rng.integers(1 << 63, size=(self.blocks, 8))
            points = (unit_vectors @ projection + shift).reshape(-1, 8)
            nearest = nearest_e8(points)
            coordinates = (
                (2 * nearest).astype(np.int64).reshape(n_vectors, 8 * self.blocks)
            )
            keys[:, table, 0] = home_keys = (
                coordinates @ multipliers.ravel() + rng.integers(1 << 63)
            )

            # Keys are linear in the coordinates, so each neighbour's key is a fixed offset away.
            key_offsets = (
                multipliers @ (2 * NEIGHBOR_OFFSETS.T).astype(np.int64)
            ).ravel()
            probe_scores = ((points - nearest) @ NEIGHBOR_OFFSETS.T).reshape(
                n_vectors, len(key_offsets)
            )
            for probe in range(1, 1 + self.probes):
                best_neighbors = probe_scores.argmax(axis=1)
                probe_scores[np.arange(n_vectors), best_neighbors] = -np.inf
                keys[:, table, probe] = home_keys + key_offsets[best_neighbors]
        return mix64(keys.view(np.uint64)).view(np.int64)


def first_collision_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given the cell keys of vector pairs, return the smallest key on which each pair collides."""
    in_left_home, in_right_home = _home_cell_matches(left, right)
    sentinel = np.iinfo(np.int64).max
    keys = np.where(in_left_home, left[:, :, 0], sentinel), np.where(
        in_right_home, right[:, :, 0], sentinel
    )
    return np.minimum(*keys).min(axis=1)


def _home_cell_matches(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check per pair and table if ``right`` contains the home cell of ``left``, and vice versa."""
    return (right == left[:, :, :1]).any(axis=2), (left == right[:, :, :1]).any(axis=2)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors without overflow or underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP
