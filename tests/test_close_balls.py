"""Tests for candidate selection of nearby summaries, checked against brute force."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from straypoint.kernels.selection import least, smallest_sorted
from tests.frames import values


@pytest.mark.parametrize("width", [3, 21, 65, 131, 1000])
@pytest.mark.parametrize("scale", [1e-170, 1.0, 1e130])
def test_top_k_with_rounded_keys_matches_double_precision(width, scale):
    samples = np.random.default_rng(width).random((40, width))
    rows = scale * np.vstack([samples, samples.round(1), 1 + 1e-12 * samples])
    k = min(20, width)
    expected = np.sort(np.argpartition(rows, k - 1)[:, :k])
    assert_array_equal(least(rows, 20), expected)
    order = np.take_along_axis(rows, expected, 1).argsort(kind="stable")
    assert_array_equal(
        smallest_sorted(rows, 20), np.take_along_axis(expected, order, 1)
    )
