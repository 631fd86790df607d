"""Tests for split evaluation and histogram aggregation in each pass of a boosting search."""

from __future__ import annotations

import numpy as np
import pytest

from tasador.models import blocks
from tasador.models.boosting_passes import BoostingSeries, _Block


def test_block_evaluates_shared_split_once_across_trees():
    compared_thresholds = []

    class ComparisonSpy(np.ndarray):
        def __ge__(self, other):
            compared_thresholds.append(other)
            return np.asarray(self) >= other

    block = _Block(
        np.empty(0),
        0,
        np.uint8([[0, 3, 5]]).view(ComparisonSpy),
        dict.fromkeys(range(2), np.array([10, 20, 30])),
    )
    stump = [[(0, 3, 1)]], [1, 2]
    router = block.router(8)
    for index in block.residuals:
        assert block.left_over(index, None, [[stump, stump]] * 3, router).tolist() == [
            7,
            14,
            24,
        ]
    assert compared_thresholds == [3]


@pytest.mark.parametrize("bits", [1, 42, 43, 44, 52])
@pytest.mark.parametrize("sign", [1, -1])
def test_histogram_counts_and_sums_are_exact_with_and_without_bit_packing(bits, sign):
    n_rows = 1_023
    value = sign * (2**bits - 1)
    histogram = np.zeros((2, 1, 1, 2), np.int64)
    blocks.HistogramBuilder(np.ones((1, n_rows), np.uint8), 1).add(
        histogram, None, np.zeros(n_rows, int), None, np.full(n_rows, value)
    )
    assert histogram.ravel().tolist() == [0, n_rows, 0, n_rows * value]
