"""Tests for block-level row routing and histogram aggregation in forest training passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tasador.models import blocks


@pytest.mark.parametrize("compared", [0, 1_000])
def test_lookup_and_comparison_route_rows_to_same_nodes(monkeypatch, compared):
    monkeypatch.setattr(blocks, "COMPARED_SPLITS", compared)
    columns = np.random.default_rng(1).integers(0, 32, (9, 500), np.uint8)
    levels = [
        [(node, 32 * level + 16, node + 2**level) for node in range(2**level)]
        for level in range(9)
    ]
    np.testing.assert_array_equal(
        blocks.reached(columns, levels, 512, 32), 2 ** np.arange(9) @ (columns >= 16)
    )


@pytest.mark.parametrize(("size", "groups"), [(40, 4), (20_000, 2)])
def test_grouped_features_produce_per_feature_histograms(size, groups):
    rng = np.random.default_rng(2)
    columns = rng.integers(0, [[32], [2], [32], [5]], (4, size), np.uint8)
    row_indices = np.arange(0, size, 3)
    node_ids, weights, targets = rng.integers(
        [[0], [1], [-(2**40)]], [[2], [5], [2**40]], (3, len(row_indices))
    )
    builder, (actual, expected) = blocks.HistogramBuilder(columns, 2), np.zeros(
        (2, 2, 2, 4, 32), np.int64
    )
    builder.add(actual, row_indices, node_ids, weights, targets)
    for row, node, *values in zip(row_indices, node_ids, weights, targets):
        for histogram, value in zip(expected, values):
            histogram[node, range(4), columns[:, row]] += value
    assert len(builder.groups) == groups
    np.testing.assert_array_equal(actual, expected)
