"""Test QuickScorer's lookup-based scoring of shallow trees against node-by-node traversal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tasador.models import tree_arrays, tree_scoring
from tasador.models.tree_arrays import MODEL_INDEX, QuickScorer, TreeArrays

EDGE_CASE_VALUES = [-np.inf, -1.0, -0.0, 0.0, 0.5, 2.0, np.inf, np.nan]


def make_ragged_trees(depth: int, num_trees: int = 40) -> TreeArrays:
    """Build random trees for a single model, with edge-case thresholds and about 10% of the nodes missing."""
    rng = np.random.default_rng(depth)
    tree_ids, node_indices = np.nonzero(
        rng.random((num_trees, 2 ** (depth + 1) - 1)) < 0.9
    )
    splits = {
        "position": rng.integers(0, 4, len(tree_ids)),
        "threshold": rng.choice(EDGE_CASE_VALUES, len(tree_ids)),
    }
    nodes = {
        MODEL_INDEX: 0 * tree_ids,
        "tree": tree_ids,
        "node": node_indices + 1,
        "node_value": rng.normal(size=len(tree_ids)),
    }
    return TreeArrays.of(pa.table(nodes | splits))


def traverse_trees(trees: TreeArrays, matrix: np.ndarray) -> np.ndarray:
    roots = np.flatnonzero(trees.node == 1)
    return trees.walk(
        roots[:, None].repeat(len(matrix), axis=1), np.arange(len(matrix)), matrix
    )


@pytest.fixture
def matrix() -> np.ndarray:
    return np.random.default_rng(9).choice([*EDGE_CASE_VALUES, 1.0], (3_000, 4))


@pytest.mark.parametrize("depth", range(1, 7))
def test_quickscorer_reaches_same_nodes_as_traversal(matrix, depth):
    trees = make_ragged_trees(depth)
    scorer = QuickScorer.of(trees, np.flatnonzero(trees.node == 1))
    np.testing.assert_array_equal(scorer.reached(matrix), traverse_trees(trees, matrix))


def test_shallow_trees_are_scored_without_traversal(matrix, monkeypatch):
    trees = make_ragged_trees(5)
    expected = trees.value[traverse_trees(trees, matrix)].sum(axis=0)
    monkeypatch.delattr(TreeArrays, "walk")
    actual = tree_scoring._TopLevelScorer(trees, trees.value).of(
        np.zeros(len(matrix), int), matrix
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(("depth", "thresholds"), [(0, 1_000), (7, 1_000), (3, 10)])
def test_trees_outside_quickscorer_limits_fall_back_to_traversal(
    matrix, monkeypatch, depth, thresholds
):
    monkeypatch.setattr(tree_arrays, "SIEVE_THRESHOLDS", thresholds)
    monkeypatch.delattr(QuickScorer, "reached")
    trees = make_ragged_trees(depth)
    actual = tree_scoring._TopLevelScorer(trees, trees.value).of(
        np.zeros(len(matrix), int), matrix
    )
    np.testing.assert_allclose(
        actual, trees.value[traverse_trees(trees, matrix)].sum(axis=0), atol=1e-12
    )
