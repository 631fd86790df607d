"""Array representation of a task's tree nodes, for vectorized traversal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MODEL_INDEX = "_model_index"
# Number of traversals per batch, small enough to fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 16_384
# QuickScorer limits: it needs one bit per path of a tree, and one bitmask per tree for every threshold in the ensemble.
SIEVE_DEPTH, SIEVE_THRESHOLDS = 6, 1_024


def build_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack feature columns into a matrix, with a constant column of zeros at position 0."""
    return np.column_stack(
        [np.zeros(len(columns[0])), *(column.to_numpy() for column in columns)]
    )


def _compress_range(values: np.ndarray, max_span: int) -> np.ndarray:
    """Map values to ordered integers from 0: offsets for integers that fit within ``max_span``, otherwise dense ranks."""
    if (
        values.dtype.kind == "i"
        and int(values.max(initial=0)) - int(values.min(initial=0)) < max_span
    ):
        return values.astype(np.int64) - values.min(initial=0)
    return np.unique(values, return_inverse=True, equal_nan=False)[1]


class TreeArrays(NamedTuple):
    """Nodes sorted by model, tree and node ID. A missing left or right child points back to the node itself."""

    model: np.ndarray
    tree: np.ndarray
    node: np.ndarray
    position: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> TreeArrays:
        names = (MODEL_INDEX, "tree", "node", "position", "threshold", "node_value")
        model, tree, node, *_ = columns = [
            nodes.column(name).to_numpy() for name in names
        ]
        # Encode model, tree and node as a single integer sort key.
        tree_code = _compress_range(tree, 2**24)
        node_code = _compress_range(np.concatenate([node, node // 2]), 2**32)
        tree_code = _compress_range(
            model * (tree_code.max(initial=0) + 1) + tree_code, 2**24
        )
        key, parent_key = tree_code * (
            node_code.max(initial=0) + 1
        ) + node_code.reshape(2, -1)
        order = np.argsort(key)
        key, parent_key, model, tree, node, position, threshold, value = (
            array[order] for array in (key, parent_key, *columns)
        )
        parent_idx = np.minimum(np.searchsorted(key, parent_key), len(key) - 1)
        child_idx = np.flatnonzero((key[parent_idx] == parent_key) & (node > 1))
        children = np.arange(len(node)).repeat(2)
        children[2 * parent_idx[child_idx] + node[child_idx] % 2] = child_idx
        return cls(model, tree, node, position, threshold, value, children)

    def find(self, tree: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the array indices of the given nodes. All trees must belong to one model."""
        unique_trees = np.unique(self.tree)
        unique_nodes = np.unique(node)
        candidates = np.flatnonzero(np.isin(self.node, unique_nodes))
        candidate_keys, lookup_keys = (
            np.searchsorted(unique_trees, tree_ids) * len(unique_nodes)
            + np.searchsorted(unique_nodes, node_ids)
            for tree_ids, node_ids in (
                (self.tree[candidates], self.node[candidates]),
                (tree, node),
            )
        )
        return candidates[np.searchsorted(candidate_keys, lookup_keys)]

    def walk(
        self, start_idx: np.ndarray, rows: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return the index of the terminal node that each of the matrix's ``rows`` reaches from ``start_idx``."""
        flat_matrix = matrix.ravel()
        terminal_idx = start_idx.flatten()
        row_offsets = np.broadcast_to(rows * matrix.shape[1], start_idx.shape).ravel()
        for batch_start in range(0, len(terminal_idx), TRAVERSAL_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + TRAVERSAL_BATCH_SIZE, len(terminal_idx))
            )
            current = terminal_idx.take(active)
            offsets = row_offsets.take(active)
            while len(active):
                goes_left = flat_matrix.take(
                    offsets + self.position.take(current)
                ) <= self.threshold.take(current)
                current, previous = (
                    self.children.take(current + current + ~goes_left),
                    current,
                )
                if np.count_nonzero(moved := current != previous) <= len(active) // 2:
                    terminal_idx[active], remaining = current, np.flatnonzero(moved)
                    active = active.take(remaining)
                    current = current.take(remaining)
                    offsets = offsets.take(remaining)
        return terminal_idx.reshape(start_idx.shape)


class QuickScorer(NamedTuple):
    """Evaluates many shallow trees at once, with one lookup per feature (Lucchese et al., QuickScorer, 2015).

    Each path of a tree is one bit, ordered left to right, and ``ends`` holds its terminal node. ``tables`` maps a
    feature position to its sorted thresholds and, for each bin between them, a bitmask per tree of the paths that
    remain reachable: all except those left of a split that sends the value right. A row follows the first path that
    is set in the bitmasks of all its features.
    """

    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    ends: np.ndarray

    @classmethod
    def of(cls, trees: TreeArrays, roots: np.ndarray) -> QuickScorer | None:
        """Build a scorer for these roots, or return ``None`` if the trees have no splits or exceed the size limits."""
        levels, frontier, descends = [], roots[:, None], np.ones((len(roots), 1), bool)
        for _ in range(SIEVE_DEPTH + 1):
            parents = frontier.repeat(2, axis=1)
            children = trees.children.reshape(-1, 2)[frontier].reshape(len(roots), -1)
            if not (
                descends := descends.repeat(2, axis=1) & (children != parents)
            ).any():
                break
            levels, frontier = [*levels, frontier], np.where(
                descends, children, parents
            )
        if not 0 < len(levels) <= SIEVE_DEPTH:
            return None
        splits = np.hstack(levels)
        num_paths = frontier.shape[1]
        tables = {}
        spans = (num_paths >> level for level in range(len(levels)))
        left_masks = [
            (2 ** (span // 2) - 1) << offset
            for span in spans
            for offset in range(0, num_paths, span)
        ]
        left_masks = np.array(left_masks, np.min_scalar_type(2**num_paths - 1))
        for position in np.unique(trees.position[splits]).tolist():
            tree_idx, split_idx = np.nonzero(trees.position[splits] == position)
            split_thresholds = trees.threshold[splits[tree_idx, split_idx]]
            thresholds = np.unique(split_thresholds[~np.isnan(split_thresholds)])
            if (
                len(thresholds) + sum(len(masks) for _, masks in tables.values())
                > SIEVE_THRESHOLDS
            ):
                return None
            bins = np.where(
                np.isnan(split_thresholds),
                0,
                np.searchsorted(thresholds, split_thresholds) + 1,
            )
            unreachable = np.zeros((len(thresholds) + 1, len(roots)), left_masks.dtype)
            np.bitwise_or.at(unreachable, (bins, tree_idx), left_masks[split_idx])
            tables[position] = thresholds, ~np.bitwise_or.accumulate(unreachable)
        return cls(tables, frontier)

    def reached(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the terminal node for each tree and matrix row."""
        terminal_idx = np.empty((len(self.ends), len(matrix)), np.intp)
        batch_size = 4 * TRAVERSAL_BATCH_SIZE // len(self.ends) + 1
        tree_offsets = np.arange(0, self.ends.size, self.ends.shape[1])[:, None]
        lookups = [
            (masks, np.searchsorted(thresholds, matrix[:, position]))
            for position, (thresholds, masks) in self.tables.items()
        ]
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(matrix), batch_size)
        ):
            reachable = reduce(
                np.bitwise_and,
                (masks.take(bins[rows], axis=0) for masks, bins in lookups),
            )
            lowest_set_bit = np.bitwise_count(~reachable & (reachable - 1))
            terminal_idx[:, rows] = self.ends.take(
                np.ascontiguousarray(lowest_set_bit.T) + tree_offsets
            )
        return terminal_idx
