"""Histograms by node and cell, and split finding, for examples that a task holds as in-memory arrays.

The results are bit-identical to ``levels.best_splits``, so either implementation can split any node.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Number of cells accumulated per batch, small enough to stay in the CPU cache.
CELL_BATCH_SIZE = 32_768


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2-D array."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def accumulate_histogram(
    out: np.ndarray, counts: np.ndarray, cells: np.ndarray, stats: np.ndarray
) -> None:
    """Accumulate each row of ``stats`` into the matching row of ``out``, which has the same number of cells per node.

    Examples must be grouped by node, with ``counts`` giving the size of each group. ``cells`` has one row per example.
    """
    num_cells = out.shape[1]
    num_features = cells.shape[1]
    offsets = np.arange(0, num_cells, num_cells // len(counts)).repeat(counts)
    batch_size = CELL_BATCH_SIZE // num_features + 1
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(cells), batch_size)
    ):
        keys = offsets[rows].repeat(num_features)
        keys += cells[rows].ravel()
        for sums, values in zip(out, stats):
            np.add.at(sums, keys, values[rows].repeat(num_features))


def build_sparse_histogram(
    counts: np.ndarray, cells: np.ndarray, stats: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of the non-empty cells, with ``width`` cells per node, and their sums of ``stats``.

    Inputs are laid out as for :func:`accumulate_histogram`. The first statistic must not sum to 0 in a non-empty cell.
    """
    histogram = np.zeros((len(stats), len(counts) * width), np.int64)
    accumulate_histogram(histogram, counts, cells, stats)
    non_empty = np.flatnonzero(histogram[0] != 0)
    return non_empty, histogram.take(non_empty, axis=1)


def compute_split_gains(
    left_count: np.ndarray,
    right_count: np.ndarray,
    left_total: np.ndarray,
    right_total: np.ndarray,
) -> np.ndarray:
    """Return each split's reduction in squared error, given the sample count and target sum on either side."""
    left_count = left_count.astype(float)
    right_count = right_count.astype(float)
    mean_diff = left_total / left_count - right_total / right_count
    gain = left_count * right_count / (left_count + right_count) * mean_diff * mean_diff
    gain[np.abs(mean_diff) <= 0.5] = 0
    return gain


def find_best_dense_splits(
    hists: np.ndarray, min_leaf_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`find_best_sparse_splits` on weight and target sums by node, feature and bin. No node may be empty."""
    keys = np.flatnonzero(hists[0] > 0)
    num_features, num_bins = hists.shape[2:]
    best_keys, gain = find_best_sparse_splits(
        keys,
        keys // num_bins,
        [hist.take(keys) for hist in hists],
        num_features,
        min_leaf_size,
    )
    return best_keys % (num_features * num_bins), gain


def find_best_sparse_splits(
    keys: np.ndarray,
    group: np.ndarray,
    hists: Sequence[np.ndarray],
    num_features: int,
    min_leaf_size: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split cell from :func:`build_sparse_histogram` output, and its gain (0 if no split).

    ``group`` is each cell's flat (node, feature) index.
    """
    # Candidate splits lie only between two non-empty cells of the same feature.
    has_next = np.append(group[1:] == group[:-1], False)
    candidates = np.flatnonzero(has_next)
    group_ends = np.flatnonzero(~has_next)
    group = group.take(candidates).astype(np.intp, copy=False)

    def sum_left_and_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(values)
        prefix_sums = cumulative.take(candidates)
        boundary_sums = np.append(0, cumulative.take(group_ends))
        return (
            prefix_sums - boundary_sums.take(group),
            boundary_sums[1:].take(group) - prefix_sums,
        )

    (counts, totals), node_idx = map(sum_left_and_right, hists), group // num_features
    gain = compute_split_gains(*counts, *totals)
    best_gain = np.zeros(len(min_leaf_size))
    best_cell = np.full(len(min_leaf_size), keys[-1])
    if min_leaf_size.max() > 1:
        gain *= np.minimum(*counts) >= min_leaf_size.take(node_idx)
    np.maximum.at(best_gain, node_idx, gain)
    best_idx = np.flatnonzero(gain == best_gain.take(node_idx))
    np.minimum.at(
        best_cell, node_idx.take(best_idx), keys.take(candidates.take(best_idx) + 1)
    )
    return best_cell, best_gain
