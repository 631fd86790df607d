"""Grow the subtrees below small nodes of deep trees locally, in the task that holds their examples.

About 90% of the nodes in a fully grown tree have fewer than 20 examples, and a distributed pass per level would
cost far more than the splits themselves. The size threshold for switching to local growth never changes a tree.

Histogram subtraction is used: only the smaller child is aggregated, and its sibling is the parent minus that child.
Variants (trees with the same examples but different limits) share work until they split a node differently.

Subtrees grown together are stored as one row, a bundle. Its nodes are listed level by level, all left children
before all right children, so the histogram cell of each split and the sums of each leaf fully describe the subtrees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tasador.models.blocks import bin_dtype, names
from tasador.models.histograms import (
    accumulate_histogram,
    build_sparse_histogram,
    compute_split_gains,
)

NODE_SCHEMA = (
    "tree int, node bigint, samples bigint, total bigint, cell int, gain double"
)
BUNDLE_SCHEMA = "bundle bigint, trees array<int>, roots array<bigint>, cells binary, samples binary, totals binary"
# Nodes are split in batches of about this many histogram cells, so that the histograms stay in the CPU cache.
MAX_HISTOGRAM_CELLS = 1_000_000

# Maps a bundle ID to (bundle ID, tree ID offset) for every other bundle whose roots have the same examples.
DuplicateSubtrees = Mapping[int, Sequence[tuple[int, int]]]


class TreeLimits(NamedTuple):
    """Per-tree limits: maximum depth, minimum samples per leaf, and minimum samples needed to split a node."""

    depth: Sequence[int]
    leaf_size: Sequence[int]
    split_size: Sequence[int]


class SubtreeBundle:
    """The decoded nodes of one ``BUNDLE_SCHEMA`` row, roots first. A leaf's ``cell`` is 0.

    ``levels`` holds, for each level, the indices of its split nodes and the slices of their left and right children.
    """

    def __init__(self, bundles: pa.RecordBatch, row_index: int):
        trees, roots = (
            bundles[name][row_index].values.to_numpy() for name in ("trees", "roots")
        )
        buffers = (
            bundles[name][row_index].as_buffer()
            for name in ("cells", "samples", "totals")
        )
        self.cell, *leaf_stats = map(np.frombuffer, buffers, ("i4", "i4", "i8"))
        self.levels, start, end = [], 0, len(roots)
        while len(splits := start + np.flatnonzero(self.cell[start:end] > 0)):
            start = end
            middle = end + len(splits)
            end = end + 2 * len(splits)
            self.levels.append((splits, slice(start, middle), slice(middle, end)))

        self.tree, (self.node, self.samples, self.total) = np.empty(
            end, np.int32
        ), np.empty((3, end), np.int64)
        self.tree[: len(roots)], self.node[: len(roots)], leaves = (
            trees,
            roots,
            np.flatnonzero(self.cell == 0),
        )
        for splits, left, right in self.levels:
            self.tree[left], self.node[left] = self.tree.take(
                splits
            ), 2 * self.node.take(splits)
            self.tree[right], self.node[right] = self.tree[left], self.node[left] + 1
        for stat, leaf_values in zip((self.samples, self.total), leaf_stats):
            stat[leaves] = leaf_values
            for splits, left, right in reversed(self.levels):
                stat[splits] = stat[left] + stat[right]

    def as_nodes(self) -> pa.RecordBatch:
        gain = np.zeros(len(self.cell))
        is_leaf = self.cell == 0
        for splits, left, right in self.levels:
            gain[splits] = compute_split_gains(
                self.samples[left],
                self.samples[right],
                self.total[left],
                self.total[right],
            )
        splits = (pa.array(values, mask=is_leaf) for values in (self.cell, gain))
        return pa.record_batch(
            [self.tree, self.node, self.samples, self.total, *splits],
            names(NODE_SCHEMA),
        )


def unpack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand ``BUNDLE_SCHEMA`` batches into ``NODE_SCHEMA`` batches."""
    return (
        SubtreeBundle(batch, row_index).as_nodes()
        for batch in batches
        for row_index in range(batch.num_rows)
    )


class _NodeBatch(NamedTuple):
    """Adjacent nodes on one level. Each owns the next ``counts`` of the ``rows`` and ``filled`` of the cell ``codes``.

    ``sums`` (per node) and ``tallies`` (per histogram cell) have the same layout as ``_NodeSplitter.lines``.
    ``members`` holds one boolean mask per variant, marking the nodes that belong to it.
    """

    members: np.ndarray
    tree: np.ndarray
    node: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    filled: np.ndarray
    codes: np.ndarray
    tallies: np.ndarray


def _merge_node_batches(
    level: Iterable[_NodeBatch], max_nodes: int
) -> list[_NodeBatch]:
    """Merge adjacent batches as long as the result has at most ``max_nodes`` nodes, preserving order."""
    groups, size = [], max_nodes
    for batch in level:
        if (size := size + len(batch.node)) > max_nodes:
            groups.append([])
            size = len(batch.node)
        groups[-1].append(batch)
    return [
        _NodeBatch(*map(np.hstack, zip(*group))) if len(group) > 1 else group[0]
        for group in groups
    ]


def _run_indices(lengths: np.ndarray, selected: np.ndarray) -> np.ndarray:
    """Return the element indices of the ``selected`` runs, given the ``lengths`` of consecutive runs."""
    offsets = (
        lengths.cumsum().take(selected) - lengths.take(selected).cumsum()
    ).repeat(lengths.take(selected))
    return offsets + np.arange(len(offsets))


class _NodeSplitter:
    """Finds and applies node splits for a set of examples, given as rows of bin indices.

    Only cells up to each feature's highest bin get a code. ``cell`` and ``feature`` map a code to its cell and feature.
    ``lines`` holds the examples' weights and weighted labels, bit-packed into one integer once all nodes are small.
    ``limits`` holds the :class:`TreeLimits` by variant and tree.
    """

    def __init__(
        self,
        examples: np.ndarray,
        weight: np.ndarray,
        label: np.ndarray,
        limits: np.ndarray,
        bins: int,
    ):
        bin_counts = np.array([int(column.max()) + 1 for column in examples.T])
        self.width = int(bin_counts.sum())
        self.limits = limits
        offsets = (bin_counts.cumsum() - bin_counts).astype(
            np.min_scalar_type(self.width)
        )
        self.feature = np.arange(len(bin_counts)).repeat(bin_counts)
        self.cell = self.feature * bins + np.arange(self.width) - offsets[self.feature]
        self.codes = examples + offsets
        self.lines = np.stack([weight, weight * label])
        self.columns = np.ascontiguousarray(self.codes.T)
        self.room = np.empty(0, np.int64)
        self.weight_bits = (63 - int(np.abs(label).max()).bit_length()) // 2
        self.at_once = MAX_HISTOGRAM_CELLS // self.width + 1

    def apart(self, stats: np.ndarray) -> Sequence[np.ndarray]:
        """Return the weight sums and weighted label sums in ``stats``, unpacking them if they are bit-packed."""
        return (
            stats
            if len(stats) == 2
            else (stats[0] & (2**self.weight_bits - 1), stats[0] >> self.weight_bits)
        )

    def narrowed(self, level: Sequence[_NodeBatch]) -> Sequence[_NodeBatch]:
        """Switch to bit-packed statistics if both sums of every node on the level fit in one integer."""
        if len(self.lines) == 1 or any(
            batch.sums[0].max() >> self.weight_bits for batch in level
        ):
            return level

        def pack_stats(stats: np.ndarray) -> np.ndarray:
            return (stats[1:] << self.weight_bits) + stats[:1]

        self.lines = pack_stats(self.lines)
        return [
            batch._replace(
                sums=pack_stats(batch.sums), tallies=pack_stats(batch.tallies)
            )
            for batch in level
        ]

    def roots(
        self, tree: np.ndarray, node: np.ndarray, counts: np.ndarray
    ) -> Iterator[_NodeBatch]:
        """Yield batches of root nodes, which partition the examples into consecutive runs of ``counts``."""
        for indices in np.array_split(
            np.arange(len(node)), range(self.at_once, len(node), self.at_once)
        ):
            sizes = counts[indices]
            rows = _run_indices(counts, indices)
            needs_histogram = counts[indices] > 2
            sums = np.add.reduceat(
                self.lines.take(rows, axis=1), sizes.cumsum() - sizes, axis=1
            )
            keys, *histogram = np.empty((3, 0), np.int64)
            if len(histogram_rows := rows.compress(needs_histogram.repeat(sizes))):
                examples = self.codes.take(histogram_rows, axis=0), self.lines.take(
                    histogram_rows, axis=1
                )
                keys, histogram = build_sparse_histogram(
                    sizes * needs_histogram, *examples, self.width
                )
            cell_counts = np.bincount(keys // self.width, minlength=len(indices))
            codes = keys % self.width
            members = np.ones((self.limits.shape[1], len(indices)), bool)
            yield _NodeBatch(
                members,
                tree[indices],
                node[indices],
                sums,
                sizes,
                rows,
                cell_counts,
                codes,
                np.asarray(histogram),
            )

    def _cuts_of_pairs(
        self, batch: _NodeBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate splits, as in :meth:`_cuts`, for nodes with two examples.

        All splits of such a node are equivalent, so the first feature that differs is used.
        """
        node_indices = np.flatnonzero(batch.counts == 2)
        rows = batch.rows.take(batch.counts.cumsum().take(node_indices) - [[2], [1]])
        first, second = self.codes.take(rows, axis=0)
        flat_indices = (first != second).argmax(axis=1) + np.arange(
            len(node_indices)
        ) * len(self.columns)
        first = first.take(flat_indices)
        second = second.take(flat_indices)
        splittable = np.flatnonzero(first != second)
        return (
            node_indices.take(splittable),
            np.maximum(first, second).take(splittable),
            self.lines.take(rows[0].take(splittable), axis=1),
        )

    def _cuts(
        self, batch: _NodeBatch
    ) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Return each candidate split's node index, code and left sums, and a mask of cells in non-constant features."""
        node_indices = np.arange(len(batch.node)).repeat(batch.filled)
        feature = self.feature.take(batch.codes)
        continues_run = np.zeros(len(node_indices) + 1, bool)
        continues_run[1:-1] = (feature[1:] == feature[:-1]) & (
            node_indices[1:] == node_indices[:-1]
        )
        cuts = np.flatnonzero(continues_run)
        run_starts = np.flatnonzero(~continues_run)
        prefix_sums = np.zeros((len(self.lines), len(continues_run)), np.int64)
        np.cumsum(batch.tallies, axis=1, out=prefix_sums[:, 1:])
        left_sums = prefix_sums.take(cuts, axis=1) - prefix_sums.take(
            run_starts.take(cuts - np.arange(1, len(cuts) + 1)), axis=1
        )
        return (
            node_indices.take(cuts),
            batch.codes.take(cuts),
            left_sums,
        ), continues_run[:-1] | continues_run[1:]

    def split(self, batch: _NodeBatch) -> tuple[np.ndarray, Sequence[_NodeBatch]]:
        """Return the best split code per variant and node (0 for a leaf), and the left and right children, if any."""
        candidates, cell_mask = self._cuts(batch)
        node_indices, codes, side_sums = map(
            np.hstack, zip(candidates, self._cuts_of_pairs(batch))
        )
        samples, totals = zip(
            self.apart(side_sums),
            self.apart(batch.sums.take(node_indices, axis=1) - side_sums),
        )
        max_depth, leaf_size, split_size = self.limits.take(batch.tree, axis=-1)
        can_split = (
            batch.members
            & (self.apart(batch.sums)[0] >= split_size)
            & (batch.node >> max_depth == 0)
        )
        gain = compute_split_gains(*samples, *totals)
        smaller_size = np.minimum(*samples)

        def find_best_codes(min_size: np.ndarray) -> np.ndarray:
            valid_gain = (
                gain * (smaller_size >= min_size.take(node_indices))
                if min_size.max() > 1
                else gain
            )
            best_gain = np.zeros(len(min_size))
            best_code = np.full(len(min_size), self.width)
            np.maximum.at(best_gain, node_indices, valid_gain)
            best_indices = np.flatnonzero(valid_gain == best_gain.take(node_indices))
            np.minimum.at(
                best_code, node_indices.take(best_indices), codes.take(best_indices)
            )
            return best_code * (best_gain > 0)

        best_codes = (
            np.stack([find_best_codes(min_size) for min_size in leaf_size]) * can_split
        )
        is_new = [
            (code > 0) & (code != best_codes[:variant]).all(axis=0)
            for variant, code in enumerate(best_codes)
        ]
        parents, variant = np.divmod(
            np.flatnonzero(np.column_stack(is_new)), len(best_codes)
        )
        if not len(parents):
            return best_codes, ()
        if 2 * batch.node.min() >> max_depth.max():
            cell_mask[:] = False
        split_codes = best_codes.take(variant * len(batch.node) + parents)
        return best_codes, self._children(
            batch,
            parents,
            split_codes,
            best_codes.take(parents, axis=1) == split_codes,
            cell_mask,
        )

    def _summed(
        self, rows: np.ndarray, counts: np.ndarray, stats: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sum ``stats`` into the cells at the flat (node, code) ``keys``. Each node has ``counts`` of the ``rows``."""
        if not len(keys):
            return stats[:, :0]
        if len(self.room) < (size := len(stats) * len(counts) * self.width):
            self.room = np.empty(2 * size, np.int64)
        histogram = self.room[:size].reshape(len(stats), -1)
        # Only the requested cells are read, so only they need to be zeroed.
        for stat_sums in histogram:
            stat_sums[keys] = 0
        accumulate_histogram(histogram, counts, self.codes.take(rows, axis=0), stats)
        return histogram.take(keys, axis=1)

    def _children(
        self,
        batch: _NodeBatch,
        parents: np.ndarray,
        split_codes: np.ndarray,
        members: np.ndarray,
        cell_mask: np.ndarray,
    ) -> Sequence[_NodeBatch]:
        """Build the left and right children of the nodes at indices ``parents``, keeping the cells in ``cell_mask``.

        A parent is listed once per distinct split code. ``members`` marks the variants that use each split.
        """
        counts = batch.counts.take(parents)
        rows = batch.rows.take(_run_indices(batch.counts, parents))
        sums = batch.sums.take(parents, 1)
        flat_indices = rows + (self.feature.take(split_codes) * len(self.codes)).repeat(
            counts
        )
        goes_right = self.columns.take(flat_indices) >= split_codes.astype(
            self.columns.dtype
        ).repeat(counts)
        right_counts = np.add.reduceat(
            goes_right, counts.cumsum() - counts, dtype=np.intp
        )
        right_is_smaller = 2 * right_counts < counts
        smaller_counts = np.minimum(right_counts, counts - right_counts)
        smaller_rows = rows.compress(goes_right == right_is_smaller.repeat(counts))
        stats = self.lines.take(smaller_rows, axis=1)
        smaller_sums = np.add.reduceat(
            stats, smaller_counts.cumsum() - smaller_counts, axis=1
        )
        right_sums = np.where(right_is_smaller, smaller_sums, sums - smaller_sums)

        cells = _run_indices(batch.filled, parents)
        selected = np.flatnonzero(cell_mask.take(cells))
        cells = cells.take(selected)
        node_indices = (
            np.arange(len(parents)).repeat(batch.filled.take(parents)).take(selected)
        )
        codes = batch.codes.take(cells)
        histogram = batch.tallies.take(cells, axis=1)
        smaller_sums = self._summed(
            smaller_rows, smaller_counts, stats, node_indices * self.width + codes
        )
        right_histogram = np.where(
            right_is_smaller.take(node_indices), smaller_sums, histogram - smaller_sums
        )

        def build_child(
            side: int,
            row_mask: np.ndarray,
            sizes: np.ndarray,
            node_sums: np.ndarray,
            cell_sums: np.ndarray,
        ) -> _NodeBatch:
            retained = np.flatnonzero(
                (cell_sums[0] != 0) & (sizes > 2).take(node_indices)
            )
            cell_fields = (
                np.bincount(node_indices.take(retained), minlength=len(parents)),
                codes.take(retained),
                cell_sums.take(retained, axis=1),
            )
            id_fields = (
                members,
                batch.tree.take(parents),
                2 * batch.node.take(parents) + side,
            )
            return _NodeBatch(
                *id_fields, node_sums, sizes, rows.compress(row_mask), *cell_fields
            )

        left = build_child(
            0,
            ~goes_right,
            counts - right_counts,
            sums - right_sums,
            histogram - right_histogram,
        )
        return left, build_child(
            1, goes_right, right_counts, right_sums, right_histogram
        )


def grow_subtrees(
    packed_examples: pa.Table,
    limits: TreeLimits,
    bins: int,
    duplicates: DuplicateSubtrees | None = None,
) -> pa.Table:
    """Grow the subtrees below the nodes that ``packed_examples`` have reached.

    Returns one ``BUNDLE_SCHEMA`` row for their bundle and one for each of its ``duplicates``.
    The input must contain all examples of those nodes.
    """
    bundle_id = packed_examples["bundle"][0].as_py()
    bundle_ids, tree_offsets = zip(
        (bundle_id, 0), *(duplicates or {}).get(bundle_id, ())
    )
    packed_examples = packed_examples.sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    )
    tree, node = (packed_examples[name].to_numpy() for name in ("tree", "node"))
    buffers = [
        packed_examples[name].to_pylist() for name in ("bins", "weights", "labels")
    ]
    examples, weight, label = map(
        np.frombuffer, map(b"".join, buffers), (bin_dtype(bins), "u1", "i8")
    )
    node_starts = np.flatnonzero(
        (np.diff(tree, prepend=-1) != 0) | (np.diff(node, prepend=0) != 0)
    )
    counts = np.add.reduceat(list(map(len, buffers[1])), node_starts)
    tree = tree[node_starts]
    node = node[node_starts]
    tree_ids, tree = np.unique(tree, return_inverse=True)
    tree_ids = np.int32(tree_offsets)[:, None] + tree_ids
    splitter = _NodeSplitter(
        examples.reshape(len(weight), -1),
        weight,
        label,
        np.array(limits)[:, tree_ids],
        bins,
    )
    level = list(splitter.roots(tree, node, counts))
    results = [[] for _ in bundle_ids]

    while level := splitter.narrowed(level):
        children = []
        for batch in level:
            codes, child_batches = splitter.split(batch)
            for chunks, code, is_member in zip(results, codes, batch.members):
                samples, total = splitter.apart(
                    batch.sums.compress(is_member & (code == 0), axis=1)
                )
                chunks.append(
                    (
                        splitter.cell.take(code.compress(is_member)).astype(np.int32),
                        samples.astype(np.int32),
                        total,
                    )
                )
            children += child_batches
        level = _merge_node_batches(children[::2] + children[1::2], splitter.at_once)
    binary_columns = zip(
        *(
            [np.concatenate(arrays).tobytes() for arrays in zip(*chunks)]
            for chunks in results
        )
    )
    return pa.table(
        list(
            map(
                list,
                (
                    bundle_ids,
                    tree_ids[:, tree],
                    [node] * len(bundle_ids),
                    *binary_columns,
                ),
            )
        ),
        names(BUNDLE_SCHEMA),
    )
