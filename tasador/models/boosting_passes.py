"""Level-wise boosting: each pass over the data adds one level to the current trees of many boosted fits.

The table holds every example with its residual in each fit that trains on it. In a pass, each task sums the residuals
by fit, node and cell, Spark merges the partial histograms, and the splits are chosen from the totals. A search takes
about a thousand passes, so work common to all of them is done only once. Examples are stacked into blocks, as in
MLlib's linear learners, so a pass copies a block's bytes instead of converting each value. The same query plan is
reused across passes, and the parameters of each pass reach its tasks as a local property of the job.
"""

from __future__ import annotations

import base64
import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tasador.models import blocks, histograms
from tasador.models.histograms import as_matrix
from tasador.models.levels import Binned
from tasador.session import clone_session
from tasador.storage import checkpoint

# Target number of residuals per task for small tables.
RESIDUALS_PER_TASK = 300_000
# Large tables get one task per core, or as many per core as needed to keep each task under this many values.
VALUES_PER_TASK = 20_000_000
# Maximum number of partial histograms merged at each node of the tree aggregation.
FAN_IN = 32
# The table is rewritten after this many trees. Each of them subsamples using a different bit range of the row hash.
PENDING_TREES = 4

_REQUEST_KEY = "tasador.boosting.request"
# The row hashes are stored twice: as bytes for the passes (``lots``), and as integers that Spark rehashes to get the
# next ones (``numbers``). Both are empty when no series subsamples rows.
_BLOCKS_SCHEMA = (
    "lots binary, fold int, columns binary, residuals binary, numbers array<bigint>"
)
_SUMS_SCHEMA = StructType().add("sums", BinaryType())
_SHORT_PASS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each row is a whole block, so keep cache and Arrow batches small.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


class BoostingSeries(NamedTuple):
    """A sequence of boosted trees. Fits that differ only in their number of trees are prefixes of the same series."""

    depth: int
    rate: float
    row_share: float
    bins: int
    held_out: int


class Node(NamedTuple):
    """A tree node: the value subtracted from the residuals of rows that end here (in label units), and any split."""

    step: int
    cell: int | None = None
    gain: float | None = None


Tree = dict[int, Node]
# Trees not yet applied to the table, by boosting round and series: the splits and the update for each leaf slot.
_PendingTrees = Sequence[Sequence[tuple[Sequence[blocks.Level], Sequence[int]]]]
_Router = Callable[[Sequence[blocks.Level], int], np.ndarray]


class _Block(NamedTuple):
    """Examples of one fold, stored as one row. ``residuals`` has an array for each series that trains on the fold."""

    lots: np.ndarray
    fold: int
    columns: np.ndarray
    residuals: dict[int, np.ndarray]

    @classmethod
    def stack(
        cls, batches: Iterator[pa.RecordBatch], series: Sequence[BoostingSeries]
    ) -> Iterator[_Block]:
        hash_slice = slice(
            None if any(config.row_share < 1 for config in series) else 0
        )
        for examples in blocks.concat_into_blocks(batches):
            folds = examples["fold"].to_numpy()
            for fold in np.unique(folds).tolist():
                hashes, _, cells, residuals = examples.filter(folds == fold).columns
                if by_series := {
                    index: as_matrix(residuals)[:, index]
                    for index in _training_series_indices(series, fold)
                }:
                    yield cls(
                        hashes.to_numpy()[hash_slice],
                        fold,
                        blocks.to_bin_columns(cells, series[0].bins),
                        by_series,
                    )

    @classmethod
    def read(
        cls, batches: Iterator[pa.RecordBatch], series: Sequence[BoostingSeries]
    ) -> Iterator[_Block]:
        for hashes, fold, *blobs in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            hashes = (
                hashes.values.to_numpy()
                if isinstance(hashes, pa.ListScalar)
                else np.frombuffer(hashes.as_buffer(), "i8")
            )
            fold = fold.as_py()
            dtypes = (blocks.bin_dtype(series[0].bins), "i8")
            columns, residuals = map(
                np.frombuffer, (blob.as_buffer() for blob in blobs), dtypes
            )
            residuals = residuals.reshape(
                len(series_indices := _training_series_indices(series, fold)), -1
            )
            yield cls(
                hashes,
                fold,
                columns.reshape(-1, residuals.shape[1]),
                dict(zip(series_indices, residuals)),
            )

    def as_row(self) -> pa.RecordBatch:
        hashes = pa.ListArray.from_arrays([0, len(self.lots)], self.lots)
        fold = pa.array([self.fold], pa.int32())
        residuals = b"".join(values.tobytes() for values in self.residuals.values())
        columns = [
            [self.lots.tobytes()],
            fold,
            [self.columns.tobytes()],
            [residuals],
            hashes,
        ]
        return pa.record_batch(columns, [*self._fields, "numbers"])

    def sample(self, tree_offset: int, fraction: float) -> np.ndarray:
        """Return the subsample mask for the tree grown ``tree_offset`` trees after the row hashes were refreshed."""
        bits = 64 // PENDING_TREES
        return (self.lots >> bits * tree_offset) & (2**bits - 1) < math.ceil(
            fraction * 2**bits
        )

    def router(self, bins: int) -> _Router:
        """Bind :func:`blocks.reached` to this block, with one split mask cache shared by all trees in a pass."""
        return partial(
            blocks.reached,
            self.columns,
            bins=bins,
            sides=blocks.make_split_mask_cache(self.columns, bins),
        )

    def left_over(
        self,
        index: int,
        rows: np.ndarray | None,
        pending: _PendingTrees,
        route: _Router,
    ) -> np.ndarray:
        """Return the residuals of ``rows`` (all if ``None``) in series ``index`` after applying its pending trees."""
        residuals = blocks.take_rows(self.residuals[index], rows)
        for levels, updates in (trees[index] for trees in pending):
            residuals = residuals - np.array(updates).take(
                blocks.take_rows(route(levels, len(updates)), rows)
            )
        return residuals


def _training_series_indices(series: Sequence[BoostingSeries], fold: int) -> list[int]:
    return [index for index, config in enumerate(series) if config.held_out != fold]


def _get_level_splits(tree: Tree, depth: int) -> list[blocks.Level]:
    """Return the splits, by level, that route a row to its slot at ``depth``. Below a leaf, rows always go left."""
    levels = [[] for _ in range(depth)]
    for node, (_, cell, _) in tree.items():
        if cell is not None and (level := node.bit_length() - 1) < depth:
            slot = (node - 2**level) << (depth - level)
            levels[level].append((slot, cell, slot + 2 ** (depth - level - 1)))
    return levels


def _mark_smaller_children(tree: Tree, parent_hists: np.ndarray | None) -> np.ndarray:
    """Return a mask selecting the child with fewer samples of each node in ``parent_hists``, or the root if ``None``."""
    if parent_hists is None:
        return np.ones(1, bool)
    _, num_nodes, _, bins = parent_hists.shape
    cells = np.array(
        [tree.get(node, Node(0)).cell or 0 for node in range(num_nodes, 2 * num_nodes)]
    )
    counts = parent_hists[0, np.arange(num_nodes), cells // bins]
    right_counts = (counts * (np.arange(bins) >= cells[:, None] % bins)).sum(axis=1) * (
        cells > 0
    )
    left_is_smaller = 2 * right_counts > counts.sum(axis=1)
    return np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()


def _rows_at_marked_nodes(
    row_slots: np.ndarray, node_mask: Sequence[bool]
) -> np.ndarray:
    """Return a mask of the rows whose slot is selected by ``node_mask``."""
    if len(node_mask) > blocks.COMPARED_SPLITS:
        return np.take(node_mask, row_slots)
    return reduce(
        np.logical_or,
        (row_slots == slot for slot, selected in enumerate(node_mask) if selected),
    )


def _sum_partials(partials: Sequence[bytes]) -> np.ndarray:
    return sum(np.frombuffer(blob, np.int64) for blob in partials)


def _get_leaf_updates(tree: Tree, depth: int) -> list[int]:
    """Return the residual update for each slot on the last level of a tree."""

    def get_update(node: int) -> int:
        return tree[node].step if node in tree else get_update(node // 2) if node else 0

    return [get_update(node) for node in range(2**depth, 2 ** (depth + 1))]


def _sums(
    series: Sequence[BoostingSeries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial histograms for a pass; see :meth:`ResidualStore._tallies`."""
    # Workers run garbage collection after every task, and scanning the imported libraries takes longer than a pass.
    gc.freeze()
    request = TaskContext.get().getLocalProperty(_REQUEST_KEY)
    level, active_trees, pending, shape = pickle.loads(
        zlib.decompress(base64.b64decode(request))
    )
    hists, bins = np.zeros(shape, np.int64), shape[-1]
    for block in _Block.read(batches, series):
        sample = cache(partial(block.sample, len(pending)))
        builder = blocks.HistogramBuilder(block.columns, shape[2])
        route = block.router(bins)
        for hist, (index, (levels, node_mask)) in zip(hists, active_trees.items()):
            if index not in block.residuals:
                continue
            row_slots = route(levels, 2**level)
            row_masks = [_rows_at_marked_nodes(row_slots, node_mask)] if level else []
            row_masks += (
                [sample(series[index].row_share)] if series[index].row_share < 1 else []
            )
            rows = (
                np.flatnonzero(reduce(np.logical_and, row_masks)) if row_masks else None
            )
            residuals = block.left_over(index, rows, pending, route)
            builder.add(
                hist, rows, blocks.take_rows(row_slots, rows) >> 1, None, residuals
            )
    yield pa.record_batch({"sums": [hists.tobytes()]})


class ResidualStore:
    """The examples and residuals of several series, as a cached table of blocks backed by a reliable checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        binned: Binned,
        series: Sequence[BoostingSeries],
        partitions: int | None,
    ):
        num_rows = sum(fold.rows for fold in binned.folds)
        num_tasks = min(
            num_rows * len(series) // RESIDUALS_PER_TASK + 2,
            spark.sparkContext.defaultParallelism,
        )
        self.series = series
        self.bins = binned.bins
        self.features = len(binned.cuts)
        self.pending = []
        self.partitions = partitions or num_tasks * (
            num_rows * (len(series) + self.features) // (num_tasks * VALUES_PER_TASK)
            + 1
        )
        labels = ", ".join(
            f"if(fold = {config.held_out}, 0, {binned.labels(config.held_out).sql})"
            for config in series
        )
        binned_df = binned.read(clone_session(spark, _SHORT_PASS_CONF)).repartition(
            self.partitions, "lot"
        )
        examples_df = binned_df.sortWithinPartitions("fold").selectExpr(
            "xxhash64(lot) AS lot", "fold", "cells", f"array({labels}) AS residuals"
        )
        self._store(
            examples_df.mapInArrow(
                lambda batches: map(_Block.as_row, _Block.stack(batches, series)),
                _BLOCKS_SCHEMA,
            )
        )

    def _store(self, df: DataFrame) -> None:
        self.rows = checkpoint(df).cache()
        self.task_sums = self.rows.drop("numbers").mapInArrow(
            partial(_sums, self.series), _SUMS_SCHEMA
        )

    def close(self) -> None:
        self.rows.sparkSession.sparkContext.setLocalProperty(_REQUEST_KEY, None)
        self.rows.unpersist()

    def _tallies(
        self, trees: Sequence[Tree], node_masks: Mapping[int, np.ndarray], level: int
    ) -> np.ndarray:
        """Run one pass and return each series' histograms for the selected nodes: the root, or one per sibling pair."""
        active_trees = {
            index: (_get_level_splits(trees[index], level), mask.tolist())
            for index, mask in node_masks.items()
        }
        shape = (len(node_masks), 2, math.ceil(2**level / 2), self.features, self.bins)
        request = base64.b64encode(
            zlib.compress(pickle.dumps((level, active_trees, self.pending, shape)), 1)
        )
        self.rows.sparkSession.sparkContext.setLocalProperty(
            _REQUEST_KEY, request.decode()
        )

        partials_df, num_partials = self.task_sums, self.partitions
        partials_df = (
            partials_df.withColumn("part", F.spark_partition_id())
            if num_partials > FAN_IN
            else partials_df
        )
        while num_partials > FAN_IN:
            grouped = partials_df.groupBy(F.expr(f"part DIV {FAN_IN} AS part"))
            num_partials = math.ceil(num_partials / FAN_IN)
            partials_df = grouped.agg(
                F.udf(lambda blobs: _sum_partials(blobs).tobytes(), "binary")(
                    F.collect_list("sums")
                ).alias("sums")
            )
        return _sum_partials([row.sums for row in partials_df.collect()]).reshape(shape)

    def grow(self, trees: Sequence[Tree], learning_rates: dict[int, float]) -> None:
        """Grow the empty ``trees`` of the series in ``learning_rates``, using histogram subtraction for siblings."""
        hists = {}
        for level in range(
            max((self.series[index].depth for index in learning_rates), default=0)
        ):
            active = [
                index for index in learning_rates if level < self.series[index].depth
            ]
            node_masks = {
                index: _mark_smaller_children(trees[index], hists.get(index))
                for index in active
            }
            for index, hist in zip(active, self._tallies(trees, node_masks, level)):
                if level:
                    sibling_hist = (hists[index] - hist).repeat(2, axis=1)
                    hist = np.where(
                        node_masks[index][:, None, None],
                        hist.repeat(2, axis=1),
                        sibling_hist,
                    )
                hists[index] = hist
            nodes = [
                (trees[index], node, learning_rates[index])
                for index in active
                for node in range(2**level, 2 * 2**level)
            ]
            _split_nodes(
                nodes, np.concatenate([hists[index] for index in active], axis=1)
            )

    def subtract(self, trees: Sequence[Tree]) -> None:
        """Subtract the predictions of one tree per series from the residuals."""
        series, bins = self.series, self.bins
        self.pending.append(
            [
                (
                    _get_level_splits(tree, config.depth),
                    _get_leaf_updates(tree, config.depth),
                )
                for tree, config in zip(trees, series)
            ]
        )
        if len(self.pending) < PENDING_TREES:
            return
        pending, self.pending = self.pending, []

        def apply_pending(block: _Block) -> pa.RecordBatch:
            route = block.router(bins)
            residuals = {
                index: block.left_over(index, None, pending, route)
                for index in block.residuals
            }
            return block._replace(residuals=residuals).as_row()

        previous_df = self.rows
        rehashed_df = previous_df.withColumn(
            "lots", F.expr("transform(numbers, lot -> xxhash64(lot))")
        ).drop("numbers")
        self._store(
            rehashed_df.mapInArrow(
                lambda batches: map(apply_pending, _Block.read(batches, series)),
                _BLOCKS_SCHEMA,
            )
        )
        previous_df.unpersist()


def _split_nodes(nodes: Sequence[tuple[Tree, int, float]], hists: np.ndarray) -> None:
    """Split each existing (tree, node, learning rate), setting its and its children's steps to rate * mean residual."""
    has_rows = hists[0, :, 0].any(axis=1)
    bins = hists.shape[3]
    indices = [
        index
        for index, (tree, node, _) in enumerate(nodes)
        if has_rows[index] and (node == 1 or node in tree)
    ]
    if not indices:
        return
    cells, gains = histograms.find_best_dense_splits(
        hists[:, indices], np.ones(len(indices))
    )
    cumulative = hists[:, indices, cells // bins].cumsum(axis=2)
    parent = cumulative[:, :, -1]
    left = cumulative[:, np.arange(len(indices)), cells % bins - 1]
    means = np.transpose(
        [total / np.maximum(count, 1) for count, total in (parent, left, parent - left)]
    )
    for index, cell, gain, node_means in zip(
        indices, cells.tolist(), gains.tolist(), means.tolist()
    ):
        tree, node, learning_rate = nodes[index]
        tree[node], *children = (
            Node(round(learning_rate * mean)) for mean in node_means
        )
        if gain:
            tree[node], tree[2 * node], tree[2 * node + 1] = (
                Node(tree[node].step, cell, gain),
                *children,
            )
