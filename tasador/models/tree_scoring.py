"""Distributed scoring of tree ensembles of any size from a node table.

Small models are broadcast in full and scored without a shuffle. For large models, only the top levels of each tree
are broadcast (``TreeScorer.crown``), and the subtrees below are partitioned into buckets. Each row traverses the top
levels locally and is then sent only to the buckets of the subtrees it reached; each such record is called a visit.
Subtrees that are still too large are split again in the same way, so no task ever needs a whole tree. Nodes, visits
and the resulting values are all shuffled in packed blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.models.blocks import concat_into_blocks
from tasador.models.tree_arrays import (
    MODEL_INDEX,
    QuickScorer,
    TreeArrays,
    build_feature_matrix,
)
from tasador.operators.frames import create_local_df, union_all
from tasador.operators.parcels import BLOCK_SCHEMA, unpack_blocks, pack_blocks
from tasador.storage import checkpoint, store_with_metrics

TREE_SUM = "_tree_sum"

# Every root is always broadcast, plus as many deeper nodes as fit within this limit.
BROADCAST_NODES = 1_000_000
MAX_TREES = 1_000_000
# Maximum number of nodes per subtree, and the approximate number per bucket.
BUCKET_NODES = 250_000
# A bucket with more subtree visits than this is salted, which replicates its nodes to several tasks.
VISITS_PER_SALT = 1_000_000
# Minimum number of blocks needed to fill one salted task, so that blocks can be distributed evenly.
BLOCKS_PER_SALT = 16
TREES_PER_VISIT = 16
# A task only uses QuickScorer up to these tree counts, in total and per model.
SIEVED_TREES, SIEVED_MODEL_TREES = 20_000, 500
# Approximate number of visit results that one task aggregates.
MAX_VALUES_PER_SUM = 2_000_000
# A feature with at most this many thresholds is shuffled as a one-byte bin: the count of thresholds below its value.
MAX_UINT8_THRESHOLDS = 255

# Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Spark recomputes the size of every column of a Python batch after each row, so node fields are sent as two arrays.
_NODE_FIELDS = {
    "numbers": (MODEL_INDEX, "tree", "node", "position", "depth"),
    "figures": ("threshold", "node_value"),
}


class _BucketRange(NamedTuple):
    """One model's range of buckets, starting at ``first``, and its approximate number of ``visits`` per row.

    Subtrees are partitioned by tree, and also by subtree root when the trees are larger than a bucket.
    """

    first: int = 0
    by_tree: int = 1
    by_root: int = 1
    visits: int = 0

    @classmethod
    def planned(cls, first: int, trees: int, nodes: int) -> _BucketRange:
        by_tree = min(math.ceil(nodes / BUCKET_NODES), trees)
        visits = by_tree * math.ceil(trees / by_tree / TREES_PER_VISIT)
        return cls(first, by_tree, math.ceil(nodes / BUCKET_NODES / by_tree), visits)

    @property
    def end(self) -> int:
        return self.first + self.by_tree * self.by_root

    def of(self, tree: np.ndarray, root: np.ndarray) -> np.ndarray:
        root_bucket = (root.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
            np.int64
        ) * self.by_root >> 32
        return self.first + tree % self.by_tree * self.by_root + root_bucket


def _assign_buckets(
    buckets: Mapping[int, _BucketRange],
    model: np.ndarray,
    tree: np.ndarray,
    root: np.ndarray,
) -> np.ndarray:
    bucket_ids = np.zeros(len(model), np.int64)
    for index, bucket_range in buckets.items():
        model_rows = np.flatnonzero(model == index)
        bucket_ids[model_rows] = bucket_range.of(
            tree.take(model_rows), root.take(model_rows)
        )
    return bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))


class _ThresholdIndex(NamedTuple):
    """Sorted thresholds for each feature column, or ``None`` if there are too many to bin into one byte."""

    columns: Mapping[str, np.ndarray | None]

    def narrowed(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        for name, thresholds in self.columns.items():
            if thresholds is not None:
                bins = np.searchsorted(thresholds, rows[name].to_numpy()).astype(
                    np.uint8
                )
                rows = rows.set_column(
                    rows.schema.get_field_index(name), name, pa.array(bins)
                )
        return rows

    def matrix(self, rows: pa.Table) -> np.ndarray:
        """Decode rows binned by :meth:`narrowed` into a feature matrix that splits the same way as the original."""
        decoded = np.zeros((rows.num_rows, len(self.columns) + 1))
        for position, (name, thresholds) in enumerate(self.columns.items(), 1):
            values = rows[name].to_numpy()
            decoded[:, position] = (
                values
                if thresholds is None
                else np.append(thresholds, np.nan).take(values)
            )
        return decoded


def _traverse_top_levels(
    trees: TreeArrays,
    model: np.ndarray,
    matrix: np.ndarray,
    buckets: Mapping[int, _BucketRange],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse each row's trees, yielding row indices and their terminal nodes for trees that share a bucket."""
    all_roots = np.flatnonzero(trees.node == 1)
    for index in np.intersect1d(model, trees.model[all_roots]):
        roots, rows = all_roots[trees.model[all_roots] == index], np.flatnonzero(
            model == index
        )
        _, by_tree, by_root, _ = buckets.get(index, _BucketRange())
        groups = trees.tree[roots] % by_tree
        for group_roots in (roots[groups == group] for group in np.unique(groups)):
            for chunk in np.array_split(
                group_roots,
                (
                    len(group_roots)
                    if by_root > 1
                    else math.ceil(len(group_roots) / TREES_PER_VISIT)
                ),
            ):
                yield rows, trees.walk(
                    chunk[:, None].repeat(len(rows), axis=1), rows, matrix
                ).T


class _TopLevelScorer:
    """Scores one task's batches against the broadcast top levels. ``values`` holds each node's contribution."""

    def __init__(self, trees: TreeArrays, values: np.ndarray):
        self.trees = trees
        self.values = values
        self.roots = np.flatnonzero(trees.node == 1)
        self.sieves = {}

    def _reached(self, index: int, matrix: np.ndarray) -> Iterable[np.ndarray]:
        """Return the terminal nodes of the matrix's rows for one model, in chunks of trees."""
        roots = self.roots[self.trees.model[self.roots] == index]
        if (
            index not in self.sieves
            and len(self.roots) <= SIEVED_TREES
            and len(roots) <= SIEVED_MODEL_TREES
        ):
            self.sieves[index] = QuickScorer.of(self.trees, roots)
        num_chunks = math.ceil(len(roots) / TREES_PER_VISIT)
        rows = np.arange(len(matrix))
        if quick_scorer := self.sieves.get(index):
            return np.array_split(quick_scorer.reached(matrix), num_chunks)
        start_chunks = (
            chunk[:, None].repeat(len(rows), axis=1)
            for chunk in np.array_split(roots, num_chunks)
        )
        return (self.trees.walk(start_idx, rows, matrix) for start_idx in start_chunks)

    def of(self, model: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(model))
        for index in np.intersect1d(model, self.trees.model[self.roots]).tolist():
            rows = np.flatnonzero(model == index)
            totals[rows] = sum(
                self.values.take(node_idx).sum(axis=0)
                for node_idx in self._reached(index, matrix[rows])
            )
        return totals


def _with_subtree_roots(
    rows: pa.Table | pa.RecordBatch,
    row_idx: np.ndarray,
    trees: TreeArrays,
    node_idx: np.ndarray,
):
    """Add ``trees`` and ``roots`` list columns for the nodes where traversal resumes. ``row_idx`` must be sorted."""
    offsets = np.searchsorted(row_idx, np.arange(rows.num_rows + 1)).astype(np.int32)
    for name, values in (("trees", trees.tree), ("roots", trees.node)):
        rows = rows.append_column(
            name, pa.ListArray.from_arrays(offsets, values[node_idx])
        )
    return rows


def _pack_visits(
    visits: pa.Table | pa.RecordBatch, buckets: Mapping[int, _BucketRange]
) -> pa.Table:
    """Pack visits into blocks by bucket. All subtrees of a visit are in the same bucket."""
    tree, root = (
        pc.list_element(visits[name], 0).to_numpy() for name in ("trees", "roots")
    )
    subtree_counts = pc.list_value_length(visits["trees"]).to_numpy()
    max_block_rows = math.ceil(
        VISITS_PER_SALT / BLOCKS_PER_SALT / subtree_counts.max(initial=1)
    )
    return pack_blocks(
        visits,
        _assign_buckets(buckets, visits[MODEL_INDEX].to_numpy(), tree, root),
        max_block_rows,
        subtree_counts,
    )


def _pack_nodes(
    buckets: Mapping[int, _BucketRange], top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack nodes into blocks by the bucket of their subtree rooted at depth ``top``."""
    for batch in concat_into_blocks(batches):
        nodes = pa.record_batch(
            {
                name: batch[column]
                .flatten()
                .take(np.arange(offset, batch.num_rows * len(fields), len(fields)))
                for column, fields in _NODE_FIELDS.items()
                for offset, name in enumerate(fields)
            }
        )
        model, tree, node, depth = (
            nodes[name].to_numpy() for name in (MODEL_INDEX, "tree", "node", "depth")
        )
        yield from pack_blocks(
            nodes.drop_columns("depth"),
            _assign_buckets(buckets, model, tree, node >> (depth - top)),
        ).to_batches()


def _traverse_subtrees(
    visits: pa.Table, nodes: pa.Table, thresholds: _ThresholdIndex, bottom: int | None
) -> tuple[pa.Table, pa.Table]:
    """Return each visit's ``value`` summed over finished traversals, and a new visit for each that reaches ``bottom``."""
    trees = TreeArrays.of(nodes)
    row_idx = pc.list_parent_indices(visits["trees"]).to_numpy()
    start_idx = trees.find(
        *(pc.list_flatten(visits[name]).to_numpy() for name in ("trees", "roots"))
    )
    node_idx = trees.walk(start_idx, row_idx, thresholds.matrix(visits))
    finished = (
        np.ones(len(node_idx), bool)
        if bottom is None
        else trees.node[node_idx] < 2**bottom
    )
    totals = pa.array(
        np.bincount(
            row_idx[finished], trees.value[node_idx[finished]], visits.num_rows
        ),
        pa.float64(),
    )
    next_visits = visits.drop_columns(["trees", "roots"]).take(row_idx[~finished])
    next_visits = _with_subtree_roots(
        next_visits, np.arange(next_visits.num_rows), trees, node_idx[~finished]
    )
    return visits.select(["_row"]).append_column("value", totals), next_visits


def _sum_by_row(parcels: pa.Table) -> pa.Table:
    """Sum the packed values by ``_row``. The row IDs must span a small range."""
    row_ids, values = (column.to_numpy() for column in unpack_blocks(parcels).columns)
    min_row_id = row_ids.min()
    offsets = np.flatnonzero(np.bincount(row_ids - min_row_id))
    return pa.table(
        {
            "_row": offsets + min_row_id,
            "_below": np.bincount(row_ids - min_row_id, values)[offsets],
        }
    )


class TreeScorer:
    """Scores trees from a node table in which ``position`` is a 1-based feature index, or 0 for a constant 0."""

    def __init__(self, nodes: DataFrame):
        # The rounded logarithm is either the depth or one too high, which the second step corrects.
        nodes = nodes.where("node > 0").withColumn(
            "depth", F.expr("int(log2(node) + 0.5)")
        )
        nodes = nodes.withColumn(
            "depth", F.expr("depth - int(shiftright(node, depth) = 0)")
        )
        levels = (
            nodes.groupBy(MODEL_INDEX, "tree", "depth")
            .count()
            .groupBy(MODEL_INDEX, "depth")
        )
        levels = (
            levels.agg(F.sum("count").alias("nodes"), F.max("count").alias("widest"))
            .toArrow()
            .to_pandas()
        )
        self.trees = levels[levels.depth == 0].set_index(MODEL_INDEX).nodes
        if self.trees.sum() > MAX_TREES:
            raise ValueError(f"At most {MAX_TREES} trees can be scored at once.")

        # Broadcast the smallest models in full, reserving part of the budget for the top levels of the others.
        model_sizes = levels.groupby(MODEL_INDEX).nodes.sum().sort_values()
        small_model_budget = (
            BROADCAST_NODES
            if model_sizes.sum() <= BROADCAST_NODES
            else 0.95 * BROADCAST_NODES
        )
        self.buckets, next_bucket = {}, 0
        for model, size in model_sizes[
            model_sizes.cumsum() > small_model_budget
        ].items():
            self.buckets[model] = _BucketRange.planned(
                next_bucket, int(self.trees.get(model, 1)), size
            )
            next_bucket = self.buckets[model].end
        large_model_levels = levels[
            levels[MODEL_INDEX].isin(list(self.buckets))
        ].groupby("depth")
        self.widest = large_model_levels.widest.max().to_dict()
        cumulative_nodes = large_model_levels.nodes.sum().cumsum()
        self.depth = max(
            cumulative_nodes[
                cumulative_nodes <= BROADCAST_NODES - small_model_budget
            ].index.tolist(),
            default=0,
        )

        is_large = F.col(MODEL_INDEX).isin(list(self.buckets))
        self.deep = nodes.where(is_large)
        if len(self.trees):
            # A predicate on the node ID alone can be pushed down to the scan.
            max_depth = max(
                [
                    self.depth,
                    *levels.depth[~levels[MODEL_INDEX].isin(list(self.buckets))],
                ]
            )
            top_levels_df = nodes.where(F.col("node") <= 2 ** (max_depth + 1) - 1)
            top_levels_df = top_levels_df.where(
                ~is_large | (F.col("node") < 2 ** (self.depth + 1))
            ).drop("depth")
            self.crown = nodes.sparkSession.sparkContext.broadcast(
                tuple(TreeArrays.of(top_levels_df.toArrow()))
            )

    def add_sums(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``TREE_SUM`` column with the sum of each row's terminal node values across its model's trees."""
        if not len(self.trees):
            return rows.withColumn(TREE_SUM, F.lit(0.0))
        top_levels, buckets, min_subtree_root, scorer = (
            self.crown,
            self.buckets,
            2**self.depth,
            None,
        )

        @F.arrow_udf("double")
        def sum_top_levels(model: pa.Array, *columns: pa.Array) -> pa.Array:
            nonlocal scorer
            if scorer is None:
                trees = TreeArrays(*top_levels.value)
                is_subtree_root = np.isin(trees.model, list(buckets)) & (
                    trees.node >= min_subtree_root
                )
                scorer = _TopLevelScorer(
                    trees, np.where(is_subtree_root, 0.0, trees.value)
                )
            return pa.array(scorer.of(model.to_numpy(), build_feature_matrix(columns)))

        # Marked non-deterministic only so that a downstream filter on the result does not score every row twice.
        top_level_sum = sum_top_levels.asNondeterministic()(
            MODEL_INDEX, *map(quoted, features)
        )
        if not buckets:
            return rows.withColumn(TREE_SUM, top_level_sum)

        is_large = F.col(MODEL_INDEX).isin(list(buckets))
        rows, (row_count,) = store_with_metrics(
            rows.withColumn("_row", F.monotonically_increasing_id()),
            F.count_if(is_large),
        )
        subtree_sums_df = self._subtree_sums(rows.where(is_large), features, row_count)
        rows = rows.withColumn(TREE_SUM, top_level_sum).join(
            subtree_sums_df, "_row", "left"
        )
        return rows.withColumn(
            TREE_SUM, F.expr(f"{TREE_SUM} + coalesce(_below, 0)")
        ).drop("_row", "_below")

    @cached_property
    def _thresholds(self) -> dict[int, np.ndarray | None]:
        """The large models' thresholds by feature position, or ``None`` where there are too many for one byte."""
        distinct_df = (
            self.deep.where("position > 0 AND NOT isnan(threshold)")
            .select("position", "threshold")
            .distinct()
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY position ORDER BY threshold) AS place"
        )
        lowest_df = (
            distinct_df.dropna()
            .selectExpr("*", rank_expr)
            .where(f"place <= {MAX_UINT8_THRESHOLDS + 1}")
        )
        threshold_rows = (
            lowest_df.groupBy("position")
            .agg(F.sort_array(F.collect_list("threshold")))
            .collect()
        )
        return {
            position: np.array(values) if len(values) <= MAX_UINT8_THRESHOLDS else None
            for position, values in threshold_rows
        }

    def _visits(self, rows: DataFrame, thresholds: _ThresholdIndex) -> DataFrame:
        """Route each row to the buckets it reaches from the top levels, as packed visits with ``trees`` and ``roots``."""
        top_levels = self.crown
        buckets = self.buckets
        min_subtree_root = 2**self.depth

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = TreeArrays(*top_levels.value)
            for batch in concat_into_blocks(batches):
                matrix = build_feature_matrix(batch.columns[2:])
                binned = thresholds.narrowed(batch)
                for model_rows, node_idx in _traverse_top_levels(
                    trees, batch[MODEL_INDEX].to_numpy(), matrix, buckets
                ):
                    is_subtree_root = trees.node[node_idx] >= min_subtree_root
                    needs_visit = is_subtree_root.any(axis=1)
                    row_idx = is_subtree_root[needs_visit].nonzero()[0]
                    visits = _with_subtree_roots(
                        binned.take(model_rows[needs_visit]),
                        row_idx,
                        trees,
                        node_idx[is_subtree_root],
                    )
                    yield from _pack_visits(visits, buckets).to_batches()

        return rows.mapInArrow(route_rows, BLOCK_SCHEMA)

    def _loads(self, rows: DataFrame) -> DataFrame:
        """Return the bucket ``address`` and total ``size`` of each task's :meth:`_visits`, without packing them."""
        top_levels = self.crown
        buckets = self.buckets
        min_subtree_root = 2**self.depth

        def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = TreeArrays(*top_levels.value)
            visit_counts = np.zeros(len(trees.node), np.int64)
            for batch in concat_into_blocks(batches):
                matrix = build_feature_matrix(batch.columns[2:])
                for _, node_idx in _traverse_top_levels(
                    trees, batch[MODEL_INDEX].to_numpy(), matrix, buckets
                ):
                    np.add.at(visit_counts, node_idx.ravel(), 1)
            node_idx = np.flatnonzero(
                (visit_counts > 0) & (trees.node >= min_subtree_root)
            )
            bucket_ids = _assign_buckets(
                buckets,
                trees.model[node_idx],
                trees.tree[node_idx],
                trees.node[node_idx],
            )
            yield pa.record_batch(
                {"address": bucket_ids.astype(np.int64), "size": visit_counts[node_idx]}
            )

        return rows.mapInArrow(count_visits, "address bigint, size bigint")

    def _bottom(self, top: int) -> int | None:
        """Return the depth at which to split subtrees rooted at ``top`` to fit a bucket, or ``None`` if they fit whole."""
        depths = range(top, max(self.widest) + 1)
        sizes = accumulate(
            min(2 ** (depth - top), self.widest.get(depth, 0)) for depth in depths
        )
        return next(
            (
                max(depth - 1, top + 1)
                for depth, size in zip(depths, sizes)
                if size > BUCKET_NODES
            ),
            None,
        )

    def _dealt(
        self, visits_df: DataFrame, loads_df: DataFrame, nodes: DataFrame, top: int
    ) -> list[GroupedData]:
        """Co-partition visit and node blocks by the salted bucket of their subtrees rooted at depth ``top``."""
        salt_counts = (
            loads_df.groupBy("address")
            .agg(F.ceil(F.sum("size") / VISITS_PER_SALT))
            .collect()
        )
        *task_offsets, num_tasks = accumulate(
            (count for _, count in salt_counts), initial=0
        )
        salt_plan = [(*row, offset) for row, offset in zip(salt_counts, task_offsets)]
        salt_plan = F.broadcast(
            create_local_df(
                visits_df.sparkSession,
                salt_plan,
                "address bigint, lanes int, first int",
            )
        )
        nodes = nodes.select(
            *(F.array(*fields).alias(column) for column, fields in _NODE_FIELDS.items())
        )
        nodes = nodes.mapInArrow(partial(_pack_nodes, self.buckets, top), BLOCK_SCHEMA)
        salted_dfs = (
            visits_df.join(salt_plan, "address").selectExpr(
                "content", "int(first + piece % lanes) AS task"
            ),
            nodes.join(salt_plan, "address").selectExpr(
                "content", "explode(sequence(first, first + lanes - 1)) AS task"
            ),
        )
        return [
            df.repartitionById(max(num_tasks, 1), "task").groupBy("task")
            for df in salted_dfs
        ]

    def _walked(
        self,
        visits_df: DataFrame,
        loads_df: DataFrame,
        thresholds: _ThresholdIndex,
        top: int,
        bottom: int | None,
    ) -> DataFrame:
        """Traverse from depth ``top`` to ``bottom``, returning blocks of values and of unfinished (``onward``) visits."""
        buckets = self.buckets
        rows_per_range = self._summed_rows

        def traverse_bucket(visit_blocks: pa.Table, nodes: pa.Table) -> pa.Table:
            if not visit_blocks.num_rows:
                return pack_blocks(visit_blocks, np.empty(0, int)).append_column(
                    "onward", pa.array([], pa.bool_())
                )
            values, next_visits = _traverse_subtrees(
                unpack_blocks(visit_blocks), unpack_blocks(nodes), thresholds, bottom
            )
            values = pack_blocks(values, values["_row"].to_numpy() // rows_per_range)
            next_visits = _pack_visits(next_visits, buckets)
            is_unfinished = np.repeat(
                [False, True], [values.num_rows, next_visits.num_rows]
            )
            return pa.concat_tables([values, next_visits]).append_column(
                "onward", pa.array(is_unfinished)
            )

        layer_df = self.deep.where(
            F.col("node").between(2**top, 2 ** ((bottom or 62) + 1) - 1)
        )
        grouped_visits, grouped_nodes = self._dealt(visits_df, loads_df, layer_df, top)
        return grouped_visits.cogroup(grouped_nodes).applyInArrow(
            traverse_bucket, f"{BLOCK_SCHEMA.toDDL()}, onward boolean"
        )

    @property
    def _summed_rows(self) -> int:
        return math.ceil(
            MAX_VALUES_PER_SUM
            / max(bucket_range.visits for bucket_range in self.buckets.values())
        )

    def _subtree_sums(
        self, rows: DataFrame, features: Sequence[str], row_count: int
    ) -> DataFrame:
        """Return, for each ``_row``, the sum of its subtree values below the broadcast top levels as ``_below``."""
        column_thresholds = {
            f"_value_{index}": self._thresholds.get(index + 1, np.empty(0))
            for index in range(len(features))
        }
        rows = rows.select("_row", MODEL_INDEX, *map(quoted, features)).toDF(
            "_row", MODEL_INDEX, *column_thresholds
        )
        thresholds = _ThresholdIndex(column_thresholds)
        top = self.depth
        results = []
        visits_df = self._visits(rows, thresholds)
        loads_df = self._loads(rows)
        while bottom := self._bottom(top):
            traversed_df = checkpoint(
                self._walked(visits_df, loads_df, thresholds, top, bottom)
            )
            top = bottom
            results.append(traversed_df.where("NOT onward"))
            visits_df = loads_df = traversed_df.where("onward")
        results = union_all(
            [*results, self._walked(visits_df, loads_df, thresholds, top, None)]
        ).select("address", "content")
        row_ranges = results.repartition(
            row_count // self._summed_rows + 1, "address"
        ).groupBy("address")
        return row_ranges.applyInArrow(_sum_by_row, "_row bigint, _below double")
