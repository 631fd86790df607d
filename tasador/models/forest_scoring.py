"""Score large forests directly from the subtree bundles built in training, without expanding to one row per node.

Rows are binned and stacked into blocks, as in training. Each block is routed locally through the broadcast upper
trees, its rows are shuffled to the bundles holding the subtrees they reach, and the leaf values are summed by block.
Rows with identical bins are deduplicated and traversed once for all forests that are slices of the same trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.models import blocks
from tasador.models.tree_arrays import MODEL_INDEX, TreeArrays
from tasador.models.twigs import SubtreeBundle
from tasador.operators.frames import union_all
from tasador.storage import store_with_metrics

FOREST_MEAN = "_forest_mean"

# Forests whose combined node count cannot exceed this are better unpacked and broadcast.
LARGE_NODES = 1_000_000
# Approximate maximum number of visits (row-tree pairs) per block, and target number per task.
BLOCK_VISITS, TASK_VISITS = 3_000_000, 10_000_000

# Each block has one row without a bundle, whose content is the block's ``_MEMBER_DTYPE`` records.
_VISITS_SCHEMA = "block bigint, tree int, rows binary, content binary, source int, bundle bigint, root int"
_VALUES_SCHEMA = "block bigint, tree int, rows binary, content binary, source int"
_MEMBER_DTYPE = np.dtype(
    [("row", "i8"), ("model", "i4"), ("place", "i4"), ("sum", "f8")]
)
_POSITION_DTYPE = np.dtype("u2")


@dataclass(frozen=True, eq=False)
class PackedTrees:
    """Trees trained on ``rows`` examples, with labels quantized to integers n as ``centre`` + ``unit`` * n.

    ``trunks`` follows ``twigs.NODE_SCHEMA``. ``twigs`` has the (tree, root, bundle) of each subtree in ``bundles``.
    """

    trunks: Sequence[tuple]
    twigs: Sequence[tuple[int, int, int]]
    bundles: DataFrame
    cuts: Mapping[str, Sequence[float]]
    bins: int
    rows: int
    centre: float
    unit: float


class ForestSlice(NamedTuple):
    """A forest made of the first ``trees`` trees of its source, truncated at ``depth``."""

    source: PackedTrees
    trees: int
    depth: int

    @property
    def most_nodes(self) -> int:
        return 2 * self.trees * min(2**self.depth, self.source.rows)


class _RoutingPlan(NamedTuple):
    """Broadcast routing data for one source. ``models`` has each model's tree count and index into ``depths``.

    ``trunks`` has each upper tree's splits and, per slot, its values by depth, its bundle and its root in that bundle.
    """

    cuts: Mapping[int, np.ndarray]
    bins: int
    centre: float
    unit: float
    depths: Sequence[int]
    models: Mapping[int, tuple[int, int]]
    trunks: Sequence[tuple[Sequence[blocks.Level], np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        source: PackedTrees,
        forests: Mapping[int, ForestSlice],
        columns: Sequence[str],
    ) -> _RoutingPlan:
        depths = sorted({forest.depth for forest in forests.values()})
        upper_trees = defaultdict(blocks.UpperTree)
        means = {}
        for tree, node, samples, total, cell, _ in sorted(source.trunks):
            means[tree, node] = source.centre + total / samples * source.unit
            if cell is not None:
                upper_trees[tree].split(node, cell)
        bundle_sizes = defaultdict(int)
        locations = {}
        routes = []
        for tree, node, bundle in sorted(source.twigs):
            locations[tree, node], bundle_sizes[bundle] = (
                bundle,
                bundle_sizes[bundle],
            ), bundle_sizes[bundle] + 1
        for tree in range(max(forest.trees for forest in forests.values())):
            leaves = sorted(upper_trees[tree].places, key=upper_trees[tree].places.get)
            leaves_by_depth = (
                [node >> max(node.bit_length() - 1 - depth, 0) for node in leaves]
                for depth in depths
            )
            values = np.array(
                [
                    [means.get((tree, node), 0.0) for node in nodes]
                    for nodes in leaves_by_depth
                ]
            )
            bundles, roots = np.array(
                [locations.get((tree, node), (-1, -1)) for node in leaves]
            ).T
            routes.append(
                (
                    list(upper_trees[tree].levels.values()),
                    values,
                    bundles,
                    roots.astype(np.int32),
                )
            )
        bin_edges = {
            columns.index(name): np.array(edges) for name, edges in source.cuts.items()
        }
        models = {
            index: (forest.trees, depths.index(forest.depth))
            for index, forest in forests.items()
        }
        return cls(
            bin_edges, source.bins, source.centre, source.unit, depths, models, routes
        )

    def as_blocks(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bin and deduplicate the rows of these models, yielding each block's distinct rows and member records."""
        batch = batch.filter(np.isin(batch[MODEL_INDEX].to_numpy(), list(self.models)))
        bins = [
            np.searchsorted(edges, batch.column(column).to_numpy())
            for column, edges in self.cuts.items()
        ]
        bins = np.column_stack(
            [feature_bins.astype(blocks.bin_dtype(self.bins)) for feature_bins in bins]
        )
        _, unique_idx, inverse = np.unique(
            bins.view(f"V{bins.itemsize * len(self.cuts)}").ravel(), True, True
        )
        block_size = min(
            math.ceil(BLOCK_VISITS / len(self.trunks)), np.iinfo(_POSITION_DTYPE).max
        )
        for start in range(0, len(unique_idx), block_size):
            row_idx = np.flatnonzero(
                (inverse >= start) & (inverse < start + block_size)
            )
            members = np.zeros(len(row_idx), _MEMBER_DTYPE)
            members["row"], members["model"] = (
                batch[name].to_numpy().take(row_idx) for name in ("_row", MODEL_INDEX)
            )
            members["place"] = inverse.take(row_idx) - start
            yield bins.take(unique_idx[start : start + block_size], axis=0), members

    def visits(
        self, source_idx: int, bins: np.ndarray, members: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``_VISITS_SCHEMA`` batches of a block, using its first member's row ID as the block ID."""

        def make_batch(
            tree: int, rows: pa.Array, content: pa.Array, *location: np.ndarray
        ) -> pa.RecordBatch:
            block_ids, trees, sources = (
                np.full(len(rows), value)
                for value in (members["row"][0], *np.int32([tree, source_idx]))
            )
            return pa.record_batch(
                [block_ids, trees, rows, content, sources, *location],
                blocks.names(_VISITS_SCHEMA),
            )

        columns = np.ascontiguousarray(bins.T)
        upper_sums = np.zeros((len(self.depths), len(bins)))
        for tree, (levels, values, bundles, roots) in enumerate(self.trunks):
            row_slots = blocks.reached(columns, levels, len(bundles), self.bins)
            if values.any():
                upper_sums += values.take(row_slots, axis=1)
            self.close(members, upper_sums, tree + 1)
            order, counts = np.argsort(row_slots, kind="stable"), np.bincount(
                row_slots, minlength=len(bundles)
            )
            payloads = (
                blocks.packed(array, counts.cumsum())
                for array in (order.astype(_POSITION_DTYPE), bins.take(order, axis=0))
            )
            yield make_batch(tree, *payloads, bundles, roots).filter(
                (counts > 0) & (bundles >= 0)
            )
        yield make_batch(
            -1,
            pa.array([b""]),
            pa.array([members.tobytes()]),
            np.int64([-1]),
            np.int32([-1]),
        )

    def close(self, members: np.ndarray, sums: np.ndarray, num_trees: int) -> None:
        """Add ``sums``, indexed by depth and block position, to the members whose forest has ``num_trees`` trees."""
        for index, depth_idx in (
            (index, depth_idx)
            for index, (size, depth_idx) in self.models.items()
            if size == num_trees
        ):
            member_idx = np.flatnonzero(members["model"] == index)
            members["sum"][member_idx] += sums[depth_idx, members["place"][member_idx]]

    def opened(self, bundle: SubtreeBundle) -> TreeArrays:
        """Unpack a bundle into trees over bins, with one value per depth limit. Deeper nodes use their ancestor's, or 0."""
        children = np.arange(len(bundle.cell)).repeat(2)
        mean = self.centre + bundle.total / bundle.samples * self.unit
        for parents, left, right in bundle.levels:
            children[2 * parents], children[2 * parents + 1] = np.r_[left], np.r_[right]
        values = np.empty((len(mean), len(self.depths)))
        for depth_idx, depth in enumerate(self.depths):
            node_values = np.where(too_deep := bundle.node >> depth > 1, 0, mean)
            for parents, *sides in bundle.levels if too_deep.any() else ():
                for side in sides:
                    np.copyto(
                        node_values[side],
                        node_values.take(parents),
                        where=too_deep[side],
                    )
            values[:, depth_idx] = node_values
        feature_idx = (bundle.cell // self.bins).astype(np.intp)
        threshold = (bundle.cell - feature_idx * self.bins - 1).astype(
            blocks.bin_dtype(self.bins)
        )
        return TreeArrays(
            np.zeros_like(bundle.tree),
            bundle.tree,
            bundle.node,
            feature_idx,
            threshold,
            values,
            children,
        )


def _concat_buffers(buffers: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_numpy(zero_copy_only=False)), dtype)


def _route_to_bundles(
    guides: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks.concat_into_blocks(batches):
        for source_idx, plan in enumerate(
            _RoutingPlan(*fields) for fields in guides.value
        ):
            yield from (
                pa.concat_batches(list(plan.visits(source_idx, *block)))
                for block in plan.as_blocks(batch)
            )


def _traverse_bundles(
    guides: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_VALUES_SCHEMA`` batches for visits sorted after their bundle. Rows before any bundle pass through."""
    trees = None
    for batch in batches:
        for bundle_row, end in pairwise(
            [
                -1,
                *pc.indices_nonzero(batch["cells"].is_valid()).to_pylist(),
                batch.num_rows,
            ]
        ):
            if bundle_row >= 0:
                plan = _RoutingPlan(*guides.value[batch["source"][bundle_row].as_py()])
                trees = plan.opened(SubtreeBundle(batch, bundle_row))
            visits = batch[bundle_row + 1 : end]
            if not visits.num_rows:
                continue
            if trees:
                counts = (
                    pc.binary_length(visits["rows"]).to_numpy()
                    // _POSITION_DTYPE.itemsize
                )
                bins = _concat_buffers(
                    visits["content"], trees.threshold.dtype
                ).reshape(-1, len(plan.cuts))
                leaves = trees.walk(
                    visits["root"].to_numpy().astype(np.intp).repeat(counts),
                    np.arange(len(bins)),
                    bins,
                )
                values = blocks.packed(
                    trees.value.take(leaves, axis=0), counts.cumsum()
                ).cast(visits["content"].type)
                visits = visits.set_column(
                    visits.schema.get_field_index("content"), "content", values
                )
            yield visits.select(blocks.names(_VALUES_SCHEMA))


def _average_tree_predictions(guides: Broadcast, predictions: pa.Table) -> pa.Table:
    """Return the mean tree prediction for each member of a block, summing in tree order."""
    predictions = predictions.sort_by("tree")
    plan = _RoutingPlan(*guides.value[predictions["source"][0].as_py()])
    tree_ids = predictions["tree"].to_numpy()
    members = _concat_buffers(predictions["content"][:1], _MEMBER_DTYPE).copy()
    sums = np.zeros((len(plan.depths), members["place"].max() + 1))
    for start, end in pairwise(
        [0, *sorted({num_trees for num_trees, _ in plan.models.values()})]
    ):
        chunk = predictions[slice(*np.searchsorted(tree_ids, [start, end]))]
        positions = _concat_buffers(chunk["rows"], _POSITION_DTYPE).astype(np.intp)
        values = _concat_buffers(chunk["content"], np.dtype("f8"))
        for depth_idx, depth_sums in enumerate(sums):
            np.add.at(depth_sums, positions, values[depth_idx :: len(sums)])
        plan.close(members, sums, end)
    for index, (num_trees, _) in plan.models.items():
        members["sum"][members["model"] == index] /= num_trees
    return pa.table({"_row": members["row"], FOREST_MEAN: members["sum"]})


def add_forest_means(df: DataFrame, forests: Mapping[int, ForestSlice]) -> DataFrame:
    """Add a ``FOREST_MEAN`` column: the prediction of the forest at each row's ``MODEL_INDEX``, or 0 if there is none."""
    sc = df.sparkSession.sparkContext
    sources = defaultdict(dict)
    for index, forest in forests.items():
        sources[forest.source][index] = forest
    columns = [
        "_row",
        MODEL_INDEX,
        *dict.fromkeys(name for source in sources for name in source.cuts),
    ]
    plans = sc.broadcast(
        [
            tuple(_RoutingPlan.of(source, slices, columns))
            for source, slices in sources.items()
        ]
    )

    has_forest = F.col(MODEL_INDEX).isin(list(forests))
    df, (num_rows,) = store_with_metrics(
        df.withColumn("_row", F.monotonically_increasing_id()), F.count_if(has_forest)
    )
    num_cores = sc.defaultParallelism
    max_trees = max(forest.trees for forest in forests.values())
    num_tasks = num_cores * (num_rows * max_trees // (num_cores * TASK_VISITS) + 1)
    # With fewer bundles than tasks, salt the partition key (``lane``) and replicate each bundle once per salt value.
    num_salts = math.ceil(
        num_tasks
        / max(
            sum(len({bundle for *_, bundle in source.twigs}) for source in sources), 1
        )
    )

    visits_df = (
        df.filter(has_forest)
        .select(*map(quoted, columns))
        .mapInArrow(partial(_route_to_bundles, plans), _VISITS_SCHEMA)
    )
    visits_df = visits_df.withColumn(
        "lane", F.expr(f"if(bundle < 0, block, pmod(xxhash64(block), {num_salts}))")
    )
    bundles_df = union_all(
        source.bundles.withColumn("source", F.lit(index))
        for index, source in enumerate(sources)
    )
    bundles_df = bundles_df.withColumn(
        "lane", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
    )
    partitioned_df = visits_df.unionByName(
        bundles_df, allowMissingColumns=True
    ).repartition(num_tasks, "bundle", "source", "lane")
    values_df = partitioned_df.sortWithinPartitions(
        "bundle", "source", "block"
    ).mapInArrow(partial(_traverse_bundles, plans), _VALUES_SCHEMA)
    by_block = values_df.repartition(num_tasks, "block").groupBy("block")
    means_df = by_block.applyInArrow(
        lambda table: _average_tree_predictions(plans, table),
        f"_row bigint, {FOREST_MEAN} double",
    )
    unmatched_df = df.filter(~has_forest).withColumn(FOREST_MEAN, F.lit(0.0))
    return (
        df.filter(has_forest)
        .join(means_df.hint("merge"), "_row")
        .unionByName(unmatched_df)
        .drop("_row")
    )
