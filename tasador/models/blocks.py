"""Blocks of binned examples that a task routes through the upper levels of a tree and aggregates by node.

A block's ``columns`` hold one contiguous array of bin indices per feature. A bin index usually takes one byte, so
evaluating a split is a comparison over contiguous bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain, islice, takewhile

import numpy as np
import pyarrow as pa

from tasador.models.histograms import as_matrix

# Number of Arrow batches concatenated into one block.
BATCHES_PER_BLOCK = 16
# Up to this many splits per level, evaluating every split on all rows is faster than looking up each row's split.
COMPARED_SPLITS = 40
# Features share a joint histogram as long as their bins have at most this many combinations.
JOINT_BINS = 1024
# Maximum number of split masks cached per block.
SPLIT_MASK_CACHE_SIZE = 1024

# The splits of one level, each as (node slot, split cell, right child slot). The left child reuses its parent's slot.
Level = Sequence[tuple[int, int, int]]
# An upper tree's splits, slot count and slots of selected nodes. Executors can deserialize it without this package.
Routes = tuple[Sequence[Level], int, Mapping[int, int]]
# Maps a split cell to a bitmask over the rows of a block, with the bit set for rows that go right.
SplitMaskFn = Callable[[int], np.ndarray]


class UpperTree:
    """The splits of a tree's large nodes, the nodes that are still ``large``, and the bundle of each ``small`` node."""

    def __init__(self) -> None:
        self.levels: dict[int, list[tuple[int, int, int]]] = {}
        self.places = {1: 0}
        self.large = [1]
        self.small = {}

    def split(self, node: int, cell: int) -> None:
        right_slot = len(self.places)
        slot = self.places.pop(node)
        self.places |= {2 * node: slot, 2 * node + 1: right_slot}
        self.levels.setdefault(node.bit_length(), []).append((slot, cell, right_slot))

    def routes_to(self, nodes: Iterable[int]) -> Routes:
        return (
            list(self.levels.values()),
            len(self.places),
            {node: self.places[node] for node in nodes},
        )


def concat_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        yield pa.concat_batches(chunk)


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def packed(values: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per row range, delimited by ``end_offsets``."""
    byte_offsets = (np.append(0, end_offsets) * values[0].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def bin_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(bins - 1)


def to_bin_columns(cells: pa.ListArray, bins: int) -> np.ndarray:
    return np.ascontiguousarray((as_matrix(cells) % bins).T, bin_dtype(bins))


def take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None else values.take(rows)


def make_split_mask_cache(columns: np.ndarray, bins: int) -> SplitMaskFn:
    """Return a memoized split mask function, so that a split shared by several trees is evaluated once per block."""
    return lru_cache(SPLIT_MASK_CACHE_SIZE)(
        lambda cell: np.packbits(columns[cell // bins] >= cell % bins)
    )


def _route_with_bitmasks(
    rows: int, levels: Sequence[Level], places: int, sides: SplitMaskFn
) -> np.ndarray:
    """Route rows like :func:`reached`, using one row bitmask per slot and one per bit of the slot index."""
    slot_masks = {0: np.full(math.ceil(rows / 8), 255, np.uint8)}
    bit_planes = list(
        np.zeros(((places - 1).bit_length(), len(slot_masks[0])), np.uint8)
    )
    for slot, cell, right_slot in chain.from_iterable(levels):
        right_mask = slot_masks[right_slot] = slot_masks[slot] & sides(cell)
        slot_masks[slot] ^= right_mask
        changed_bits = slot ^ right_slot
        while changed_bits:
            bit_planes[bit := changed_bits.bit_length() - 1] ^= right_mask
            changed_bits -= 2**bit
    row_slots = np.zeros(rows, np.min_scalar_type(places))
    for plane in reversed(bit_planes):
        row_slots += row_slots
        row_slots += np.unpackbits(plane, count=rows)
    return row_slots


def reached(
    columns: np.ndarray,
    levels: Sequence[Level],
    places: int,
    bins: int,
    sides: SplitMaskFn | None = None,
) -> np.ndarray:
    """Route each row from slot 0 through ``levels`` and return its final slot. ``places`` is the number of slots."""
    num_rows = columns.shape[1]
    narrow_levels = list(takewhile(lambda level: len(level) <= COMPARED_SPLITS, levels))
    row_slots = _route_with_bitmasks(
        num_rows, narrow_levels, places, sides or make_split_mask_cache(columns, bins)
    )
    for level in levels[len(narrow_levels) :]:
        slots, split_cells, right_slots = np.transpose(level)
        cells = np.zeros(places, np.intp)
        shifts = np.zeros(places, row_slots.dtype)
        slot_idx = row_slots.astype(np.intp)
        cells[slots], shifts[slots] = split_cells, right_slots - slots
        row_bins = columns.take(
            (cells // bins * num_rows).take(slot_idx) + np.arange(num_rows)
        )
        row_slots += shifts.take(slot_idx) * (
            row_bins >= (cells % bins).astype(columns.dtype).take(slot_idx)
        )
    return row_slots


class HistogramBuilder:
    """Build histograms of a block's examples for trees with roughly ``nodes`` nodes per level.

    When nodes have many examples, several features are aggregated at once in a joint histogram over their bins.
    """

    def __init__(self, columns: np.ndarray, nodes: int):
        bin_counts = [max_bin + 1 for max_bin in columns.max(axis=1).tolist()]
        max_joint_bins = min(JOINT_BINS, columns.shape[1] // (8 * nodes))
        self.groups = []
        for feature in np.argsort(bin_counts).tolist():
            group, codes = {}, columns[feature]
            if (
                self.groups
                and math.prod(self.groups[-1][0].values()) * bin_counts[feature]
                <= max_joint_bins
            ):
                group, group_codes = self.groups.pop()
                codes = group_codes.astype(np.uint16) * bin_counts[feature] + codes
            self.groups.append((group | {feature: bin_counts[feature]}, codes))

    def add(
        self,
        out: np.ndarray,
        rows: np.ndarray | None,
        node_idx: np.ndarray,
        weight: np.ndarray | None,
        target: np.ndarray,
    ) -> None:
        """Accumulate the weights and targets of ``rows`` into ``out`` by node (``node_idx``), feature and bin.

        If ``rows`` is ``None``, all rows are added. If ``weight`` is ``None``, each row has weight 1.
        """
        weight_bits = (
            len(target) if weight is None else int(weight.sum())
        ).bit_length()
        # If no sum can overflow int64, pack the weights into the low bits of the targets and sum both at once.
        if int(np.abs(target).sum()).bit_length() + weight_bits < 64:
            (packed_sums,) = self._sums(
                out.shape[1:],
                rows,
                node_idx,
                [(target << weight_bits) + (1 if weight is None else weight)],
            )
            out[0] += packed_sums & (2**weight_bits - 1)
            out[1] += packed_sums >> weight_bits
        else:
            out += self._sums(out.shape[1:], rows, node_idx, [weight, target])

    def _sums(
        self,
        shape: Sequence[int],
        rows: np.ndarray | None,
        node_idx: np.ndarray,
        stats: Sequence[np.ndarray | None],
    ) -> np.ndarray:
        """Sum each array in ``stats`` by node, feature and bin. ``None`` is treated as an array of ones."""
        histogram = np.zeros((len(stats), *shape), np.int64)
        num_nodes = shape[0]
        offsets = {}
        for group, codes in self.groups:
            size = num_nodes * math.prod(group.values())
            if size not in offsets:
                offsets[size] = node_idx.astype(np.min_scalar_type(size)) * (
                    size // num_nodes
                )
            keys = (offsets[size] + take_rows(codes, rows)).astype(np.intp)
            joint = np.zeros((len(stats), size), np.int64)
            for sums, values in zip(joint, stats):
                np.add.at(sums, keys, 1 if values is None else values)
            *leading_features, (last_feature, last_num_bins) = group.items()
            for feature, num_bins in leading_features:
                joint = joint.reshape(len(stats), num_nodes, num_bins, -1)
                histogram[:, :, feature, :num_bins] = joint.sum(axis=3)
                joint = joint.sum(axis=2)
            histogram[:, :, last_feature, :last_num_bins] = joint.reshape(
                len(stats), num_nodes, -1
            )
        return histogram
