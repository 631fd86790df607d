"""Tests for packing rows into shuffle blocks and for scoring large trees with those blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasador.models import tree_scoring
from tasador.models.model_set import FOREST, ModelSet, PriceModel
from tasador.operators.parcels import unpack_blocks, pack_blocks
from tests.test_tree_models import predict


def test_pack_blocks_groups_all_rows_by_shuffle_key():
    arrow_table = pa.table(
        {"id": range(10), "tags": [[i] * (i % 3) for i in range(10)]}
    )
    blocks = pack_blocks(arrow_table, np.arange(10) % 2, limit=3)
    assert blocks["size"].to_pylist() == [3, 2, 3, 2]
    assert unpack_blocks(blocks.filter(pc.field("address") == 1)).equals(
        arrow_table.take([1, 3, 5, 7, 9])
    )
    assert pack_blocks(arrow_table.slice(0, 0), np.empty(0, int)).num_rows == 0


def test_scores_max_depth_trees_with_extreme_ids(table, monkeypatch):
    # A row with x = n takes the right branch n times and ends at the rightmost node at depth n.
    node_rows = [
        ("far", tree, 2 ** (n + 1) - 1, "x", n + 0.5, float(n))
        for tree in (-(2**62), 2**62)
        for n in range(63)
    ]
    nodes_df = table(
        "model string, tree long, node long, feature string, threshold double, node_value double",
        *node_rows,
    )
    df = table("codigo long, x double", *((n, float(n)) for n in range(63)))
    for broadcast_limit in (tree_scoring.BROADCAST_NODES, 100):
        monkeypatch.setattr(tree_scoring, "BROADCAST_NODES", broadcast_limit)
        actual = predict(
            ModelSet(["x"], [PriceModel("far", FOREST, 0.0)], nodes_df), df
        )
        np.testing.assert_array_equal(actual, 2 * np.arange(63))
