from __future__ import annotations

import math
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tasador import storage
from tasador.market import DISTANCE_COLUMNS
from tasador.sources.batches import KeyedTable
from tests.compare import column


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.scratch_folder(
        spark, "test"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_keyed_table_preserves_state_across_replays_and_compaction(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k int, v string", ["k"], compact_every=3
    )
    batches = [
        [(1, "a"), (2, "b")],
        [(1, None, False)],
        [(2, "b", True)],
        [(3, "c")],
        [(1, "", True)],
    ]
    expected_states = [
        {1: "a", 2: "b"},
        {1: None, 2: "b"},
        {1: None},
        {1: None, 3: "c"},
        {3: "c"},
    ]
    assert keyed_table.read().isEmpty()
    for batch_id, (changes, expected) in enumerate(zip(batches, expected_states)):
        keyed_table.write(table("k int, v string, removed boolean", *changes), batch_id)
        keyed_table.write(table("k int, v string", (9, "replayed")), batch_id)
        assert dict(keyed_table.read().collect()) == expected
    assert storage.list_names(spark, str(tmp_path / "snapshots")) == ["batch=2"]


def test_emptied_partition_stays_empty_and_previous_run_files_are_retained(
    spark, table, tmp_path
):
    for batch_id, removed in enumerate([False, False, True]):
        keyed_table = KeyedTable(spark, str(tmp_path), "k int", ["k"], compact_every=1)
        keyed_table.write(table("k int, removed boolean", (1, removed)), batch_id)
    assert (
        keyed_table.read().isEmpty()
        and len(list(tmp_path.glob("*/batch=*/part=0"))) == 6
    )


def test_unpartitioned_keyed_table_raises_instead_of_reading_as_empty(
    spark, table, tmp_path
):
    table("k int", 1).write.parquet(f"{tmp_path}/snapshots/batch=0")
    with pytest.raises(ValueError, match="not in parts"):
        KeyedTable(spark, str(tmp_path), "k int", ["k"])
