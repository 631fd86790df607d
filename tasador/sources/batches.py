"""Parquet tables written in numbered batches. Each batch is written at most once, so replays are idempotent."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import publishing, storage
from tasador.operators.frames import conform_to_schema, create_local_df
from tasador.operators.ordering import latest_per_key

BATCH, PART = "batch", "part"
SNAPSHOTS, CHANGES = "snapshots", "changes"


def _list_published_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the path of every committed batch in a folder, keyed by batch ID."""
    return {
        int(name.removeprefix(f"{BATCH}=")): path
        for name, path in publishing.list_published(spark, folder).items()
    }


def _read_batches(
    spark: SparkSession, schema: str, paths: Collection[str]
) -> DataFrame:
    """Read batch or partition directories, adding a ``batch`` column parsed from each row's file path."""
    if not paths:
        return create_local_df(spark, [], f"{schema}, {BATCH} bigint")
    batch_id_col = F.regexp_extract(
        "_metadata.file_path", rf".*{BATCH}=(\d+)/", 1
    ).cast("bigint")
    return spark.read.schema(schema).parquet(*paths).withColumn(BATCH, batch_id_col)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored in batches.

    On file systems with atomic renames, ``folder`` is a partitioned table that any Parquet reader can open.
    """

    spark: SparkSession
    folder: str
    schema: str

    def batches(self) -> list[int]:
        return sorted(_list_published_batches(self.spark, self.folder))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless one with the same ID already exists."""
        publishing.publish_once(
            self.spark,
            self.folder,
            f"{BATCH}={batch_id}",
            conform_to_schema(df, self.schema).write.parquet,
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        paths = _list_published_batches(self.spark, self.folder)
        return _read_batches(
            self.spark, self.schema, [paths[batch_id] for batch_id in batch_ids]
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop(BATCH)


def range_partition_sql(
    key: str, width: int = 2**24, num_partitions: int = 1_024
) -> str:
    """Return a SQL expression that range-partitions a :class:`KeyedTable` by an integer key.

    Ranges wrap around modulo ``num_partitions``, which bounds the partition count for any set of keys.
    """
    return f"pmod({key} DIV {width}, {num_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned merge-on-read table with one row per key.

    Each partition is stored as a snapshot plus later changes, so cost scales with the size of the change.

    ``part`` is the partition expression: SQL over the key columns that must stay fixed for the table's lifetime.
    A batch writes only its changes, and a partition is compacted into a new snapshot once ``compact_every`` batches
    have modified it. Files superseded by the previous snapshot are then deleted if this instance wrote them, which
    gives in-flight readers one compaction cycle to finish.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 20
    part: str = "0"
    _written: storage.OwnedFolders = field(
        default_factory=storage.OwnedFolders, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if storage.glob_paths(self.spark, self.folder, f"*/{BATCH}={{0,1}}/*.parquet"):
            raise ValueError(
                f"The keyed table in {self.folder} is not in parts; export it and seed a new one."
            )

    def _batches(self, kind: str) -> dict[int, dict[int, str]]:
        """Return the snapshot or change paths, keyed by partition and then by batch ID."""
        folder = f"{self.folder}/{kind}"
        paths_by_partition = defaultdict(dict)
        batches = {
            posixpath.basename(path): (batch_id, path)
            for batch_id, path in _list_published_batches(self.spark, folder).items()
        }
        for parent in {posixpath.dirname(path) for _, path in batches.values()}:
            for partition_path in storage.glob_paths(
                self.spark, parent, f"*{BATCH}=*/{PART}=*"
            ):
                batch_dir, partition_dir = partition_path.split("/")[-2:]
                if batch_dir in batches:
                    batch_id, path = batches[batch_dir]
                    paths_by_partition[int(partition_dir.removeprefix(f"{PART}="))][
                        batch_id
                    ] = f"{path}/{partition_dir}"
        return paths_by_partition

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PART, F.expr(f"coalesce(bigint({self.part}), 0)"))

    def _publish(
        self,
        kind: str,
        df: DataFrame,
        batch_id: int,
        even_if_empty: Collection[int] = (),
    ) -> list[int]:
        """Write a batch unless it already exists, and return the partitions written by this call."""
        partitions = []

        def write_batch(path: str) -> None:
            self._with_part(df).write.partitionBy(PART).parquet(path)
            for part in even_if_empty:
                storage.make_folder(self.spark, f"{path}/{PART}={part}")
            partitions.extend(
                int(name.removeprefix(f"{PART}="))
                for name in storage.list_names(self.spark, path)
            )

        path = publishing.publish_once(
            self.spark, f"{self.folder}/{kind}", f"{BATCH}={batch_id}", write_batch
        )
        for part in partitions:
            self._written.add(f"{path}/{PART}={part}")
        return partitions

    def last_batch(self) -> int | None:
        folders = (f"{self.folder}/{kind}" for kind in (SNAPSHOTS, CHANGES))
        return max(
            (
                batch_id
                for folder in folders
                for batch_id in _list_published_batches(self.spark, folder)
            ),
            default=None,
        )

    def seed(self, df: DataFrame) -> None:
        """Initialise the table with ``df`` as batch 0, unless it already has a batch."""
        if self.last_batch() is None:
            self._publish(SNAPSHOTS, conform_to_schema(df, self.schema), 0)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, or delete those whose ``removed`` column is true. Batch IDs must be increasing."""
        modified_partitions = self._publish(
            CHANGES,
            conform_to_schema(changes_df, f"{self.schema}, removed boolean"),
            batch_id,
        )
        paths_by_kind = {kind: self._batches(kind) for kind in (SNAPSHOTS, CHANGES)}
        latest_snapshot_ids = {
            part: max(paths_by_kind[SNAPSHOTS][part], default=-1)
            for part in modified_partitions
        }
        pending_counts = {
            part: sum(
                stored_id > latest_snapshot_ids[part]
                for stored_id in paths_by_kind[CHANGES][part]
            )
            for part in modified_partitions
        }
        partitions_to_compact = [
            part
            for part in modified_partitions
            if pending_counts[part] >= self.compact_every
        ]
        if partitions_to_compact:
            self._publish(
                SNAPSHOTS,
                self.read(partitions_to_compact),
                batch_id,
                even_if_empty=partitions_to_compact,
            )
        for part in partitions_to_compact:
            expired_paths = [
                path
                for stored_id, path in paths_by_kind[SNAPSHOTS][part].items()
                if stored_id < latest_snapshot_ids[part]
            ]
            expired_paths += [
                path
                for stored_id, path in paths_by_kind[CHANGES][part].items()
                if stored_id <= latest_snapshot_ids[part]
            ]
            for path in expired_paths:
                self._written.discard(self.spark, path)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions that the keys in ``df`` map to."""
        return [
            row[PART] for row in self._with_part(df).select(PART).distinct().collect()
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        snapshot_paths = self._batches(SNAPSHOTS)
        change_paths = self._batches(CHANGES)
        partitions = (
            {*snapshot_paths, *change_paths} if partitions is None else partitions
        )
        latest_snapshot_ids = {
            part: max(snapshot_paths[part], default=-1) for part in partitions
        }
        pending_changes = [
            (batch_id, path)
            for part in partitions
            for batch_id, path in change_paths[part].items()
            if batch_id > latest_snapshot_ids[part]
        ]
        changes_df = _read_batches(
            self.spark,
            f"{self.schema}, removed boolean",
            [path for _, path in pending_changes],
        )
        latest_snapshot_paths = [
            snapshot_paths[part][batch_id]
            for part, batch_id in latest_snapshot_ids.items()
            if batch_id >= 0
        ]
        snapshot_df = _read_batches(self.spark, self.schema, latest_snapshot_paths)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        latest_changes_df = (
            latest_per_key(changes_df, self.keys, [BATCH])
            if len({batch_id for batch_id, _ in pending_changes}) > 1
            else changes_df
        )
        latest_changes_df = latest_changes_df.filter("removed IS NOT TRUE").select(
            snapshot_df.columns
        )
        return latest_changes_df.unionByName(unchanged_df).drop(BATCH)
