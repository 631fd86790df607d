"""Streaming table reads and exactly-once micro-batch writes."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tasador import storage
from tasador.operators.frames import union_all
from tasador.session import WIDE_TABLE_SETTINGS, preferring
from tasador.sources.batches import AppendTable, KeyedTable

MAX_PARTITIONS = 1_000_000
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or stream a single Parquet file."""
    if storage.is_file(spark, path):
        parent_dir, file_name = posixpath.split(path)
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink tables, keyed by the SQL predicate that routes rows to each sink.

    Checkpoints and state are stored under ``output``. On restart, Spark replays the uncommitted batch with the same
    ID and rows; writes are idempotent, so sinks that already have it skip it. ``finish`` is applied to each micro-batch
    before it is written, for operations that streaming DataFrames do not support.
    """

    rows: DataFrame
    mode: str
    output: str
    sinks: Mapping[str, AppendTable | KeyedTable]
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # This coalesce keeps the partition count and only drops the batch's sort order, which Spark 4.1 fails to cache.
        batch_df = batch_df.coalesce(MAX_PARTITIONS).persist()
        try:
            # count() evaluates the whole batch, so its state is committed even if every sink skips the write.
            if batch_df.count():
                for predicate, sink in self.sinks.items():
                    sink.write(self.finish(batch_df).filter(predicate), batch_id)
        finally:
            batch_df.unpersist()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``; without one, process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .foreachBatch(self._write)
            .trigger(**trigger)
        )
        with preferring(
            self.rows.sparkSession, ROCKSDB_STATE_SETTINGS | WIDE_TABLE_SETTINGS
        ):
            return writer.option(
                "checkpointLocation", f"{self.output}/progress"
            ).start()

    def read(self) -> DataFrame:
        """Return the union of the current contents of all sinks."""
        return union_all(sink.read() for sink in self.sinks.values())

    def catch_up(self) -> DataFrame:
        """Process all available data, then :meth:`read` the result."""
        self.start().awaitTermination()
        return self.read()
