"""Hadoop file system utilities and fault-tolerant storage for intermediate results.

Caller-supplied paths are never overwritten or deleted. Outputs are written once, to new directories.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tasador.session import WIDE_TABLE_SETTINGS, preferring

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"

_checkpoint_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (with scheme and authority), so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, file: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, file)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, using a single listing call."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{without_globs(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\g<0>", path)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file under ``paths``, for change detection."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(without_globs, paths)))
    )
    return "{}-{}".format(
        *files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory; fail if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"Could not publish {new_path}; is another job writing to it?")


class OwnedFolders:
    """Tracks the directories its owner created in this run, which are the only ones the owner may delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def discard(self, spark: SparkSession, path: str) -> None:
        """Delete the directory if it is tracked; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; fail if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _register_for_cleanup(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        base_dir, active_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, ""),
            sc.getCheckpointDir(),
        )
        if active_dir and urlparse(base_dir).path.rstrip("/") in active_dir:
            return active_dir
        if not base_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            base_dir = _register_for_cleanup(
                spark, f"file://{tempfile.mkdtemp(prefix='tasador-')}"
            )
        sc.setCheckpointDir(base_dir)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    return _register_for_cleanup(
        spark, f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    with preferring(rows.sparkSession, WIDE_TABLE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet. Prefer this to :func:`checkpoint` for large results that benefit from column pruning."""
    return stored(rows, f"{scratch_folder(rows.sparkSession, 'staged')}/rows")


def store_with_metrics(
    rows: DataFrame,
    *figures: Column,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return the result with the values of the ``figures`` aggregates, observed during the write."""
    metrics = {f"figure_{index}": metric for index, metric in enumerate(figures)}
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = observation.get
    return stored_df, [metric_values[name] for name in metrics]
