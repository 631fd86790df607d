"""Atomic publishing of outputs on file systems and object stores.

Each output is first written to its own hidden staging folder. On file systems with atomic renames, that folder is
then renamed to its final path. Otherwise it stays in place and is committed by writing a small manifest that points
to it. Nothing is ever overwritten or deleted, and truncated manifests are ignored.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tasador import storage

# Session config that overrides the commit protocol. By default, the path's URI scheme determines it.
COMMIT_PROTOCOL_KEY = "spark.tasador.commit"
RENAME, MANIFEST = "rename", "manifest"
ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")


def commit(spark: SparkSession, folder: str, name: str, entry: dict[str, Any]) -> None:
    """Commit ``entry`` under ``name`` by writing a single new JSON file."""
    path = f"{folder}/_commits/{name}.{time.time_ns()}-{uuid.uuid4().hex}.json"
    storage.write_text(spark, path, json.dumps(entry))


def read_commits(
    spark: SparkSession, folder: str, name: str | None = None
) -> dict[str, dict[str, Any]]:
    """Return the earliest valid commit entry for each name in ``folder``, or only for ``name`` if given."""
    commits: dict[str, dict[str, Any]] = {}
    for path in sorted(
        storage.glob_paths(
            spark, f"{folder}/_commits", f"{storage.without_globs(name or '')}*.json"
        )
    ):
        commit_name = posixpath.basename(path).rsplit(".", 2)[0]
        if commit_name not in commits and name in (None, commit_name):
            with suppress(json.JSONDecodeError):
                commits[commit_name] = json.loads(storage.read_text(spark, path))
    return commits


def new_attempt_path() -> str:
    """Return a unique relative path for a staging folder that is hidden from readers."""
    return f"_attempts/{uuid.uuid4().hex}"


def list_published(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each published output in ``folder``, keyed by name."""
    direct_paths = {
        name: f"{folder}/{name}" for name in storage.list_names(spark, folder)
    }
    return {
        name: f"{folder}/{entry['path']}"
        for name, entry in read_commits(spark, folder).items()
    } | direct_paths


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve a logical path to its physical location, following any manifests for its components."""
    folder, name = posixpath.split(str(path).rstrip("/"))
    if not folder or folder.endswith(":") or storage.exists(spark, path):
        return str(path)
    folder = resolve_path(spark, folder)
    return posixpath.join(
        folder, read_commits(spark, folder, name).get(name, {"path": name})["path"]
    )


def _get_commit_protocol(spark: SparkSession, folder: str) -> str:
    default_protocol = (
        RENAME
        if urlparse(storage.qualify_path(spark, folder)).scheme in ATOMIC_RENAME_SCHEMES
        else MANIFEST
    )
    if (protocol := spark.conf.get(COMMIT_PROTOCOL_KEY, default_protocol)) not in (
        RENAME,
        MANIFEST,
    ):
        raise ValueError(
            f"{COMMIT_PROTOCOL_KEY} is {RENAME} or {MANIFEST}, not {protocol}."
        )
    return protocol


def _find_published(spark: SparkSession, folder: str, name: str) -> str | None:
    if storage.exists(spark, f"{folder}/{name}"):
        return f"{folder}/{name}"
    entry = read_commits(spark, folder, name).get(name)
    return entry and f"{folder}/{entry['path']}"


def publish_once(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Publish the output ``name`` in ``folder`` using ``write_fn``, unless it already exists, and return its path.

    Publishing is atomic: readers and restarted jobs never see partial output. Concurrent writers are not supported.
    """
    if path := _find_published(spark, folder, name):
        return path
    attempt_path = f"{new_attempt_path()}-{name}"
    write_fn(f"{folder}/{attempt_path}")
    if _get_commit_protocol(spark, folder) == MANIFEST:
        commit(spark, folder, name, {"path": attempt_path})
    else:
        storage.rename(spark, f"{folder}/{attempt_path}", f"{folder}/{name}")
    return _find_published(spark, folder, name)


def get_unused_run_id(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> str:
    """Return ``run_id``, or generate an ID that sorts by start time if none is given.

    Raises ``FileExistsError`` if a published run in ``folder`` already has that ID.
    """
    run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if _find_published(spark, folder, run_id):
        raise FileExistsError(f"Run {run_id} already exists in {folder}.")
    return run_id


def publish_run(
    spark: SparkSession,
    folder: str,
    run_id: str | None,
    write_fn: Callable[[str], object],
) -> str:
    """Publish a run with :func:`publish_once`, using the ID from :func:`get_unused_run_id`."""
    return publish_once(
        spark, folder, get_unused_run_id(spark, folder, run_id), write_fn
    )


def ensure_same_settings(
    spark: SparkSession, folder: str, settings: dict[str, Any]
) -> None:
    """Save a resumable job's settings on its first run, and raise ``ValueError`` if they differ on a later run."""
    saved_settings = read_commits(spark, f"{folder}/_job").get("settings")
    if saved_settings is None:
        commit(spark, f"{folder}/_job", "settings", settings)
    elif saved_settings != json.loads(json.dumps(settings)):
        raise ValueError(
            f"{folder} holds a run with other settings or data: {saved_settings}"
        )
