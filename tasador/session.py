"""Utilities for configuring a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen on a wide table easily exceeds.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs still run in FIFO order unless they set a scheduler pool; see ``in_pool``.
    "spark.scheduler.mode": "FAIR",
    # Recording a Python call site for every column operator dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets avoid the ~40 ms that a short Python task waits for its input over TCP.
# Local mode only, because paths on a cluster may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

SCHEDULER_POOL_KEY = "spark.scheduler.pool"

_conf_override_lock = threading.Lock()
_conf_override_refcounts: Counter[tuple[str, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also work with an externally built session."""
    local_settings = (
        LOCAL_SETTINGS
        if os.name == "posix" and (master or "").startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("tasador").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, skipping any that are already set explicitly on the session.

    Threads share a session, so each setting is reference-counted and unset only when the last block using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    try:
        with _conf_override_lock:
            for key, value in settings.items():
                if not _conf_override_refcounts[session_id, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _conf_override_refcounts[session_id, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _conf_override_lock:
            for key in acquired_keys:
                _conf_override_refcounts[session_id, key] -= 1
                if not _conf_override_refcounts[session_id, key]:
                    del _conf_override_refcounts[session_id, key]
                    spark.conf.unset(key)


@contextmanager
def in_pool(spark: SparkSession, pool: str) -> Iterator[None]:
    """Temporarily run this thread's jobs in a fair scheduler pool, unless the caller has already set one.

    Each job in a sequence of short jobs then gets the next free core instead of queuing behind all tasks of a long job.
    """
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(SCHEDULER_POOL_KEY)
    sc.setLocalProperty(SCHEDULER_POOL_KEY, previous_pool or pool)
    try:
        yield
    finally:
        sc.setLocalProperty(SCHEDULER_POOL_KEY, previous_pool)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so that a job can change settings without affecting other threads."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]
        return [future.result() for future in futures]
