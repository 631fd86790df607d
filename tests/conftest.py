from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tasador import storage
from tasador.operators.frames import create_local_df
from tasador.publishing import MANIFEST, COMMIT_PROTOCOL_KEY
from tasador.session import build_session, preferring
from tasador.sources.tables import TableCatalog
from tests.awkward import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool for running queries concurrently, since one query on small tables leaves most cores idle."""
    executor = ThreadPoolExecutor(3)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def object_store(spark, monkeypatch) -> Iterator[None]:
    """Simulate an object store: use the manifest commit protocol and fail any job that still attempts a rename."""
    monkeypatch.delattr(storage, "rename")
    with preferring(spark, {COMMIT_PROTOCOL_KEY: MANIFEST}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_dir) -> TableCatalog:
    return TableCatalog(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, data_dir) -> TableCatalog:
    return TableCatalog(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, data_dir, tmp_path_factory) -> TableCatalog:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(data_dir / "sf0.001", edge_case_dir)
    return TableCatalog(spark, str(edge_case_dir))


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def create_df(schema: str, *rows) -> DataFrame:
        return create_local_df(
            spark,
            [row if isinstance(row, (tuple, dict)) else (row,) for row in rows],
            schema,
        )

    return create_df
