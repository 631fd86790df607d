from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.brute_force import TextsById
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_edge_case_rows


@pytest.fixture(scope="session")
def documents(table) -> Callable[[TextsById], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts keyed by ID, reversed so rows are not in ID order."""
    return lambda texts: table("doc_id long, text string", *reversed(texts.items()))


@pytest.fixture(scope="session")
def odd(spark, table, tmp_path_factory) -> DataFrame:
    """Return the ``make_edge_case_rows`` documents, with extra columns whose names collide with the operators' own columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    df = table("doc_id int, text string", *make_edge_case_rows())
    df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(4).write.parquet(path)
    return spark.read.parquet(path)
