"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        return _assert_same_values(name, actual.flatten(), expected.flatten())
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            np.array(actual), np.array(expected), rtol=1e-8, atol=1e-8, err_msg=name
        )
    elif not actual.equals(expected):
        mismatch_index = pc.index(pc.equal(actual, expected), False).as_py()
        raise AssertionError(
            f"{name} is {actual[mismatch_index]}, not {expected[mismatch_index]}, in sorted row {mismatch_index}"
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        _assert_same_values(
            name, actual_col.combine_chunks(), expected_col.combine_chunks()
        )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect one column of a small DataFrame into a list."""
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]
