"""Schema-based helpers for inspecting and reshaping DataFrames."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from tasador.functions.literals import quoted
from tasador.functions.numbers import finite_or_null
from tasador.storage import get_file_size

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"
# Approximate size of the smallest Parquet split that a task can read independently.
SPLIT_BYTES = 64 * 2**20


def get_column_role(data_type: DataType) -> str:
    """Classify a column by type alone: numbers are numeric, strings categorical, and the rest (e.g. dates) other."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER


def _columns_with_role(
    df: DataFrame, role: str, candidates: Iterable[str] | None, without: Iterable[str]
) -> list[str]:
    matching = [
        field.name
        for field in df.schema
        if get_column_role(field.dataType) == role and field.name not in without
    ]
    return (
        matching
        if candidates is None
        else [name for name in candidates if name in matching]
    )


def numeric_columns(
    df: DataFrame, candidates: Iterable[str] | None = None, without: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names, in ``candidates`` order if given and in schema order otherwise."""
    return _columns_with_role(df, NUMERIC, candidates, without)


def text_columns(
    df: DataFrame, candidates: Iterable[str] | None = None, without: Sequence[str] = ()
) -> list[str]:
    """Return the string column names, in ``candidates`` order if given and in schema order otherwise."""
    return _columns_with_role(df, CATEGORICAL, candidates, without)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}.")
    return df


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_column: str,
    data_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per value, labeled by ``col_name``, so that one aggregation covers any number of columns."""
    if not columns:
        return df.selectExpr(
            *keep, "'' AS col_name", f"CAST(NULL AS {data_type}) AS {value_column}"
        ).where("false")
    cast_df = df.selectExpr(
        *keep,
        *(f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}" for name in columns),
    )
    return cast_df.unpivot(list(keep), None, "col_name", value_column)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (``col_name``, ``value``) rows, keeping only finite values."""
    return unpivot_columns(df, columns, "value", "double", keep).where(
        "abs(value) < double('inf')"
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (``col_name``, ``category``) rows, including nulls."""
    return unpivot_columns(df, columns, "category", "string", keep)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType | str, absent_number: int | None = None
) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, dropping extra columns.

    Missing numeric columns are filled with ``absent_number``, and other missing columns with null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing = set(df.columns)

    def source_sql(name: str, data_type: DataType) -> str:
        if name in existing:
            return quoted(name)
        return (
            str(absent_number)
            if absent_number is not None and get_column_role(data_type) == NUMERIC
            else "NULL"
        )

    return df.selectExpr(
        *(
            f"CAST({source_sql(f.name, f.dataType)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a local relation, embedded in the query plan, from a few records (e.g. one per column or model)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files so that expensive downstream work does not leave most cores idle.

    Any other input is returned unchanged, so this never shuffles a large table.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        0 < 2 * len(files) < cores
        and 2
        * sum(1 + get_file_size(spark, unquote(path)) // SPLIT_BYTES for path in files)
        < cores
    ):
        return df.repartition(cores, *keys)
    return df


def fingerprint(df: DataFrame) -> str:
    """Hash the schema and rows to detect data changes. The digest is independent of row order and file layout."""
    columns = [quoted(name) for name in df.columns]
    row_hash = (
        f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
    )
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST({row_hash} AS decimal(28, 0)))"
    ).collect()[0]
    return hashlib.sha256(f"{df.dtypes} {row_count} {hash_sum}".encode()).hexdigest()


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a result on the driver for reuse. The query must bound its size (e.g. top-k, one row per column)."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
