"""Profile a folder of mixed exports for absent numeric columns and missing or unparseable values before ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.functions.numbers import finite_or_null, parse_decimal
from tasador.market import (
    AREA,
    COORDINATES,
    ADMIN_FEE,
    PRICE,
    RENT,
    ROOM_COLUMNS,
    DISTANCE_COLUMNS,
    STRATUM,
)
from tasador.operators.frames import numeric_columns, union_all
from tasador.sources.exports import split_lines
from tasador.sources.schemas import MINIMUM_COLUMNS

EXPORT_NUMERIC_COLUMNS = (
    PRICE,
    RENT,
    ADMIN_FEE,
    AREA,
    *ROOM_COLUMNS,
    STRATUM,
    *COORDINATES,
    *DISTANCE_COLUMNS,
)


class UnpivotedExports(NamedTuple):
    """Exports in long format.

    ``headers`` holds the column ``names`` of each ``source``. ``cells`` has one row per record and profiled
    ``col_name``, with ``value`` set for numbers and ``garbled`` true for non-blank text that cannot be parsed.
    """

    headers: DataFrame
    cells: DataFrame


def _unpivot_records(
    records: DataFrame, source: Column, columns: Sequence[str]
) -> DataFrame:
    numeric_cols = numeric_columns(records)

    def build_cell_struct(name: str) -> Column:
        if name in numeric_cols:
            value = finite_or_null(name)
            has_text = F.lit(False)
        else:
            value = parse_decimal(name)
            has_text = F.trim(quoted(name)) != ""
        return F.struct(
            F.lit(name).alias("col_name"),
            value.alias("value"),
            has_text.alias("written"),
        )

    text_cols = (name for name in columns if name not in numeric_cols)
    string_casts = {
        name: (F.col(quoted(name)) if name in records.columns else F.lit(None)).cast(
            "string"
        )
        for name in text_cols
    }
    records = records.withColumns({**string_casts, "_source": source})
    cells = records.select(
        "_source", F.inline(F.array(*map(build_cell_struct, columns)))
    )
    return cells.selectExpr(
        "_source AS source", "col_name", "value", "written AND value IS NULL AS garbled"
    )


def unpivot_table(
    df: DataFrame,
    source: Column,
    sources_df: DataFrame,
    columns: Sequence[str] = EXPORT_NUMERIC_COLUMNS,
) -> UnpivotedExports:
    """Unpivot a typed table, where ``source`` identifies the export that each row came from.

    ``sources_df`` lists all the exports, including empty ones.
    """
    return UnpivotedExports(
        sources_df.select("source", F.lit(df.columns).alias("names")),
        _unpivot_records(df, source, columns),
    )


def unpivot_csv_lines(
    lines: DataFrame, source: Column, columns: Sequence[str] = EXPORT_NUMERIC_COLUMNS
) -> UnpivotedExports:
    """Unpivot the well-formed records in raw CSV lines. ``source`` must be an expression over ``file_id``."""
    headers, records = split_lines(lines, columns)
    headers = headers.select(source.alias("source"), F.col("_names").alias("names"))
    return UnpivotedExports(
        headers, _unpivot_records(records.filter("_well_formed"), source, columns)
    )


def profile_exports(
    exports: Sequence[UnpivotedExports], columns: Sequence[str] = EXPORT_NUMERIC_COLUMNS
) -> DataFrame:
    """Report column presence, missing and unparseable value counts, and min/max per export and column.

    ``lacks`` lists the required columns absent from the export. An export cannot be loaded without them.
    """
    header_names = F.array_distinct(F.flatten(F.collect_set("names"))).alias("names")
    headers_df = (
        union_all(export.headers for export in exports)
        .groupBy("source")
        .agg(header_names)
    )
    count_exprs = (
        "count(*) AS n",
        "count(value) AS numbers",
        "count_if(garbled) AS garbled",
    )
    range_exprs = ("min(value) AS min_value", "max(value) AS max_value")
    stats_df = (
        union_all(export.cells for export in exports)
        .groupBy("source", "col_name")
        .agg(*map(F.expr, count_exprs + range_exprs))
    )
    return (
        headers_df.withColumn(
            "lacks", F.array_except(F.lit(list(MINIMUM_COLUMNS)), "names")
        )
        .withColumn("col_name", F.explode(F.lit(list(columns))))
        .join(stats_df, ["source", "col_name"], "left")
        .fillna(0, ["n", "numbers", "garbled"])
        .selectExpr(
            "source",
            "col_name",
            "array_contains(names, col_name) AS present",
            "n AS row_count",
            "n - numbers - garbled AS missing_count",
            "garbled AS unreadable_count",
            "min_value",
            "max_value",
            "lacks",
        )
    )
