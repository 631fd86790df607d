"""Fix column types and drop columns and rows with too many missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.functions.numbers import is_finite, parse_decimal, salvage_decimal
from tasador.market import LABEL
from tasador.operators.frames import nullify_non_finite, numeric_columns, text_columns
from tasador.session import WIDE_TABLE_SETTINGS, preferring
from tasador.steps import Fitter, Step


def _missing_sql(df: DataFrame, columns: Sequence[str]) -> list[str]:
    numeric_cols = set(numeric_columns(df))
    return [
        (
            f"(abs(double({quoted(name)})) < double('inf')) IS NOT TRUE"
            if name in numeric_cols
            else f"{quoted(name)} IS NULL"
        )
        for name in columns
    ]


def count_missing_per_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null, NaN or infinite values across ``columns`` in each row."""
    return F.expr(
        " + ".join(f"int({predicate})" for predicate in _missing_sql(df, columns))
        or "0"
    )


def count_missing(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of null, NaN or infinite values per column, in a single scan."""
    columns = df.columns if columns is None else columns
    count_exprs = (f"count_if({predicate})" for predicate in _missing_sql(df, columns))
    with preferring(df.sparkSession, WIDE_TABLE_SETTINGS):
        row_count, *missing_counts = df.selectExpr("count(*)", *count_exprs).collect()[
            0
        ]
    return row_count, dict(zip(columns, missing_counts))


def missing_counts_map(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an aggregate that maps each column to its count of null, NaN or infinite values, omitting zero counts."""
    counts = F.expr(
        f"array({', '.join(f'count_if({predicate})' for predicate in _missing_sql(df, columns))})"
    )
    return F.map_filter(
        F.map_from_arrays(F.lit(list(columns)), counts), lambda _, count: count > 0
    )


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows with a finite label."""
    return df.filter(is_finite(label))


def filter_complete(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Keep rows where the label and all features are finite."""
    return df.filter(is_finite(label, *features))


def filter_mostly_complete(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Keep rows with a finite label and more than half of the features present."""
    return filter_labelled(df, label).filter(
        count_missing_per_row(df, features) * 2 < len(features)
    )


@dataclass(eq=False)
class NullifyNonFinite(Step):
    """Replace NaN and infinities with null in every floating-point column."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return nullify_non_finite(df)


@dataclass(eq=False)
class DropColumns(Step):
    """Drop the given columns if they exist."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns)


@dataclass(eq=False)
class SparseColumnDropper(Fitter):
    """Find the columns to drop: those whose fraction of missing values is strictly greater than ``max_share``."""

    max_share: float = 0.5

    def _fit(self, df: DataFrame) -> DropColumns:
        row_count, missing_counts = count_missing(df)
        return DropColumns(
            [
                name
                for name, count in missing_counts.items()
                if count > self.max_share * row_count
            ]
        )


@dataclass(eq=False)
class ParseDecimals(Step):
    """Parse string columns with decimal commas as doubles, leaving numeric columns unchanged.

    If ``salvage`` is set, units and other non-numeric characters are stripped first.
    """

    columns: Sequence[str]
    salvage: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        parse = salvage_decimal if self.salvage else parse_decimal
        return df.withColumns(
            {name: parse(name) for name in text_columns(df, self.columns)}
        )


@dataclass(eq=False)
class NumericTextDetector(Fitter):
    """Detect numeric string columns: those where any value has a comma between two digits.

    A single address such as ``CL 10,20`` triggers a match, so list free-text columns in ``exclude``.
    """

    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> ParseDecimals:
        columns = text_columns(df, without=self.exclude)
        agg_exprs = [
            f"bool_or(contains({name}, ',') AND {name} RLIKE '[0-9],[0-9]')"
            for name in map(quoted, columns)
        ]
        flags = df.selectExpr(*agg_exprs).collect()[0] if columns else []
        return ParseDecimals(
            [name for name, is_numeric in zip(columns, flags) if is_numeric],
            salvage=True,
        )
