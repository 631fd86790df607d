"""Centre and scale numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tasador.functions.literals import number, quoted
from tasador.functions.numbers import standardise_column
from tasador.market import LISTING_KEY
from tasador.operators.frames import numeric_columns, existing_columns, unpivot_numeric
from tasador.operators.quantiles import exact_percentiles
from tasador.preparation.imputing import FillMissing
from tasador.steps import Fitter, Step

SCALED_PREFIX = "scaled_"
# Columns whose names contain one of these markers are already transformed and do not need scaling.
UNSCALED_MARKERS = ("log_", "_encoded", "indicador_", "dummy_")


@dataclass(eq=False)
class Scale(Step):
    """Add ``<prefix><column>`` = (column - centre) / spread. An empty prefix scales in place."""

    centre_and_spread: Mapping[str, Sequence[float | None]]
    prefix: str = SCALED_PREFIX

    def _transform(self, df: DataFrame) -> DataFrame:
        scale_params = self.centre_and_spread
        return df.withColumns(
            {
                self.prefix + name: standardise_column(name, *scale_params[name])
                for name in existing_columns(df, scale_params)
            }
        )


def _robust_scale_params(
    q1: float | None, median: float | None, q3: float | None
) -> tuple[float | None, float]:
    return (None, 1.0) if median is None else (median, (q3 - q1) or 1.0)


@dataclass(eq=False)
class RobustScaler(Fitter):
    """Learn each column's exact median and interquartile range (IQR). An IQR of zero is replaced with 1."""

    columns: Sequence[str]
    prefix: str = SCALED_PREFIX

    def _fit(self, df: DataFrame) -> Scale:
        quartiles = exact_percentiles(
            df, numeric_columns(df, self.columns), [25, 50, 75]
        )
        return Scale(
            {name: _robust_scale_params(*values) for name, values in quartiles.items()},
            self.prefix,
        )


@dataclass(eq=False)
class FillingRobustScaler(Fitter):
    """Fit median imputation and robust scaling together, sharing the same passes over the unimputed data.

    Missing values in the ``scaled`` and ``filled`` columns get the median (0 for empty columns), so they scale to 0.
    """

    scaled: Sequence[str]
    filled: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> PipelineModel:
        scaled_cols = numeric_columns(df, self.scaled)
        quartiles = exact_percentiles(
            df,
            [*scaled_cols, *numeric_columns(df, self.filled, without=scaled_cols)],
            [25, 50, 75],
        )
        scale_params = {
            name: _robust_scale_params(*values) for name, values in quartiles.items()
        }
        return PipelineModel(
            [
                FillMissing(
                    {name: median or 0.0 for name, (median, _) in scale_params.items()}
                ),
                Scale({name: scale_params[name] for name in scaled_cols}),
                FillMissing(
                    {
                        SCALED_PREFIX + name: 0.0
                        for name in scaled_cols
                        if scale_params[name][0] is None
                    }
                ),
            ]
        )


@dataclass(eq=False)
class StandardScaler(Fitter):
    """Learn each column's mean and population standard deviation. Constant columns are only centred.

    ``columns`` defaults to numeric columns with more than two distinct values, excluding logs, encodings and flags.
    """

    columns: Sequence[str] | None = None
    prefix: str = SCALED_PREFIX

    def _fit(self, df: DataFrame) -> Scale:
        columns = numeric_columns(df, self.columns, without=[LISTING_KEY])
        if self.columns is None:
            columns = [
                name
                for name in columns
                if not any(marker in name for marker in UNSCALED_MARKERS)
            ]
        agg_exprs = (
            "min(value) AS low",
            "max(value) AS high",
            "avg(value) AS mean",
            "stddev_pop(value) AS std",
        )
        column_stats = (
            unpivot_numeric(df, columns)
            .groupBy("col_name")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        if self.columns is None:
            non_binary_cols = _find_non_binary_columns(df, column_stats)
            columns = [name for name in columns if name in non_binary_cols]
        scale_params = {
            row.col_name: (
                (row.low, 1.0) if row.low == row.high else (row.mean, row.std or 1.0)
            )
            for row in column_stats
        }
        return Scale(
            {name: scale_params.get(name, (0.0, 1.0)) for name in columns}, self.prefix
        )


def _find_non_binary_columns(df: DataFrame, column_stats: Sequence[Row]) -> set[str]:
    """Find columns with over two distinct values. Checking for one between the min and max avoids a distinct count."""
    agg_exprs = [
        f"bool_or({quoted(row.col_name)} > {number(row.low)} AND {quoted(row.col_name)} < {number(row.high)})"
        for row in column_stats
    ]
    flags = df.selectExpr(*agg_exprs).collect()[0] if column_stats else []
    return {
        row.col_name for row, is_non_binary in zip(column_stats, flags) if is_non_binary
    }
