"""Impute missing values with constants, medians, modes or k-nearest neighbours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.functions.numbers import finite_or_null, is_finite
from tasador.market import LISTING_KEY, UNKNOWN_TEXT
from tasador.operators.frames import (
    numeric_columns,
    existing_columns,
    unpivot_text,
    text_columns,
)
from tasador.operators.joins import join_group_stats
from tasador.operators.neighbours import nearest_neighbours
from tasador.operators.quantiles import exact_percentiles
from tasador.steps import Fitter, NoOpStep, Step
from tasador.storage import store_with_metrics, staged


@dataclass(eq=False)
class FillMissing(Step):
    """Fill each column's missing values with a constant. Numeric columns are cast to double."""

    values: Mapping[str, float | str | None]

    def _filled(self, name: str) -> Column:
        value = self.values[name]
        return F.coalesce(
            quoted(name) if isinstance(value, str) else finite_or_null(name),
            F.lit(value),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: self._filled(name) for name in existing_columns(df, self.values)}
        )


@dataclass(eq=False)
class MedianImputer(Fitter):
    """Learn the exact median of the given columns, or of all non-key numeric ones. Empty columns use ``default``."""

    columns: Sequence[str] | None = None
    default: float | None = 0.0

    def _fit(self, df: DataFrame) -> FillMissing:
        medians = exact_percentiles(
            df, numeric_columns(df, self.columns, without=[LISTING_KEY]), [50]
        )
        return FillMissing(
            {
                name: self.default if median is None else median
                for name, (median,) in medians.items()
            }
        )


@dataclass(eq=False)
class ModeImputer(Fitter):
    """Learn the mode of the given columns, or of all string columns, breaking ties by the smallest value."""

    columns: Sequence[str] | None = None
    default: str = UNKNOWN_TEXT

    def _fit(self, df: DataFrame) -> FillMissing:
        columns = text_columns(df, self.columns, without=[LISTING_KEY])
        counts_df = (
            unpivot_text(df, columns)
            .filter("category IS NOT NULL")
            .groupBy("col_name", "category")
            .count()
        )
        modes = (
            counts_df.groupBy("col_name")
            .agg(F.expr("min_by(category, struct(-count, category))"))
            .collect()
        )
        return FillMissing(dict.fromkeys(columns, self.default) | dict(modes))


@dataclass(eq=False)
class NeighbourFill(Step):
    """Impute a column's missing values with the mean of the ``k`` nearest donor rows, using unscaled coordinates.

    Rows that have no non-missing coordinate in common with any donor get ``fallback``.
    """

    column: str
    coordinates: Sequence[str]
    k: int
    donors: DataFrame
    fallback: float | None

    def estimates(self, df: DataFrame) -> DataFrame:
        """Return only the imputed rows, with their donors' keys in ``neighbours``, nearest first."""
        coord_cols = _coordinate_columns(self.coordinates)
        missing_df = df.filter(F.isnull(finite_or_null(self.column))).withColumns(
            coord_cols
        )
        neighbours_df = nearest_neighbours(
            missing_df.select(*coord_cols).distinct(),
            self.donors,
            list(coord_cols),
            LISTING_KEY,
            self.k,
        )
        estimates_df = neighbours_df.selectExpr(
            *coord_cols,
            f"neighbours.{LISTING_KEY} AS neighbours",
            "aggregate(neighbours.value, 0D, (total, value) -> total + value) / size(neighbours) AS _estimate",
        )
        joined_df = join_group_stats(missing_df, estimates_df, list(coord_cols))
        return joined_df.withColumn(
            self.column, F.coalesce("_estimate", F.lit(self.fallback))
        ).drop("_estimate", *coord_cols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.filter(is_finite(self.column)).unionByName(
            self.estimates(df).drop("neighbours")
        )


def _coordinate_columns(coordinates: Sequence[str]) -> dict[str, Column]:
    return {
        f"_axis_{index}": finite_or_null(name) for index, name in enumerate(coordinates)
    }


@dataclass(eq=False)
class NeighbourImputer(Fitter):
    """Fit a k-nearest-neighbours imputer, using rows where ``column`` is finite as donors."""

    column: str
    coordinates: Sequence[str]
    k: int = 5

    def _fit(self, df: DataFrame) -> Step:
        coordinates = numeric_columns(df, self.coordinates)
        if self.column not in df.columns or not coordinates:
            return NoOpStep()
        coord_cols = [
            expr.alias(name) for name, expr in _coordinate_columns(coordinates).items()
        ]
        donors_df = df.filter(is_finite(self.column)).select(
            LISTING_KEY, *coord_cols, finite_or_null(self.column).alias("value")
        )
        donors_df, (mean,) = store_with_metrics(donors_df, F.avg("value"), store=staged)
        return NeighbourFill(self.column, coordinates, self.k, donors_df, mean)
