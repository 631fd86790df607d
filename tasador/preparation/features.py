"""Listing-level and district-level feature engineering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador import market
from tasador.functions.literals import mapped, number, quoted
from tasador.functions.numbers import finite_or_null, parse_decimal
from tasador.functions.splits import assign_split
from tasador.market import (
    AGE_BAND,
    AREA,
    DATASET,
    DISTRICT,
    LISTING_KEY,
    LABEL,
    PRICE,
    RENT,
    STRATUM,
    UNIT_PRICE,
)
from tasador.operators.frames import numeric_columns, existing_columns, text_columns
from tasador.operators.joins import Lookup
from tasador.operators.quantiles import grouped_percentiles, exact_percentiles
from tasador.steps import Fitter, NoOpStep, Step

AGE_YEARS = "antiguedad_num"
AMENITIES_SCORE = "amenities_score"
LUXURY_FLAG = "indicador_lujo"


@dataclass(eq=False)
class AreaRatios(Step):
    """Add per-area ratios: ``precio_m2`` for the price and ``<column>_por_area`` for other columns."""

    columns: Sequence[str] = (PRICE, "banos", "habitaciones")

    def _transform(self, df: DataFrame) -> DataFrame:
        if AREA not in df.columns:
            return df
        ratio_cols = {
            name: UNIT_PRICE if name == PRICE else f"{name}_por_area"
            for name in existing_columns(df, self.columns)
        }
        return df.withColumns(
            {
                ratio: F.try_divide(finite_or_null(name), finite_or_null(AREA))
                for name, ratio in ratio_cols.items()
            }
        )


@dataclass(eq=False)
class AmenitiesScore(Step):
    """Cast amenity columns to numbers, using 0 for missing or invalid values, and sum them as ``amenities_score``."""

    words: Sequence[str] = market.AMENITY_KEYWORDS

    def amenities(self, df: DataFrame) -> list[str]:
        return [
            name
            for name in df.columns
            if any(keyword in name.lower() for keyword in self.words)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        amenity_cols = self.amenities(df)
        if not amenity_cols:
            return df
        text_cols, zero = text_columns(df), F.lit(0.0)
        values = {
            name: F.coalesce(
                (
                    parse_decimal(name, decimal_comma=False)
                    if name in text_cols
                    else finite_or_null(name)
                ),
                zero,
            )
            for name in amenity_cols
        }
        return df.withColumns(values).withColumn(
            AMENITIES_SCORE, F.expr(" + ".join(map(quoted, amenity_cols)))
        )


@dataclass(eq=False)
class StratumDistrictKey(Step):
    """Add the composite key ``estrato_localidad``, e.g. ``3_SUBA``, which is null if either part is null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        if not {STRATUM, DISTRICT} <= set(df.columns):
            return df
        stratum = finite_or_null(STRATUM).try_cast("bigint").cast("string")
        return df.withColumn(
            "estrato_localidad", F.concat(stratum, F.lit("_"), DISTRICT)
        )


@dataclass(eq=False)
class AgeInYears(Step):
    """Add ``antiguedad_num`` by mapping age bands to years, using ``fallback`` for unknown bands."""

    years: Mapping[str, float]
    fallback: float | None = None
    ignore_case: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        if AGE_BAND not in df.columns:
            return df
        band = F.upper(AGE_BAND) if self.ignore_case else F.col(AGE_BAND)
        return df.withColumn(
            AGE_YEARS,
            F.coalesce(mapped(band, self.years), F.expr(number(self.fallback))),
        )


@dataclass(eq=False)
class AgeEstimator(Fitter):
    """Map known age bands to years case-insensitively, and learn the median age as the fallback for unknown bands."""

    def _fit(self, df: DataFrame) -> AgeInYears:
        ages_df = AgeInYears(market.AGE_YEARS, ignore_case=True).transform(df)
        medians = exact_percentiles(
            ages_df, existing_columns(ages_df, [AGE_YEARS]), [50]
        )
        return AgeInYears(
            market.AGE_YEARS, *medians.get(AGE_YEARS, [None]), ignore_case=True
        )


@dataclass(eq=False)
class Log1p(Step):
    """Shift each column in place by its offset, then add ``log_<column>`` = ln(1 + column)."""

    shifts: Mapping[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = existing_columns(df, self.shifts)
        df = df.withColumns(
            {
                name: finite_or_null(name) + self.shifts[name]
                for name in columns
                if self.shifts[name]
            }
        )
        return df.withColumns(
            {f"log_{name}": F.log1p(finite_or_null(name)) for name in columns}
        )


@dataclass(eq=False)
class LogShifter(Fitter):
    """Learn the shift that raises each column's minimum to 1 if it is negative, or zero when ``shift_zero`` is set."""

    columns: Sequence[str]
    shift_zero: bool = True

    def _fit(self, df: DataFrame) -> Log1p:
        columns = numeric_columns(df, self.columns)
        minima = (
            df.agg(*(F.min(finite_or_null(name)) for name in columns)).collect()[0]
            if columns
            else []
        )

        def compute_shift(minimum: float | None) -> float:
            needs_shift = minimum is not None and (
                minimum <= 0 if self.shift_zero else minimum < 0
            )
            return 1 - minimum if needs_shift else 0.0

        return Log1p(dict(zip(columns, map(compute_shift, minima))))


@dataclass(eq=False)
class LuxuryFlag(Step):
    """Add ``indicador_lujo``: 1 where the price per square metre is strictly above the district's median."""

    medians: Lookup

    def with_median(self, df: DataFrame) -> DataFrame:
        """Add the flag along with the ``district_median`` used as its threshold."""
        flag = F.expr(f"if({UNIT_PRICE} > district_median, 1, 0)")
        return self.medians.attach(df).withColumn(LUXURY_FLAG, flag)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.with_median(df).drop("district_median")


@dataclass(eq=False)
class LuxuryFlagger(Fitter):
    """Learn the exact median price per square metre for each district."""

    def _fit(self, df: DataFrame) -> Step:
        if not {UNIT_PRICE, DISTRICT} <= set(df.columns):
            return NoOpStep()
        unit_prices_df = df.filter(F.isnotnull(DISTRICT)).select(
            DISTRICT, F.col(UNIT_PRICE).alias("value")
        )
        medians_df = grouped_percentiles(
            unit_prices_df, [DISTRICT], district_median=50
        ).drop("n")
        return LuxuryFlag(Lookup.of(medians_df, [DISTRICT]))


def with_train_test_split(
    df: DataFrame, test_fraction: float = market.TEST_FRACTION, seed: int = market.SEED
) -> DataFrame:
    """Tag every row as train or test in the ``dataset`` column."""
    return df.withColumn(DATASET, assign_split(test_fraction, seed))


def leaks_price(column: str) -> bool:
    """Return whether a column is derived from the listing's own price or rent and would cause target leakage."""
    return column.endswith((PRICE, UNIT_PRICE, RENT, LUXURY_FLAG))


def get_feature_names(df: DataFrame, allow_price: bool = False) -> list[str]:
    """Return the numeric columns usable as model features, in schema order.

    If a column has a ``scaled_`` copy, only the copy is returned. Price-derived columns are included only with
    ``allow_price``; the key, the price itself and the label are always excluded.
    """
    numeric_cols = numeric_columns(
        df, without=(LISTING_KEY, PRICE, f"scaled_{PRICE}", LABEL)
    )
    return [
        name
        for name in numeric_cols
        if f"scaled_{name}" not in numeric_cols
        and (allow_price or not leaks_price(name))
    ]


def assemble_features(
    df: DataFrame, features: Sequence[str], label: str = LABEL, key: str = LISTING_KEY
) -> DataFrame:
    """Select the key, a ``features`` array with missing values filled with 0, and ``label``.

    The array column's metadata stores the feature ``names`` in the same order.
    """
    zero = F.lit(0.0)
    feature_array = F.array(
        *(F.coalesce(finite_or_null(name), zero) for name in features)
    )
    return df.select(
        key,
        feature_array.alias("features", metadata={"names": list(features)}),
        finite_or_null(label).alias("label"),
    )
