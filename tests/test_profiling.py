from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tasador.profiling import sketches
from tasador.queries import profiling
from tasador.sources.reports import read_csv
from tests.compare import column


def is_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, relative_error: float
) -> bool:
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [
            math.floor((quantile - relative_error) * n),
            math.ceil((quantile + relative_error) * n) + 1,
        ],
        1,
        n,
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_finite_listings(tables) -> pd.DataFrame:
    return pd.read_parquet(tables.path("listings")).replace([np.inf, -np.inf], np.nan)


def test_approximate_percentiles_are_within_rank_error(spark, tables):
    listings = load_finite_listings(tables)
    actual = profiling.approx_numeric_quantiles(spark, tables.folder).collect()
    assert len(actual) == 60
    for row in actual:
        values = listings[row.col_name].dropna()
        assert row.n == len(values)
        assert (
            is_within_rank_error(row.estimate, values, row.percentile / 100, 0.001)
            if row.n
            else row.estimate is None
        )


def test_approximate_medians_are_within_rank_error(spark, tables):
    priced_df = load_finite_listings(tables).query("precio_venta > 0 and area > 0")
    groups = {
        (name, category): values
        for name in ("localidad", "barrio")
        for category, values in (priced_df.precio_venta / priced_df.area).groupby(
            priced_df[name]
        )
    }
    actual = profiling.approx_local_medians(spark, tables.folder).collect()
    assert {(row.col_name, row.category): row.n for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    assert all(
        is_within_rank_error(
            row.median_precio_m2, groups[row.col_name, row.category], 0.5, 0.005
        )
        for row in actual
    )


def test_approximate_categories_include_frequent_values_and_exclude_rare_values(
    spark, tables
):
    listings = load_finite_listings(tables)
    actual = profiling.approx_category_profile(spark, tables.folder).collect()
    assert len(actual) == 6
    for row in actual:
        counts = listings[row.col_name].value_counts()
        assert row.n == counts.sum()
        assert abs(row.levels_estimate - len(counts)) <= max(2, 0.05 * len(counts))
        assert row.frequent == sorted(set(row.frequent))
        assert set(counts.index[counts > 0.01 * row.n]) <= set(row.frequent)
        assert set(row.frequent) <= set(counts.index[counts >= 0.005 * row.n])


def test_detects_frequent_values_in_high_cardinality_column(spark):
    category_expr = "CASE WHEN id % 95 = 0 THEN '' WHEN id % 210 = 1 THEN 'rare' ELSE string(id) END AS t"
    actual = sketches.approximate_categories(
        spark.range(0, 300_000, 1, 12).selectExpr(category_expr), ["t"]
    ).first()
    assert actual.frequent == [""]
    assert actual.levels_estimate == pytest.approx(295_415, rel=0.05)


SHARED_SECTIONS = {"columns", "column_types", "missing_values"}
STATISTICS_SECTIONS = {"numbers", "correlations", "categories"}
