"""Test individual preprocessing steps against hand-computed cases, and check the preprocessing jobs' invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline

from tasador.functions.splits import assign_split
from tasador.market import LISTING_KEY
from tasador.preparation import cleaning, features, imputing, scaling
from tasador.queries import preparing
from tests.compare import column

SKEWED_VALUES = (1.0, 2.0, 2.0, 3.0, 4.0, 7.0, 9.0, 40.0)


def fitted(estimator, df):
    return estimator.fit(df).transform(df)


def test_median_and_mode_imputers_use_defaults_for_all_null_columns(table):
    df = table(
        "n int, no_n double, t string, no_t string",
        *(
            (n, None, t, None)
            for n, t in zip((1, 2, 3, 4, None, None), ("b", "b", "a", "a", "c", None))
        ),
    )
    model = Pipeline(stages=[imputing.MedianImputer(), imputing.ModeImputer()]).fit(df)
    assert tuple(model.transform(df).collect()[-1]) == (2.5, 0.0, "a", "DESCONOCIDO")


def test_neighbour_imputer_falls_back_to_global_mean_without_coordinates(table):
    df = table(
        "codigo int, x double, fee double",
        (1, 0.0, 10.0),
        (2, 9.0, 30.0),
        (3, 1.0, None),
        (4, None, None),
    )
    assert column(
        fitted(imputing.NeighbourImputer("fee", ["x"], k=1), df), "fee", LISTING_KEY
    ) == [10, 30, 10, 20]


def test_scalers_centre_constant_columns_without_scaling(table):
    df = table("x double, flat double", (1.0, 0.1), (2.0, 0.1), (6.0, 0.1))
    robust_df = fitted(scaling.RobustScaler(["x", "flat"]), df)
    standard_df = fitted(scaling.StandardScaler(["x", "flat"], prefix=""), df)
    assert column(robust_df, "scaled_x") == [-0.4, 0, 1.6]
    assert column(standard_df, "x") == pytest.approx(
        [deviation / math.sqrt(14 / 3) for deviation in (-2, -1, 3)]
    )
    assert column(robust_df, "scaled_flat") == column(standard_df, "flat") == [0, 0, 0]


def test_standard_scaler_skips_key_binary_and_log_columns(table):
    df = table(
        "codigo int, x int, flag int, log_x int",
        (1, 1, 0, 1),
        (2, 2, 1, 2),
        (3, 4, 1, 3),
    )
    assert list(scaling.StandardScaler().fit(df).centre_and_spread) == ["x"]


def test_exactly_half_missing_keeps_column_but_drops_row(table):
    df = table(
        "half double, most double, y double", (1.0, math.nan, 1.0), (None, None, 1.0)
    )
    assert fitted(cleaning.SparseColumnDropper(), df).columns == ["half", "y"]
    assert cleaning.filter_mostly_complete(df, ["half", "most"], "y").isEmpty()


def test_drops_only_sparse_listing_columns(spark, awkward):
    result_df = preparing.drop_sparse_columns(spark, awkward.folder)
    assert set(awkward.listings().columns) - set(result_df.columns) == {
        "precio_arriendo",
        "parqueaderos",
        "sector",
    }
    assert result_df.count() == awkward.listings().count()


def test_log_shift_is_fitted_once_and_reused(table):
    df = table("x double", 0.0, 3.0)
    assert features.LogShifter(["x"], shift_zero=False).fit(df).shifts == {"x": 0.0}
    (row,) = (
        features.LogShifter(["x"]).fit(df).transform(table("x double", 5.0)).collect()
    )
    assert tuple(row) == pytest.approx((6.0, math.log(7)))
