"""Compare the linear model queries with NumPy reference solutions on the same data."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tasador.market import FEATURES, LABEL
from tasador.models.linear import fit_linear
from tasador.models.training import FitSpec, InsufficientRowsError, TrainingSet
from tasador.queries import training
from tests.compare import column

TERMS = ["intercept", *FEATURES]


@pytest.fixture(params=["medium", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param).folder


def matrix(folder: str) -> pd.DataFrame:
    df = (
        pd.read_parquet(f"{folder}/feature_rows.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .set_index("codigo")
    )
    df["fold"] = [
        5 * int(hashlib.md5(f"42:cv:{key}".encode()).hexdigest()[:8], 16) >> 32
        for key in df.index
    ]
    return df


def standardised(df: pd.DataFrame) -> pd.DataFrame:
    train_mask = (df.dataset == "train") & df[LABEL].notna()
    features = df[list(FEATURES)]
    features = features.fillna(features[train_mask].median()).fillna(0)
    return df.assign(
        **(features - features[train_mask].mean())
        / features[train_mask].std(ddof=0).replace(0, 1)
    )


def get_labelled_rows(df: pd.DataFrame, dataset: str) -> pd.DataFrame:
    return df[(df.dataset == dataset) & df[LABEL].notna()]


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(FEATURES)]])


def ridge(df: pd.DataFrame, alpha: float) -> np.ndarray:
    penalty = np.sqrt(alpha) * np.eye(len(TERMS))[1:]
    return np.linalg.lstsq(
        np.vstack([build_design_matrix(df), penalty]),
        np.append(df[LABEL], np.zeros(len(penalty))),
    )[0]


def mse(df: pd.DataFrame, coefficients: np.ndarray) -> float:
    return np.mean((df[LABEL] - build_design_matrix(df) @ coefficients) ** 2)


def test_least_squares(spark, folder):
    df = standardised(matrix(folder))
    expected = ridge(get_labelled_rows(df, "train"), 0)
    actual = training.fit_linear(spark, folder).toPandas().set_index("term").loc[TERMS]
    np.testing.assert_allclose(actual.coefficient, expected, atol=1e-9)
    np.testing.assert_allclose(
        actual.test_rmse, np.sqrt(mse(get_labelled_rows(df, "test"), expected))
    )
    assert actual.coefficient["chimenea"] == 0 and set(actual.n_train) == {
        len(get_labelled_rows(df, "train"))
    }


def test_ridge(spark, folder):
    train = get_labelled_rows(standardised(matrix(folder)), "train")
    actual = (
        training.fit_ridge(spark, folder)
        .toPandas()
        .pivot(index="alpha", columns="term", values="coefficient")
    )
    assert actual.index.tolist() == [0.1, 1, 10, 100, 1000]
    np.testing.assert_allclose(
        actual[TERMS], [ridge(train, alpha) for alpha in actual.index], atol=1e-9
    )


@pytest.mark.parametrize(
    ("query", "fits"), [(training.fit_lasso, 4), (training.fit_elastic_net, 12)]
)
def test_penalised_fits_satisfy_kkt_conditions(spark, folder, query, fits):
    train = get_labelled_rows(standardised(matrix(folder)), "train")
    actual = query(spark, folder).toPandas()
    groups = actual.assign(l1_ratio=actual.get("l1_ratio", 1.0)).groupby(
        ["alpha", "l1_ratio"]
    )
    assert len(groups) == fits
    for (alpha, l1_ratio), fit in groups:
        coefficients = fit.set_index("term").coefficient[TERMS].to_numpy()
        weights = coefficients[1:]
        l1 = alpha * l1_ratio
        l2 = alpha * (1 - l1_ratio)
        neg_gradient = (
            build_design_matrix(train).T
            @ (train[LABEL] - build_design_matrix(train) @ coefficients)
            / len(train)
        )
        assert neg_gradient[0] == pytest.approx(0, abs=1e-10)
        np.testing.assert_allclose(
            (neg_gradient[1:] - l2 * weights - l1 * np.sign(weights))[weights != 0],
            0,
            atol=1e-10,
        )
        assert (np.abs(neg_gradient[1:])[weights == 0] <= l1).all()
        if "objective" in fit:
            objective = (
                mse(train, coefficients) / 2
                + l1 * np.abs(weights).sum()
                + l2 / 2 * weights @ weights
            )
            np.testing.assert_allclose(fit.objective, objective)


def test_reloaded_model_scores_every_row(spark, folder):
    df = standardised(matrix(folder))
    actual = training.model_save_load(spark, folder).toPandas().set_index("codigo")
    expected = build_design_matrix(df) @ ridge(get_labelled_rows(df, "train"), 1)
    assert len(actual) == len(df)
    np.testing.assert_allclose(actual.prediction[df.index], expected, rtol=1e-10)
    np.testing.assert_allclose(
        actual.predicted_price[df.index], np.expm1(expected), rtol=1e-8
    )


def test_cross_validation(spark, medium):
    train = get_labelled_rows(standardised(matrix(medium.folder).dropna()), "train")
    fold_mse = np.array(
        [
            mse(holdout, ridge(train[train.fold != fold], 0))
            for fold, holdout in train.groupby("fold")
        ]
    )
    r2 = 1 - fold_mse / train.groupby("fold")[LABEL].var(ddof=0).to_numpy()
    actual = (
        training.cross_validate_linear(spark, medium.folder)
        .toPandas()
        .sort_values("fold")
    )
    assert actual.n.tolist() == train.groupby("fold").size().tolist()
    for metric, expected in (("rmse", np.sqrt(fold_mse)), ("r2", r2)):
        np.testing.assert_allclose(actual[metric], expected)
        np.testing.assert_allclose(actual[f"{metric}_mean"], expected.mean())
        np.testing.assert_allclose(actual[f"{metric}_std"], expected.std())


def test_ridge_grid_search(spark, medium):
    df = standardised(matrix(medium.folder).dropna())
    train = get_labelled_rows(df, "train")
    actual = (
        training.grid_search_ridge(spark, medium.folder).toPandas().set_index("alpha")
    )
    expected = {
        alpha: np.mean(
            [
                mse(holdout, ridge(train[train.fold != fold], alpha))
                for fold, holdout in train.groupby("fold")
            ]
        )
        for alpha in (0.1, 1, 10, 100, 1000)
    }
    best_alpha = min(expected, key=expected.get)
    assert actual.mean_mse.to_dict() == pytest.approx(expected, rel=1e-9)
    assert (
        actual.index[actual.is_best].tolist()
        == actual.test_rmse.dropna().index.tolist()
        == [best_alpha]
    )
    assert actual.test_rmse[best_alpha] == pytest.approx(
        np.sqrt(mse(get_labelled_rows(df, "test"), ridge(train, best_alpha)))
    )


def test_fit_is_exact_with_collinear_and_large_magnitude_features(table):
    df = table(
        "codigo int, a double, b double, y double",
        *((i, 1e9 + i, 2.0 * i, 3.0 * i + 1) for i in range(9)),
    )
    model = fit_linear(
        TrainingSet(df.repartition(4), ["a", "b"], "y"), [FitSpec("exact")]
    )
    assert column(model.transform(df), "prediction", "codigo") == pytest.approx(
        column(df, "y"), abs=1e-5
    )
    with pytest.raises(InsufficientRowsError):
        fit_linear(TrainingSet(df.limit(0), ["a"], "y"), [FitSpec("none")])
