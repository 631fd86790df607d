"""Compare the jobs that train on raw listings with NumPy reference models."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tasador import cli
from tasador.plans import market
from tasador.publishing import list_published
from tasador.queries import training
from tasador.sources.reports import read_csv, read_summary
from tasador.steps import UnreadableModel, load_steps
from tasador.storage import staged
from tests.compare import assert_same_table, column

QUERIES = (
    training.landmark_price_model,
    training.wide_category_price_model,
)


@pytest.fixture(scope="module")
def result(spark, medium, pool):
    futures = {
        query: pool.submit(
            lambda query_fn: query_fn(spark, medium.folder).toPandas(), query
        )
        for query in QUERIES
    }
    return lambda query: futures[query].result().set_index("codigo").sort_index()


@pytest.fixture(scope="module")
def homes(medium) -> pd.DataFrame:
    """Return listings with a valid area, stratum and coordinates, including those without a price."""
    df = (
        pd.read_parquet(medium.path("listings"))
        .set_index("codigo")
        .sort_index()
        .replace([np.inf, -np.inf], np.nan)
    )
    df = df.query(
        "area > 0 and 1 <= estrato <= 6 and 4.55 <= latitud <= 4.85 and -74.2 <= longitud <= -74"
    )
    split_hash, cv_hash = (
        np.array(
            [
                int(hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()[:8], 16)
                for key in df.index
            ]
        )
        / 2**32
        for salt in ("split", "cv")
    )
    label = np.log1p(df.precio_venta.where(df.precio_venta > 0))
    return df.assign(
        train=split_hash >= 0.2,
        fold=(5 * cv_hash).astype(int),
        label=label,
        log_area=np.log1p(df.area),
    )


@pytest.fixture(scope="module")
def priced(homes) -> pd.DataFrame:
    return homes[homes.label.notna()]


def ridge(
    x: np.ndarray,
    y: pd.Series,
    train_mask: np.ndarray,
    alpha: float = 1.0,
    scale: bool = False,
) -> np.ndarray:
    """Fit ridge regression on the rows in ``train_mask`` and return predictions for all rows."""
    x = (x - x[train_mask].mean(axis=0)) / (x[train_mask].std(axis=0) if scale else 1)
    weights = np.linalg.solve(
        x[train_mask].T @ x[train_mask] + alpha * np.eye(x.shape[1]),
        x[train_mask].T @ y[train_mask],
    )
    return y[train_mask].mean() + x @ weights


def get_area_and_stratum_features(df: pd.DataFrame) -> np.ndarray:
    return df[["log_area", "estrato"]].to_numpy(float)


def test_landmark_models_match_ridge_on_nearest_landmark_distances(
    result, medium, priced
):
    landmarks = pd.read_parquet(medium.path("landmarks")).query(
        "4.4 <= latitud <= 4.9 and -74.3 <= longitud <= -74"
    )
    lat, lon = (
        np.radians(priced[name].to_numpy())[:, None] for name in ("latitud", "longitud")
    )
    min_distances = []
    for _, group in landmarks.groupby("kind"):
        to_lat, to_lon = np.radians(group[["latitud", "longitud"]].to_numpy()).T
        haversine = (
            np.sin((lat - to_lat) / 2) ** 2
            + np.cos(lat) * np.cos(to_lat) * np.sin((lon - to_lon) / 2) ** 2
        )
        min_distances.append(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.min(axis=1))))
    actual = result(training.landmark_price_model)
    base_features = get_area_and_stratum_features(priced)
    np.testing.assert_allclose(
        np.stack(actual.distances_m), np.transpose(min_distances), atol=1e-4
    )
    for name, x in {
        "base_prediction": base_features,
        "prediction": np.column_stack([base_features, *min_distances]),
    }.items():
        np.testing.assert_allclose(
            actual[name], ridge(x, priced.label, priced.train, scale=True)
        )


def test_wide_category_model_matches_ridge_on_one_hot_features(result, priced):
    categorical_cols = ("tipo_propiedad", "antiguedad", "localidad", "sector", "barrio")
    levels = [
        (name, value)
        for name in categorical_cols
        for value in sorted(set(priced[name][priced.train].dropna()))
    ]
    one_hot = np.column_stack([priced[name] == value for name, value in levels])
    actual = result(training.wide_category_price_model)
    assert set(actual.level_count) == {len(levels)} and (
        actual.dataset == "train"
    ).equals(priced.train)
    assert list(map(list, actual.active_levels)) == [
        np.flatnonzero(row).tolist() for row in one_hot
    ]
    expected = ridge(
        np.column_stack([get_area_and_stratum_features(priced), one_hot]),
        priced.label,
        priced.train,
    )
    np.testing.assert_allclose(actual.prediction, expected, rtol=1e-8)


def test_reloaded_category_model_reproduces_indices_and_predictions(
    spark, small, tmp_path
):
    cli.main(["levels", small.path("listings"), str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/table").select(
        "codigo", "active_levels", "prediction"
    )
    raw_df = staged(
        small.listings().drop("precio_venta").join(output_df, "codigo", "left_semi")
    )
    rescored_df = load_steps(spark, f"{tmp_path}/model").transform(raw_df)
    assert_same_table(
        rescored_df.select(output_df.columns).toArrow(), output_df.toArrow()
    )
    levels = pd.read_parquet(tmp_path / "levels")
    summary = read_summary(spark, str(tmp_path))
    assert sorted(levels.level) == list(range(summary["levels"])) and set(
        summary["errors"]
    ) == {"train", "test"}


def test_interrupted_screening_refits_only_incomplete_folds(
    spark, small, tmp_path, monkeypatch, object_store
):
    original_fit = market._fit_fold
    attempted_folds = []

    def fit_with_one_interruption(train_df, alpha, folder):
        attempted_folds.append(folder[-1])
        if attempted_folds.count("1") == 1 and folder.endswith("1"):
            raise InterruptedError
        original_fit(train_df, alpha, folder)

    monkeypatch.setattr(market, "_fit_fold", fit_with_one_interruption)
    command = ["market", small.path("listings"), str(tmp_path), "--fold-count", "2"]
    with pytest.raises(InterruptedError):
        cli.main(command)
    cli.main(command)
    (run_dir,) = list_published(spark, str(tmp_path)).values()
    summary = read_summary(spark, run_dir)
    assert sorted(attempted_folds) == ["0", "1", "1"] and set(
        summary["fold_errors"]
    ) == {"0", "1"}
    assert (
        read_csv(spark, f"{run_dir}/buys").count() == summary["signals"]["COMPRA"] > 0
    )
    monkeypatch.delattr(market, "fit_steps")
    with pytest.raises(NameError):
        cli.main([*command, "--seed", "1"])


def test_cli_trains_and_applies_valuation_model(spark, small, tmp_path):
    small.listings().drop("precio_venta", "precio_arriendo", "localidad").write.parquet(
        f"{tmp_path}/new"
    )
    value_command = [
        "value",
        f"{tmp_path}/trained/valuer",
        f"{tmp_path}/new",
        f"{tmp_path}/valued",
    ]
    with pytest.raises(UnreadableModel):
        cli.main(value_command)
    cli.main(
        ["valuer", small.path("listings"), f"{tmp_path}/trained", "--fold-count", "2"]
    )
    cli.main(value_command)
    assert [
        fold["fold"]
        for fold in read_summary(spark, f"{tmp_path}/trained")["folds"]
        if fold["rmse"]
    ] == [0, 1]
    n_valued = pd.read_parquet(tmp_path / "valued" / "valuations").predicted.count()
    n_read = small.listings().count()
    assert read_summary(spark, f"{tmp_path}/valued") == {
        "read": n_read,
        "failed_filter": n_read - n_valued,
        "valued": n_valued,
    }
