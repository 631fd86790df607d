"""Read back and verify the side outputs that jobs write alongside their main result."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tasador import cli
from tasador.market import LABEL
from tasador.queries import preparing
from tasador.signals.rules import with_signals
from tasador.sources.reports import read_summary
from tasador.steps import load_steps
from tests.compare import column

MATRIX_SCHEMA = f"codigo bigint, dataset string, x double, {LABEL} double"


def read_csv_dir(folder) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(path, dtype=str) for path in sorted(folder.glob("*.csv"))
    )


@pytest.fixture
def signals(table):
    prices = [
        ("m", key, 100e6, predicted * 1e6)
        for key, predicted in enumerate([110, 150, 100, 90, 60])
    ]
    return with_signals(
        table("model string, codigo bigint, actual double, predicted double", *prices)
    )


def test_one_hot_auto_reports_pooled_districts_and_encoded_columns(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(preparing, "scratch_folder", lambda *_: str(tmp_path))
    preparing.one_hot_auto(spark, small.folder)
    categorical_df = small.listings().toPandas().select_dtypes(object)
    district_counts = categorical_df.localidad.value_counts()
    assert sorted(read_csv_dir(tmp_path / "pooled_districts").iloc[:, 0]) == sorted(
        district_counts.index[district_counts < 10]
    )
    assert read_summary(spark, str(tmp_path))["encoded_columns"] == list(
        categorical_df.columns[categorical_df.nunique() <= 10]
    )


def test_untrimmed_pipeline_imputes_fees_with_mean_of_five_nearest_neighbours(
    spark, small
):
    actual = (
        preparing.prepare_whole_table_untrimmed(spark, small.folder)
        .toPandas()
        .set_index("codigo")
        .sort_index()
    )
    raw_df = small.listings().toPandas().set_index("codigo").loc[actual.index]
    points = raw_df[["estrato", "area", "latitud", "longitud", "precio_venta"]]
    has_fee = np.isfinite(raw_df.administracion)
    # All fees are shifted up by the same constant before the log transform.
    (shift,) = set((actual.administracion - raw_df.administracion)[has_fee])
    assert not has_fee.all() and len(actual.columns) == 18
    for key in raw_df.index[~has_fee]:
        neighbours = (
            ((points[has_fee] - points.loc[key]) ** 2).sum(axis=1).nsmallest(5).index
        )
        assert actual.administracion[key] - shift == pytest.approx(
            raw_df.administracion[neighbours].mean()
        )


def test_whole_table_matrix_lists_base_derived_one_hot_and_scaled_features(
    spark, small
):
    all_features, reduced_features = (
        query(spark, small.folder).schema["features"].metadata["names"]
        for query in (
            preparing.whole_table_feature_matrix,
            preparing.whole_table_matrix,
        )
    )
    base = "administracion area habitaciones banos parqueaderos estrato latitud longitud".split()
    derived = "precio_m2 banos_por_area habitaciones_por_area amenities_score localidad_encoded barrio_freq_encoded"
    scaled = f"area habitaciones banos estrato parqueaderos administracion latitud longitud {derived}".split()
    assert all_features[:24] == [
        *base,
        *small.listings().columns[-11:-1],
        *derived.split(),
    ]
    assert all_features[-14:] == [f"scaled_{name}" for name in scaled]
    assert [
        prefix
        for prefix, _ in groupby(name.split("_")[0] for name in all_features[24:-14])
    ] == ["antiguedad", "tipo"]
    assert set(all_features) - set(reduced_features) == {*scaled, "scaled_precio_m2"}


def test_saved_pipeline_includes_landmark_distance_features(spark, small, tmp_path):
    cli.main(
        [
            "prepare",
            "split-aware",
            small.path("listings"),
            str(tmp_path),
            "--landmarks",
            small.path("landmarks"),
        ]
    )
    distances = preparing.landmark_distances(spark, small.folder).toPandas()
    expected = distances.pivot(
        index="codigo", columns="kind", values="distance_m"
    ).add_prefix("metros_a_")
    assert set(expected.columns) <= set(read_summary(spark, str(tmp_path))["features"])
    output_df = pd.read_parquet(tmp_path / "table").set_index("codigo")
    np.testing.assert_allclose(
        output_df[expected.columns], expected.loc[output_df.index]
    )
    assert "LandmarkDistances" in [
        type(stage).__name__ for stage in load_steps(spark, f"{tmp_path}/fitted").stages
    ]


def test_cli_sets_fold_counts(spark, small, monkeypatch):
    suites = []
    monkeypatch.setattr(
        cli.train, "train_and_save", lambda _df, suite, *_: suites.append(suite)
    )
    command = ["train", "fast", small.path("feature_rows"), "unused"]
    cli.main([*command, "--cv-folds", "7"])
    cli.main([*command, "--tuning-folds", "0", "--partitions", "4"])
    assert [
        (suite.cv_folds, suite.tuning_folds, suite.partitions) for suite in suites
    ] == [(7, 2, None), (3, 0, 4)]
    with pytest.raises(SystemExit):
        cli.main([*command, "--cv-folds", "1"])
