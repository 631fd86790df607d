"""Tests for feature selection behaviour not covered by the SQL statements."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tasador import cli
from tasador.market import FEATURES, LABEL
from tasador.queries import preparing
from tasador.sources.reports import read_csv
from tasador.steps import load_steps
from tests.compare import column
from tests.test_linear_models import get_labelled_rows, matrix


def test_features_are_selected_greedily_by_label_correlation(spark, medium):
    train = get_labelled_rows(matrix(medium.folder), "train")[[*FEATURES, LABEL]]
    corr = train.corr()
    actual = (
        preparing.select_features(spark, medium.folder).toPandas().set_index("feature")
    )
    np.testing.assert_allclose(actual.label_r, corr[LABEL][:-1])
    assert actual.missing_count.tolist() == train.isna().sum()[:-1].tolist()
    selected, ranked_features = (
        [],
        corr[LABEL][:-1].dropna().abs().sort_values(ascending=False).index,
    )
    for name in ranked_features:
        collinear = [feature for feature in selected if abs(corr[feature][name]) > 0.8]
        assert actual.collinear_with[name] == (collinear or [None])[0]
        selected += [] if collinear else [name]
    assert (
        actual.place[ranked_features].tolist() == list(range(1, 10))
        and actual.status["chimenea"] == "constant"
    )
    assert set(actual.index[actual.status == "kept"]) == set(selected)


def test_feature_selection_handles_edge_cases_and_new_data(spark, table, tmp_path):
    feature_names = ["half", "sparse", "flat", "twin", "mirror"]
    incomplete_values = zip(
        [1.0, 2.0, 1.0, None, math.nan, math.inf], [1.0, 2.0, *[None] * 4]
    )
    rows = [
        (n, "train", half, sparse, 5, n, -n, n // 3)
        for n, (half, sparse) in enumerate(incomplete_values)
    ]
    schema = f"codigo int, dataset string, {', '.join(f'{name} double' for name in [*feature_names, LABEL])}"
    table(schema, *rows, (9, "test", 1.0, 1.0, 1.0, 9.0, 9.0, None)).write.parquet(
        f"{tmp_path}/rows"
    )
    cli.main(
        [
            "select",
            f"{tmp_path}/rows",
            f"{tmp_path}/out",
            "--features",
            *reversed(feature_names),
        ]
    )

    (selector,) = load_steps(spark, f"{tmp_path}/out/fitted").stages
    assert selector.as_table(spark).select(
        "place", "status", "collinear_with", "pair_r"
    ).collect() == [
        (3, "kept", None, None),
        (None, "sparse", None, None),
        (None, "constant", None, None),
        (1, "kept", None, None),
        (2, "collinear", "twin", pytest.approx(-1)),
    ]
    output_df = spark.read.parquet(f"{tmp_path}/out/table")
    assert (output_df.columns, output_df.count()) == (
        ["codigo", "dataset", LABEL, "half", "twin"],
        7,
    )
    assert selector.transform(
        table("twin int, extra int, half int", (1, 2, 3))
    ).columns == ["half", "twin"]
