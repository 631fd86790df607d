from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tasador.evaluation import metrics
from tasador.queries.evaluating import residual_qq
from tasador.sources.reports import read_csv
from tests.compare import column


@pytest.fixture(scope="module")
def scores(table):
    pairs = [(100, 110), (200, 190), (300, 330), (400, 360), (np.nan, 1), (1, None)]
    rows = ((index, "m", "test", *pair) for index, pair in enumerate(pairs))
    return table(
        "score_id int, model string, dataset string, label double, prediction double",
        *rows,
    )


def test_residual_qq_matches_standard_library(spark, awkward):
    predictions = pd.read_parquet(awkward.path("predictions")).eval(
        "residual = label - prediction"
    )
    predictions = predictions[np.isfinite(predictions.residual)].sort_values(
        ["residual", "score_id"]
    )
    actual = residual_qq(spark, awkward.folder).toPandas().set_index("score_id")
    assert len(actual) == len(predictions)
    for _, group in predictions.groupby(["model", "dataset"]):
        actual_group = actual.loc[group.score_id]
        n = len(group)
        probabilities = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
        fit_line = (
            np.polyfit(quantiles, group.residual, 1) if n > 1 else [np.nan, np.nan]
        )
        assert actual_group.place.tolist() == list(range(1, n + 1))
        np.testing.assert_allclose(actual_group.normal_quantile, quantiles, atol=1e-12)
        np.testing.assert_allclose(
            actual_group[["slope", "intercept"]], [fit_line] * n, atol=1e-10
        )
