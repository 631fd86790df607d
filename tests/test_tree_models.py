"""Test the tree learners against row-by-row reference calculations."""

from __future__ import annotations

import json
import subprocess
import sys
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tasador.models import tree_scoring
from tasador.models.model_set import ModelSet
from tasador.models.record import FitCache
from tasador.models.training import TrainingSet
from tasador.session import SCHEDULER_POOL_KEY, in_pool
from tasador.sources.tables import TableCatalog
from tasador.steps import UnreadableModel
from tests.compare import assert_same_table, column

FEATURES = ["a", "b", "flat"]


def sample(seed: int, num_rows: int) -> pd.DataFrame:
    """Generate nonlinear regression data with few enough distinct feature values that each gets its own bin.

    About a third of the rows share the same feature vector.
    """
    rng = np.random.default_rng(seed)
    a, b = np.where(
        rng.random(num_rows) < 1 / 3, 4, rng.integers(0, [[12], [6]], (2, num_rows))
    ).astype(float)
    y = 19 + np.sin(a) + 0.3 * b * (a > 5) + rng.normal(0, 0.1, num_rows)
    return pd.DataFrame(
        {"codigo": np.arange(num_rows), "a": a, "b": b, "flat": 1.0, "y": y}
    )


@pytest.fixture(scope="module")
def train() -> pd.DataFrame:
    return sample(1, 1_500)


@pytest.fixture(scope="module")
def data(spark, train) -> TrainingSet:
    return TrainingSet(spark.createDataFrame(train).cache(), FEATURES, "y")


def predict(model, df) -> np.ndarray:
    return model.transform(df).toPandas().sort_values("codigo").prediction.to_numpy()


def find_leaf_nodes(tree: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    node_ids = np.ones(len(pdf), int)
    for split in tree.dropna().sort_values("node").itertuples():
        node_ids = np.where(
            node_ids == split.node,
            2 * node_ids + (pdf[split.feature] > split.threshold),
            node_ids,
        )
    return node_ids


def compute_best_split_gain(pdf: pd.DataFrame, target: np.ndarray) -> float:
    left_masks = (
        pdf[name].to_numpy() <= threshold
        for name in FEATURES
        for threshold in np.unique(pdf[name])[:-1]
    )
    return max(
        len(target) * target.var()
        - sum(len(child) * child.var() for child in (target[mask], target[~mask]))
        for mask in left_masks
    )


def get_model_nodes(spark, models: ModelSet):
    return models.as_tables(spark)["model_nodes"]


def compute_root_split_gain(
    tree: pd.DataFrame, pdf: pd.DataFrame, target: pd.Series
) -> float:
    root = tree.set_index("node").loc[1]
    return len(target) * target.groupby(pdf[root.feature] > root.threshold).transform(
        "mean"
    ).var(ddof=0)


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture(scope="module")
def noisy(spark) -> TrainingSet:
    """Return a training set with distinct feature vectors and some tied labels, so that trees grow deep."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=FEATURES).assign(
        codigo=range(400)
    )
    pdf["y"] = np.round(pdf.a + pdf.b * pdf.flat + rng.normal(size=400), 1)
    return TrainingSet(spark.createDataFrame(pdf).cache(), FEATURES, "y")


def test_outer_scheduler_pool_takes_precedence_and_is_cleared_on_exit(spark):
    get_current_pool = partial(spark.sparkContext.getLocalProperty, SCHEDULER_POOL_KEY)
    with in_pool(spark, "nightly"):
        with in_pool(spark, "boosting"):
            assert get_current_pool() == "nightly"
        assert get_current_pool() == "nightly"
    assert get_current_pool() is None


def test_fit_cache_is_keyed_by_data_params_and_folds(data, tmp_path):
    data_with_cache = replace(data, record=str(tmp_path))
    FitCache(data_with_cache, 3).put({"depth": 2}, 1, nodes="somewhere")
    assert FitCache(data_with_cache, 3).get({"depth": 2}, 1)["nodes"] == "somewhere"
    relabelled = replace(
        data_with_cache,
        rows=data.rows.selectExpr("* EXCEPT (y)", "if(codigo = 7, 0, y) AS y"),
    )
    data_variants = (
        relabelled,
        replace(data_with_cache, seed=1),
        replace(data_with_cache, features=["a", "b"]),
        data,
    )
    assert not any(
        FitCache(variant, 3).get({"depth": 2}, 1) for variant in data_variants
    )
    key_variants = ((3, {"depth": 3}, 1), (3, {"depth": 2}, 0), (2, {"depth": 2}, 1))
    assert not any(
        FitCache(data_with_cache, num_folds).get(params, fold)
        for num_folds, params, fold in key_variants
    )


@pytest.mark.parametrize(
    ("broadcast_nodes", "bucket_nodes"), [(10, 1_000), (5_000, 250_000)]
)
def test_subtree_scoring_matches_broadcast_scoring(
    awkward, monkeypatch, broadcast_nodes, bucket_nodes
):
    features_df = awkward.feature_rows().drop("log_precio_venta")
    broadcast_result = ModelSet.read(awkward).transform(features_df).toArrow()
    monkeypatch.setattr(tree_scoring, "BROADCAST_NODES", broadcast_nodes)
    monkeypatch.setattr(tree_scoring, "BUCKET_NODES", bucket_nodes)
    assert_same_table(
        ModelSet.read(awkward).transform(features_df).toArrow(), broadcast_result
    )


def test_unreadable_model_tables_raise_model_load_error(spark, tmp_path):
    with pytest.raises(UnreadableModel, match="Cannot read the models"):
        ModelSet.read(TableCatalog(spark, str(tmp_path)))
