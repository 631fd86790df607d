"""Validate the published forest by recomputing its statistics from the node table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tasador.market import FEATURES, LABEL
from tasador.models import tree_scoring
from tasador.publishing import list_published
from tasador.queries import training
from tasador.sources.reports import read_summary
from tests.test_linear_models import get_labelled_rows, matrix, mse, ridge, standardised


@pytest.fixture(scope="module")
def run(spark, medium, tmp_path_factory) -> tuple[pd.DataFrame, str]:
    output_dir = str(tmp_path_factory.mktemp("forest"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "scratch_folder", lambda *_: output_dir)
        patch.setattr(tree_scoring, "BROADCAST_NODES", 50_000)
        nodes = training.publish_deep_forest(spark, medium.folder).toArrow().to_pandas()
    return (
        nodes.set_index(["tree", "node"]).sort_index(),
        *list_published(spark, output_dir).values(),
    )


def test_split_statistics_are_consistent_with_child_nodes(run):
    nodes, _ = run
    splits = nodes[nodes.feature.notna()]
    tree_ids, node_ids = (
        splits.index.get_level_values(level) for level in ("tree", "node")
    )
    left, right = (
        nodes.reindex(pd.MultiIndex.from_arrays([tree_ids, 2 * node_ids + side]))
        for side in (0, 1)
    )
    assert (
        nodes.index.is_unique
        and len(nodes) == 2 * len(splits) + 100
        and len(nodes.dropna()) == len(splits)
    )
    assert (
        nodes.xs(1, level="node").index.tolist() == list(range(100))
        and nodes.samples.min() > 0
    )
    n, n_left, n_right = (df.samples.to_numpy() for df in (splits, left, right))
    mean, mean_left, mean_right = (
        100 * df.node_value.to_numpy() for df in (splits, left, right)
    )
    np.testing.assert_array_equal(n, n_left + n_right)
    np.testing.assert_allclose(n * mean, n_left * mean_left + n_right * mean_right)
    np.testing.assert_allclose(
        splits.gain, n_left * n_right / n * (mean_left - mean_right) ** 2, rtol=1e-6
    )


def test_summary_errors_and_gains_match_published_tables(spark, medium, run):
    (nodes, run_dir), df = run, matrix(medium.folder)
    train = get_labelled_rows(df, "train")
    test = get_labelled_rows(df, "test").fillna(train[list(FEATURES)].median())
    tree_ids, row_indices = np.divmod(np.arange(100 * len(test)), len(test))
    node_ids = np.ones(len(row_indices), int)
    for _ in range(31):
        current_nodes = nodes.reindex(pd.MultiIndex.from_arrays([tree_ids, node_ids]))
        values = test[list(FEATURES)].to_numpy()[
            row_indices, pd.Index(FEATURES).get_indexer(current_nodes.feature)
        ]
        node_ids = np.where(
            current_nodes.feature.isna(),
            node_ids,
            2 * node_ids + (values > current_nodes.threshold),
        )
    residuals = test[LABEL] - np.bincount(row_indices, current_nodes.node_value)

    summary = read_summary(spark, run_dir)
    scaled_df = standardised(df)
    assert nodes.xs(1, level="node").samples.to_numpy() == pytest.approx(
        len(train), rel=0.1
    )
    assert summary["errors"]["test"]["rmse"] == pytest.approx(
        np.sqrt(np.mean(residuals**2))
    )
    assert summary["errors"]["train"]["rmse"] < summary["errors"]["test"]["rmse"] / 2
    assert np.mean(residuals**2) < mse(
        get_labelled_rows(scaled_df, "test"),
        ridge(get_labelled_rows(scaled_df, "train"), 0),
    )
    gain_shares = (
        nodes.groupby("feature").gain.sum().reindex(FEATURES, fill_value=0)
        / nodes.gain.sum()
    )
    assert summary["gain_shares"] == pytest.approx(gain_shares.to_dict())
