"""Compare the distributed operators with NumPy and pandas on both the small-input and large-input code paths."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tasador import storage
from tasador.operators import joins, quantiles
from tasador.operators.frames import conform_to_schema
from tasador.operators.ordering import (
    latest_per_key,
    rank_within_groups,
    with_running_sums,
    top_k_per_group,
)
from tasador.session import preferring
from tests.compare import assert_same_table, column

PERCENTS = (0, 1, 25, 50, 62.5, 99, 100)


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng, n = np.random.default_rng(1), 30_001
    return pd.DataFrame(
        {
            "id": np.arange(n),
            "group": np.where(
                rng.random(n) < 0.4, "hot", rng.integers(0, 300, n).astype(str)
            ),
            "smooth": rng.lognormal(19, 1, n),
            "ascending": np.arange(n) - 500.0,
            "tied": rng.integers(0, 4, n).astype(float),
            "halves": np.arange(n) % 2 * 10.0,
            "gappy": np.where(rng.random(n) < 0.97, np.nan, rng.normal(size=n)),
            "empty": np.inf,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values).repartitionByRange(7, "id").cache()


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test with default limits, then with limits too low to broadcast a table or rank it on a single node."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
        monkeypatch.setattr(joins, "HOT_KEYS", 2)
        monkeypatch.setattr(quantiles, "MAX_CANDIDATES", 0)


def test_column_percentiles_are_exact(rows, values, either_size):
    columns = ["smooth", "ascending", "tied", "halves", "gappy"]
    actual = quantiles.exact_percentiles(rows, [*columns, "empty"], PERCENTS)
    assert actual["empty"] == [None] * len(PERCENTS)
    for name in columns:
        assert actual[name] == pytest.approx(
            np.nanpercentile(values[name], PERCENTS), rel=1e-12
        ), name


def test_percentile_at_integer_rank_is_not_interpolated(table):
    assert quantiles.exact_percentiles(
        table("x double", *np.arange(101) / 10), ["x"], [7, 29]
    ) == {"x": [0.7, 2.9]}


def test_grouped_percentiles_are_exact(rows, values, either_size):
    actual = quantiles.grouped_percentiles(
        rows.withColumnRenamed("smooth", "value"), ["group"], high=99, middle=50
    )
    actual = actual.toPandas().set_index("group").sort_index()
    expected = values.groupby("group").smooth
    assert actual.n.tolist() == expected.size().tolist()
    np.testing.assert_allclose(
        actual[["middle", "high"]], expected.quantile([0.5, 0.99]).unstack(), rtol=1e-12
    )


def test_ranks_and_running_sums_continue_across_partitions(
    spark, rows, values, either_size
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = (
            rank_within_groups(rows, ["group"], [F.desc("tied"), "id"], summed="smooth")
            .toPandas()
            .sort_values("id")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_groups = (
        values.sort_values(["tied", "id"], ascending=[False, True])
        .groupby("group")
        .smooth
    )
    assert actual.place.tolist() == (sorted_groups.cumcount() + 1).sort_index().tolist()
    assert (
        actual.group_size.tolist()
        == sorted_groups.transform("size").sort_index().tolist()
    )
    np.testing.assert_allclose(
        actual.running_sum, sorted_groups.cumsum().sort_index(), rtol=1e-12
    )
    last_rows = actual[actual.place == actual.group_size]
    assert (last_rows.running_sum == last_rows.group_sum).all()


def test_join_group_stats_preserves_all_rows_and_matches_null_keys(table, either_size):
    keys = ["hot"] * 9 + [None] * 5 + ["a", "b", "c", "unknown"]
    stats_df = table(
        "key string, figure int",
        ("hot", 1),
        (None, 2),
        ("a", 3),
        ("b", 4),
        ("c", 5),
        ("unused", 6),
    )
    joined_df = joins.join_group_stats(
        table("id int, key string", *enumerate(keys)), stats_df, ["key"]
    )
    assert joined_df.columns == ["id", "key", "figure"]
    assert column(joined_df, "figure", "id") == [1] * 9 + [2] * 5 + [3, 4, 5, None]


def test_string_length_counts_towards_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(table("text string", "short"))
    assert not joins.fits_broadcast(table("text string", "long" * 1_000))


def test_top_k_applies_limit_before_shuffle(rows, values, capsys):
    top_k_df = top_k_per_group(rows, ["group"], [F.desc("smooth")], 2)
    assert sorted(column(top_k_df, "id")) == sorted(
        values.sort_values("smooth").groupby("group").tail(2).id
    )
    top_k_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_latest_per_key_returns_whole_row_and_treats_nulls_as_oldest(table):
    versions = [
        (1, None, 9, "old"),
        (1, 5, 1, "mid"),
        (1, 5, 2, None),
        (2, None, 3, "x"),
    ]
    df = table("k int, at int, id int, v string", *versions)
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["at", "id"]).collect())) == [
        (1, 5, 2, None),
        (2, None, 3, "x"),
    ]


def test_conform_to_schema_adds_drops_and_reorders_columns(table):
    conformed_df = conform_to_schema(
        table("extra int, b int", (1, 2)),
        "a double, b double, `c.d` string",
        absent_number=0,
    )
    assert conformed_df.dtypes == [("a", "double"), ("b", "double"), ("c.d", "string")]
    assert tuple(conformed_df.first()) == (0.0, 2.0, None)


def test_running_sums_match_window_function(spark):
    df = spark.range(3_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, string(id % 7)) AS group",
        "double(hash(id) % 9) AS value",
    )
    window = "OVER (PARTITION BY group ORDER BY value, id)"
    expected = df.selectExpr(
        "id",
        f"bigint(row_number() {window}) AS place",
        f"sum(value) {window} AS running_sum",
    )
    actual = with_running_sums(df, ["group"], ["value", "id"], "value")
    assert_same_table(actual.select(expected.columns).toArrow(), expected.toArrow())
    assert with_running_sums(df.limit(0), ["group"], ["value", "id"], "value").isEmpty()


def test_config_override_persists_until_last_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first, second = (preferring(spark, {config_key: "1000000"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "1000000"
    assert spark.conf.get(config_key, None) is None


@pytest.mark.parametrize("store", [storage.checkpoint, storage.staged])
def test_store_with_metrics_counts_each_row_once(spark, store):
    df = spark.range(1_000, numPartitions=5).groupBy(F.expr("id % 100 AS key")).count()
    stored_df, metrics = storage.store_with_metrics(
        df, F.count("*"), F.sum("count"), store=store
    )
    assert metrics == [100, 1_000] and stored_df.count() == 100
    for empty_df in (df.where("count > 10"), df.limit(0)):
        assert storage.store_with_metrics(
            empty_df, F.count("*"), F.sum("count"), store=store
        )[1] == [0, None]
