"""Tests for the physical plan properties that queries rely on at scale."""

from __future__ import annotations

import re

import pytest

from tasador.queries import evaluating, preparing, profiling, training


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(query) -> str:
        query(spark, small.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(preparing.winsorize_prices)
    assert "GreaterThan(area,0.0)" in plan and "LessThanOrEqual(latitud,4.9)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "codigo",
        "precio_venta",
        "area",
        "latitud",
        "longitud",
    ]


@pytest.mark.parametrize(
    "query",
    [
        preparing.prepare_pre_split,
        preparing.luxury_flag,
        preparing.robust_scale,
        evaluating.residual_table,
    ],
)
def test_applying_fitted_statistics_avoids_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(r"\) Exchange|Python|InArrow", plan_of(query))


@pytest.mark.parametrize(
    "query", [profiling.correlation_matrix, profiling.filter_funnel]
)
def test_multiple_aggregates_use_single_scan(plan_of, query):
    assert plan_of(query).count("ReadSchema") == 1


def test_filter_does_not_duplicate_tree_scoring_udf(plan_of):
    plan = plan_of(
        lambda spark, folder: training.score_saved_models(spark, folder).filter(
            "predicted_price > 0"
        )
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
