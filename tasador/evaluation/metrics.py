"""Per-model regression metrics, on the log scale and in pesos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.numbers import is_finite, log_to_price
from tasador.market import DATASET, DISTRICT, LISTING_KEY, TEST, TRAIN, UNKNOWN_PLACE

LOG, PESOS = "log", "price"

# SQL aggregates over the ``actual``, ``error`` and ``base`` (percentage error denominator) columns.
METRIC_EXPRESSIONS = {
    "n": "count(*)",
    "bias": "avg(error)",
    "mse": "avg(error * error)",
    "rmse": "sqrt(avg(error * error))",
    "mae": "avg(abs(error))",
    "r2": "if(min(actual) < max(actual), 1 - try_divide(avg(error * error), var_pop(actual)), NULL)",
    "mape": "if(min(base) > 0, 100 * avg(try_divide(abs(error), base)), NULL)",
    "plain_mape": "if(min(abs(actual)) > 0, 100 * avg(abs(try_divide(error, actual))), NULL)",
    "residual_std": "if(min(error) < max(error), stddev_pop(error), 0)",
    "max_error": "max(abs(error))",
    "mean_actual": "avg(actual)",
    "rmse_pct": "try_divide(100 * sqrt(avg(error * error)), avg(actual))",
    "mae_pct": "try_divide(100 * avg(abs(error)), avg(actual))",
}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite label and prediction."""
    return scores.filter(is_finite("label", "prediction"))


def add_price_columns(scores: DataFrame) -> DataFrame:
    """Add the ``actual`` and ``predicted`` price in pesos."""
    return scores.withColumns(
        {"actual": log_to_price("label"), "predicted": log_to_price("prediction")}
    )


def add_error_columns(scores: DataFrame, scale: str) -> DataFrame:
    """Filter to valid scores and add the columns required by ``METRIC_EXPRESSIONS``.

    On the price scale, the percentage error denominator is floored at one peso.
    """
    if scale == LOG:
        return filter_valid_scores(scores).selectExpr(
            "*", "label AS actual", "label - prediction AS error", "abs(label) AS base"
        )
    return add_price_columns(filter_valid_scores(scores)).selectExpr(
        "*", "actual - predicted AS error", "greatest(actual, 1) AS base"
    )


def measures(*metric_names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics, or for all metrics if none are given."""
    return [
        F.expr(f"{METRIC_EXPRESSIONS[name]} AS {name}")
        for name in metric_names or METRIC_EXPRESSIONS
    ]


def measure(
    scores: DataFrame, group_cols: Sequence[str], scale: str, *metric_names: str
) -> DataFrame:
    """Compute the named metrics from ``METRIC_EXPRESSIONS`` for each group, on the given scale."""
    return (
        add_error_columns(scores, scale)
        .groupBy(*group_cols)
        .agg(*measures(*metric_names))
    )


def log_errors(scores: DataFrame, key: str) -> dict[str | int, dict[str, float | None]]:
    """Collect the row count, log-scale RMSE and R-squared per value of a low-cardinality ``key``, for job summaries."""
    rows = measure(
        scores.select(key, "label", "prediction"), [key], LOG, "n", "rmse", "r2"
    ).collect()
    return {
        row[key]: {"n": row.n, "rmse": row.rmse, "r2": row.r2} for row in sorted(rows)
    }


def compute_metrics_by_scale(scores: DataFrame) -> DataFrame:
    """Compute all metrics per model, dataset and ``scale`` in a single scan."""
    stack_sql = f"""stack(2, '{LOG}', label, label - prediction, abs(label),
                        '{PESOS}', actual, actual - predicted, greatest(actual, 1)) AS (scale, actual, error, base)"""
    errors_df = add_price_columns(filter_valid_scores(scores)).selectExpr(
        "model", DATASET, stack_sql
    )
    return errors_df.groupBy("model", DATASET, "scale").agg(*measures())


def pivot_train_test_metrics(
    metrics_df: DataFrame, *metric_names: str, suffix: str = ""
) -> DataFrame:
    """Pivot per-dataset metrics to one row per model, with ``train_<name>`` and ``test_<name>`` columns."""
    pivot_exprs = (
        f"max({name}) FILTER (WHERE {DATASET} = '{dataset}') AS {dataset}_{name}{suffix}"
        for dataset in (TRAIN, TEST)
        for name in metric_names
    )
    return metrics_df.groupBy("model").agg(*map(F.expr, pivot_exprs))


def compute_fold_metrics(cv_scores_df: DataFrame) -> DataFrame:
    """Compute log-scale metrics per model and fold from out-of-fold predictions."""
    return measure(cv_scores_df, ["model", "fold"], LOG, "n", "mse", "rmse", "r2")


def aggregate_fold_metrics(fold_metrics_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of each model's fold metrics."""
    agg_exprs = (
        f"{agg_func}({name}) AS cv_{name}_{suffix}"
        for name in ("rmse", "r2")
        for suffix, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
    )
    return fold_metrics_df.groupBy("model").agg(*map(F.expr, agg_exprs))


def compute_district_errors(scores: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute price-scale error metrics per model and district.

    Scores are pre-aggregated per listing so that repeated keys cannot skew the join.
    """
    sum_exprs = {
        "n": "1L",
        "price": "actual",
        "error": "error",
        "squared": "error * error",
        "absolute": "abs(error)",
        "relative": "abs(error) / base",
    }
    listing_totals_df = (
        add_error_columns(scores, PESOS)
        .groupBy("model", LISTING_KEY)
        .agg(*(F.expr(f"sum({v}) AS {k}") for k, v in sum_exprs.items()))
    )
    return (
        listing_totals_df.join(
            listings_df.select(LISTING_KEY, DISTRICT), LISTING_KEY, "left"
        )
        .fillna(UNKNOWN_PLACE, [DISTRICT])
        .groupBy("model", DISTRICT)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .selectExpr(
            "model",
            DISTRICT,
            "n",
            "price / n AS mean_price",
            "error / n AS bias",
            "sqrt(squared / n) AS rmse",
            "absolute / n AS mae",
            "100 * relative / n AS mape",
        )
    )
