"""Queries that evaluate and compare the models in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.evaluation import metrics, residuals, selection
from tasador.functions.splits import is_test
from tasador.market import DATASET, LISTING_KEY
from tasador.plans.train import publish_comparison, publish_leaderboard
from tasador.sources.tables import TableCatalog
from tasador.storage import scratch_folder


def _read_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TableCatalog(spark, sf_dir).predictions()


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's train and test metrics in log scale and pesos, including errors relative to the mean."""
    return metrics.compute_metrics_by_scale(_read_predictions(spark, sf_dir)).select(
        "model",
        DATASET,
        "scale",
        "n",
        "rmse",
        "mae",
        "r2",
        "mape",
        "residual_std",
        "max_error",
        "mean_actual",
        "rmse_pct",
        "mae_pct",
    )


def fold_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log-scale error metrics per model and cross-validation fold."""
    return metrics.compute_fold_metrics(TableCatalog(spark, sf_dir).fold_predictions())


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank models by test performance, with train and cross-validation metrics and grades for fit and overfitting."""
    catalog = TableCatalog(spark, sf_dir)
    return publish_leaderboard(
        catalog.predictions(),
        catalog.fold_predictions(),
        scratch_folder(spark, "board"),
    ).select(
        "model",
        "place",
        "train_r2",
        "test_r2",
        "train_rmse",
        "test_rmse",
        "test_mae",
        "test_mape",
        "cv_rmse_mean",
        "cv_rmse_std",
        "overfit_gap",
        "overfit",
        "grade",
    )


def model_comparison_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models on normalised test metrics and identify the best model for each metric."""
    return publish_comparison(
        _read_predictions(spark, sf_dir), scratch_folder(spark, "comparison")
    )


def select_model_penalised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score candidate models by test performance with an overfitting penalty, and flag the best."""
    summary_df = selection.model_summary(_read_predictions(spark, sf_dir)).filter(
        "overfit_gap IS NOT NULL"
    )
    return selection.choose(summary_df, "penalised").select(
        "model",
        "train_r2",
        "test_r2",
        "overfit_gap",
        "rmse_gap",
        "overfit",
        "score",
        "is_best",
    )


def select_model_composite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score candidate models on test performance, cross-validation stability and overfitting, and flag the best."""
    catalog = TableCatalog(spark, sf_dir)
    summary_df = selection.model_summary(
        catalog.predictions(), catalog.fold_predictions()
    ).filter("overfit_gap IS NOT NULL")
    return selection.choose(summary_df, "composite").selectExpr(
        "model",
        "train_r2",
        "test_r2",
        "overfit_gap",
        "cv_r2_mean",
        "cv_r2_std",
        f"{selection.STABILITY} AS stability",
        "score",
        "is_best",
    )


def district_model_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test errors and bias in pesos per model and district."""
    catalog = TableCatalog(spark, sf_dir)
    return metrics.compute_district_errors(
        catalog.predictions().filter(is_test()), catalog.listings()
    )


def residual_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and predicted price, residuals and plot range for each valid prediction."""
    return residuals.residual_table(_read_predictions(spark, sf_dir)).select(
        "score_id",
        "model",
        DATASET,
        LISTING_KEY,
        "log_residual",
        "actual",
        "predicted",
        "residual",
        "range_min",
        "range_max",
    )


def residual_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each model's residuals: bias, spread, extremes and the fraction within one standard deviation."""
    return residuals.residual_stats(_read_predictions(spark, sf_dir))


def residual_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of each model's residuals and absolute errors, using 50 equal-width bins."""
    return residuals.residual_histograms(_read_predictions(spark, sf_dir))


def cumulative_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative share of each model's total error, to show how much the worst predictions contribute."""
    return residuals.cumulative_error(_read_predictions(spark, sf_dir))


def residual_qq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for each model's residuals, including the reference line."""
    return residuals.normal_plot(_read_predictions(spark, sf_dir))
