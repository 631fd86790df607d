"""Queries that train, tune, persist and apply price models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.evaluation.metrics import LOG, PESOS, measure
from tasador.functions.splits import is_test, is_train
from tasador.market import DATASET, FEATURES, LISTING_KEY, LABEL
from tasador.models import importance, linear, mllib, presets, search
from tasador.models.lone_forest import fit_lone_forest
from tasador.models.model_set import MODEL_TABLE_SCHEMAS, ModelSet
from tasador.models.suite import TrainedSuite, train_suite
from tasador.models.training import FitSpec, Hyperparameters, TrainingSet
from tasador.operators.frames import create_local_df, repartition_small_scan
from tasador.plans import location, matrix
from tasador.plans.train import publish_forest, train_and_save
from tasador.preparation.cleaning import filter_complete
from tasador.preparation.scaling import StandardScaler
from tasador.publishing import publish_run
from tasador.sources.reports import report_summary
from tasador.sources.tables import TableCatalog
from tasador.steps import Fitted, fit_steps, load_steps, save_steps
from tasador.storage import scratch_folder

RIDGE_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0)
L1_RATIOS = (0.1, 0.5, 0.9)
_SPLIT_SIZE_EXPRS = ("train_n AS n_train", "coalesce(test_n, 0) AS n_test")


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TableCatalog(spark, sf_dir).feature_rows()


def _test_rmse(model: Transformer, rows: DataFrame) -> float | None:
    predictions_df = model.transform(rows.filter(is_test())).withColumnRenamed(
        LABEL, "label"
    )
    return measure(predictions_df, [], LOG, "rmse").collect()[0].rmse


def _fit_coefficients(
    rows: DataFrame, param_grid: Sequence[Hyperparameters]
) -> tuple[DataFrame, list[linear.LinearSolution]]:
    """Fit a linear model per parameter set in a single pass over the training rows.

    Returns a DataFrame with one row per parameter set and term, along with the solutions.
    """
    moments = linear.Moments.pooled(
        list(linear.fold_moments(TrainingSet(rows.filter(is_train()))).values())
    )
    solutions = [linear.solve(moments, **params) for params in param_grid]
    records = [
        {
            **params,
            "term": term,
            "coefficient": value,
            "n_train": moments.n,
            "objective": solution.objective,
        }
        for params, solution in zip(param_grid, solutions)
        for term, value in zip(
            ("intercept", *FEATURES), (solution.intercept, *solution.weights)
        )
    ]
    schema = "alpha double, l1_ratio double, term string, coefficient double, n_train bigint, objective double"
    return create_local_df(rows.sparkSession, records, schema), solutions


def fit_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit least squares of log price on the standardised features and return the coefficients and test RMSE."""
    features_df = matrix.standardised(_rows(spark, sf_dir)).rows
    terms_df, (solution,) = _fit_coefficients(features_df, [{}])
    test_rmse = _test_rmse(
        ModelSet(FEATURES, [solution.as_model("linear", FEATURES)]), features_df
    )
    return terms_df.select(
        "term",
        "coefficient",
        "n_train",
        F.lit(test_rmse).cast("double").alias("test_rmse"),
    )


def fit_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ridge regularisation path: the standardised coefficients for each alpha."""
    terms_df, _ = _fit_coefficients(
        matrix.standardised(_rows(spark, sf_dir)).rows,
        presets.ridge(*RIDGE_ALPHAS).settings(),
    )
    return terms_df.select("alpha", "term", "coefficient", "n_train")


def fit_lasso(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lasso regularisation path, showing which standardised coefficients stay non-zero as alpha grows."""
    terms_df, _ = _fit_coefficients(
        matrix.standardised(_rows(spark, sf_dir)).rows,
        presets.lasso(*LASSO_ALPHAS).settings(),
    )
    return terms_df.select("alpha", "term", "coefficient", "n_train")


def fit_elastic_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return standardised elastic-net coefficients and objective values over a grid of alphas and L1 ratios."""
    param_grid = [
        {"alpha": alpha, "l1_ratio": l1_ratio}
        for alpha, l1_ratio in product(LASSO_ALPHAS, L1_RATIOS)
    ]
    terms_df, _ = _fit_coefficients(
        matrix.standardised(_rows(spark, sf_dir)).rows, param_grid
    )
    return terms_df.select("alpha", "l1_ratio", "term", "coefficient", "objective")


def landmark_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid listing's landmark distances and ridge log-price predictions without and with them."""
    catalog = TableCatalog(spark, sf_dir)
    output_dir = scratch_folder(spark, "landmarks")
    return location.compare_landmark_models(
        catalog.listings(), catalog.read("landmarks"), output_dir
    ).table


def wide_category_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each valid listing's log price with fixed effects for place name, age band and property type."""
    return location.fit_fixed_effects(
        TableCatalog(spark, sf_dir).listings(), scratch_folder(spark, "levels")
    ).table


def _fit_and_predict(
    rows: DataFrame, fit_fn: Callable[[TrainingSet], mllib.FittedRegressor]
) -> DataFrame:
    rows = matrix.filled(rows).rows
    model, importances = fit_fn(TrainingSet(rows.filter(is_train())))
    report_summary(rows.sparkSession, {"importances": importances})
    return model.transform(repartition_small_scan(rows, LISTING_KEY)).selectExpr(
        LISTING_KEY, DATASET, f"{LABEL} AS label", "prediction"
    )


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest (100 trees, depth 10) and return its train and test predictions."""
    return _fit_and_predict(_rows(spark, sf_dir), fit_lone_forest)


def fit_gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit gradient-boosted trees (100 trees, depth 4) and return their train and test predictions."""
    return _fit_and_predict(
        _rows(spark, sf_dir),
        partial(mllib.fit_regressor, regressor=mllib.gradient_boosting()),
    )


def _run_grid_search(
    prepared: Fitted, candidate: search.Candidate, folds: int
) -> list[dict]:
    """Run a grid search, then refit, save and evaluate the best model. Returns one record per trial."""
    spark = prepared.rows.sparkSession
    training_set = TrainingSet(prepared.rows.filter(is_train()))
    search_result = search.tune(training_set, candidate, folds)
    best_model = candidate.learner(
        training_set, [FitSpec(candidate.name, search_result.best)], 1
    )
    save_steps(
        spark,
        PipelineModel([*prepared.model.stages, best_model]),
        scratch_folder(spark, "tuned"),
    )
    best_trial_fields = {
        "is_best": True,
        "test_rmse": _test_rmse(best_model, prepared.rows),
    }
    return [
        {
            **params,
            "mean_mse": mean_mse,
            "is_best": False,
            **(best_trial_fields if params == search_result.best else {}),
        }
        for params, mean_mse in search_result.trials
        or [search.Trial(search_result.best, None)]
    ]


def tune_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2-fold CV error of 12 boosted-tree parameter sets and the test RMSE of the refitted best model."""
    prepared = matrix.filled(_rows(spark, sf_dir))
    schema = "depth int, rate double, row_share double, mean_mse double, is_best boolean, test_rmse double"
    return create_local_df(
        spark,
        _run_grid_search(prepared, presets.small_boosted_grid(100), folds=2),
        schema,
    ).selectExpr(
        "depth AS max_depth",
        "rate AS learning_rate",
        "row_share AS subsample",
        f"{prepared.rows.filter(is_train()).count()}L AS n_train",
        "mean_mse",
        "is_best",
        "test_rmse",
    )


def grid_search_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5-fold CV error of five ridge alphas on complete rows and the test RMSE of the refitted best model."""
    prepared = fit_steps(
        filter_complete(_rows(spark, sf_dir), FEATURES),
        [StandardScaler(FEATURES, prefix="")],
        is_train(),
    )
    trials = _run_grid_search(prepared, presets.ridge(*RIDGE_ALPHAS), folds=5)
    return create_local_df(
        spark,
        trials,
        "alpha double, mean_mse double, is_best boolean, test_rmse double",
    )


def cross_validate_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 5-fold CV metrics for least squares on complete training rows, with their mean and standard deviation."""
    training_set = TrainingSet(
        filter_complete(_rows(spark, sf_dir), FEATURES).filter(is_train())
    )
    summary_exprs = (
        f"{agg_func}({metric}) OVER (PARTITION BY model) AS {metric}_{suffix}"
        for metric in ("rmse", "r2")
        for suffix, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
    )
    fold_metrics_df = search.cross_validate(
        training_set, linear.fit_linear, {"linear": {}}, folds=5
    )
    return fold_metrics_df.selectExpr("fold", "n", "rmse", "r2", *summary_exprs)


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a ridge model with its imputer and scaler, reload the pipeline and score every feature row."""
    features_df = _rows(spark, sf_dir)
    preprocessor, prepared_df = matrix.standardised(features_df)
    ridge_model = linear.fit_linear(
        TrainingSet(prepared_df.filter(is_train())), [FitSpec("ridge", {"alpha": 1.0})]
    )
    save_pipeline = partial(
        save_steps, spark, PipelineModel([*preprocessor.stages, ridge_model])
    )
    model_dir = publish_run(spark, scratch_folder(spark, "models"), None, save_pipeline)
    return (
        load_steps(spark, model_dir)
        .transform(features_df)
        .select(LISTING_KEY, DATASET, "prediction", "predicted_price")
    )


def _train_and_save_suite(spark: SparkSession, sf_dir: str, name: str) -> TrainedSuite:
    return train_and_save(
        _rows(spark, sf_dir), presets.preset(name), scratch_folder(spark, "models")
    )


def train_fast_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and cross-validate four regressors, report their overfitting and select the best by test score."""
    return train_suite(_rows(spark, sf_dir), presets.preset("fast")).summary.selectExpr(
        "model",
        "params",
        *_SPLIT_SIZE_EXPRS,
        "cv_rmse_mean AS cv_rmse",
        "train_r2",
        "test_r2",
        "test_rmse",
        "test_mape",
        "overfit_gap",
        "overfit",
        "is_best",
    )


def train_unified_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and save five regressors, selecting the best by test score minus an overfitting penalty."""
    return _train_and_save_suite(spark, sf_dir, "unified").summary.selectExpr(
        "model",
        "params",
        *_SPLIT_SIZE_EXPRS,
        "cv_rmse_mean AS cv_rmse",
        "cv_r2_mean AS cv_r2",
        "train_r2",
        "test_r2",
        "test_rmse",
        "test_mae",
        "score",
        "is_best",
    )


def train_composite_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and save four regressors, selecting the best by a composite of test score, stability and low overfitting."""
    return _train_and_save_suite(spark, sf_dir, "composite").summary.selectExpr(
        "model",
        "params",
        *_SPLIT_SIZE_EXPRS,
        "cv_r2_mean",
        "cv_r2_std",
        "train_r2",
        "test_r2",
        "overfit_gap",
        "score",
        "is_best",
    )


def train_basic_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train four regressors on imputed, standardised features and return their test predictions and test R2."""
    suite = _train_and_save_suite(spark, sf_dir, "basic")
    metrics_df = suite.summary.selectExpr("model", "test_r2_log AS test_r2", "is_best")
    return (
        suite.predictions.filter(is_test())
        .drop(DATASET)
        .join(F.broadcast(metrics_df), "model")
    )


def train_untuned_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return train and test metrics, on the log scale and in pesos, for six regressors with fixed hyperparameters."""
    suite = _train_and_save_suite(spark, sf_dir, "untuned")
    log_metrics_df, peso_metrics_df = (
        suite.metrics.filter(F.col("scale") == scale) for scale in (LOG, PESOS)
    )
    return (
        log_metrics_df.selectExpr("model", DATASET, "rmse AS rmse_log", "r2 AS r2_log")
        .join(peso_metrics_df, ["model", DATASET])
        .join(suite.summary, "model")
        .select(
            "model",
            DATASET,
            "n",
            "rmse_log",
            "r2_log",
            "rmse",
            "mae",
            "r2",
            "overfit_gap",
            "is_best",
        )
    )


def _rank_baseline_models(spark: SparkSession, sf_dir: str, mode: str) -> DataFrame:
    summary_df = train_suite(
        _rows(spark, sf_dir), presets.preset("quick", mode)
    ).summary
    ranked_df = summary_df.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("test_r2"), "listed"))
    )
    return ranked_df.selectExpr(
        "model",
        "place",
        *_SPLIT_SIZE_EXPRS,
        "test_r2",
        "test_rmse",
        "test_plain_mape AS test_mape",
    )


def quick_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank four regressors with default hyperparameters by test R2, as an initial baseline."""
    return _rank_baseline_models(spark, sf_dir, "comparison")


def quick_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ridge with a 50-tree forest, as a cheap check of whether tree models are worth training on the data."""
    return _rank_baseline_models(spark, sf_dir, "baseline")


def publish_deep_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish 100 unpruned trees in the table format read by the scoring and signal jobs, and return their nodes."""
    return (
        publish_forest(_rows(spark, sf_dir), scratch_folder(spark, "forest"))
        .read("model_nodes")
        .drop("model")
    )


def score_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every feature row with every saved linear and tree model."""
    catalog = TableCatalog(spark, sf_dir)
    scores_df = ModelSet.read(catalog).transform(
        repartition_small_scan(catalog.feature_rows(), LISTING_KEY)
    )
    return scores_df.select("model", LISTING_KEY, "prediction", "predicted_price")


def _feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    return importance.importances(
        **{
            name: TableCatalog(spark, sf_dir).read(name, schema)
            for name, schema in MODEL_TABLE_SCHEMAS.items()
        }
    )


def top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most important features of each saved model."""
    return importance.leading_features(_feature_importances(spark, sf_dir))


def consensus_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten features with the highest mean importance across the saved models."""
    return importance.consensus(_feature_importances(spark, sf_dir))
