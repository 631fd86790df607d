"""Jobs that estimate the effect of location on price, using landmark distances and area fixed effects."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador import storage
from tasador.evaluation.metrics import log_errors
from tasador.functions.literals import quoted
from tasador.functions.splits import is_test, is_train
from tasador.market import (
    AGE_BAND,
    AREA,
    BARRIO,
    DATASET,
    DISTRICT,
    LISTING_KEY,
    LABEL,
    PRICE,
    PROPERTY_TYPE,
    SEED,
    STRATUM,
)
from tasador.models.level_effects import LevelEffects, fit_level_effects
from tasador.models.linear import Ridge
from tasador.models.training import TrainingSet
from tasador.operators.frames import repartition_small_scan
from tasador.preparation.features import Log1p, with_train_test_split
from tasador.preparation.landmarks import LandmarkDistances
from tasador.preparation.scaling import SCALED_PREFIX, StandardScaler
from tasador.preparation.validity import STRICT_RULES, KeepValid
from tasador.preparation.vocabulary import ACTIVE_LEVELS, VocabularyEncoder
from tasador.session import run_concurrently
from tasador.sources.reports import report_summary
from tasador.steps import StageRows, fit_steps, save_steps

SIZE_AND_STRATUM = (f"log_{AREA}", STRATUM)
LEVEL_COLUMNS = (PROPERTY_TYPE, AGE_BAND, DISTRICT, "sector", BARRIO)


class EstimationResult(NamedTuple):
    """A job's output table and the saved pipeline, which can score new raw listings."""

    table: DataFrame
    model: PipelineModel


def _prepare_valid_listings(listings: DataFrame, seed: int) -> DataFrame:
    return Log1p({PRICE: 0.0}).transform(
        with_train_test_split(KeepValid(STRICT_RULES).transform(listings), seed=seed)
    )


def compare_landmark_models(
    listings: DataFrame, landmarks: DataFrame, output_dir: str, seed: int = SEED
) -> EstimationResult:
    """Fit ridge models of log price on size and stratum, with and without the distance to each landmark type.

    Writes each valid listing's distances and both predictions to ``table``, the pipeline and its landmarks to
    ``model``, and a summary of both models' test errors and weights.
    """
    spark = listings.sparkSession
    distance_step = LandmarkDistances.of(landmarks)
    feature_sets = {
        "base": SIZE_AND_STRATUM,
        "landmarks": (*SIZE_AND_STRATUM, *distance_step.columns.values()),
    }
    stages = [
        Log1p({AREA: 0.0}),
        distance_step,
        StageRows(),
        StandardScaler(feature_sets["landmarks"]),
    ]
    valid_df = _prepare_valid_listings(
        listings.select(LISTING_KEY, *(rule.column for rule in STRICT_RULES)), seed
    )
    preprocessor, prepared_df = fit_steps(
        repartition_small_scan(valid_df, LISTING_KEY), stages, is_train()
    )
    estimators = (
        Ridge([SCALED_PREFIX + feature for feature in features], name=name)
        for name, features in feature_sets.items()
    )
    base_model, full_model = run_concurrently(
        spark,
        [
            partial(estimator.fit, prepared_df.filter(is_train()))
            for estimator in estimators
        ],
    )

    distances = (
        F.array(*map(quoted, distance_step.columns.values()))
        .cast("array<double>")
        .alias("distances_m")
    )
    scored_df = full_model.transform(
        base_model.transform(prepared_df).withColumnRenamed(
            "prediction", "base_prediction"
        )
    )
    scored_df = scored_df.select(
        LISTING_KEY,
        DATASET,
        F.col(LABEL).alias("label"),
        distances,
        "base_prediction",
        "prediction",
    )
    table = storage.stored(scored_df, f"{output_dir}/table")
    model = PipelineModel([*preprocessor.stages, full_model])
    save_steps(spark, model, f"{output_dir}/model")
    unpivot_sql = "stack(2, 'base', base_prediction, 'landmarks', prediction) AS (model, prediction)"
    errors = log_errors(
        table.filter(is_test()).selectExpr("label", unpivot_sql), "model"
    )
    weights = {
        fitted.name: fitted.weights
        for fitted in (*base_model.models, *full_model.models)
    }
    report_summary(spark, {"test_errors": errors, "weights": weights}, output_dir)
    return EstimationResult(table, model)


def fit_fixed_effects(
    listings: DataFrame,
    output_dir: str,
    columns: Sequence[str] = LEVEL_COLUMNS,
    alpha: float = 1.0,
    seed: int = SEED,
) -> EstimationResult:
    """Regress log price on size, stratum and a fixed effect per level of ``columns``, then score all valid listings.

    Writes the predictions to ``table``, the level weights to ``levels``, the pipeline to ``model``, and an error summary.
    """
    spark = listings.sparkSession
    log_area = Log1p({AREA: 0.0})
    prepared_df = log_area.transform(_prepare_valid_listings(listings, seed))
    train_df = repartition_small_scan(prepared_df.filter(is_train()), LISTING_KEY)
    effects = fit_level_effects(
        TrainingSet(train_df, SIZE_AND_STRATUM),
        VocabularyEncoder(columns).fit(train_df),
        alpha,
    )
    model = PipelineModel([log_area, effects])
    scored_df = effects.transform(prepared_df).selectExpr(
        LISTING_KEY,
        DATASET,
        f"{LABEL} AS label",
        ACTIVE_LEVELS,
        f"{effects.size}L AS level_count",
        "prediction",
    )
    table, *_ = run_concurrently(
        spark,
        [
            partial(storage.stored, scored_df, f"{output_dir}/table"),
            partial(storage.stored, build_level_table(effects), f"{output_dir}/levels"),
            partial(save_steps, spark, model, f"{output_dir}/model"),
        ],
    )
    report_summary(
        spark,
        {"levels": effects.size, "errors": log_errors(table, DATASET)},
        output_dir,
    )
    return EstimationResult(table, model)


def build_level_table(effects: LevelEffects) -> DataFrame:
    """Return each level's index, column, value, training row count and effect on log price."""
    return effects.levels.table.select(
        "level", "col_name", F.col("category").alias("value"), "train_rows", "weight"
    )
