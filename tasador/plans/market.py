"""Out-of-fold market screening: each listing is scored by a pipeline that was not fitted on it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import storage
from tasador.evaluation.metrics import log_errors
from tasador.functions.splits import assign_fold
from tasador.market import (
    AREA,
    DATASET,
    DISTRICT,
    LISTING_KEY,
    LABEL,
    PRICE,
    ROOM_COLUMNS,
    SEED,
    STRATUM,
    TRAIN,
)
from tasador.models.linear import Ridge
from tasador.operators.frames import fingerprint, existing_columns, union_all
from tasador.plans import screen
from tasador.plans.location import SIZE_AND_STRATUM
from tasador.plans.train import FITS
from tasador.preparation.encoding import TargetEncoder
from tasador.preparation.features import Log1p
from tasador.preparation.imputing import MedianImputer
from tasador.preparation.outliers import PercentileCapper
from tasador.preparation.scaling import StandardScaler
from tasador.preparation.validity import STRICT_RULES, KeepValid
from tasador.publishing import publish_once, publish_run
from tasador.session import run_concurrently
from tasador.signals.rules import SIGNAL_THRESHOLD, with_signals
from tasador.sources.exports import read_listings
from tasador.sources.reports import report_summary
from tasador.steps import fit_steps, load_steps, save_steps


def _fit_fold(others: DataFrame, alpha: float, folder: str) -> None:
    """Fit capping, imputation, target encoding, scaling and a ridge model on the other folds, and save the pipeline."""
    features = [
        *SIZE_AND_STRATUM,
        *existing_columns(others, ROOM_COLUMNS),
        *(f"{name}_encoded" for name in existing_columns(others, [DISTRICT])),
    ]
    stages = [
        Log1p({PRICE: 0.0, AREA: 0.0}),
        (PercentileCapper(ROOM_COLUMNS), MedianImputer(ROOM_COLUMNS), TargetEncoder()),
        StandardScaler(features, prefix=""),
        Ridge(features, alpha),
    ]
    save_steps(
        others.sparkSession,
        fit_steps(others.withColumn(DATASET, F.lit(TRAIN)), stages).model,
        folder,
    )


def screen_out_of_fold(
    listings: DataFrame,
    results: str,
    folds: int = 5,
    seed: int = SEED,
    alpha: float = 1.0,
    threshold: float = SIGNAL_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Assign each valid listing a signal from its out-of-fold prediction, and publish to ``results/<run id>``.

    The run contains all ``signals``, the buy and sell reports, and a summary of errors per fold and counts per
    signal. Each fold's pipeline is cached alongside the runs as soon as it is fitted, keyed by a fingerprint of the
    listings and the settings, so an interrupted run can resume and runs with different inputs never reuse it.
    """
    spark = listings.sparkSession
    valid_df = KeepValid(STRICT_RULES).transform(listings)
    df = valid_df.select(
        *existing_columns(
            valid_df, (LISTING_KEY, PRICE, AREA, STRATUM, *ROOM_COLUMNS, DISTRICT)
        )
    )
    df = storage.staged(df.withColumn("fold", assign_fold(folds, seed)))
    models_dir = f"{results}/{FITS}/{fingerprint(df)}-alpha-{float(alpha)}"

    def score_fold(fold: int) -> DataFrame:
        model_path = publish_once(
            spark,
            models_dir,
            f"fold-{fold}",
            partial(_fit_fold, df.filter(F.col("fold") != fold), alpha),
        )
        return load_steps(spark, model_path).transform(df.filter(F.col("fold") == fold))

    scored_df = union_all(
        run_concurrently(spark, [partial(score_fold, fold) for fold in range(folds)])
    )
    prices_df = scored_df.withColumnsRenamed(
        {PRICE: "actual", "predicted_price": "predicted", LABEL: "label"}
    )
    signals_df = with_signals(prices_df, threshold).select(
        *screen.SIGNAL_COLUMNS, "fold", "label", "prediction"
    )

    def write_outputs(folder: str) -> None:
        table = storage.stored(signals_df, f"{folder}/signals")
        opportunities_df = screen.detailed_opportunities(
            table.drop("label", "prediction"), listings
        )
        _, errors, counts = run_concurrently(
            spark,
            [
                partial(screen.write_opportunities, table, opportunities_df, folder),
                partial(log_errors, table, "fold"),
                table.groupBy("signal").count().collect,
            ],
        )
        report_summary(
            spark,
            {
                "fold_errors": errors,
                "signals": dict(sorted(counts)),
                "fold_models": models_dir,
            },
            folder,
        )

    return spark.read.schema(signals_df.schema).parquet(
        f"{publish_run(spark, results, run_id, write_outputs)}/signals"
    )


def screen_exports(
    spark: SparkSession, source: str, results: str, **settings
) -> DataFrame:
    """Run :func:`screen_out_of_fold` on a file or directory of CSV and Parquet exports, whose schemas may differ."""
    return screen_out_of_fold(read_listings(spark, source), results, **settings)
