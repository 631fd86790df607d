"""The command line: one command per job. Paths may be on any file system that Spark can reach."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tasador import market, storage
from tasador.models.model_set import ModelSet
from tasador.models.presets import SUITES, preset
from tasador.plans import (
    flow,
    ingest,
    location,
    matrix,
    prepare,
    profile,
    screen,
    train,
    valuation,
)
from tasador.plans.market import screen_exports
from tasador.profiling.correlations import COLLINEAR
from tasador.publishing import resolve_path
from tasador.queries import all_queries
from tasador.session import build_session
from tasador.signals.rules import SIGNAL_THRESHOLD
from tasador.sources import schemas
from tasador.sources.exports import read_listings
from tasador.sources.reports import read_summary
from tasador.steps import find_step, load_steps
from tasador.streaming import feed, scores
from tasador.streaming.runner import read_stream

REPORTS = {
    "market": profile.market_report,
    "outliers": profile.outlier_report,
    "quality": profile.quality_report,
}
# Each preparation, and the options that it takes.
PREPARATIONS = {
    "basic": (prepare.prepare_basic, ()),
    "standardised": (prepare.prepare_standardised, ()),
    "whole-table": (prepare.prepare_whole_table, ("trim",)),
    "pre-split": (prepare.prepare_pre_split, ()),
    "split": (prepare.split_listings, ("test_share", "seed")),
    "split-aware": (
        prepare.prepare_split_aware,
        ("test_share", "seed", "price_blind", "allow_price", "landmarks"),
    ),
}
SUITE_OPTIONS = ("cv_folds", "tuning_folds", "partitions")
# Each streaming job, and the schema of its input.
STREAMS = {
    "validate": (feed.validate, schemas.FEED),
    "signals": (feed.price_signals, schemas.FEED),
    "districts": (feed.district_prices, schemas.FEED),
    "opportunities": (scores.open_opportunities, schemas.PREDICTIONS),
    "metrics": (scores.weekly_metrics, schemas.PREDICTIONS),
}


def _load_feature_matrix(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Sequence[str]]:
    """A feature matrix and its features, from a Parquet table or from the output folder of a preparation."""
    source = resolve_path(spark, args.source)
    features = market.FEATURES
    if storage.exists(spark, f"{source}/summary.json"):
        source, features = f"{source}/table", read_summary(spark, source)["features"]
    return spark.read.parquet(source), args.features or features


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV or Parquet exports into a typed table, and quarantine bad lines."""
    ingest.ingest_files(spark, args.source, args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge captures into a store of listings."""
    store = ingest.ListingStore(spark, args.store)
    if args.start_from:
        store.seed(read_listings(spark, args.start_from))
    store.merge(spark.read.parquet(args.captures))
    if args.export:
        store.listings.read().drop(market.CAPTURE_ID, "action").write.parquet(
            args.export
        )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write a report on the listings."""
    REPORTS[args.kind](read_listings(spark, args.source), args.output)


def _exports(spark: SparkSession, args: Namespace) -> None:
    """Report, for each export in a folder, which numbers are absent, missing or unreadable."""
    profile.folder_report(spark, args.source, args.output)


def _drift(spark: SparkSession, args: Namespace) -> None:
    """Report week by week how far captures have moved from the listings."""
    listings = args.start_from and read_listings(spark, args.start_from)
    profile.drift_report(
        spark.read.parquet(args.captures), args.output, listings, args.run_id
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Prepare listings for modelling, and keep the fitted steps."""
    job, options = PREPARATIONS[args.kind]
    given = vars(args) | {
        "landmarks": args.landmarks and spark.read.parquet(args.landmarks)
    }
    job(
        read_listings(spark, args.source),
        args.output,
        **{name: given[name] for name in options},
    )


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply saved steps, a preparation or a model, to a Parquet table."""
    load_steps(spark, args.saved).transform(
        spark.read.parquet(args.source)
    ).write.parquet(args.output)


def _select(spark: SparkSession, args: Namespace) -> None:
    """Drop the sparse, constant and collinear features of a matrix."""
    rows, features = _load_feature_matrix(spark, args)
    matrix.select_features(
        rows, args.output, features, args.max_missing, args.max_correlation
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a suite on a feature matrix, or on the output folder of a preparation."""
    chosen = {
        name: value
        for name in SUITE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    (rows, features), suite = _load_feature_matrix(spark, args), replace(
        preset(args.kind, args.mode), **chosen
    )
    train.train_and_save(rows, suite, args.output, features, args.seed, args.run_id)


def _forest(spark: SparkSession, args: Namespace) -> None:
    """Grow, or go on growing, a forest of unpruned trees, and publish it as model tables."""
    rows, features = _load_feature_matrix(spark, args)
    train.publish_forest(
        rows, args.output, {"trees": args.trees}, features, args.seed, args.run_id
    )


def _landmarks(spark: SparkSession, args: Namespace) -> None:
    """Compare price models with and without the distances to points of interest."""
    landmarks = spark.read.parquet(args.landmarks)
    location.compare_landmark_models(
        read_listings(spark, args.source), landmarks, args.output, args.seed
    )


def _levels(spark: SparkSession, args: Namespace) -> None:
    """Give every place name, age band and property type its own price effect."""
    location.fit_fixed_effects(
        read_listings(spark, args.source), args.output, seed=args.seed
    )


def _valuer(spark: SparkSession, args: Namespace) -> None:
    """Train, cross-validate and save the steps that value a raw listing."""
    valuation.train_valuer(
        read_listings(spark, args.source), args.output, args.seed, args.fold_count
    )


def _value(spark: SparkSession, args: Namespace) -> None:
    """Value a Parquet table of listings, priced or not, with a saved valuer."""
    valuation.value_listings(spark.read.parquet(args.source), args.saved, args.output)


def _yields(spark: SparkSession, args: Namespace) -> None:
    """Rank each district's listings by gross rental yield."""
    valuation.rank_rental_yields(
        read_listings(spark, args.source), args.output, args.seed
    )


def _market(spark: SparkSession, args: Namespace) -> None:
    """Signal every listing by a model that never saw it, resuming after the finished folds."""
    settings = {
        "folds": args.fold_count,
        "seed": args.seed,
        "threshold": args.threshold,
        "run_id": args.run_id,
    }
    screen_exports(spark, args.source, args.output, **settings)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write a leaderboard and a comparison of the models in a score log."""
    log = spark.read.parquet(args.source)
    held_out = args.folds and spark.read.parquet(args.folds)
    train.publish_leaderboard(log, held_out, f"{args.output}/leaderboard", args.run_id)
    train.publish_comparison(log, f"{args.output}/comparison", args.run_id)


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Score a feature matrix and write the buy and sell reports."""
    rows = spark.read.parquet(args.source)
    listings = read_listings(spark, args.listings)
    screen.find_opportunities(
        rows,
        listings,
        args.model,
        args.output,
        args.threshold,
        args.min_confidence,
        args.run_id,
    )


def _signal(spark: SparkSession, args: Namespace) -> None:
    """Store a dated buy, sell or hold signal for every row of a feature matrix."""
    rows = spark.read.parquet(args.source)
    dates = args.dates and spark.read.parquet(args.dates)
    screen.date_signals(
        rows, dates, args.model, args.output, args.threshold, args.run_id
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run, or resume, the whole flow from raw listings to signals."""
    flow.run_flow(spark, args.source, args.output, args.seed, args.threshold)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run, or resume, a streaming job on a folder of Parquet files."""
    job, schema = STREAMS[args.kind]
    needs = (
        [find_step(screen.deployed_model(spark, args.model), ModelSet)]
        if job is feed.price_signals
        else []
    )
    rows = read_stream(spark, args.source, schema, args.files_per_batch)
    job(rows, args.output, *needs).start(args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.kind](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _fold_count(text: str) -> int:
    if (folds := int(text)) < 0 or folds == 1:
        raise argparse.ArgumentTypeError("the number of folds is 0, or 2 or more")
    return folds


OPTIONS = {
    "--allow-price": {
        "action": "store_true",
        "help": "list the price per square metre among the features",
    },
    "--cv-folds": {
        "type": _fold_count,
        "help": "folds for cross-validation, 0 for none (default: the suite's)",
    },
    "--dates": {
        "help": "a table with each listing's fecha (default: one day per row from 2023-01-01)"
    },
    "--every": {
        "help": "look for new files at this interval, like '1 minute' (default: catch up and stop)"
    },
    "--export": {"help": "also write the merged listings here as one Parquet table"},
    "--features": {"nargs": "+", "help": "the columns to learn from"},
    "--files-per-batch": {"type": int},
    "--fold-count": {"type": _fold_count, "default": 5},
    "--folds": {"help": "a table of cross-validation predictions"},
    "--landmarks": {
        "help": "a table of points of interest, to add the distance to the nearest of each kind"
    },
    "--max-correlation": {
        "type": float,
        "default": COLLINEAR,
        "help": "above this, one of two features goes",
    },
    "--max-missing": {
        "type": float,
        "default": 0.5,
        "help": "the largest share of gaps that a feature may have",
    },
    "--min-confidence": {"choices": market.CONFIDENCE_LEVELS, "default": market.MEDIUM},
    "--mode": {
        "help": "; ".join(
            f"{name}: {', '.join(modes)}" for name, modes in SUITES.items()
        )
    },
    "--model": {"help": "the folder of a saved model or of model tables"},
    "--output": {
        "help": "write the whole result here as Parquet (default: show its first rows)"
    },
    "--partitions": {
        "type": int,
        "help": "partitions that trees are trained on (default: one per 100,000 rows)",
    },
    "--price-blind": {
        "action": "store_true",
        "help": "keep a test listing's own price out of its preparation",
    },
    "--run-id": {"help": "the name of this run's folder (default: the time)"},
    "--seed": {"type": int, "default": market.SEED},
    "--start-from": {"help": "the listings that a new store or baseline starts with"},
    "--test-share": {"type": float, "default": market.TEST_FRACTION},
    "--threshold": {
        "type": float,
        "default": SIGNAL_THRESHOLD,
        "help": "the gap that makes a signal, as a fraction",
    },
    "--trees": {"type": int, "default": 100},
    "--trim": {"action": argparse.BooleanOptionalAction, "default": True},
    "--tuning-folds": {
        "type": _fold_count,
        "help": "folds for the grid search, 0 for none (default: the suite's)",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tasador", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable,
        paths: Sequence[str],
        options: Sequence[str] = (),
        kinds: Sequence[str] = (),
    ) -> None:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if kinds:
            command.add_argument("kind", choices=list(kinds))
        for name in paths:
            command.add_argument(name)
        for name in options:
            command.add_argument(name, **OPTIONS[name])

    in_and_out = ("source", "output")
    add(_ingest, in_and_out)
    add(_upsert, ("captures", "store"), ("--start-from", "--export"))
    add(_profile, in_and_out, kinds=REPORTS)
    add(_exports, in_and_out)
    add(_drift, ("captures", "output"), ("--start-from", "--run-id"))
    feature_options = ("--price-blind", "--allow-price", "--landmarks")
    add(
        _prepare,
        in_and_out,
        ("--test-share", "--seed", "--trim", *feature_options),
        PREPARATIONS,
    )
    add(_apply, ("saved", *in_and_out))
    add(_select, in_and_out, ("--features", "--max-missing", "--max-correlation"))
    suite_options = ("--mode", "--cv-folds", "--tuning-folds", "--partitions")
    add(
        _train, in_and_out, (*suite_options, "--seed", "--features", "--run-id"), SUITES
    )
    add(_forest, in_and_out, ("--trees", "--seed", "--features", "--run-id"))
    add(_landmarks, ("source", "landmarks", "output"), ("--seed",))
    add(_levels, in_and_out, ("--seed",))
    add(_valuer, in_and_out, ("--seed", "--fold-count"))
    add(_value, ("saved", *in_and_out))
    add(_yields, in_and_out, ("--seed",))
    add(_market, in_and_out, ("--seed", "--fold-count", "--threshold", "--run-id"))
    add(_evaluate, in_and_out, ("--folds", "--run-id"))
    add(
        _screen,
        ("source", "listings", "output"),
        ("--model", "--threshold", "--min-confidence", "--run-id"),
    )
    add(_signal, in_and_out, ("--model", "--dates", "--threshold", "--run-id"))
    add(_run, in_and_out, ("--seed", "--threshold"))
    add(_stream, in_and_out, ("--model", "--every", "--files-per-batch"), STREAMS)
    add(_query, ("folder",), ("--output",), all_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tasador").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
