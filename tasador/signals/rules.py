"""Rules for flagging mispriced listings. Thresholds are fractions of the asking price."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.evaluation.metrics import add_price_columns
from tasador.functions.literals import number, quoted
from tasador.market import (
    BUY,
    CONFIDENCE_LEVELS,
    DETAIL_COLUMNS,
    HIGH,
    HOLD,
    LISTING_KEY,
    LOW,
    MEDIUM,
    SEEN_AT,
    SELL,
)
from tasador.operators.frames import nullify_non_finite, existing_columns
from tasador.operators.ordering import latest_per_key, rank_within_groups

SIGNAL_THRESHOLD = 0.05
MAX_FEATURE_COLUMNS = 10
SYNTHETIC_START_DATE = date(2023, 1, 1)


def verdict(gap_sql: str, threshold_sql: str) -> dict[str, Column]:
    """Build the ``signal`` and ``confidence`` columns from SQL expressions for a gap and a threshold.

    Both expressions must use the same unit. A null gap yields a low-confidence hold.
    """
    signal_sql = f"CASE WHEN {gap_sql} > {threshold_sql} THEN '{BUY}' WHEN {gap_sql} < -{threshold_sql} THEN '{SELL}' ELSE '{HOLD}' END"
    confidence_sql = f"""CASE WHEN abs({gap_sql}) > 2 * {threshold_sql} THEN '{HIGH}'
                          WHEN abs({gap_sql}) > {threshold_sql} THEN '{MEDIUM}' ELSE '{LOW}' END"""
    return {"signal": F.expr(signal_sql), "confidence": F.expr(confidence_sql)}


def with_signals(
    prices_df: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Add the gap between ``predicted`` and ``actual`` prices (in pesos and percent), the signal and its confidence.

    A listing is a buy if its predicted price is more than ``threshold`` above its actual price, and a sell if it is
    more than ``threshold`` below. Confidence is high when the absolute gap exceeds twice the threshold.
    """
    gap_columns = {
        "gap": F.expr("predicted - actual"),
        "gap_pct": F.expr("try_divide(predicted - actual, actual) * 100"),
    }
    return prices_df.withColumns(gap_columns).withColumns(
        verdict("gap_pct", number(100 * threshold))
    )


def signals_from_score_log(
    scores_df: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute a signal for every record in a score log."""
    return with_signals(add_price_columns(scores_df), threshold)


def latest_signals(
    scores_df: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute signals from the latest score per model and listing. ``scores_df`` may be a streaming DataFrame."""
    projected_df = scores_df.select(
        "model", LISTING_KEY, SEEN_AT, "score_id", "label", "prediction"
    )
    return signals_from_score_log(
        latest_per_key(projected_df, ["model", LISTING_KEY], [SEEN_AT, "score_id"]),
        threshold,
    )


def is_opportunity(min_confidence: str = MEDIUM) -> Column:
    """Return a predicate matching buy and sell signals with at least the given confidence."""
    accepted_levels = CONFIDENCE_LEVELS[CONFIDENCE_LEVELS.index(min_confidence) :]
    return (F.col("signal") != HOLD) & F.col("confidence").isin(*accepted_levels)


def opportunities(signals_df: DataFrame, min_confidence: str = MEDIUM) -> DataFrame:
    """Filter to buy and sell signals with at least the given confidence."""
    return signals_df.filter(is_opportunity(min_confidence))


def with_listing_details(
    signals_df: DataFrame,
    listings_df: DataFrame,
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Left join listing columns on the listing key, replacing columns of the same name. Unmatched rows get nulls."""
    columns = existing_columns(listings_df, columns)
    return signals_df.drop(*columns).join(
        nullify_non_finite(listings_df.select(LISTING_KEY, *columns)),
        LISTING_KEY,
        "left",
    )


def _with_synthetic_dates(df: DataFrame) -> DataFrame:
    overflow_error = F.raise_error(
        "There are too many rows to give each its own day; pass a table of dates."
    )
    synthetic_date = F.date_add(
        F.lit(SYNTHETIC_START_DATE), F.expr("int(place - 1)")
    ).cast("timestamp_ntz")
    in_date_range = F.col("group_size") <= (date.max - SYNTHETIC_START_DATE).days
    return rank_within_groups(df, ["model"], [LISTING_KEY]).withColumn(
        SEEN_AT, F.when(in_date_range, synthetic_date).otherwise(overflow_error)
    )


def build_dated_signals(
    prices_df: DataFrame,
    features: Sequence[str],
    dates_df: DataFrame | None = None,
    threshold: float = SIGNAL_THRESHOLD,
) -> DataFrame:
    """Compute a signal for every row, with its date and its gap as a fraction of the actual price.

    Feature columns are included only if there are at most ten. ``dates_df`` maps each listing key to its ``fecha``.
    If it is omitted, each model's rows get consecutive dates from 2023-01-01 in key order.
    """
    dated_df = (
        _with_synthetic_dates(prices_df)
        if dates_df is None
        else with_listing_details(prices_df, dates_df, [SEEN_AT])
    )
    output_features = features if len(features) <= MAX_FEATURE_COLUMNS else ()
    return (
        dated_df.selectExpr(
            "*", "try_divide(predicted - actual, actual) AS gap_fraction"
        )
        .withColumn("threshold", F.lit(float(threshold)))
        .withColumns(verdict("gap_fraction", "threshold"))
        .selectExpr(
            "model",
            LISTING_KEY,
            SEEN_AT,
            "actual",
            "predicted",
            "gap_fraction",
            "threshold",
            "signal",
            "confidence",
            *(
                f"{quoted(name)} AS {quoted(f'feature_{name}')}"
                for name in output_features
            ),
        )
    )
