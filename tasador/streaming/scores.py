"""Streaming jobs over logged model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.evaluation.metrics import LOG, measure
from tasador.market import DATASET, LISTING_KEY, SEEN_AT
from tasador.signals.rules import SIGNAL_THRESHOLD, latest_signals, is_opportunity
from tasador.sources.batches import KeyedTable, range_partition_sql
from tasador.streaming.runner import StreamJob

OPPORTUNITY_SCHEMA = f"""model string, {LISTING_KEY} bigint, score_id bigint, {SEEN_AT} timestamp_ntz, actual double,
                    predicted double, gap_pct double, signal string"""


def open_opportunities(
    scores: DataFrame, output: str, threshold: float = SIGNAL_THRESHOLD
) -> StreamJob:
    """Upsert each model's current buy and sell signals into ``opportunities``, deleting rows whose latest signal is a hold."""
    changes_df = latest_signals(scores, threshold).withColumn(
        "removed", ~is_opportunity()
    )
    sink_path = f"{output}/opportunities"
    sink = KeyedTable(
        scores.sparkSession,
        sink_path,
        OPPORTUNITY_SCHEMA,
        ["model", LISTING_KEY],
        part=range_partition_sql(LISTING_KEY),
    )
    return StreamJob(changes_df, "update", output, {"true": sink})


def weekly_metrics(scores: DataFrame, output: str) -> StreamJob:
    """Upsert log-scale error metrics by model, dataset and week (starting Monday) into ``metrics``."""
    keys = ["model", DATASET, "week_start"]
    weekly_scores_df = scores.filter(F.isnotnull(SEEN_AT)).withColumn(
        "week_start", F.expr(f"trunc(date({SEEN_AT}), 'week')")
    )
    metrics_df = measure(
        weekly_scores_df, keys, LOG, "n", "bias", "rmse", "mae", "max_error", "r2"
    )
    sink = KeyedTable(
        scores.sparkSession,
        f"{output}/metrics",
        metrics_df.schema.toNullable().toDDL(),
        keys,
    )
    return StreamJob(metrics_df, "update", output, {"true": sink})
