"""Streaming jobs over listing captures. Redelivered captures are deduplicated, so each is counted once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.market import (
    AREA,
    CAPTURE_ID,
    DISTRICT,
    LISTING_KEY,
    PRICE,
    SEEN_AT,
    UNIT_PRICE,
)
from tasador.models.model_set import ModelSet
from tasador.operators.frames import existing_columns
from tasador.plans.ingest import typed_captures
from tasador.preparation.validity import (
    PRICE_AND_AREA_RULES,
    STRICT_RULES,
    ValidationRule,
    first_failed_rule,
    passes_rules,
)
from tasador.signals.rules import SIGNAL_THRESHOLD, with_signals
from tasador.sources.batches import AppendTable, KeyedTable
from tasador.streaming.runner import StreamJob

ACCEPTED, REJECTED = "accepted", "rejected"
SIGNAL_SCHEMA = f"""model string, {CAPTURE_ID} bigint, {LISTING_KEY} bigint, {PRICE} double, predicted double, gap_pct double,
              signal string, confidence string"""


def deduplicate_captures(feed: DataFrame) -> DataFrame:
    """Keep the first delivery of each capture. Each Arrow batch is deduplicated before the shuffle to avoid skew from hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch.column(CAPTURE_ID), return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        [CAPTURE_ID]
    )


def validate(feed: DataFrame, output: str) -> StreamJob:
    """Cast and validate captures, appending valid ones to ``accepted`` and the rest to ``quarantine`` with the failed rule."""
    validated_df = (
        typed_captures(deduplicate_captures(feed))
        .withColumn(
            "reason", first_failed_rule([ValidationRule(LISTING_KEY), *STRICT_RULES])
        )
        .withColumn("status", F.expr(f"if(reason IS NULL, '{ACCEPTED}', '{REJECTED}')"))
        .withColumn(
            UNIT_PRICE, F.expr(f"if(reason IS NULL, try_divide({PRICE}, {AREA}), NULL)")
        )
    )
    sinks = {
        f"status = '{status}'": AppendTable(
            feed.sparkSession,
            f"{output}/{table_name}",
            validated_df.schema.toNullable().toDDL(),
        )
        for status, table_name in ((ACCEPTED, "accepted"), (REJECTED, "quarantine"))
    }
    return StreamJob(validated_df, "append", output, sinks)


def price_signals(
    feed: DataFrame, output: str, models: ModelSet, threshold: float = SIGNAL_THRESHOLD
) -> StreamJob:
    """Score captures that have a valid price and area with each of ``models``, and append the results to ``signals``."""

    def compute_signals(batch_df: DataFrame) -> DataFrame:
        scored_df = models.transform(typed_captures(batch_df)).withColumnRenamed(
            "predicted_price", "predicted"
        )
        return with_signals(scored_df.withColumn("actual", F.col(PRICE)), threshold)

    valid_df = feed.filter(passes_rules(PRICE_AND_AREA_RULES)).select(
        CAPTURE_ID, LISTING_KEY, PRICE, *existing_columns(feed, models.features)
    )
    sink = AppendTable(feed.sparkSession, f"{output}/signals", SIGNAL_SCHEMA)
    return StreamJob(
        deduplicate_captures(valid_df),
        "append",
        output,
        {"true": sink},
        compute_signals,
    )


def district_prices(feed: DataFrame, output: str) -> StreamJob:
    """Upsert price statistics by capture date and district into ``prices``. Late captures update their original date."""
    keys = ["day", DISTRICT]
    valid_df = feed.filter(
        passes_rules(PRICE_AND_AREA_RULES)
        & F.isnotnull(SEEN_AT)
        & F.isnotnull(DISTRICT)
    )
    daily_stats_df = (
        deduplicate_captures(
            valid_df.selectExpr(
                CAPTURE_ID, f"date({SEEN_AT}) AS day", DISTRICT, PRICE, AREA
            )
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(PRICE).alias("mean_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            F.avg(AREA).alias("mean_area"),
            F.avg(F.try_divide(PRICE, AREA)).alias(f"mean_{UNIT_PRICE}"),
        )
    )
    sink = KeyedTable(
        feed.sparkSession,
        f"{output}/prices",
        daily_stats_df.schema.toNullable().toDDL(),
        keys,
    )
    return StreamJob(daily_stats_df, "update", output, {"true": sink})
