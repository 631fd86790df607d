"""Batch and streaming ingestion queries for listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.market import (
    ADDRESS,
    AREA,
    BARRIO,
    CAPTURE_ID,
    COORDINATES,
    DISTRICT,
    ADMIN_FEE,
    LISTING_KEY,
    PRICE,
    SEEN_AT,
    STRATUM,
)
from tasador.models.model_set import ModelSet
from tasador.operators.frames import nullify_non_finite
from tasador.plans.ingest import ListingStore, ingest
from tasador.sources import schemas
from tasador.sources.exports import parse_lines, read_listings
from tasador.sources.tables import TableCatalog
from tasador.storage import scratch_folder
from tasador.streaming import feed, scores
from tasador.streaming.runner import read_stream


def scan_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the listings, validate the required columns, and replace NaN and infinite values with null."""
    return nullify_non_finite(
        read_listings(spark, TableCatalog(spark, sf_dir).path("listings"))
    )


def ingest_listing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV exports and return each record's status, with the main fields parsed for valid records."""
    ingested_df = ingest(
        parse_lines(TableCatalog(spark, sf_dir).read("listing_lines")),
        scratch_folder(spark, "ingest"),
    )
    output_cols = (
        LISTING_KEY,
        PRICE,
        AREA,
        *COORDINATES,
        "distancia_estacion_tm_m",
        DISTRICT,
        BARRIO,
        ADDRESS,
    )
    return ingested_df.select("file_id", "line_no", "status", *output_cols)


def upsert_listing_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed and return each listing's latest version, marked as inserted, updated or unchanged."""
    catalog = TableCatalog(spark, sf_dir)
    store = ListingStore(spark, scratch_folder(spark, "store"))
    store.seed(catalog.listings())
    store.merge(catalog.feed())
    output_cols = (
        SEEN_AT,
        PRICE,
        AREA,
        ADMIN_FEE,
        STRATUM,
        *COORDINATES,
        DISTRICT,
        BARRIO,
        ADDRESS,
    )
    return store.listings.read().select(LISTING_KEY, "action", CAPTURE_ID, *output_cols)


def _read_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_stream(
        spark, TableCatalog(spark, sf_dir).path("listing_feed"), schemas.FEED
    )


def _read_score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_stream(
        spark, TableCatalog(spark, sf_dir).path("predictions"), schemas.PREDICTIONS
    )


def stream_validate_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and validate streamed captures, reporting the first failed rule for each rejected one."""
    validated_df = feed.validate(
        _read_feed_stream(spark, sf_dir), scratch_folder(spark, "validate")
    ).catch_up()
    return validated_df.select(
        CAPTURE_ID, LISTING_KEY, "status", "reason", *COORDINATES, "precio_m2"
    )


def stream_price_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deployed models' buy, sell or hold signal for each streamed capture with a price and an area."""
    models = ModelSet.read(TableCatalog(spark, sf_dir)).deployed()
    return feed.price_signals(
        _read_feed_stream(spark, sf_dir), scratch_folder(spark, "signals"), models
    ).catch_up()


def stream_district_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate streamed captures into daily asking-price statistics per district."""
    return feed.district_prices(
        _read_feed_stream(spark, sf_dir), scratch_folder(spark, "prices")
    ).catch_up()


def stream_current_opportunities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the buy and sell opportunities that remain open after streaming the entire prediction log."""
    return scores.open_opportunities(
        _read_score_stream(spark, sf_dir), scratch_folder(spark, "open")
    ).catch_up()


def stream_model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the streamed prediction log into weekly error metrics per model, to detect model degradation."""
    return scores.weekly_metrics(
        _read_score_stream(spark, sf_dir), scratch_folder(spark, "metrics")
    ).catch_up()
