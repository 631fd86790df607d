"""Access to the tables in a data folder, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tasador.market import CAPTURE_ID
from tasador.sources import schemas


@dataclass(frozen=True)
class TableCatalog:
    """Reads tables by name. Listings and feature matrices use their stored schema; prediction logs use a fixed one."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def listings(self) -> DataFrame:
        return self.read("listings")

    def feed(self) -> DataFrame:
        """Read the raw listing feed, including duplicate deliveries of a capture."""
        return self.read("listing_feed")

    def captures(self, *columns: str) -> DataFrame:
        """Return the capture ID and the given columns, deduplicated. Redelivered captures are exact duplicates."""
        return self.feed().select(CAPTURE_ID, *columns).distinct()

    def feature_rows(self) -> DataFrame:
        return self.read("feature_rows")

    def predictions(self) -> DataFrame:
        return self.read("predictions", schemas.PREDICTIONS)

    def fold_predictions(self) -> DataFrame:
        return self.read("fold_predictions", schemas.FOLD_PREDICTIONS)
