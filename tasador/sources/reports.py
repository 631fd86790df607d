"""Report readers and writers. Each report is written to a new path and is never overwritten."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tasador import storage
from tasador.session import run_concurrently

log = logging.getLogger(__name__)

# UTF-8 with RFC 4180 quoting; leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV part files. Sort order is preserved when the files are read in filename order."""
    rows.write.options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(folder, schema)


def write_report_sections(
    spark: SparkSession, folder: str, sections: Mapping[str, DataFrame]
) -> None:
    """Write report sections concurrently, each as CSV in a subfolder named after the section."""
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{folder}/{name}") for name, df in sections.items()],
    )


def report_summary(
    spark: SparkSession, summary: Mapping[str, Any], folder: str | None = None
) -> None:
    """Log a job's summary metrics and, if ``folder`` is given, write them to ``summary.json`` there."""
    log.info("%s", json.dumps(summary, ensure_ascii=False))
    if folder:
        storage.write_text(
            spark,
            f"{folder}/summary.json",
            json.dumps(summary, indent=1, ensure_ascii=False),
        )


def read_summary(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the ``summary.json`` written by :func:`report_summary`."""
    return json.loads(storage.read_text(spark, f"{folder}/summary.json"))
