"""Shared helpers for corpus operators: document keys, materialization, and joining results back to documents.

All operators handle edge cases the same way:

- Null text is treated as an empty string.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are separate documents, ordered
  by text hash.
- Rows with the same id and text represent a single document. They get the same result and are not treated as
  duplicates of each other, unless an operator documents otherwise.
- Other columns are never read, regardless of name. Operators that filter or rewrite documents pass them through.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.operators.frames import union_all
from tasador.operators.joins import fits_broadcast
from tasador.session import preferring
from tasador.storage import staged

# Composite key that identifies a document and defines its sort order. Neither column is ever null.
DOC_KEY = ("doc_order", "text_hash")
DOC_KEY_SCHEMA = "doc_order long, text_hash long"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY`` columns."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_order.alias(DOC_KEY[0]), F.xxhash64(text_or_empty()).alias(DOC_KEY[1])]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def select_deterministic_batches(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_keyed_text` and sort within partitions, for tasks that route rows based on batch contents.

    A task retried after an executor loss must route its rows the same way, regardless of input order.
    """
    return select_keyed_text(docs).sortWithinPartitions(*DOC_KEY)


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured.

    Python workers are reused across tasks and retain their peak memory, which is many times the largest batch's text.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def original_columns(docs: DataFrame, text: Column | None = None) -> list[Column]:
    """Return the columns of ``docs`` in order, optionally replacing ``text``."""
    replacements = {} if text is None else {"text": text}
    return [
        replacements.get(name.lower(), F.col(quoted(name))).alias(name)
        for name in docs.columns
    ]


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In an array lambda Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with preferring(df.sparkSession, _LOW_DISK_CONF):
        return staged(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is small enough."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``results`` (at most one row per ``DOC_KEY``) to ``docs``. Return the join and its result struct column."""
    struct_name = unique_column_name(docs, "findings")
    result_col = F.col(struct_name)
    join_condition = [
        key_expr == result_col[key] for key, key_expr in zip(DOC_KEY, key_columns())
    ]
    return (
        docs.join(
            broadcast_if_small(results).select(F.struct("*").alias(struct_name)),
            join_condition,
            how,
        ),
        result_col,
    )


def merge_range_array(ranges: Column) -> Column:
    """Merge ranges [``start``, ``end``) into a one-element array holding a struct of sorted ``starts`` and ``ends``."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        return F.struct(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True)),
            ).alias("starts"),
            F.filter(
                ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
            ).alias("ends"),
        )

    bounds = F.struct(
        F.sort_array(ranges["start"]).alias("starts"),
        F.sort_array(ranges["end"]).alias("ends"),
    )
    return F.transform(F.array(bounds), merge)


def merge_ranges_by_key(ranges: DataFrame) -> DataFrame:
    """Merge the ranges [``start``, ``end``) of each ``DOC_KEY`` into sorted ``starts`` and ``ends`` arrays."""
    grouped_df = ranges.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    return grouped_df.select(*DOC_KEY, F.inline(merge_range_array(F.col("ranges"))))


def get_range_bounds(merged_ranges: Column) -> tuple[Column, Column]:
    """Return the starts and ends of a :func:`merge_ranges_by_key` row, or empty arrays if the document has none."""
    starts, ends = (
        F.coalesce(merged_ranges[name], F.array()).cast("array<int>")
        for name in ("starts", "ends")
    )
    return starts, ends


def zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def run_in_hash_batches(
    docs: DataFrame, job: Callable[[DataFrame], DataFrame], num_batches: int
) -> DataFrame:
    """Run a per-document job on hash-partitioned batches sequentially, and union the materialized results.

    Each document belongs to exactly one batch. Only one batch's shuffle files are on disk at a time.
    """
    batch_id = F.pmod(F.xxhash64(*key_columns()), F.lit(num_batches))
    return union_all(
        [materialize(job(docs.filter(batch_id == i))) for i in range(num_batches)]
    )
