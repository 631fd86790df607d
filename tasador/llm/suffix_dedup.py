"""Exact substring deduplication with a suffix array built by bucket-pointer refinement (Lee et al. 2022).

A suffix array of the whole corpus would be many times its size, so suffixes are bucketed first and sorted only where
a duplicate is possible:

1. Each suffix is bucketed by its anchor, a minimizer q-gram that depends only on its leading bytes. Adjacent suffixes
   usually share an anchor and are grouped into a segment. One small record per segment is enough to identify anchors
   that occur only once, whose suffixes cannot be duplicates.
2. The remaining segments are shuffled to their buckets with their bytes. Buckets too large for one task are handled
   separately: a partial aggregation deduplicates their segments, keeping the first occurrence, and the result is
   re-segmented with longer anchors, up to the full window if necessary.
3. Tasks refine their buckets until all suffixes in a bucket share a full window. Every occurrence after the first is
   a duplicate.

Hashes are used only for partitioning. Every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.arrays import (
    changes,
    mix_hash64,
    get_bytes_and_offsets,
    find_run_starts,
    iter_slice_bounds,
)
from tasador.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    bound,
    broadcast_if_small,
    materialize,
    text_or_empty,
)
from tasador.llm.suffix_buckets import (
    CHUNK,
    MAX_LENGTH,
    segment_by_minimizer,
    find_tied_suffixes,
)
from tasador.operators.frames import union_all
from tasador.operators.joins import join_group_stats

_RANGE_COLUMNS = [*DOC_KEY, "start", "end"]
_RANGES_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"
_SEGMENTS_SCHEMA = f"{_RANGES_SCHEMA}, anchor long, bytes binary"
_SEGMENT_BATCH_SIZE = 2**17

Batches = Iterator[pa.RecordBatch]


def _build_range_batch(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{key: rows[key].take(row_indices) for key in DOC_KEY},
            "start": start,
            "end": end,
            **extra_columns,
        }
    )


def _emit_anchors(batches: Batches, length: int, width: int) -> Batches:
    """Yield segments without their bytes, salting the partition key of all but one segment per anchor in each batch."""
    for batch in batches:
        segments = segment_by_minimizer(batch["text"], length, width)
        order = np.argsort(segments.anchor)
        is_group_start = changes(segments.anchor[order])
        is_repeated = segments.periodic
        partition_keys = segments.anchor
        salted_indices = order[~is_group_start]
        is_repeated[order[~(is_group_start & np.roll(is_group_start, -1))]] = True
        partition_keys[salted_indices] ^= mix_hash64(
            salted_indices.astype(np.uint64) + 1
        ).view(np.int64)
        yield _build_range_batch(
            batch,
            segments.row,
            segments.start,
            segments.end,
            route=partition_keys,
            repeats=is_repeated,
        )


def _find_candidate_regions(docs: DataFrame, length: int, width: int) -> DataFrame:
    """Return the document regions (``start``, ``bytes``) that cover every window whose anchor occurs more than once."""
    anchors_df = corpus.select_deterministic_batches(docs).mapInArrow(
        partial(_emit_anchors, length=length, width=width),
        f"{_RANGES_SCHEMA}, route long, repeats boolean",
    )
    counts_df = anchors_df.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("route"))
    )
    candidates_df, doc_ranges = corpus.join_doc_results(
        docs,
        corpus.merge_ranges_by_key(counts_df.filter("repeats OR sharers > 1")),
        "inner",
    )

    def extract_regions(text_bytes: Column) -> Column:
        return F.zip_with(
            doc_ranges["starts"],
            doc_ranges["ends"],
            lambda start, end: F.struct(
                start.alias("start"),
                F.substring(text_bytes, start + 1, end - start).alias("bytes"),
            ),
        )

    exploded_regions = F.inline(bound(text_or_empty().cast("binary"), extract_regions))
    return candidates_df.select(
        *(doc_ranges[key].alias(key) for key in DOC_KEY), exploded_regions
    )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences, which go into the suffix array, and their later duplicates."""
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    position_keys = [
        segments[name].to_numpy() for name in ("start", *reversed(DOC_KEY))
    ]
    order = np.lexsort([*position_keys, content_ids])
    is_first = changes(content_ids[order])
    is_duplicate = ~is_first & changes(*(column[order] for column in position_keys))
    return segments.take(np.sort(order[is_first])), segments.take(
        np.sort(order[is_duplicate])
    )


def _merge_adjacent_segments(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive segments that touch or overlap into ranges with a null ``anchor`` and ``bytes``."""
    start = duplicates["start"].to_numpy()
    end = duplicates["end"].to_numpy()
    is_range_start = changes(*(duplicates[key].to_numpy() for key in DOC_KEY))
    is_range_start[1:] |= (
        (start[1:] < start[:-1]) | (start[1:] > end[:-1]) | (end[1:] < end[:-1])
    )
    first_indices = np.flatnonzero(is_range_start)
    null_columns = {
        name: pa.nulls(len(first_indices), duplicates[name].type)
        for name in ("anchor", "bytes")
    }
    return _build_range_batch(
        duplicates,
        first_indices,
        start[first_indices],
        end[np.roll(is_range_start, -1)],
        **null_columns,
    )


def _segment_regions(batches: Batches, length: int, width: int) -> Batches:
    """Split regions into segments. Duplicates within a batch need no further checks and are emitted as ranges."""
    slice_bytes = _SEGMENT_BATCH_SIZE * (length - width + 2) // 2
    for batch in batches:
        for slice_start, slice_end in iter_slice_bounds(
            get_bytes_and_offsets(batch["bytes"])[1], slice_bytes
        ):
            regions = batch[slice_start:slice_end]
            segments, texts = (
                segment_by_minimizer(regions["bytes"], length, width),
                regions["bytes"].to_pylist(),
            )
            bounds = zip(
                segments.row.tolist(), segments.start.tolist(), segments.end.tolist()
            )
            segment_bytes = pa.array(
                [texts[row][start:end] for row, start, end in bounds], pa.binary()
            )
            region_starts = regions["start"].to_numpy()[segments.row]
            unique_segments, duplicates = _deduplicate_segments(
                _build_range_batch(
                    regions,
                    segments.row,
                    region_starts + segments.start,
                    region_starts + segments.end,
                    anchor=segments.anchor,
                    bytes=segment_bytes,
                )
            )
            yield unique_segments
            yield _merge_adjacent_segments(duplicates)


def _find_duplicate_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the ranges of windows that have an earlier occurrence."""
    segments = segments.take(
        np.lexsort([segments[key].to_numpy() for key in reversed(DOC_KEY)])
    )
    data, offsets = get_bytes_and_offsets(segments["bytes"])
    byte_to_row = np.repeat(np.arange(len(segments)), np.diff(offsets))
    suffixes, buckets = find_tied_suffixes(
        data, offsets[byte_to_row + 1] - np.arange(len(data)), length
    )

    doc_ranks = np.cumsum(changes(*(segments[key].to_numpy() for key in DOC_KEY)))
    offset_deltas = segments["start"].to_numpy() - offsets[:-1]
    positions = ((doc_ranks << 32) + offset_deltas)[byte_to_row[suffixes]] + suffixes
    order = np.lexsort([positions, buckets])
    positions = positions[order]
    duplicates = np.sort(
        suffixes[order][positions > positions[find_run_starts(changes(buckets))]]
    )

    is_run_start = changes(
        duplicates - np.arange(len(duplicates)), byte_to_row[duplicates]
    )
    first = duplicates[is_run_start]
    last = duplicates[np.roll(is_run_start, -1)]
    row_indices = byte_to_row[first]
    return _build_range_batch(
        segments,
        row_indices,
        offset_deltas[row_indices] + first,
        offset_deltas[row_indices] + last + length,
    )


def _sort_buckets(batches: Batches, length: int) -> Batches:
    """Yield duplicate ranges from segments sorted by anchor, buffering only one batch and one incomplete bucket."""
    pending = []
    for batch in batches:
        segments, duplicates = _deduplicate_segments(
            pa.concat_batches([*pending, batch])
        )
        yield duplicates.select(_RANGE_COLUMNS)
        bucket_starts = np.flatnonzero(changes(segments["anchor"].to_numpy()))
        for slice_start, slice_end in iter_slice_bounds(
            get_bytes_and_offsets(segments["bytes"])[1][bucket_starts], 2 * CHUNK
        ):
            yield _find_duplicate_windows(
                segments[bucket_starts[slice_start] : bucket_starts[slice_end]], length
            )
        pending = [segments[bucket_starts[-1] :]]
    yield from (_find_duplicate_windows(segments, length) for segments in pending)


def _split_by_bucket_size(
    segments_df: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split segments into buckets within ``bucket_bytes`` (counting duplicates) and oversized buckets, if any."""
    sizes_df = segments_df.groupBy("anchor").agg(
        F.sum(F.col("end") - F.col("start")).alias("size")
    )
    hot_keys_df = broadcast_if_small(
        sizes_df.filter(F.col("size") > bucket_bytes).select("anchor")
    )
    if hot_keys_df.isEmpty():
        return segments_df, None
    return segments_df.join(hot_keys_df, "anchor", "left_anti"), materialize(
        segments_df.join(hot_keys_df, "anchor", "left_semi")
    )


def _deduplicate_segment_table(segments_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """DataFrame version of :func:`_deduplicate_segments`. Joins first occurrences back to avoid shuffling hot keys."""
    position = F.struct(*_RANGE_COLUMNS)
    earliest_df = materialize(
        segments_df.groupBy("anchor", "bytes").agg(F.min(position).alias("first"))
    )
    duplicates_df = join_group_stats(
        segments_df, earliest_df, ["anchor", "bytes"]
    ).filter(position > F.col("first"))
    return earliest_df.select("first.*", "anchor", "bytes"), duplicates_df.select(
        _RANGE_COLUMNS
    )


def find_repeated_ranges(
    docs: DataFrame, length: int = 100, bucket_bytes: int = 2**19
) -> DataFrame:
    """Return the byte ranges (``DOC_KEY``, ``start``, ``end``) of windows that have an earlier occurrence.

    Ranges may overlap. ``bucket_bytes`` limits the text sent to a task per anchor; it does not affect the result.
    """
    if not 0 < length <= min(MAX_LENGTH, bucket_bytes):
        raise ValueError(
            f"The length must lie between 1 and {min(MAX_LENGTH, bucket_bytes)} bytes."
        )
    widths = sorted({max(1, length * 8 // 25), max(1, length * 5 // 6), length})
    regions_df = _find_candidate_regions(
        docs.select("doc_id", "text"), length, widths[0]
    )
    range_dfs = []
    sortable_dfs = []
    for width in widths:
        segmented_df = materialize(
            regions_df.mapInArrow(
                partial(_segment_regions, length=length, width=width), _SEGMENTS_SCHEMA
            )
        )
        range_dfs.append(segmented_df.filter("anchor IS NULL").select(_RANGE_COLUMNS))
        segments_df, oversized_df = _split_by_bucket_size(
            segmented_df.filter("anchor IS NOT NULL"), bucket_bytes
        )
        sortable_dfs.append(segments_df)
        if oversized_df is None:
            break
        regions_df, duplicates_df = _deduplicate_segment_table(oversized_df)
        range_dfs.append(duplicates_df)
    else:
        # Anchors now span the full window, so only runs of one repeated byte can leave several segments per anchor.
        sortable_dfs.append(regions_df)
    buckets_df = (
        union_all(sortable_dfs).repartition("anchor").sortWithinPartitions("anchor")
    )
    range_dfs.append(
        buckets_df.mapInArrow(partial(_sort_buckets, length=length), _RANGES_SCHEMA)
    )
    return union_all(range_dfs)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document, then by offset. Substrings never cross documents, may overlap, and are
    matched against the original input. Returns, for each input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD for split characters).

    Nothing is removed from null or empty texts or those shorter than ``length``, and long texts are not truncated.
    Null ids sort last, duplicate rows get identical results, extra columns are ignored, and empty input gives empty
    output.
    """
    removed_ranges_df = corpus.merge_ranges_by_key(
        find_repeated_ranges(docs, length, bucket_bytes)
    )
    joined_df, doc_ranges = corpus.join_doc_results(
        docs.select("doc_id", "text"), removed_ranges_df
    )
    starts, ends = corpus.get_range_bounds(doc_ranges)

    def remove_spans(text_bytes: Column) -> Column:
        kept_starts = F.array_prepend(ends, 0)
        kept_ends = F.array_append(starts, F.length(text_bytes))
        kept_chunks = F.zip_with(
            kept_starts,
            kept_ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.array_join(kept_chunks.cast("array<string>"), "").cast("binary")

    return joined_df.select(
        corpus.doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        corpus.zip_spans(starts, ends).alias("spans"),
        bound(text_or_empty().cast("binary"), remove_spans).alias("kept"),
    ).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
