"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document can only
reach the containment threshold if it has one of the window's first few shingles, so only that prefix is joined.
Length and position filters then prune the candidate locations, and the rest are verified by exact word comparison.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.arrays import (
    TokenizedWords,
    map_slices,
    build_list_array,
    build_struct_array,
)
from tasador.llm.corpus import (
    DOC_KEY,
    bound,
    indices,
    broadcast_if_small,
    materialize,
    text_or_empty,
)
from tasador.operators.joins import join_group_stats

# After lowercasing, every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The prefilter bitmap has 2**26 bits (8 MB) regardless of benchmark size. False positives are dropped by the join.
SIEVE_BITS = 26

_SHINGLES_SCHEMA = "n_words long, shingles array<struct<position: int, shingle: long>>"


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _extract_shingles(
    text: Column, widths: Sequence[int], predicate: Callable[..., np.ndarray]
) -> Column:
    """Return a text's word count and the shingles that satisfy ``predicate(width, word_counts, hashes)``."""

    def shingle_slice(texts: pa.Array) -> pa.Array:
        words = TokenizedWords.of(texts, SEPARATORS)
        start_chunks = []
        hash_chunks = []
        for width in widths:
            starts, hashes = words.shingles(width)
            mask = predicate(width, words.counts[words.rows[starts]], hashes)
            start_chunks.append(starts[mask])
            hash_chunks.append(hashes[mask])
        order = np.argsort(np.concatenate(start_chunks))
        starts = np.concatenate(start_chunks)[order]
        hashes = np.concatenate(hash_chunks)[order]
        row_idx = words.rows[starts]
        shingles = build_struct_array(
            position=(starts - words.first_of_row[row_idx]).astype(np.int32),
            shingle=hashes.view(np.int64),
        )
        return build_struct_array(
            n_words=words.counts,
            shingles=build_list_array(shingles, row_idx, len(texts)),
        )

    return F.arrow_udf(
        lambda texts: map_slices(texts, shingle_slice), _SHINGLES_SCHEMA
    )(text)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and distinct window, with the window as an array of words."""

    def sliding_windows(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(window_words))
        starts = indices(F.size(words) - size + 1)
        return F.transform(
            starts,
            lambda start: F.transform(
                indices(size), lambda offset: F.get(words, start + offset)
            ),
        )

    window = F.explode(bound(_extract_words(text_or_empty()), sliding_windows)).alias(
        "window"
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), window)
        .filter(F.size("window") > 0)
        .distinct()
    )


def _build_shingle_prefilter(
    benchmark_shingles: DataFrame,
) -> Callable[..., np.ndarray]:
    """Build a bitmap filter that accepts every benchmark shingle and drops most others before they are shuffled."""
    bitmap_cells = (
        benchmark_shingles.selectExpr(
            f"shiftrightunsigned(shingle, {64 - SIEVE_BITS}) AS bit"
        )
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (SIEVE_BITS - 6), np.int64)
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    bitmap_broadcast = benchmark_shingles.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        _width: int, _word_counts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        bit_idx = (hashes >> (64 - SIEVE_BITS)).view(np.int64)
        return (bitmap_broadcast.value[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1

    return might_contain


class _ContainmentRule:
    """A window is contained if at least a ``share`` fraction of its shingles match at the same relative offsets."""

    def __init__(self, shingle_words: int, share: float):
        self.shingle_words = shingle_words
        self.share = share

    def _count(self, window: Column) -> Column:
        return F.greatest(F.size(window) - self.shingle_words + 1, F.lit(1))

    def _needed(self, window: Column) -> Column:
        return F.ceil(F.round(self._count(window) * self.share, 9))

    def prefix_length(self, window: Column) -> Column:
        return self._count(window) - self._needed(window) + 1

    def holds(self, words: Column, start: Column, window: Column) -> Column:
        width = F.least(F.size(window), F.lit(self.shingle_words))

        def matches_at(offset: Column) -> Column:
            return F.forall(
                indices(width),
                lambda i: F.get(words, start + offset + i) == F.get(window, offset + i),
            )

        return F.size(
            F.filter(indices(self._count(window)), matches_at)
        ) >= self._needed(window)


def _find_candidates(
    postings: DataFrame, benchmark_shingles: DataFrame, rule: _ContainmentRule
) -> DataFrame:
    """Return each document's candidate positions, where a prefix shingle matches and the whole window fits."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    prefixes = (
        join_group_stats(benchmark_shingles, frequencies, ["shingle"])
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter(
            (F.col("rarity") <= rule.prefix_length(F.col("window")))
            & F.col("frequency").isNotNull()
        )
        .select("shingle", "offset", "window")
    )
    start = F.col("position") - F.col("offset")
    window_size = F.size("window")
    length_filter = F.col("n_words") >= window_size
    position_filter = start.between(0, F.col("n_words") - window_size)
    # Store the window as a single string, which is a third of the size of the array.
    candidate = F.struct(
        start.alias("start"), F.array_join("window", " ").alias("phrase")
    )
    return (
        postings.join(broadcast_if_small(prefixes), "shingle")
        .filter(length_filter & position_filter)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(candidate).alias("places"))
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rule: _ContainmentRule
) -> DataFrame:
    """Return one row per verified window occurrence. Only documents with candidates are tokenized here."""
    candidate_docs, candidates_col = corpus.join_doc_results(
        docs.select("doc_id", "text"), candidates, "inner"
    )

    def filter_matches(words: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            return bound(
                F.split(candidate["phrase"], " "),
                lambda window: rule.holds(words, candidate["start"], window),
            )

        return F.filter(candidates_col["places"], is_match)

    occurrences = F.inline(bound(_extract_words(text_or_empty()), filter_matches))
    matches_df = candidate_docs.select(
        *(candidates_col[key].alias(key) for key in DOC_KEY), occurrences
    )
    return matches_df.withColumn("end", F.col("start") + F.size(F.split("phrase", " ")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    hit_percent: float = 5,
) -> DataFrame:
    """Find occurrences of ``benchmark`` (``item_id``, ``text``) windows in every document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches where at
    least a ``containment`` fraction of its shingles appear at the same relative offsets; the default requires an
    exact match.

    Returns, for each input row: ``doc_id``, the ``DOC_KEY`` columns, ``n_words``, ``spans`` (matched word ranges),
    ``n_hit`` (number of words in those spans), ``item_ids`` (sorted as strings) and ``contaminated`` (true if at
    least one word, and at least ``hit_percent`` percent of all words, matched).

    Null and empty texts have no words, so such documents are clean and such items match nothing. Duplicate items
    count once, and an item with a null id still matches but is omitted from ``item_ids``. An empty benchmark leaves
    every document clean. Duplicate rows get identical results, texts are never truncated, and other columns are
    ignored.
    """
    if not (0 < containment <= 1 and window_words > 0 and shingle_words > 0):
        raise ValueError(
            "Containment must lie in (0, 1], and windows and shingles need at least one word."
        )
    rule = _ContainmentRule(shingle_words, containment)
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    short_sizes = (
        windows.select(F.size("window").alias("size"))
        .filter(F.col("size") < shingle_words)
        .distinct()
    )
    widths = [*(row["size"] for row in short_sizes.collect()), shingle_words]

    def has_expected_width(
        width: int, word_counts: np.ndarray, _hashes: np.ndarray
    ) -> np.ndarray:
        return np.minimum(word_counts, shingle_words) == width

    window_shingles = _extract_shingles(
        F.array_join("window", " "), widths, has_expected_width
    )["shingles"]
    benchmark_shingles = (
        windows.select("window").distinct().select("window", F.inline(window_shingles))
    )
    benchmark_shingles = materialize(
        benchmark_shingles.withColumnRenamed("position", "offset")
    )

    filtered_shingles = _extract_shingles(
        text_or_empty(), widths, _build_shingle_prefilter(benchmark_shingles)
    ).alias("sifted")
    shingled_docs = materialize(
        docs.select(corpus.doc_id(), *corpus.key_columns(), filtered_shingles).select(
            "doc_id", *DOC_KEY, "sifted.*"
        )
    )
    postings = shingled_docs.select(*DOC_KEY, "n_words", F.inline("shingles"))
    occurrences = materialize(
        _verify_candidates(
            docs, _find_candidates(postings, benchmark_shingles, rule), rule
        )
    )

    phrases = windows.select("item_id", F.array_join("window", " ").alias("phrase"))
    matched_items = (
        occurrences.join(phrases, "phrase")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    hits = corpus.merge_ranges_by_key(occurrences).join(matched_items, list(DOC_KEY))
    spans = corpus.zip_spans(*corpus.get_range_bounds(F.struct("starts", "ends")))
    n_hit = corpus.total_span_length(spans)
    return shingled_docs.join(broadcast_if_small(hits), list(DOC_KEY), "left").select(
        "doc_id",
        *DOC_KEY,
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, keeping all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select(*DOC_KEY)
        .distinct()
    )
    return corpus.join_doc_results(docs, contaminated_keys, "left_anti")[0]
