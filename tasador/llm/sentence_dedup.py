"""Substring deduplication using a sliding window of sentences (Raffel et al. 2020).

Each span of a few consecutive sentences is hashed and joined to the first occurrence of that hash in the corpus.
The sentences of all later occurrences are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tasador.llm import corpus
from tasador.llm.arrays import changes, get_bytes_and_offsets, iter_slice_bounds
from tasador.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, text_or_empty

# A sentence ends at a newline, or at ".", "!" or "?" (plus any closing quotes or brackets) followed by whitespace.
_SENTENCE_END_PATTERN = re.compile(rb"""([.!?\n](?:(?<=\n)\s*|["')\]]*\s+))""")
_PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")

_SPANS_SCHEMA = f"high long, low long, {DOC_KEY_SCHEMA}, start long, end long, whole boolean, copied boolean"
_BATCH_BYTES = 2**23


def split_sentences(text: bytes) -> list[bytes]:
    """Split text into sentences, keeping whitespace so they concatenate to the input. Blank text gives no sentences."""
    stripped = text.lstrip()
    parts = _SENTENCE_END_PATTERN.split(stripped)
    sentences = list(filter(None, map(bytes.__add__, parts[::2], [*parts[1::2], b""])))
    if sentences:
        sentences[0] = text[: len(text) - len(stripped)] + sentences[0]
    return sentences


def split_long_sentence(sentence: bytes, max_words: int) -> list[bytes]:
    """Split into chunks of at most ``max_words`` words, cutting after the first minimum-hash word of each window.

    Boundaries depend only on nearby words, so a passage is chunked the same way anywhere (Schleimer et al. 2003).
    """
    words = _PADDED_WORD_PATTERN.findall(sentence)
    hashes = np.fromiter(map(xxh3_64_intdigest, sentence.split()), np.uint64)
    min_offsets = sliding_window_view(hashes, min(max_words, len(words))).argmin(axis=1)
    boundaries = np.union1d(
        min_offsets + np.arange(len(min_offsets)) + 1, [0, len(words)]
    )
    return [b"".join(words[start:end]) for start, end in pairwise(boundaries.tolist())]


@dataclass(frozen=True)
class SpanRule:
    """Configuration for which sentence spans are compared.

    Any ``sentences`` consecutive sentences form a span, regardless of word count. Fewer sentences also form a span
    if they contain at least ``long_words`` words.

    Text with more than ``run_on_words`` words and no sentence boundary, such as a transcript or a keyword list,
    would otherwise match only in full. It is split into chunks of at most ``piece_words`` words, which count as
    sentences in additional spans. A chunk may be a single word, so these spans are extended to at least
    ``min_words`` words; otherwise common phrases would be removed from the middle of non-duplicate sentences.

    Set ``long_words`` or ``run_on_words`` to ``None`` to disable that extension. ``WHOLE_SENTENCE_RULE`` disables both.
    """

    sentences: int = 3
    min_words: int = 12
    long_words: int | None = 25
    run_on_words: int | None = 50
    piece_words: int = 8

    def split(self, text: bytes) -> list[bytes]:
        """Apply :func:`split_sentences`, then :func:`split_long_sentence` to sentences over ``run_on_words`` words."""
        return self.split_with_edges(text)[0]

    def split_with_edges(self, text: bytes) -> tuple[list[bytes], np.ndarray]:
        """Return the result of :meth:`split` and the indices of the whole-sentence boundaries in it."""
        word_limit = self.run_on_words
        chunks = []
        boundaries = [0]
        for sentence in split_sentences(text):
            if (
                word_limit
                and len(sentence) > 2 * word_limit
                and len(sentence.split(None, word_limit)) > word_limit
            ):
                chunks += split_long_sentence(sentence, self.piece_words)
            else:
                chunks.append(sentence)
            boundaries.append(len(chunks))
        return chunks, np.array(boundaries)

    def bounds(
        self, word_counts: list[int], boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end, given per-sentence word counts and sentence ``boundaries``."""
        word_offsets = np.cumsum([0, *word_counts])
        start = np.arange(len(word_counts))
        default_end = np.maximum(
            start + self.sentences,
            np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words),
        )
        whole_start = boundaries[: -self.sentences]
        whole_end = boundaries[self.sentences :]
        default_end[whole_start] = np.minimum(default_end[whole_start], whole_end)
        is_chunked = whole_end > default_end[whole_start]
        long_end = (
            np.searchsorted(word_offsets, word_offsets[:-1] + self.long_words)
            if self.long_words
            else default_end
        )
        starts = np.concatenate(
            [start, start[long_end < default_end], whole_start[is_chunked]]
        )
        ends = np.concatenate(
            [default_end, long_end[long_end < default_end], whole_end[is_chunked]]
        )
        return starts[ends <= len(word_counts)], ends[ends <= len(word_counts)]

    def is_whole(
        self, starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the spans of exactly ``sentences`` whole sentences, which rely on neither extension."""
        whole_end = np.zeros(boundaries[-1], np.int64)
        whole_end[boundaries[: -self.sentences]] = boundaries[self.sentences :]
        return whole_end[starts] == ends


WHOLE_SENTENCE_RULE = SpanRule(long_words=None, run_on_words=None)


def _extract_spans(docs: pa.RecordBatch, rule: SpanRule) -> dict[str, np.ndarray]:
    digests = []
    starts = []
    ends = []
    whole_flags = []
    for text in docs["text"].cast(pa.large_binary()).to_pylist():
        sentences, boundaries = rule.split_with_edges(text)
        words = [sentence.split() for sentence in sentences]
        normalized = list(map(b" ".join, words))
        start, end = rule.bounds(list(map(len, words)), boundaries)
        digests.append(
            b"".join(
                [
                    xxh3_128_digest(b" ".join(normalized[a:b]))
                    for a, b in zip(start.tolist(), end.tolist())
                ]
            )
        )
        starts.append(start)
        ends.append(end)
        whole_flags.append(rule.is_whole(start, end, boundaries))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
    key_columns = {
        key: np.repeat(docs[key].to_numpy(), list(map(len, starts))) for key in DOC_KEY
    }
    span_columns = {
        "start": np.concatenate(starts),
        "end": np.concatenate(ends),
        "whole": np.concatenate(whole_flags),
    }
    return {"high": high, "low": low, **key_columns, **span_columns}


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield every span with its 128-bit hash.

    A span that duplicates an earlier one in its batch is flagged as ``copied`` regardless of the rest of the corpus.
    Its hash is salted to avoid skew, so even the most frequent passage sends one row per batch to any given task.
    """
    for batch in batches:
        for slice_start, slice_end in iter_slice_bounds(
            get_bytes_and_offsets(batch["text"])[1], _BATCH_BYTES
        ):
            spans = _extract_spans(batch[slice_start:slice_end], rule)
            order = np.lexsort(
                [spans[name] for name in ("start", *reversed(DOC_KEY), "low", "high")]
            )
            is_first = changes(spans["high"][order], spans["low"][order])
            is_duplicate = ~is_first & changes(
                *(spans[name][order] for name in (*DOC_KEY, "start"))
            )
            spans["copied"] = np.zeros(len(order), bool)
            spans["copied"][order[is_duplicate]] = True
            spans["high"][order[is_duplicate]] ^= order[is_duplicate] + 1
            yield pa.record_batch(spans).take(np.sort(order[is_first | is_duplicate]))


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return spans that also occur earlier: ``DOC_KEY``, ``start`` and ``end`` sentence indices, and ``whole``."""
    hash_columns = ["high", "low"]
    location = F.struct(*DOC_KEY, "start", "end", "whole", "copied")
    # The aggregate and the join read the same columns, so Spark reuses one shuffle for both.
    spans = corpus.select_deterministic_batches(docs).mapInArrow(
        partial(_hash_spans, rule=rule), _SPANS_SCHEMA
    )
    spans = spans.filter("high IS NOT NULL AND low IS NOT NULL").repartition(
        *hash_columns
    )
    first_occurrences = (
        spans.groupBy(hash_columns)
        .agg(F.min(location).alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    # Both sides grow with the corpus, and only a sort-merge join can spill to disk.
    joined = spans.join(first_occurrences.hint("merge"), hash_columns, "left")
    return joined.filter(F.col("copied") | (location > F.col("first"))).select(
        *DOC_KEY, "start", "end", "whole"
    )


def _compute_removal_ranges(spans: DataFrame) -> DataFrame:
    """Merge spans into ``starts`` and ``ends`` per ``DOC_KEY``; ``n_whole`` counts the sentences in ``whole`` spans."""
    grouped = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end", "whole")).alias("spans")
    )
    whole_ranges = corpus.merge_range_array(
        F.filter("spans", lambda span: span["whole"])
    )
    n_whole = F.transform(
        whole_ranges,
        lambda ranges: corpus.total_span_length(
            corpus.zip_spans(ranges["starts"], ranges["ends"])
        ),
    )[0]
    return grouped.withColumn("n_whole", n_whole).select(
        *DOC_KEY, "n_whole", F.inline(corpus.merge_range_array(F.col("spans")))
    )


def _remove_sentence_ranges(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, rule: SpanRule
) -> pa.Array:
    def remove_ranges(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        sentences = rule.split(text)
        return b"".join(
            b"".join(sentences[keep_start:keep_end])
            for keep_start, keep_end in zip([0, *ends], [*starts, None])
        )

    rows = zip(texts.cast(pa.large_binary()), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [
            remove_ranges(text.as_py(), *bounds) if text.is_valid else None
            for text, *bounds in rows
        ],
        pa.binary(),
    )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences of every span that also occurs earlier, in a previous document or in the same one.

    Spans are compared after whitespace normalization, may overlap, and are matched against the original input.
    Returns, for each input row: ``doc_id``, ``spans`` (maximal removed ranges, as zero-based sentence indices),
    ``n_removed`` (sentences removed), ``n_extra`` (those removed only because of the rule's ``long_words`` or
    ``run_on_words``), ``n_chars_removed`` and the remaining ``text``.

    Null text becomes an empty string, text too short for a span is unchanged, and long text is never truncated.
    Rows with a null id are ordered last, duplicate rows get identical results, other columns are ignored, and
    empty input gives empty output.
    """
    rows, removal_ranges = corpus.join_doc_results(
        docs.select("doc_id", "text"),
        _compute_removal_ranges(find_repeated_spans(docs, rule)),
    )
    starts, ends = corpus.get_range_bounds(removal_ranges)
    spans = corpus.zip_spans(starts, ends)
    rewritten = F.arrow_udf(
        lambda *columns: _remove_sentence_ranges(*columns, rule), "binary"
    )(F.when(removal_ranges.isNotNull(), text_or_empty()), starts, ends)
    text = F.coalesce(rewritten.cast("string"), text_or_empty())
    return rows.select(
        corpus.doc_id(),
        spans.alias("spans"),
        corpus.total_span_length(spans).alias("n_removed"),
        (
            corpus.total_span_length(spans)
            - F.coalesce(removal_ranges["n_whole"], F.lit(0))
        ).alias("n_extra"),
        (F.length(text_or_empty()) - F.length(text))
        .cast("long")
        .alias("n_chars_removed"),
        text.alias("text"),
    )
