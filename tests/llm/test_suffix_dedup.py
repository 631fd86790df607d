from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasador.llm import suffix_buckets, suffix_dedup
from tasador.llm.suffix_dedup import remove_repeated_bytes
from tasador.session import preferring
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_texts

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(
    st.text("ab\x00", min_size=1, max_size=30), st.integers(1, 4), st.integers(1, 40)
)
def test_refinement_sorts_suffixes_and_groups_them_by_equal_window(
    text, n_copies, length
):
    data = text.encode() * n_copies
    suffixes, buckets = suffix_buckets.find_tied_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1), length
    )
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    actual = [windows[start] for start in suffixes]
    assert actual == sorted(window for window in windows if windows.count(window) > 1)
    assert len(set(zip(actual, buckets))) == len(set(actual)) == len(set(buckets))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 20),
    st.integers(0, 9),
    st.integers(1, 50),
)
def test_segments_cover_each_window_once_and_equal_windows_share_a_minimizer(
    texts, width, extra_length, chunk_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_buckets, "CHUNK", chunk_size)
        segments = suffix_buckets.segment_by_minimizer(
            pa.array(texts, pa.string()), length := width + extra_length, width
        )
    positions, minimizers = [], {}
    for row, start, end, minimizer, is_periodic in zip(*segments):
        windows = {
            (row, offset): texts[row][offset : offset + length]
            for offset in range(start, end - length + 1)
        }
        assert all(
            minimizers.setdefault(window, minimizer) == minimizer
            for window in windows.values()
        )
        assert is_periodic or len(set(windows.values())) == len(windows)
        positions += windows
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_splitting_oversized_buckets_preserves_result(documents):
    rng = random.Random(1)

    def make_random_text(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    texts = {
        doc_id: make_random_text(20)
        + "the hot passage here" * (doc_id % 3 == 0)
        + make_random_text(20)
        for doc_id in range(300)
    }
    texts |= {
        300: "x" * 24,
        301: "y" * 25,
        302: "z" * 26,
        303: "x" * 24,
        304: texts[7][:30],
        305: texts[7][30:],
    }
    result_df = remove_repeated_bytes(
        documents(texts), length=25, bucket_bytes=100
    ).select("doc_id", "spans", "kept")
    expected = brute_force.deduplicate_substrings(texts, 25)
    assert [expected[doc_id][0] for doc_id in (301, 302, 303)] == [[], [(1, 26)], []]
    assert_rows_equal(
        result_df, [(doc_id, *values) for doc_id, values in expected.items()]
    )


def test_duplicates_across_batches_do_not_exceed_bucket_limit(
    spark, documents, monkeypatch
):
    original_sort_buckets = suffix_dedup._sort_buckets

    def sort_buckets_with_size_check(batches, length):
        batches, bucket_sizes = list(batches), Counter()
        for segment in (row for batch in batches for row in batch.to_pylist()):
            bucket_sizes[segment["anchor"]] += len(segment["bytes"])
        if max(bucket_sizes.values(), default=0) > 200:
            raise MemoryError("One anchor brought too much text to a task.")
        return original_sort_buckets(iter(batches), length)

    monkeypatch.setattr(suffix_dedup, "_sort_buckets", sort_buckets_with_size_check)
    passage = "one passage that every document has"
    texts = {
        doc_id: f"{doc_id:x}{passage}{doc_id**3:x}" if doc_id % 3 else passage
        for doc_id in range(90)
    }
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = remove_repeated_bytes(
            documents(texts), length=25, bucket_bytes=200
        ).select("doc_id", "spans", "kept")
    assert_rows_equal(
        result_df,
        [
            (doc_id, *values)
            for doc_id, values in brute_force.deduplicate_substrings(texts, 25).items()
        ],
    )


def test_edge_case_rows(odd):
    texts, rows = make_edge_case_texts()
    expected = brute_force.deduplicate_substrings(texts)
    result_df = remove_repeated_bytes(odd).select("doc_id", "spans", "kept", "n_bytes")
    assert_rows_equal(
        result_df,
        [
            (doc_id, *expected[text_id], len((texts[text_id] or "").encode()))
            for doc_id, text_id in rows
        ],
    )


def test_empty_input(documents):
    assert remove_repeated_bytes(documents({})).isEmpty()
