from __future__ import annotations

import random

import pytest

from tasador.llm import decontamination
from tasador.llm.decontamination import find_contamination
from tasador.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import PASSAGE, assert_rows_equal, make_edge_case_texts

COLUMNS = ("doc_id", "n_words", "spans", "n_hit", "item_ids", "contaminated")


@pytest.fixture
def benchmark(table):
    return lambda items: table("item_id long, text string", *items).selectExpr(
        "*", "1 AS window", "2 AS doc_id"
    )


def make_expected_row(
    n_words: int, hit_positions: set[int], item_ids: list[str]
) -> tuple:
    return (
        n_words,
        brute_force.contiguous_spans(hit_positions),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= n_words,
    )


def test_matches_brute_force_with_saturated_prefilter_and_no_broadcast(
    documents, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", 6)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(8)
    # The two long words differ only in the middle, which the word hash ignores, so their hashes collide.
    words = ["a", "B,", "É", "abcdefgh1ijklmnop", "abcdefgh2ijklmnop"]
    texts = {
        doc_id: " ".join(rng.choices(words, k=rng.randint(0, 60)))
        for doc_id in range(120)
    }
    items = [
        (item_id, "-".join(rng.choices(words, k=rng.randint(2, 9))).upper())
        for item_id in range(5, 25)
    ]
    expected = brute_force.contamination(texts, items, width=5)
    result_df = find_contamination(
        documents(texts), benchmark(items), window_words=5, shingle_words=3
    )
    assert_rows_equal(
        result_df.select(*COLUMNS),
        [(doc_id, *make_expected_row(*values)) for doc_id, values in expected.items()],
    )


def test_partial_containment_and_contamination_threshold(documents, benchmark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = {
        1: item.replace("one", "uno") + " filler" * 247,
        2: item.replace("thirteen", "trece") + " filler" * 248,
        3: item.replace("seven", "siete"),
        4: item.removeprefix("one "),
    }
    result_df = find_contamination(
        documents(texts), benchmark([(1, item)]), containment=0.8
    )
    expected = [(1, 13, True), (2, 13, False), (3, 0, False), (4, 0, False)]
    assert_rows_equal(result_df.select("doc_id", "n_hit", "contaminated"), expected)


def test_edge_case_rows_and_benchmark_items(odd, benchmark):
    texts, rows = make_edge_case_texts()
    items = [
        (10, PASSAGE),
        (10, PASSAGE),
        (9, PASSAGE[:300]),
        (3, "ONE!"),
        (None, "mit license"),
        (4, None),
        (5, "..."),
    ]
    expected = brute_force.contamination(texts, items)
    result_df = find_contamination(odd, benchmark(items)).select(*COLUMNS)
    assert_rows_equal(
        result_df,
        [(doc_id, *make_expected_row(*expected[text_id])) for doc_id, text_id in rows],
    )


def test_empty_benchmark(documents, benchmark):
    result_df = find_contamination(documents({1: "some words"}), benchmark([]))
    assert_rows_equal(result_df.select(*COLUMNS), [(1, 2, [], 0, [], False)])


def test_empty_input(documents, benchmark):
    assert find_contamination(documents({}), benchmark([(1, PASSAGE)])).isEmpty()
