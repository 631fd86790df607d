from __future__ import annotations

import random
from itertools import pairwise
from os.path import commonprefix

from tasador.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    find_repeated_runs,
)
from tasador.llm.line_suffixes import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_texts


def test_suffix_array_and_lcp_match_naive_sort(table):
    rng = random.Random(3)
    shared = rng.choices([0, 1], k=25)
    sequences = [
        shared + [1, 0, 1],
        [2] + shared + [0],
        shared[:13] + [2] * 9,
        [1] * 11,
        [1] * 11,
        [5],
    ]
    positions, suffixes = [], {}
    for seq_id, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            positions.append(
                (100 * seq_id + offset, symbol, 100 * seq_id + len(sequence))
            )
            suffixes[100 * seq_id + offset] = sequence[offset:]
    adjacent_pairs = enumerate(pairwise([[], *sorted(suffixes.values())]), start=1)
    expected = [
        (rank, suffix, len(commonprefix([previous, suffix])))
        for rank, (previous, suffix) in adjacent_pairs
    ]
    actual = build_suffix_array(
        table("at long, symbol long, stop long", *positions)
    ).collect()
    assert (
        sorted((row.place, suffixes.pop(row.at), row.lcp) for row in actual) == expected
    )


def test_runs_extend_to_common_prefix_of_all_occurrences(documents):
    texts = {
        1: "a\nb\nc\nd\nend",
        2: "start\na\nb\n\nc\nd",
        3: "a\nb\nlong line",
        4: "long line\na",
    }
    runs_df = find_repeated_runs(documents(texts), min_lines=3, long_line=9).select(
        "doc_order", "start", "end", "copies"
    )
    assert_rows_equal(runs_df, [(2, 1, 5, 2), (2, 2, 5, 2), (4, 0, 1, 2)])


def test_removes_single_duplicate_line_regardless_of_length_or_frequency(documents):
    # The pages and their footer are synthetic test data.
    footer = "All rights reserved."
    texts = {
        1: f"One\n{footer}",
        2: f"Two\n\n{footer}\nx",
        3: "x\nMenu\nThree\nMenu",
        4: footer,
    }
    expected = [(1, texts[1]), (2, "Two\n\nx"), (3, "Menu\nThree")]
    assert_rows_equal(
        remove_repeated_lines(documents(texts)).select("doc_id", "text"),
        [*expected, (4, "")],
    )
    assert_rows_equal(drop_repeated_lines(documents(texts)), expected)


def test_matches_brute_force_on_skewed_lines(documents, capsys):
    rng = random.Random(4)
    lines = ["hot"] * 20 + ["", " ", "x" * 29, "y" * 30, *map(str, range(40))]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 4)))
        for doc_id in range(200)
    }
    result_df = remove_repeated_lines(documents(texts))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(brute_force.deduplicate_lines(texts).items()),
    )
    result_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow")
    )


def test_edge_case_rows(odd):
    texts, rows = make_edge_case_texts()
    expected = brute_force.deduplicate_lines(texts)
    assert_rows_equal(
        remove_repeated_lines(odd).select("doc_id", "text"),
        [(doc_id, expected[text_id]) for doc_id, text_id in rows],
    )


def test_empty_input(documents):
    assert remove_repeated_lines(documents({})).isEmpty()
