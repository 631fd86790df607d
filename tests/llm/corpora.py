"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tests.llm.brute_force import TextsById

CONFLICTING_COLUMN_NAMES = (
    "doc_order",
    "text_hash",
    "findings",
    "FINDINGS_",
    "start",
    "end",
    "score",
    "kept",
    "verdict",
    "remaining",
    "fingerprint",
    "ids",
    "word",
    "n_words",
    "count",
    "lot",
    "a.b",
)


def generate_text(seed: int, n_sentences: int) -> str:
    """Generate sentences of 3 to 14 random pseudo-words, with occasional line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choices(
                ["an", "ter", "mo", "li", "sé", "ku", "ra", "ding", "ñe", "so"],
                k=rng.randint(1, 4),
            )
        )

    sentences = (
        " ".join(generate_word() for _ in range(rng.randint(3, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


PASSAGE = generate_text(100, 9)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and duplicate texts; null and duplicate IDs; and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\x0b\n"),
        (4, "One"),
        *[(5, f"{generate_text(5, 6)}\n{PASSAGE}")] * 2,
        (6, f"{generate_text(5, 6)}\n{PASSAGE}"),
        (-7, "ÉCOLE ΣΑΣ İ é 🙂\x00\x1c it's <|endoftext|> 12 MIT License, CC-BY"),
        (8, f"{generate_text(8, 12_000)}\n{PASSAGE}\n{generate_text(9, 3)}"),
        (9, f"{generate_text(10, 8)}\n\n{generate_text(11, 8)}"),
        (9, f"{generate_text(12, 8)}\n\n{generate_text(11, 8)}"),
        *[(None, generate_text(13, 8))] * 2,
        (None, f"{generate_text(10, 8)}\n{generate_text(14, 4)}"),
        (None, None),
    ]


def make_edge_case_texts() -> tuple[TextsById, list[tuple[int | None, int]]]:
    """Return the distinct edge-case texts keyed by their index in corpus order, and an (ID, index) pair for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63,
        )

    sorted_rows = sorted(set(make_edge_case_rows()), key=sort_key)
    texts = {index: text for index, (_, text) in enumerate(sorted_rows)}
    return texts, [(row[0], sorted_rows.index(row)) for row in make_edge_case_rows()]


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing arrays and structs as tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    actual_counts = Counter(to_hashable(actual_df.collect()))
    expected_counts = Counter(to_hashable(expected))
    extra, missing = (
        repr(list(rows))[:500]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected rows {extra}, missing rows {missing}"
