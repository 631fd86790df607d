from __future__ import annotations

import random

import pytest

from tasador.llm import divergence
from tasador.llm.divergence import audit_sources
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_rows, generate_text

SCHEMA = "text string, lang string, source string"


def make_mixed_corpus() -> list[tuple]:
    """Build a corpus where a third of the rows share one text across sources and languages.

    Some groups contain no terms.
    """
    rng = random.Random(5)
    texts = [
        generate_text(0, 2) if i % 3 == 0 else generate_text(rng.randrange(60), 2)
        for i in range(300)
    ]
    rows = [
        (text, rng.choice(["en", "es", "", None]), rng.choice([*"aaabcde", "", None]))
        for text in texts
    ]
    tied_rows = [("Ünï ÜNÏ \uff21 🙂 Z z y", "tied", "one")] * 10 + [
        ("w", "tied", source) for source in "🙂\uff21"
    ] * 5
    return [
        *rows,
        *tied_rows,
        (None, "en", "mute"),
        ("rare", "tiny", "a"),
        ("12 ?", "tiny", "b"),
        ("x", "alone", "a"),
    ]


@pytest.mark.parametrize("tile_sources", [2, 256])
def test_sparse_sums_match_dense_brute_force(table, tile_sources):
    rows = make_mixed_corpus()
    assert_rows_equal(
        audit_sources(table(SCHEMA, *rows), tile_sources=tile_sources),
        brute_force.compute_divergences(rows),
    )


def test_edge_case_rows(odd):
    conflicting_columns = (
        f"'extra' AS `{name}`"
        for name in ("term", "group", "digest", "copies", "value", "rank")
    )
    docs_df = odd.selectExpr(
        "*", "NULL AS lang", "doc_id % 3 AS source", *conflicting_columns
    )
    rows = [
        (
            text,
            None,
            None if doc_id is None else str(doc_id % 3 if doc_id > 0 else doc_id % -3),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        audit_sources(docs_df, min_documents=2),
        brute_force.compute_divergences(rows, min_documents=2),
    )


def test_probabilities_stay_exact_for_trillions_of_terms(table):
    count, total = 4 * 10**12 + 1, 10**14 + 3
    counts_df = table("count long, total long, n_terms long", (count, total, 10**9))
    actual = counts_df.selectExpr(
        divergence._smoothed_probability_sql("count", "total", smoothing=2)
    ).first()[0]
    assert actual == 1 + 10**9 * (count + 2) // (total + 2 * 10**9)


def test_empty_input(table):
    result_df = audit_sources(table(SCHEMA))
    assert result_df.isEmpty() and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]
