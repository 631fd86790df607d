"""Check each query on the sample tables against a brute-force reference, its SQL statement or annotator labels."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tasador.llm import bpe, queries, statements
from tasador.llm.licences import PHRASES, RESTRICTION_SCORES
from tasador.llm.quality_rules import BOILERPLATE_PHRASES
from tests.compare import assert_same_table, open_tables
from tests.llm import brute_force
from tests.llm.brute_force import sha256

QUERIES = (
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.licence_notices,
    queries.archived_pages,
    queries.deduplicated_sentences,
    queries.token_digests,
    queries.rule_verdicts,
    queries.url_verdicts,
    queries.source_divergence,
)


@pytest.fixture(scope="module")
def result(spark, medium, pool):
    futures = {
        query: pool.submit(
            lambda query_fn: query_fn(spark, medium.folder).toArrow(), query
        )
        for query in QUERIES
    }
    return lambda query: futures[query].result()


def index_by_id(table, *columns: str) -> dict:
    ids, *values = (
        column.to_pylist()
        for column in table.select([0, *columns] if columns else table.column_names)
    )
    assert len(set(ids)) == len(ids)
    return dict(zip(ids, values[0] if len(values) == 1 else zip(*values)))


@pytest.fixture(scope="module")
def texts(medium) -> brute_force.TextsById:
    return index_by_id(pq.read_table(medium.path("documents")), "text")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.CONTAMINATION_SQL),
        (queries.licence_notices, statements.BASE_LICENCE_NOTICES_SQL),
        (queries.rule_verdicts, statements.TEXT_STATS_SQL),
    ],
    ids=["contamination", "licences", "rules"],
)
def test_query_matches_sql_statement(result, medium, query, statement):
    expected = open_tables(medium.folder).sql(statement).to_arrow_table()
    assert_same_table(result(query).select(range(expected.num_columns)), expected)


def test_benchmark_contamination(result, medium, texts):
    items = zip(
        *pq.read_table(medium.path("benchmark"), columns=["item_id", "text"])
        .to_pydict()
        .values()
    )
    hits = brute_force.contamination(texts, list(items)).items()
    expected = {
        doc_id: (n_words, len(positions), sha256(",".join(item_ids)))
        for doc_id, (n_words, positions, item_ids) in hits
    }
    assert (
        index_by_id(
            result(queries.benchmark_contamination), "n_words", "n_hit", "items_sha256"
        )
        == expected
    )


def test_licence_labels_and_scores(result, texts):
    expected = {}
    for doc_id, text in texts.items():
        labels = sorted({label for _, label in brute_force.notices(text, PHRASES)})
        scored_labels = [label for label in labels if label != "proprietary"] or labels
        expected[doc_id] = (
            ",".join(labels),
            max(map(RESTRICTION_SCORES.get, scored_labels), default=0.0),
        )
    actual = index_by_id(result(queries.licence_notices), "labels", "score")
    untagged_ids = [
        doc_id for doc_id, text in texts.items() if "spdx" not in text.lower()
    ]
    assert list(map(actual.get, untagged_ids)) == list(map(expected.get, untagged_ids))


def test_rule_verdicts(result, texts):
    expected = {
        doc_id: brute_force.apply_line_rules(text, BOILERPLATE_PHRASES)[:2]
        for doc_id, text in texts.items()
    }
    assert (
        index_by_id(result(queries.rule_verdicts), "kept", "n_lines_removed")
        == expected
    )


def test_simhash_groups(result, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert index_by_id(result(queries.simhash_groups)) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }


def test_repeated_bytes(result, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    deduplicated = brute_force.deduplicate_substrings(texts).items()
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256(retained),
        )
        for doc_id, (spans, retained) in deduplicated
    }
    assert index_by_id(result(queries.repeated_bytes)) == expected


def test_deduplicated_lines_and_sentences(result, texts):
    assert index_by_id(
        result(queries.deduplicated_lines), "text"
    ) == brute_force.deduplicate_lines(texts)
    assert index_by_id(
        result(queries.deduplicated_sentences), "text"
    ) == brute_force.deduplicate_sentences(texts)


def test_archived_pages(result, medium):
    pages = index_by_id(pq.read_table(medium.path("pages")), "html")
    assert index_by_id(
        result(queries.archived_pages)
    ) == brute_force.build_archive_records(pages)


def test_token_digests(result, texts):
    tokenizer = bpe.Vocabulary.load().tokenizer()
    expected = {}
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[doc_id] = (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(decoded),
        )
    assert index_by_id(result(queries.token_digests)) == expected


@pytest.mark.parametrize(
    ("query", "good_kept"),
    [(queries.quality_scores, 0.99), (queries.rule_verdicts, 0.94)],
)
def test_verdicts_agree_with_held_out_labels(result, medium, query, good_kept):
    predictions = index_by_id(result(query), "kept")
    labels = index_by_id(pq.read_table(medium.path("labels")), "quality")
    confusion_matrix = Counter(
        (label, predictions[doc_id]) for doc_id, label in labels.items()
    )
    totals = Counter(labels.values())
    assert (
        confusion_matrix[1, True] >= good_kept * totals[1]
        and confusion_matrix[0, False] >= 0.95 * totals[0]
    )


def test_url_verdicts(result, medium):
    # In the sample pages, a hyphen in the host identifies the gambling, pill, adult and spam sites.
    expected = {}
    for page_id, url in index_by_id(pq.read_table(medium.path("pages")), "url").items():
        host, path = brute_force.address(url)
        rule = brute_force.find_longest_matching_rule(host, path, queries.URL_RULES)
        expected[page_id] = (
            host,
            path,
            rule,
            queries.URL_RULES.get(rule, "block" if "-" in host else "allow"),
        )
    assert (
        index_by_id(result(queries.url_verdicts), "host", "path", "rule", "verdict")
        == expected
    )


def test_source_divergence(result, medium):
    rows = zip(
        *pq.read_table(medium.path("documents"), columns=["text", "lang", "source"])
        .to_pydict()
        .values()
    )
    actual = zip(*result(queries.source_divergence).to_pydict().values())
    assert sorted(actual) == sorted(brute_force.compute_divergences(list(rows)))
