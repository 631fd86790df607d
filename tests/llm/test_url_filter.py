"""Tests for URL filtering. All URLs are synthetic test data."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasador.llm import segmentation
from tasador.llm.queries import URL_RULES
from tasador.llm.url_filter import (
    ALLOW,
    BLOCK,
    parse_urls,
    match_longest_rule,
    join_matching_rules,
    extract_page_texts,
    train_url_classifier,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal

SCHEMA = "page_id int, url string"
SEED_WORDS = ("casino", "pills", "sex")
CLEAN_WORDS = ("garden", "river", "school", "library", "museum", "sussex")
SUSPICIOUS_WORDS = ("bonus", "cheap", "lucky")
TEXT = " ".join([*CLEAN_WORDS, *SUSPICIOUS_WORDS, "news", "the", "The", "münchen"] * 20)
TRAINING_URLS = [
    *(
        f"https://www.{prefix}{suffix}.test/news/1"
        for prefix, suffix in product(CLEAN_WORDS, CLEAN_WORDS)
    ),
    *(
        f"https://www.{prefix}{seed}{suffix}.test/1"
        for prefix, seed, suffix in product(
            SUSPICIOUS_WORDS, SEED_WORDS, SUSPICIOUS_WORDS
        )
    ),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "x://?a/b",
    "HTTP://WWW.Example.ORG/es/Á?x#y",
    "http://example.org",
    "http://example.org/",
    "http://myexample.org/es/",
    "http://a.example.org/en/12#/es/",
    "http://example.org/EN/1",
    "http://org/",
    "http://example.org:80/es/",
    "http://É.com/de/x\ny",
    "http://x.com/fr/?u=http://example.org/es/",
    "http://casino.com/fr/",
    "http://münchenmuseum.test/",
    "http://" + "riverqq" * 3_000 + ".test/" + "z" * 20_000,
]


def enumerate_segmentations(text: str) -> list[list[str]]:
    return [
        [text[:end], *rest]
        for end in range(1, len(text) + 1)
        for rest in enumerate_segmentations(text[end:])
    ] or [[]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("abc", max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.floats(0, 15)),
)
def test_viterbi_finds_minimum_cost_segmentation(text, costs):
    def compute_cost(words: list[str]) -> float:
        return sum(
            min(costs.get(word, math.inf), 9 + segmentation.LETTER_COST * len(word))
            for word in words
        )

    ranges = product(range(len(text) + 1), repeat=2)
    known_spans = [
        (start, end, costs[text[start:end]])
        for start, end in ranges
        if text[start:end] in costs
    ]
    actual = segmentation.viterbi_segment(text, known_spans, unknown_cost=9)
    assert "".join(actual) == text and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, enumerate_segmentations(text)))
    )


@pytest.fixture(scope="module")
def classifier(table):
    # A third of the rows are duplicates of one URL, which training counts only once.
    pages_df = table(SCHEMA, *enumerate(TRAINING_URLS + TRAINING_URLS[:1] * 30))
    return train_url_classifier(pages_df, table("text string", TEXT, None), SEED_WORDS)


def test_scores_match_naive_bayes_over_url_words(table, classifier):
    words_by_url = {
        url: re.findall(
            "|".join(
                [*CLEAN_WORDS, *SUSPICIOUS_WORDS, *SEED_WORDS, "www", "test", "news"]
            ),
            url,
        )
        for url in TRAINING_URLS
    }
    samples_by_class = [
        [
            words
            for words in words_by_url.values()
            if bool(set(words) & set(SEED_WORDS)) == is_blocked
        ]
        for is_blocked in (False, True)
    ]
    counts_by_class = [
        Counter(word for words in samples for word in words)
        for samples in samples_by_class
    ]
    smoothing = 0.1 / sum(counts.total() for counts in counts_by_class)

    def compute_log_odds(url: str) -> float:
        allow_score, block_score = (
            len(samples)
            * math.prod(
                counts[word] / counts.total() + smoothing for word in words_by_url[url]
            )
            for samples, counts in zip(samples_by_class, counts_by_class)
        )
        return math.log(block_score / allow_score)

    actual = (
        classifier.judge(table(SCHEMA, *enumerate(TRAINING_URLS)))
        .orderBy("page_id")
        .collect()
    )
    assert [math.log(row.score / (1 - row.score)) for row in actual] == pytest.approx(
        list(map(compute_log_odds, TRAINING_URLS))
    )


def test_classifies_unseen_hosts_by_segmented_words(table, classifier):
    expected = {
        "bestcasino": BLOCK,
        "luckybonus": BLOCK,
        "cheap-pills4u": BLOCK,
        "sussexnews": ALLOW,
        "therivermuseum": ALLOW,
        "qzxv": ALLOW,
    }
    result_df = classifier.judge(
        table(SCHEMA, *((1, f"http://{name}.test/") for name in expected))
    )
    assert {
        row.host.removesuffix(".test"): row.verdict for row in result_df.collect()
    } == expected


def test_edge_case_urls_get_longest_matching_rule_and_verdict(table, classifier):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (0, None),
        (None, EDGE_CASE_URLS[5]),
        (None, EDGE_CASE_URLS[5]),
    ]
    conflicting_columns = (
        "host",
        "path",
        "address",
        "rule",
        "verdict",
        "score",
        "word",
        "evidence",
    )
    pages_df = table(SCHEMA, *rows).selectExpr(
        "*", *(f"'extra' AS {name}" for name in conflicting_columns)
    )
    expected = []
    for page_id, url in rows:
        rule = brute_force.find_longest_matching_rule(
            *brute_force.address(url), URL_RULES
        )
        expected.append(
            (page_id, *brute_force.address(url), rule, URL_RULES.get(rule, ALLOW))
        )
    assert_rows_equal(classifier.judge(pages_df, URL_RULES).drop("score"), expected)


def test_breaks_rule_ties_by_host_length_and_validates_verdicts(table):
    rule_expr = match_longest_rule({"org/ab": ALLOW, "X.org/": BLOCK})
    assert parse_urls(table(SCHEMA, (1, "http://x.org/abc"))).select(rule_expr).first()[
        0
    ] == ("X.org/", BLOCK)
    with pytest.raises(ValueError, match="not deny"):
        match_longest_rule({"org/": "deny"})


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [([], []), (TRAINING_URLS[:1], [ALLOW]), (TRAINING_URLS[-1:], [BLOCK])],
)
def test_training_on_empty_or_single_class_input(table, urls, verdicts):
    pages_df = table(SCHEMA, *enumerate(urls)).selectExpr("*", "NULL AS html")
    assert [
        row.verdict
        for row in train_url_classifier(pages_df, extract_page_texts(pages_df))
        .judge(pages_df)
        .collect()
    ] == verdicts


def test_large_rules_table_matches_brute_force(spark, table, classifier):
    generated_rules_df = spark.range(20_000).selectExpr(
        "concat('video.test/watch/', id) AS rule", f"'{BLOCK}' AS verdict"
    )
    rules_df = table(
        "rule string, verdict string",
        *URL_RULES.items(),
        (None, ALLOW),
        ("com/de/", ALLOW),
    ).union(generated_rules_df)
    rules = URL_RULES | dict(generated_rules_df.collect())
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS[5:9],
        *(
            f"http://m.video.test/watch/{suffix}"
            for suffix in ("", "7", "19999x", "20000", "x1")
        ),
    ]
    actual = classifier.judge(table(SCHEMA, *enumerate(urls)), rules_df).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(urls)))
    for row in actual:
        rule = brute_force.find_longest_matching_rule(
            *brute_force.address(urls[row.page_id]), rules
        )
        assert (row.rule, row.verdict) == (
            rule,
            rules[rule] if rule else BLOCK if row.score > 0.5 else ALLOW,
        )


def test_accepts_empty_rules_table_and_rejects_invalid_verdicts(table):
    urls_df = parse_urls(table(SCHEMA, (1, "http://example.org/")))
    assert (
        join_matching_rules(urls_df, table("rule string, verdict string"))
        .first()
        .fitting
        is None
    )
    with pytest.raises(ValueError, match="verdict"):
        join_matching_rules(
            urls_df, table("rule string, verdict string", ("org/", None))
        )
