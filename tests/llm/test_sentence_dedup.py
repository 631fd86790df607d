from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tasador.llm.sentence_dedup import (
    WHOLE_SENTENCE_RULE,
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_texts, generate_text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text('aé.!") \n\t', max_size=20))
def test_splits_losslessly_on_punctuation_and_newlines(text):
    actual = [sentence.decode() for sentence in split_sentences(text.encode())]
    assert actual == brute_force.sentences(text)
    assert "".join(actual) == (text if text.strip() else "")


def test_removes_later_duplicate_spans_but_keeps_two_short_sentences(documents):
    three_sentences = "The first one is here. So is the second. And then the third."
    long_sentence = "word " * 24 + "end."
    texts = {
        1: f"{three_sentences} Yes. No. Well. {long_sentence}",
        2: f"New start. {three_sentences.replace('. ', '.  ')} New end.",
        3: "Yes. No. Well. The first one is here. So is the second.",
        4: f"Before. {long_sentence} After.",
    }
    result_df = remove_repeated_sentences(documents(texts)).select(
        "doc_id", "spans", "n_removed", "text"
    )
    expected = [(1, [], 0, texts[1]), (2, [(1, 4)], 3, "New start. New end.")]
    expected += [
        (3, [(0, 3)], 3, "The first one is here. So is the second."),
        (4, [(1, 2)], 1, "Before. After."),
    ]
    assert_rows_equal(result_df, expected)


def test_removes_three_sentence_span_regardless_of_length_or_position(documents):
    span = "Yes. No. Well."
    texts = {
        1: f"First. {span}",
        2: f"{span} After.",
        3: f"Left. {span} Right.",
        4: f"Before. {span}",
        5: span,
    }
    result_df = remove_repeated_sentences(documents(texts)).select("doc_id", "text")
    assert_rows_equal(
        result_df,
        [(1, texts[1]), (2, "After."), (3, "Left. Right."), (4, "Before. "), (5, "")],
    )


def test_removes_entire_three_sentence_span_containing_run_on_sentence(documents):
    spans = [
        f"Yes. {' '.join(f'w{span_id}_{i}' for i in range(60))}. No."
        for span_id in range(20)
    ]
    texts = {
        doc_id: f"Start {doc_id}. {spans[doc_id // 2]} End {doc_id}."
        for doc_id in range(40)
    }
    result_df = remove_repeated_sentences(documents(texts)).select("doc_id", "text")
    assert_rows_equal(
        result_df,
        [
            (doc_id, f"Start {doc_id}. End {doc_id}." if doc_id % 2 else text)
            for doc_id, text in texts.items()
        ],
    )


def test_ignores_short_overlap_between_run_on_sentences(documents):
    texts = {1: "one two out of the three four", 2: "five six out of the seven eight"}
    result_df = remove_repeated_sentences(
        documents(texts), SpanRule(run_on_words=3, piece_words=1)
    )
    assert_rows_equal(result_df.select("doc_id", "text"), list(texts.items()))


def test_detects_duplicate_passages_over_fifty_words_in_unpunctuated_text(documents):
    def make_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}_{i}" for i in range(count))

    texts = {
        doc_id: " ".join(
            [
                make_words(f"a{doc_id}", doc_id % 11),
                make_words(f"p{doc_id // 2}", 51),
                make_words(f"z{doc_id}", 9),
            ]
        )
        for doc_id in range(400)
    }
    actual = remove_repeated_sentences(documents(texts)).collect()
    assert len(actual) == len(texts)
    for row in actual:
        removed_words = set(texts[row.doc_id].split()) - set(row.text.split())
        assert all(word.startswith("p") for word in removed_words)
        assert len(removed_words) >= 20 if row.doc_id % 2 else not removed_words


def test_splits_only_sentences_over_word_limit():
    rule = SpanRule(run_on_words=3, piece_words=1)
    assert rule.split(b" a b c. a b c d") == [b" a b c. ", b"a ", b"b ", b"c ", b"d"]


def test_matches_brute_force_on_skewed_spans(documents):
    rng = random.Random(5)
    sentences = ["Hot one."] * 12 + [
        "A.",
        "B!\n",
        "Five words are long enough.",
        *(f"Number {n}?" for n in range(12)),
    ]
    texts = {
        doc_id: " ".join(rng.choices(sentences, k=rng.randint(0, 9)))
        for doc_id in range(300)
    }
    result_df = remove_repeated_sentences(
        documents(texts), SpanRule(sentences=2, min_words=4, long_words=5)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(brute_force.deduplicate_sentences(texts, 2, 4, 5).items()),
    )


def test_edge_case_rows(odd):
    texts, rows = make_edge_case_texts()
    deduplicated = brute_force.deduplicate_sentences(texts)
    expected = [
        (
            doc_id,
            deduplicated[text_id],
            len(texts[text_id] or "") - len(deduplicated[text_id]),
        )
        for doc_id, text_id in rows
    ]
    assert_rows_equal(
        remove_repeated_sentences(odd).select("doc_id", "text", "n_chars_removed"),
        expected,
    )


def test_empty_input(documents):
    assert remove_repeated_sentences(documents({})).isEmpty()


def test_whole_sentence_rule_removes_only_three_sentence_spans(documents):
    long_sentence, run_on = (
        " ".join(generate_text(seed, 30).replace(".", "").split()[:n_words])
        for seed, n_words in ((1, 30), (2, 90))
    )
    texts = {
        1: f"A. B. C. {long_sentence}. {run_on} one.",
        2: f"{long_sentence}. A. B. C. Then {run_on} two.",
    }
    result_df = remove_repeated_sentences(documents(texts), WHOLE_SENTENCE_RULE)
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(1, texts[1]), (2, texts[2].replace("A. B. C. ", ""))],
    )


def test_counts_length_rule_removals_separately(documents):
    long_sentence = "word " * 24 + "end."
    run_on = " ".join(f"w{i}" for i in range(90))
    texts = {
        1: f"A. B. C. D. {long_sentence} E. {run_on} one.",
        2: f"{long_sentence} F. A. B. C.",
        3: f"D. {long_sentence} E.",
        4: None,
    }
    texts[5] = f"Then {run_on} two."
    actual = {
        row.doc_id: (row.n_removed, row.n_extra)
        for row in remove_repeated_sentences(documents(texts)).collect()
    }
    n_removed, n_extra = actual.pop(5)
    assert n_removed == n_extra > 0
    assert actual == {1: (0, 0), 2: (4, 1), 3: (3, 0), 4: (0, 0)}
