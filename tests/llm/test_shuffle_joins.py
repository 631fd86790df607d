"""Check that results are unchanged with shuffle joins, as used when a corpus is too large to broadcast any table."""

from __future__ import annotations

import pytest

from tasador.llm.line_dedup import remove_repeated_lines
from tasador.llm.sentence_dedup import remove_repeated_sentences
from tasador.llm.suffix_dedup import remove_repeated_bytes
from tasador.llm.warc import read_warc, write_warc
from tasador.operators import joins
from tasador.session import preferring
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, generate_text

# A third of the documents are exact duplicates; the rest end with one of a few shared lines.
LINES = [generate_text(seed, 5).replace("\n", " ") for seed in range(60)]
TEXTS = {
    doc_id: (
        f"{LINES[doc_id]}\n{LINES[doc_id % 4]}"
        if doc_id % 3
        else f"{LINES[0]}\n{LINES[1]}"
    )
    for doc_id in range(60)
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_repeated_lines(documents):
    result_df = remove_repeated_lines(documents(TEXTS))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(brute_force.deduplicate_lines(TEXTS).items()),
    )


def test_repeated_sentences(documents):
    result_df = remove_repeated_sentences(documents(TEXTS))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(brute_force.deduplicate_sentences(TEXTS).items()),
    )


def test_repeated_bytes(documents):
    result_df = remove_repeated_bytes(documents(TEXTS)).select(
        "doc_id", "spans", "kept"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *values)
            for doc_id, values in brute_force.deduplicate_substrings(TEXTS).items()
        ],
    )


def test_revisit_records(spark, documents, tmp_path):
    write_warc(
        documents(TEXTS).selectExpr("doc_id AS page_id", "NULL AS url", "text AS html"),
        f"{tmp_path}/pages",
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    result_df = read_warc(spark, f"{tmp_path}/pages").select(*columns)
    assert_rows_equal(
        result_df,
        [
            (page_id, *record)
            for page_id, record in brute_force.build_archive_records(TEXTS).items()
        ],
    )
