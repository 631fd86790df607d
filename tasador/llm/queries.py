"""Queries that run each corpus operator with its default settings on a full table in a data directory.

Results that would be corpus-sized and can be specified exactly are returned as digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import bpe, corpus
from tasador.llm.decontamination import find_contamination
from tasador.llm.divergence import audit_sources
from tasador.llm.licences import BASE_PHRASES, scan_licences
from tasador.llm.line_dedup import remove_repeated_lines
from tasador.llm.quality_classifier import train_quality_classifier
from tasador.llm.quality_rules import apply_quality_rules
from tasador.llm.sentence_dedup import remove_repeated_sentences
from tasador.llm.simhash import find_near_duplicates
from tasador.llm.suffix_dedup import remove_repeated_bytes
from tasador.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_page_texts,
    train_url_classifier,
)
from tasador.llm.warc import read_warc, write_warc
from tasador.operators.frames import repartition_small_scan
from tasador.sources.tables import TableCatalog
from tasador.storage import scratch_folder

# The rare-word join shuffles about 3x the corpus size; this many batches keeps each shuffle smaller than the corpus.
ENCODING_HASH_BATCHES = 3
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _read_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    return repartition_small_scan(TableCatalog(spark, sf_dir).read(table_name))


def _count(array: Column | str) -> Column:
    return F.size(array).cast("long")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 13-grams, and summarize the matched items."""
    return find_contamination(
        _read_table(spark, sf_dir), TableCatalog(spark, sf_dir).read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each document with a classifier trained on weak labels from the same corpus."""
    docs = _read_table(spark, sf_dir)
    return train_quality_classifier(docs).score(docs)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicates(_read_table(spark, sf_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of what remains."""
    return remove_repeated_bytes(_read_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        corpus.total_span_length(F.col("spans")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the four most common licences in each document, and return all its labels and restrictiveness score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licences(_read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _count(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_table(spark, sf_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record metadata."""
    warc_dir = f"{scratch_folder(spark, 'archives')}/pages"
    write_warc(_read_table(spark, sf_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document."""
    return remove_repeated_sentences(_read_table(spark, sf_dir))


def _digest_tokens(tokens: pa.RecordBatch) -> pa.RecordBatch:
    def sha256(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts],
            pa.string(),
        )

    joined_ids = pc.binary_join(tokens["ids"].cast(pa.list_(pa.string())), " ")
    return pa.record_batch(
        {
            "doc_id": tokens["doc_id"],
            "n_tokens": tokens["ids"].value_lengths().cast(pa.int64()),
            "ids_sha256": sha256(joined_ids),
            "decoded_sha256": sha256(tokens["decoded"]),
        }
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read_table(spark, sf_dir)
    vocabulary = bpe.Vocabulary.load()
    word_table = bpe.WordTable.of(docs, vocabulary)
    decode = bpe.decoder(spark, vocabulary)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def compute_digests(batch_df: DataFrame) -> DataFrame:
        return word_table.encode(
            batch_df, lambda batches: map(_digest_tokens, decode(batches)), schema
        )

    return (
        compute_digests(docs)
        if word_table.rare is None
        else corpus.run_in_hash_batches(docs, compute_digests, ENCODING_HASH_BATCHES)
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, what the line filters remove from it, and whether it is kept."""
    return (
        apply_quality_rules(_read_table(spark, sf_dir))
        .withColumn("faults", F.array_join("faults", ","))
        .drop("text")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on the crawl."""
    pages = _read_table(spark, sf_dir, "pages")
    return train_url_classifier(pages, extract_page_texts(pages)).judge(
        pages, URL_RULES
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vocabulary divergence between same-language sources and each one's ten most overrepresented terms."""
    return audit_sources(TableCatalog(spark, sf_dir).read("documents"))
