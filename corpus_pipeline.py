"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and BPE encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. The first stage drops null, empty and blank texts, and the third removes duplicate rows.
IDs may be null, texts are never truncated, and empty input produces empty output. See ``tasador.llm.corpus`` for
details.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import bpe
from tasador.llm.corpus import limit_arrow_batch_size
from tasador.llm.decontamination import drop_contaminated
from tasador.llm.line_dedup import drop_repeated_lines
from tasador.llm.quality_classifier import train_quality_classifier
from tasador.llm.simhash import drop_near_duplicates
from tasador.operators.frames import repartition_small_scan
from tasador.publishing import ensure_same_settings, publish_once
from tasador.sources.tables import TableCatalog
from tasador.storage import fingerprint_files, scratch_folder


def _prepare_input(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(limit_arrow_batch_size(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels from the documents, then drop the documents it rejects."""
    docs = _prepare_input(docs)
    return train_quality_classifier(docs).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line spans, drop documents left empty, and update ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(_prepare_input(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (3-word SimHash shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(_prepare_input(docs), shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by n-grams from the ``benchmark`` table."""
    return drop_contaminated(
        _prepare_input(docs), TableCatalog(spark, sf_dir).read("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text."""
    tokens_df = bpe.round_trip(_prepare_input(docs), bpe.Vocabulary.load())
    return tokens_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet.

    If ``folder`` is given, stage outputs are persisted there and a rerun resumes after the last completed stage.
    Resuming raises an error if the document or benchmark files have changed.
    """
    catalog = TableCatalog(spark, sf_dir)
    folder = folder or scratch_folder(spark, "corpus")
    ensure_same_settings(
        spark,
        folder,
        {
            "input": fingerprint_files(
                spark, catalog.path("documents"), catalog.path("benchmark")
            )
        },
    )
    docs = catalog.read("documents")

    def write_stage(stage, input_df: DataFrame, path: str) -> None:
        stage(spark, input_df, sf_dir).write.parquet(path)

    for name, stage in STAGES:
        docs = spark.read.parquet(
            publish_once(spark, folder, name, partial(write_stage, stage, docs))
        )
    return docs
