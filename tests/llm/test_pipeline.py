from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import PASSAGE, assert_rows_equal, generate_text


@pytest.fixture
def folder(table, tmp_path) -> str:
    table("item_id long, text string", (1, PASSAGE)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_edge_case_rows(spark, odd, table, folder):
    single_line_text = generate_text(20, 400).replace("\n", " ")
    injected_rows = [
        *(
            (
                30 + seed,
                " ".join(f"{word}$$$" for word in generate_text(seed, 9).split()),
            )
            for seed in range(4)
        ),
        (40, single_line_text),
        (41, single_line_text + " More."),
    ]
    docs_df = odd.filter("NOT doc_id <=> -7").unionByName(
        table("doc_id int, text string", *injected_rows), allowMissingColumns=True
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df.write.parquet(f"{folder}/documents.parquet")

    result_df = corpus_pipeline.run(spark, folder, f"{folder}/stages")
    expected_ids_by_stage = {
        "quality_classifier": [4, 5, 5, 6, 8, 9, 9, 40, 41, None, None, None],
        "line_dedup": [4, 5, 5, 8, 9, 9, 40, 41, None, None, None],
        "simhash_near_dedup": [4, 5, 8, 9, 9, 40, None, None],
        "benchmark_decontamination": [4, 8, 9, 9, 40, None, None],
    }
    for stage_name, expected_ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{folder}/stages/{stage_name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            stage_df.selectExpr("doc_id", "n_chars = length(text)"),
            [(doc_id, True) for doc_id in expected_ids],
        )
    assert stage_df.filter(F.contains("text", F.lit(PASSAGE))).isEmpty()
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_tokens = size(ids) AND n_tokens > 0"),
        [(doc_id, True) for doc_id in expected_ids],
    )
    assert result_df.filter("doc_id = 4").first().decoded == "one</w>"
    assert sorted(
        corpus_pipeline.run(spark, folder, f"{folder}/stages").inputFiles()
    ) == sorted(result_df.inputFiles())
    docs_df.limit(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    with pytest.raises(ValueError, match="other settings or data"):
        corpus_pipeline.run(spark, folder, f"{folder}/stages")


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, []),
        (corpus_pipeline.deduplicate_lines, [1, 2, 3, None]),
        (corpus_pipeline.deduplicate_documents, [1]),
        (corpus_pipeline.decontaminate, [1, 2, 3, None]),
        (corpus_pipeline.tokenize, [1, 2, 3, None]),
    ],
)
def test_stage_handles_input_without_words(spark, odd, folder, stage, kept):
    no_words_df = odd.filter("text IS NULL OR doc_id IN (2, 3)")
    assert_rows_equal(
        stage(spark, no_words_df, folder).select("doc_id"),
        [(doc_id,) for doc_id in kept],
    )


def test_empty_input(spark, documents, folder):
    documents({}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
