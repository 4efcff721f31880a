"""Test that invalid UTF-8 gives the same results as text sanitized with replacement characters."""

import pytest
from pyspark.sql.functions import col, concat, expr, lit, when

from corpus_pipeline import run
from tests.builders import collect_sorted_rows
from voltape.llm import jobs
from voltape.llm.corpus import read_corpus

# Synthetic corruption: a Latin-1 letter, two bytes never valid in UTF-8, and a truncated sequence.
INVALID_UTF8 = b" caf\xe9 \xff\xfe and \xe2\x82"
CORRUPTED_ROW_FILTER = "doc_id % 10 = 0 AND text IS NOT NULL"


@pytest.fixture(scope="module")
def folders(spark, corpus_dir, tmp_path_factory):
    """Write a corpus with invalid UTF-8 appended to every tenth text, and a sanitized copy."""
    docs, labels = (
        read_corpus(spark, str(corpus_dir), name) for name in ("documents", "labels")
    )
    data_dirs = [str(tmp_path_factory.mktemp(name)) for name in ("broken", "mended")]
    for data_dir, suffix in zip(
        data_dirs, (INVALID_UTF8, INVALID_UTF8.decode(errors="replace").encode())
    ):
        suffixed_text = concat(col("text").cast("binary"), lit(suffix)).cast("string")
        text = when(expr(CORRUPTED_ROW_FILTER), suffixed_text).otherwise(col("text"))
        docs.withColumn("text", text).write.parquet(f"{data_dir}/documents.parquet")
        labels.write.parquet(f"{data_dir}/labels.parquet")
    assert (
        not read_corpus(spark, data_dirs[0], "documents")
        .filter("!is_valid_utf8(text)")
        .isEmpty()
    )
    return data_dirs


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.license_findings])
def test_results_match_sanitized_text(spark, folders, job):
    actual, expected = (
        collect_sorted_rows(job(spark, data_dir)) for data_dir in folders
    )
    assert actual == expected


def test_language_model_trains_and_predicts_on_invalid_utf8(spark, folders):
    corrupted_df, sanitized_df = (
        read_corpus(spark, data_dir, "documents") for data_dir in folders
    )
    prediction = jobs.train_language_model(corrupted_df).verdict()
    assert collect_sorted_rows(
        corrupted_df.select("doc_id", prediction)
    ) == collect_sorted_rows(sanitized_df.select("doc_id", prediction))


def test_invalid_utf8_is_tokenized_but_fails_round_trip(spark, folders):
    corrupted_df, sanitized_df = (
        jobs.tokenized_documents(spark, data_dir) for data_dir in folders
    )
    invalid_docs = read_corpus(spark, folders[0], "documents").filter(
        CORRUPTED_ROW_FILTER
    )
    assert collect_sorted_rows(
        corrupted_df, "doc_id", "token_ids"
    ) == collect_sorted_rows(sanitized_df, "doc_id", "token_ids")
    assert collect_sorted_rows(
        corrupted_df.filter("NOT round_trip"), "doc_id"
    ) == collect_sorted_rows(invalid_docs, "doc_id")


def test_pipeline_keeps_high_quality_texts_with_a_few_invalid_bytes(spark, folders):
    assert (
        not run(spark, folders[0]).filter("NOT round_trip AND n_tokens > 0").isEmpty()
    )
