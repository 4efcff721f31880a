"""Test the corpus jobs CLI."""

import pytest

from voltape.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "column", "n_rows"),
    [
        ("formatted_conversations", "formatted", 100),
        ("document_fingerprints", "fingerprint", 1000),
    ],
)
def test_cli_writes_job_output(
    spark, corpus_dir, tmp_path, monkeypatch, job, column, n_rows
):
    monkeypatch.setattr("voltape.llm.__main__.build_session", lambda master: spark)
    main([job, "--data", str(corpus_dir), "--output", f"{tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").dropna(subset=column).count() == n_rows
    )
