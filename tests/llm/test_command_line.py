"""Tests for the corpus operator CLI."""

from trendloom.llm import __main__ as command_line


def test_writes_query_result_to_output_dir(spark, recorded_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document_quality", "--data", recorded_dir, "--output", f"{tmp_path}/scores"]
    )
    documents = spark.read.parquet(f"{recorded_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == documents.count()
