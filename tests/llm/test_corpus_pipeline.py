"""Tests for the corpus pipeline stages on handcrafted examples and edge cases. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.comparison import to_multiset
from tests.llm.corpus import CONFLICTING_COLUMNS, land, generate_text
from trendloom.llm.pieces import load_piece_model, with_decoded
from trendloom.sources.scratch import materialize

BENCHMARK_ITEM = generate_text("item", 40)
PII_TEXT = (
    f"{generate_text('private', 50)} jo.doe@example.com {generate_text('more', 50)}"
)

TEXTS = {
    1: f"{generate_text('shared', 300)} you worthless idoit",
    2: generate_text("shared", 300),
    3: f"{generate_text('shared', 300)} and a little more",
    4: generate_text("shared", 300).upper(),
    5: f"{generate_text('leaky', 100)} {BENCHMARK_ITEM}",
    6: f"{generate_text('long', 200_000)} {BENCHMARK_ITEM}",
    7: PII_TEXT,
    8: f'{generate_text("quoting", 50)} the word "idiot" was removed',
    9: None,
    10: "",
    11: None,
    None: generate_text("unnamed", 30),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    duplicates = [rows[1], rows[1], rows[4], (None, TEXTS[2])]
    return land(
        tmp_path_factory.mktemp("corpus"),
        CONFLICTING_COLUMNS,
        documents=rows + duplicates,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_affects_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs, affected_counts = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, corpus_dir))
        assert output.dtypes == docs.dtypes
        affected_counts.append(
            {
                row[0]: count
                for row, count in (to_multiset(docs) - to_multiset(output)).items()
            }
        )
        docs = output
    assert affected_counts == [
        {1: 1},
        {2: 2, 3: 1, 4: 1, 5: 1, None: 1},
        {5: 1},
        {7: 1},
    ]
    masked = PII_TEXT.replace("jo.doe@example.com", "[EMAIL]")
    assert docs.filter("doc_id = 7").select("text", "n_chars").collect() == [
        (masked, len(masked))
    ]


def test_output_token_ids_decode_to_retained_texts(spark, corpus_dir):
    decoded = with_decoded(
        corpus_pipeline.run(spark, corpus_dir), load_piece_model(spark)
    )
    expected = {doc_id: TEXTS[doc_id] or "" for doc_id in (2, 6, 8, 9, 10, 11, None)}
    expected[7] = PII_TEXT.replace("jo.doe@example.com", "[EMAIL]")
    assert to_multiset(decoded.select("doc_id", "decoded")) == dict.fromkeys(
        expected.items(), 1
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, land(tmp_path)).collect() == []
