"""Tests for all queries on nulls, empty and very long texts, duplicate rows, column name conflicts and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    land,
    generate_text,
)
from trendloom.llm import queries
from trendloom.llm.licenses import with_licenses

QUERIES = {
    queries.document_licenses: "doc_id bigint, license string, coverage double",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.page_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.document_pieces: "doc_id bigint, n_pieces bigint, piece_ids array<int>",
    queries.document_personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.document_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
}

NULLABLE_COLUMNS = {"license", "rule", "mined_rule", "confidence"}

TEXTS = [*EDGE_CASE_TEXTS, generate_text("long", 400_000), generate_text("plain", 50)]
IDS = [*range(len(TEXTS)), len(TEXTS) - 1, len(TEXTS) - 1, None]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    texts = list(zip(IDS, TEXTS + TEXTS[-1:] * 3, strict=True))
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    vectors += [[1.0, 2.0]] * len(IDS)
    return land(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=[
            (doc_id, text, "en" if doc_id and doc_id % 2 == 0 else None)
            for doc_id, text in texts
        ],
        labels=[
            (doc_id, [None, 0, 1, 7][i % 4], [None, 0, 1][i % 3])
            for i, doc_id in enumerate(IDS)
        ],
        benchmark=[(1, None), (2, ""), (None, TEXTS[-1]), (3, "a b"), (3, "a b")],
        pages=[
            (page_id, text and f"http://{text[:100_000]}") for page_id, text in texts
        ],
        embeddings=[
            (vec_id, vectors[i], None if i == 7 else 1) for i, vec_id in enumerate(IDS)
        ],
    )


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Yield futures for each query's dtypes and rows. Queries run concurrently because one leaves most cores idle."""

    def run_query(query, data_dir: str) -> tuple[list, list[dict]]:
        result = query(spark, data_dir)
        return result.dtypes, result.toArrow().to_pylist()

    data_dirs = {"odd": odd_dir, "empty": land(tmp_path_factory.mktemp("empty"))}
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (query, name): pool.submit(run_query, query, path)
            for name, path in data_dirs.items()
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_one_valid_result_per_edge_case_row(results, query):
    dtypes, rows = results[query, "odd"].result()
    assert ", ".join(map(" ".join, dtypes)).startswith(QUERIES[query])

    rows_by_id = {
        row_id: [row for row in rows if row[dtypes[0][0]] == row_id] for row_id in IDS
    }
    assert [len(rows_by_id[row_id]) for row_id in IDS] == [
        IDS.count(row_id) for row_id in IDS
    ]
    for row_id, (row, *duplicates) in rows_by_id.items():
        assert all(
            duplicate == row or duplicate == pytest.approx(row)
            for duplicate in duplicates
        )
        assert (
            row_id is None
            or {name for name, value in row.items() if value is None}
            <= NULLABLE_COLUMNS
        )
        assert "held_out" not in row or 0 <= row["score"] <= 1


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(results, query):
    assert results[query, "empty"].result()[1] == []


def test_operator_overwrites_output_columns_and_preserves_others(spark):
    docs = documents(spark, ["All rights reserved"]).selectExpr(
        "*", "1 AS LICENSES", "2 AS _computed", "3 AS `a.b`"
    )
    (row,) = with_licenses(docs).collect()
    assert (row.licenses[0].license, row["_computed"], row["a.b"], len(row)) == (
        "All-Rights-Reserved",
        2,
        3,
        5,
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = spark.sql("SELECT concat(string(X'FF20'), 'All rights reserved') AS text")
    assert with_licenses(docs).select("licenses").first().licenses == [
        ("All-Rights-Reserved", 1.0, 2, 21)
    ]
