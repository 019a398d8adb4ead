"""Helpers for small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table
from trendloom.llm.queries import get_reference_sql

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()

TABLES = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": _INT, "toxic": _INT}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema(
        {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": _INT}
    ),
}

# Column names that the operators use for output and intermediate results.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "row",
    "member",
    "digest",
    "score",
    "spans",
    "count",
    "document",
    "host",
    "_computed",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "1234",
    "\x00",
    "▁ ▁x",
    "😀",
    "x" * 100_000,
    "İstanbul ǅ ß",
    "a.b " * 3,
]


def land(data_dir: Path, extra_columns: list[str] = (), **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty.

    Short rows are padded with nulls, and `extra_columns` are filled with placeholder values.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, schema)
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("junk", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text from synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgkmnpvz" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential `doc_id` values starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), _LONG),
        "text": pa.array(texts, _TEXT),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect values (one column) or tuples (multiple columns), ordered by the DataFrame's first column."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_brute_force_sql(query, data_dir: str) -> pa.Table:
    """Run a query's brute-force reference SQL in DuckDB."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(get_reference_sql(query.__name__)).to_arrow_table()


def assert_matches_brute_force(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that a query returns the same rows as its reference SQL."""
    assert_same_table(
        query(spark, data_dir).toArrow(), run_brute_force_sql(query, data_dir)
    )
