"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trendloom.registry import Job, get_reference_sql, with_shared_definitions
from trendloom.schemas import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table found in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables and shared SQL definitions."""
    return strip_time_zones(
        connect(data_dir).sql(with_shared_definitions(query)).to_arrow_table()
    )


def run_reference_sql(job: Job, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB."""
    return connect(data_dir).sql(get_reference_sql(job)).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset of tuples, with timestamps as timezone-naive UTC."""
    return Counter(
        _to_tuples(
            strip_time_zones(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        )
    )


def count_shuffled_rows(executed_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(executed_df._jdf.queryExecution().executedPlan())


def strip_time_zones(table: pa.Table) -> pa.Table:
    """Cast all timestamp columns to timezone-naive UTC with microsecond precision."""
    columns = [
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = strip_time_zones(actual)
    expected = strip_time_zones(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sorted_rows(table: pa.Table) -> list[Sequence]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
