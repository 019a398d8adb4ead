"""Test sparse matrix products against dense equivalents and check their I/O volume."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.conftest import LARGE_INPUT_CONF
from tests.traffic import NO_BROADCAST_CONF, measure_io_bytes
from trendloom.operators.factorization import SparseMatrix
from trendloom.session import session_settings
from trendloom.sources.scratch import materialize

VECTOR_BYTES = 32 * 8


def random_matrix(num_rows: int, num_columns: int, density: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.random((num_rows, num_columns)) * (
        rng.random((num_rows, num_columns)) < density
    )


def to_sparse_entries(spark: SparkSession, dense: np.ndarray) -> DataFrame:
    rows, columns = np.nonzero(dense)
    entries = pd.DataFrame(
        {"row": rows, "column": columns, "weight": dense[rows, columns]}
    )
    return materialize(spark.createDataFrame(entries))


def test_block_multiplication_matches_dense_product(spark, as_if_large):
    dense = random_matrix(120, 40, 0.1)
    vectors = np.random.default_rng(4).normal(size=(20, 3))
    column_vectors = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "column long, vector array<double>"
    )
    actual = dict(
        SparseMatrix(to_sparse_entries(spark, dense), 3, short_rows=True)
        .project_rows(column_vectors)
        .collect()
    )

    assert sorted(actual) == np.flatnonzero(dense[:, :20].any(axis=1)).tolist()
    assert np.array(list(actual.values())) == pytest.approx(
        dense[list(actual), :20] @ vectors
    )


def test_column_basis_io_is_under_half_a_vector_per_entry_for_short_rows(
    spark, tmp_path
):
    entries = to_sparse_entries(spark, random_matrix(5000, 200, 0.03))
    with session_settings(spark, NO_BROADCAST_CONF):
        io_bytes = measure_io_bytes(
            spark, tmp_path, SparseMatrix(entries, 32, short_rows=True).column_basis
        )
    assert io_bytes < entries.count() * VECTOR_BYTES / 2


def test_factorization_io_is_under_half_a_vector_per_entry_for_unknown_row_lengths(
    spark, tmp_path
):
    entries = to_sparse_entries(spark, random_matrix(3000, 200, 0.06))
    matrix = SparseMatrix(entries, 32)
    with session_settings(spark, NO_BROADCAST_CONF):
        io_bytes = measure_io_bytes(
            spark, tmp_path, lambda: matrix.project_rows(matrix.column_basis())
        )
    assert io_bytes < entries.count() * VECTOR_BYTES / 2


def test_rows_exceeding_block_size_produce_same_factors(spark):
    dense = random_matrix(120, 60, 0.08)
    dense[:3] = np.random.default_rng(4).random((3, 60)) / 4

    def compute_factors() -> list[np.ndarray]:
        matrix = SparseMatrix(to_sparse_entries(spark, dense), 3)
        basis = matrix.column_basis(passes=2)
        factor_dfs = basis, matrix.project_rows(basis)
        return [
            np.array([row.vector for row in sorted(df.collect())]) for df in factor_dfs
        ]

    expected, _ = compute_factors()
    with session_settings(spark, LARGE_INPUT_CONF):
        column_factors, row_factors = compute_factors()
    assert column_factors @ column_factors.T == pytest.approx(
        expected @ expected.T, abs=1e-9
    )
    assert row_factors == pytest.approx(
        dense[dense.any(axis=1)] @ column_factors, abs=1e-9
    )
