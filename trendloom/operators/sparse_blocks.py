"""Task-side operations on one block of a row-partitioned sparse matrix.

A block holds complete matrix rows and is stored as one record. Its `rows` and `columns` are dictionary-encoded,
so entries refer to them by index. The vectors to multiply by are passed as a table of `position` and `vector`.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(entries: pa.Table) -> pa.Table:
    """Pack a block's entries into one record, sorted by column for the best compression."""
    entries = entries.sort_by([("column", "ascending"), ("weight", "ascending")])
    rows, columns = (
        entries[key].combine_chunks().dictionary_encode() for key in ("row", "column")
    )
    arrays = {
        "rows": rows.dictionary,
        "columns": columns.dictionary,
        "row_at": rows.indices,
        "column_at": columns.indices,
        "weights": entries["weight"].combine_chunks(),
    }
    record = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"block": entries["block"][:1], **record})


def row_products(block: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return a `vector` per `row`: the weighted sum of its columns' vectors. Rows with none are omitted."""
    rows, columns, weights = _unpack_entries(block)
    sums = _sparse_matmul(
        rows, columns, weights, _column_vector_matrix(vectors, columns)
    )
    matched_rows = np.unique(rows[np.isin(columns, vectors["position"].to_numpy())])
    return pa.table(
        {"row": _values(block, "rows"), "vector": _to_list_array(sums)}
    ).take(matched_rows)


def round_trip(block: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return a `vector` per `column`: the weighted sum of the `row_products` of its rows in this block."""
    rows, columns, weights = _unpack_entries(block)
    sums = _sparse_matmul(
        columns,
        rows,
        weights,
        _sparse_matmul(rows, columns, weights, _column_vector_matrix(vectors, columns)),
    )
    return pa.table(
        {"column": _values(block, "columns"), "vector": _to_list_array(sums)}
    )


def _values(block: pa.Table, name: str) -> pa.Array:
    return block[name].combine_chunks().flatten()


def _unpack_entries(block: pa.Table) -> list[np.ndarray]:
    rows, columns, weights = (
        _values(block, name).to_numpy() for name in ("row_at", "column_at", "weights")
    )
    return [rows.astype(np.intp), columns.astype(np.intp), weights]


def _column_vector_matrix(vectors: pa.Table, columns: np.ndarray) -> np.ndarray:
    """Build a matrix of the block's column vectors, one row per dimension. Missing vectors are zero-filled."""
    input_vectors = (
        _values(vectors, "vector")
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )
    matrix = np.zeros((input_vectors.shape[1], columns.max() + 1))
    matrix[:, vectors["position"].to_numpy()] = input_vectors.T
    return matrix


def _sparse_matmul(
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    weights: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    # Process one dimension at a time to allocate a scalar per entry instead of a full vector.
    sums = np.zeros((len(matrix), target_idx.max() + 1))
    for dim_sums, dim_values in zip(sums, matrix, strict=True):
        dim_sums += np.bincount(target_idx, dim_values[source_idx] * weights)
    return sums


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        len(matrix) * np.arange(matrix.shape[1] + 1, dtype=np.int32), matrix.T.ravel()
    )
