"""Task-side scoring of the queries and members in one partition of a nearest-neighbour search."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from trendloom.functions.scores import SCORE_DECIMALS

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Converts the `vector` column to a matrix with one row per vector.
Unpacker = Callable[[pa.ListArray], np.ndarray]

_SCALE = 10.0**SCORE_DECIMALS

# Scores are computed in blocks that fit in the CPU cache.
_BLOCK_SCORES = 2**17


def plain_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Unpack dense vectors stored as plain lists into a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class TopKScorer:
    """Finds each query's top `count` members by matrix multiplication, breaking ties by lowest member ID."""

    count: int
    by_direction: bool = False
    unpack: Unpacker = plain_vectors

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Return the vectors of a query or member table as a matrix. The table must not be empty."""
        return self.unpack(table["vector"].combine_chunks())

    def positions(self, queries: pa.Table, member_matrix: np.ndarray) -> np.ndarray:
        """Return each query's top-k row indices in `member_matrix`, without applying exclusions."""
        return self._best(
            self.matrix(queries),
            self._scaled(member_matrix),
            np.empty(0, int),
            np.empty(0, int),
        )

    def score(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Score every query against every member of one tile and return the top-k matches per query."""
        if not (len(queries) and len(members)):
            return _build_result_table(
                queries, members, np.empty(0, int), np.empty(0, int), np.empty(0)
            )
        members = members.sort_by("member")
        query_matrix = self.matrix(queries)
        member_matrix = self._scaled(self.matrix(members))
        return _build_result_table(
            queries,
            members,
            *self._pairs(
                query_matrix, member_matrix, *_exclusion_indices(queries, members)
            ),
        )

    def score_regions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score each query against the members in its `cells`. Input must be sorted by `tile` and `is_query`.

        Each tile's members are held in memory while its queries are streamed in batches.
        """
        for _, tile in groupby(_runs(batches), itemgetter(0)):
            members = None
            for is_query, chunks in groupby(tile, itemgetter(1)):
                if not is_query:
                    members = pa.concat_tables(table for *_, table in chunks).sort_by(
                        "member"
                    )
                    member_matrix = self._scaled(self.matrix(members))
                    members_by_cell = _group_by_cell(members)
                elif members is not None:
                    for *_, queries in chunks:
                        yield from self._score_cells(
                            queries, members, member_matrix, members_by_cell
                        ).to_batches()

    def _score_cells(
        self,
        queries: pa.Table,
        members: pa.Table,
        member_matrix: np.ndarray,
        members_by_cell: dict[int, np.ndarray],
    ) -> pa.Table:
        query_matrix, (excluded_rows, excluded_columns) = self.matrix(
            queries
        ), _exclusion_indices(queries, members)
        exclusions_by_cell = _group_by_cell(
            members.select(["cells"]).take(excluded_columns)
        )
        empty_idx = np.empty(0, int)
        candidates = [(empty_idx, empty_idx, np.empty(0))]
        for cell, query_idx in _group_by_cell(queries).items():
            if (member_idx := members_by_cell.get(cell)) is None:
                continue
            pair_idx = exclusions_by_cell.get(cell, empty_idx)
            pair_idx = pair_idx[np.isin(excluded_rows[pair_idx], query_idx)]
            excluded = np.searchsorted(
                query_idx, excluded_rows[pair_idx]
            ), np.searchsorted(member_idx, excluded_columns[pair_idx])
            rows, columns, similarity = self._pairs(
                query_matrix[query_idx], member_matrix[member_idx], *excluded
            )
            candidates.append((query_idx[rows], member_idx[columns], similarity))
        rows, columns, similarity = map(np.concatenate, zip(*candidates, strict=True))
        order = np.lexsort((columns, -np.rint(similarity * _SCALE), rows))
        top_k = order[_ranks_within_query(rows[order]) <= self.count]
        return _build_result_table(
            queries, members, rows[top_k], columns[top_k], similarity[top_k]
        )

    def _scaled(self, matrix: np.ndarray) -> np.ndarray:
        if not self.by_direction:
            return matrix
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
        )

    def _pairs(
        self, query_matrix: np.ndarray, member_matrix: np.ndarray, *excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        top_k = self._best(query_matrix, member_matrix, *excluded)
        rows, ranks = np.nonzero(top_k >= 0)
        columns = top_k[rows, ranks]
        return (
            rows,
            columns,
            np.einsum("ij,ij->i", query_matrix[rows], member_matrix[columns]),
        )

    def _best(
        self,
        query_matrix: np.ndarray,
        member_matrix: np.ndarray,
        excluded_rows: np.ndarray,
        excluded_columns: np.ndarray,
    ) -> np.ndarray:
        """Return each query's top-k member indices, skipping excluded pairs and padding with -1."""
        top_k = np.full((len(query_matrix), min(self.count, len(member_matrix))), -1)
        block_size = max(16, _BLOCK_SCORES // len(member_matrix))
        for start in range(0, len(query_matrix), block_size):
            scores = (
                query_matrix[start : start + block_size] * _SCALE
            ) @ member_matrix.T
            np.rint(scores, out=scores)
            block_exclusions = slice(
                *np.searchsorted(excluded_rows, [start, start + block_size])
            )
            scores[
                excluded_rows[block_exclusions] - start,
                excluded_columns[block_exclusions],
            ] = -np.inf
            block_rows = np.arange(len(scores))
            for rank in range(top_k.shape[1]):
                best_idx = scores.argmax(axis=1)
                top_k[start + block_rows, rank] = np.where(
                    scores[block_rows, best_idx] > -np.inf, best_idx, -1
                )
                scores[block_rows, best_idx] = -np.inf
        return top_k


def _exclusion_indices(
    queries: pa.Table, members: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    if "excluded" not in queries.column_names:
        return np.empty(0, int), np.empty(0, int)
    exclusions = queries["excluded"].combine_chunks()
    columns = pc.index_in(
        pc.list_flatten(exclusions), value_set=members["member"].combine_chunks()
    )
    return (
        pc.list_parent_indices(exclusions).filter(columns.is_valid()).to_numpy(),
        columns.drop_null().to_numpy(),
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """Split batches wherever `tile` or `is_query` changes, yielding both values with each chunk."""
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero((tiles[1:] != tiles[:-1]) | (is_query[1:] != is_query[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tiles[start], is_query[start], pa.table(batch[start:end])


def _group_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    """Map each cell to the sorted indices of the rows whose `cells` contain it."""
    cell_lists = table["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    order = np.argsort(cells, kind="stable")
    cell_ids, offsets = np.unique(cells[order], return_index=True)
    return dict(
        zip(
            cell_ids,
            np.split(pc.list_parent_indices(cell_lists).to_numpy()[order], offsets)[1:],
            strict=True,
        )
    )


def _ranks_within_query(rows: np.ndarray) -> np.ndarray:
    return (np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)).astype(np.int32)


def _build_result_table(
    queries: pa.Table,
    members: pa.Table,
    rows: np.ndarray,
    columns: np.ndarray,
    similarity: np.ndarray,
) -> pa.Table:
    ids = {
        "query": queries["query"].take(rows),
        "member": members["member"].take(columns),
    }
    return pa.table(
        {**ids, "similarity": similarity, "place": _ranks_within_query(rows)}
    )
