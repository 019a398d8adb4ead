"""Map-side operations on each title's words, using a broadcast vocabulary table.

Joining to the vocabulary requires exploding to one row per word, then a shuffle and a sort to regroup by
title. These expressions operate on each title's word array and avoid both. Callers fall back to the join
when the table is too large to broadcast.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.scores import SCORE_DECIMALS
from trendloom.operators.joins import fits_broadcast
from trendloom.sources.scratch import Staged

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKED_WORDS_TYPE = "array<struct<keyword: string, score: double, place: int>>"


def top_words_by_weight(words: Column, weights: Staged, count: int) -> Column:
    """Return the top `count` in-vocabulary words, ranked by term frequency times `weight`."""
    return _map_titles(
        words, weights, partial(_top_by_weight, count=count), RANKED_WORDS_TYPE
    )


def top_words_by_similarity(words: Column, embeddings: Staged, count: int) -> Column:
    """Return the top `count` in-vocabulary words by cosine similarity of `embedding` to `unit_mean_embedding`."""
    return _map_titles(
        words, embeddings, partial(_top_by_similarity, count=count), RANKED_WORDS_TYPE
    )


def top_voted_label(words: Column, word_votes: Staged) -> Column:
    """Sum the `votes` of the distinct in-vocabulary words and return the top `label`, or the lowest one on a tie."""
    return _map_titles(words, word_votes, _top_voted_labels, "string")


def unit_mean_embedding(words: Column, embeddings: Staged) -> Column:
    """Return the L2-normalized mean `embedding` of the distinct in-vocabulary words; null if undefined or zero."""
    return _map_titles(words, embeddings, _unit_vector_lists, "array<double>")


def packed_mean_embedding(
    words: Column, embeddings: Staged
) -> tuple[Column, Callable[[pa.ListArray], np.ndarray]]:
    """Return a compact encoding of `unit_mean_embedding` and a task-side function that unpacks it into a matrix.

    Each title is encoded as the vocabulary indices of its distinct in-vocabulary words.
    """
    broadcast_table = _broadcast_table(embeddings)
    cache = []

    def unpack(index_lists: pa.ListArray) -> np.ndarray:
        if not cache:
            cache.append(_WordTable(broadcast_table.value).axes)
        title_idx = pc.list_parent_indices(index_lists).to_numpy()
        word_idx = index_lists.flatten().to_numpy()
        return np.ascontiguousarray(
            _title_unit_vectors(title_idx, word_idx, len(index_lists), cache[0]).T
        )

    return _map_titles(words, embeddings, _word_index_lists, "array<int>"), unpack


def word_codes(words: Column, codes: Staged) -> Column:
    """Return the `code` of each distinct in-vocabulary word, ordered alphabetically by word."""
    return _map_titles(words, codes, _code_lists, "array<long>")


class _WordTable:
    """A broadcast vocabulary table with lookup structures built once per task and reused across batches."""

    def __init__(self, rows: pa.Table):
        self.columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        self.index = pd.Index(self.columns["keyword"].to_numpy(zero_copy_only=False))
        if "embedding" in self.columns:
            # One row per dimension. Processing a dimension at a time limits memory use for long titles.
            self.axes = (
                self.columns["embedding"]
                .flatten()
                .to_numpy()
                .reshape(max(len(rows), 1), -1)
                .T.copy()
            )


class _WordOccurrences:
    """The distinct in-vocabulary words in a batch of titles, as sorted (`title`, `word`) index pairs."""

    def __init__(self, words: pa.ListArray, table: _WordTable):
        self.table, self.title_count = table, len(words)
        encoded = pc.list_flatten(words).dictionary_encode()
        word_idx = table.index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]
        title_idx = pc.list_parent_indices(words).to_numpy()
        vocab_size = max(len(table.index), 1)
        pair_keys, self.occurrences = np.unique(
            (title_idx * vocab_size + word_idx)[word_idx >= 0], return_counts=True
        )
        self.title, self.word = np.divmod(pair_keys, vocab_size)

    def values(self, column: str) -> np.ndarray:
        """Look up a numeric vocabulary column for each (title, word) pair."""
        return self.table.columns[column].to_numpy()[self.word]

    def best(self, scores: np.ndarray, count: int) -> pa.ListArray:
        """Return each title's top `count` words by score, breaking ties alphabetically and skipping NaN scores."""
        order = np.lexsort((-np.round(scores, SCORE_DECIMALS), self.title))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(self.title, self.title)
        mask = (ranks <= count) & ~np.isnan(scores[order])
        top_k = order[mask]
        keywords = self.table.columns["keyword"].take(self.word[top_k])
        fields = [keywords, pa.array(scores[top_k]), pa.array(ranks[mask], pa.int32())]
        return self.lists(
            self.title[top_k],
            pa.StructArray.from_arrays(fields, ["keyword", "score", "place"]),
        )

    def lists(self, title_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group `values` into one list per title in the batch. `title_idx` must be sorted ascending."""
        offsets = np.searchsorted(title_idx, np.arange(self.title_count + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _broadcast_table(table: Staged) -> Broadcast:
    if not fits_broadcast(table):
        raise ValueError(
            f"A word table of {table.rows} rows and {table.bytes} bytes is too large to broadcast."
        )
    return table.frame.sparkSession.sparkContext.broadcast(
        table.frame.toArrow().sort_by("keyword")
    )


def _map_titles(
    words: Column,
    table: Staged,
    batch_fn: Callable[[_WordOccurrences], pa.Array],
    result_type: str,
) -> Column:
    broadcast_table = _broadcast_table(table)

    @F.arrow_udf(result_type)
    def per_title(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_table = _WordTable(broadcast_table.value)
        return (batch_fn(_WordOccurrences(batch, word_table)) for batch in batches)

    return per_title(words)


def _code_lists(uses: _WordOccurrences) -> pa.ListArray:
    return uses.lists(uses.title, pa.array(uses.values("code")))


def _word_index_lists(uses: _WordOccurrences) -> pa.ListArray:
    return uses.lists(uses.title, pa.array(uses.word, pa.int32()))


def _top_by_weight(uses: _WordOccurrences, count: int) -> pa.ListArray:
    return uses.best(uses.occurrences * uses.values("weight"), count)


def _top_by_similarity(uses: _WordOccurrences, count: int) -> pa.ListArray:
    embeddings = uses.table.axes
    dot_products = np.zeros(len(uses.word))
    for word_dim, title_dim in zip(
        embeddings,
        _title_unit_vectors(uses.title, uses.word, uses.title_count, embeddings),
        strict=True,
    ):
        dot_products += word_dim[uses.word] * title_dim[uses.title]
    return uses.best(dot_products / uses.values("embedding_length"), count)


def _top_voted_labels(uses: _WordOccurrences) -> pa.Array:
    word_votes = uses.table.columns["votes"].take(uses.word)
    labels, votes = word_votes.flatten().flatten()
    title_votes = pa.table(
        {
            "title": uses.title[pc.list_parent_indices(word_votes).to_numpy()],
            "label": labels,
            "vote": votes,
        }
    )
    vote_totals = title_votes.group_by(["title", "label"], use_threads=False).aggregate(
        [("vote", "sum")]
    )
    ranked = vote_totals.sort_by([("vote_sum", "descending"), ("label", "ascending")])
    best_idx = pc.index_in(
        np.arange(uses.title_count), ranked["title"].combine_chunks()
    )
    return ranked["label"].combine_chunks().take(best_idx)


def _unit_vector_lists(uses: _WordOccurrences) -> pa.ListArray:
    unit_vectors = _title_unit_vectors(
        uses.title, uses.word, uses.title_count, uses.table.axes
    )
    offsets = len(unit_vectors) * np.arange(uses.title_count + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        unit_vectors.T.ravel(),
        mask=pa.array(np.isnan(unit_vectors).all(axis=0)),
    )


def _title_unit_vectors(
    titles: np.ndarray, words: np.ndarray, title_count: int, embeddings: np.ndarray
) -> np.ndarray:
    """Compute title unit vectors, one row per dimension. Titles whose embeddings sum to zero get NaN."""
    sums = np.zeros((len(embeddings), title_count))
    for dim_sums, dim_values in zip(sums, embeddings, strict=True):
        dim_sums += np.bincount(titles, dim_values[words], title_count)
    norms = np.linalg.norm(sums, axis=0)
    return sums / np.where(norms > 0, norms, np.nan)
