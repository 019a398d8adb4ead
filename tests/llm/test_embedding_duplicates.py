"""Tests for spherical-cap filters and near-duplicate vector search against brute force."""

from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import (
    assert_matches_brute_force,
    run_brute_force_sql,
    collect_ordered,
    land,
)
from trendloom.llm.embedding_duplicates import CosineSearch, find_near_duplicate_vectors
from trendloom.llm.queries import embedding_duplicates
from trendloom.llm.spherical_caps import CapFilters, rotate_vectors, normalise_rows


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    orthogonal = np.random.default_rng(len(vectors)).standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, dimensions: int = 64) -> np.ndarray:
    return normalise_rows(
        np.random.default_rng([count, dimensions]).standard_normal((count, dimensions))
    )


def test_list_decoding_returns_exactly_the_filters_above_cap_height():
    filters = CapFilters(blocks=3, codewords=12)
    vectors = random_unit_vectors(200)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*filters.codebook)]
    )
    in_cap = rotate_vectors(vectors, 0) @ directions.T > filters.height
    row_indices, filter_ids = filters.decode(vectors, 0)
    assert row_indices.tolist() == np.nonzero(in_cap)[0].tolist()
    assert (
        len(set(zip(filter_ids, np.nonzero(in_cap)[1], strict=True)))
        == len(set(filter_ids))
        == in_cap.any(axis=0).sum()
    )


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(100, 3), (10**4, 64), (10**6, 768), (10**10, 64)]
)
def test_pairs_at_threshold_share_a_filter_across_input_sizes(vectors, dimensions):
    filters = CapFilters.planned(vectors, 0.93, 0.995)
    base_vectors = random_unit_vectors(400, dimensions)
    assignments = [
        {
            pair
            for code in range(filters.codes)
            for pair in zip(*filters.decode(side, code), strict=True)
        }
        for side in (base_vectors, make_vectors_at_cosine(base_vectors, 0.93))
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 0.97 * len(
        base_vectors
    )
    assert len(assignments[0]) / len(base_vectors) < 20 * vectors**0.13


def test_high_recall_near_threshold_with_no_false_positives(spark, tmp_path):
    base_vectors = random_unit_vectors(1000)
    cosines = np.linspace(0.91, 0.95, 1000)
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors, cosines[:, None])]
    )
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    link_counts = np.array(
        collect_ordered(
            embedding_duplicates(spark, land(tmp_path, embeddings=rows)), "n_links"
        )[:1000]
    )
    assert not link_counts[cosines < 0.93].any()
    assert link_counts[cosines >= 0.93].mean() >= 0.98


def test_dense_cluster_and_edge_cases_match_brute_force_with_small_tiles(
    spark, tmp_path, as_if_large
):
    centre = random_unit_vectors(1, 16)
    cluster = make_vectors_at_cosine(
        np.repeat(centre, 150, axis=0), np.linspace(0.97, 1, 150)[:, None] ** 0.3
    )
    border_points = make_vectors_at_cosine(np.repeat(centre, 12, axis=0), 0.96)
    vectors = [
        *np.vstack(
            [cluster, cluster[:40], 1e30 * border_points, random_unit_vectors(100, 16)]
        ).tolist()
    ]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [None] * 16,
        [float("nan")] * 16,
        [float("inf")] * 16,
        [1.0],
        [2.0],
    ]
    data_dir = land(
        tmp_path,
        embeddings=[
            (-i, vector, [1, 1, 1, 2, None][i % 7 % 5])
            for i, vector in enumerate(vectors)
        ],
    )
    search = CosineSearch(recall=0.9999, block_size=16)
    actual = find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), search, within="label"
    )
    assert_same_table(
        actual.toArrow(), run_brute_force_sql(embedding_duplicates, data_dir)
    )


def test_recorded_vectors_match_brute_force(spark, recorded_dir):
    assert_matches_brute_force(spark, embedding_duplicates, recorded_dir)
