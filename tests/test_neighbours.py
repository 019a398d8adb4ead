"""Tests for nearest-neighbour search against a brute-force similarity matrix."""

import numpy as np
import pytest

from tests.traffic import measure_io_bytes
from trendloom.operators import neighbours
from trendloom.operators.neighbours import (
    SearchSettings,
    approximate_nearest,
    exact_nearest,
    nearest_with_norm_pruning,
)

_rng = np.random.default_rng(5)
_points = _rng.normal(size=(12, 8))[_rng.integers(12, size=900)] + 0.4 * _rng.normal(
    size=(900, 8)
)
VECTORS = _points / np.linalg.norm(_points, axis=1, keepdims=True)
VECTORS[10:14] = VECTORS[9]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        list(enumerate(VECTORS.tolist())), "id long, vector array<double>"
    )


@pytest.mark.parametrize("tile_rows", [200, 5000])
def test_exact_search_skips_excluded_pairs_and_breaks_ties_by_member(
    spark, points, tile_rows
):
    excluded_pairs = [
        *((0, member) for member in range(898)),
        *((query, query) for query in range(1, 900, 2)),
    ]
    scores = np.round(VECTORS @ VECTORS.T, 9)
    scores[tuple(zip(*excluded_pairs, strict=True))] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = [
        (query, i + 1, member)
        for (query, i), member in np.ndenumerate(top_k)
        if scores[query, member] > -2
    ]

    result = exact_nearest(
        points.toDF("query", "vector"),
        points.toDF("member", "vector"),
        count=3,
        barred=spark.createDataFrame(excluded_pairs, "query long, member long"),
        settings=SearchSettings(tile_rows=tile_rows),
    )
    assert sorted(result.select("query", "place", "member").collect()) == expected


def test_norm_pruning_is_exact_and_skips_low_norm_members(spark, points, monkeypatch):
    pairs_per_band = []

    def exact_nearest_spy(queries, members, *args):
        pairs_per_band.append(queries.count() * members.count())
        return exact_nearest(queries, members, *args)

    monkeypatch.setattr(neighbours, "exact_nearest", exact_nearest_spy)
    vectors = VECTORS / np.arange(1, len(VECTORS) + 1)[:, None] ** 0.3
    members = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "member long, vector array<double>"
    )
    excluded_pairs = points.selectExpr("id AS query", "id % 5 AS member")
    result = nearest_with_norm_pruning(
        points.toDF("query", "vector"),
        members,
        3,
        excluded_pairs,
        SearchSettings(tile_rows=40),
    )

    scores = np.round(VECTORS @ vectors.T, 9)
    scores[np.arange(900), np.arange(900) % 5] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [
        row.member for row in result.orderBy("query", "place").collect()
    ] == top_k.ravel().tolist()
    assert len(pairs_per_band) > 1 and sum(pairs_per_band) < scores.size / 4


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(100, fan_out=16, beam=1),
        SearchSettings(30, fan_out=8, beam=4),
        SearchSettings(500, 2, 2, 0.0),
    ],
    ids=["beam must widen", "two levels", "cells too small"],
)
def test_approximate_search_returns_k_neighbours_with_exact_similarities(
    points, settings, monkeypatch
):
    query_counts = []
    original_search = neighbours._Index.search

    def search_spy(index, queries, *args):
        query_counts.append(queries.count())
        return original_search(index, queries, *args)

    monkeypatch.setattr(neighbours._Index, "search", search_spy)
    queries = points.selectExpr("id AS query", "vector", "array(id) AS excluded")
    result = approximate_nearest(
        queries, points.toDF("member", "vector"), 5, settings
    ).toPandas()
    assert query_counts.count(len(VECTORS)) == 1
    scores = VECTORS @ VECTORS.T
    np.fill_diagonal(scores, -np.inf)
    fifth_best = np.sort(scores, axis=1)[:, -5]

    assert (
        len(result)
        == len(result.drop_duplicates(["query", "member"]))
        == 5 * len(VECTORS)
    )
    assert result["similarity"].to_numpy() == pytest.approx(
        scores[result["query"], result["member"]]
    )
    assert (
        np.mean(result["similarity"] >= fifth_best[result["query"]] - 1e-9)
        >= settings.target_recall - 0.03
    )


def test_wider_beam_adds_little_io(spark, points, tmp_path):
    def measure_search_io(beam: int) -> int:
        queries = points.toDF("query", "vector")
        members = points.toDF("member", "vector")
        settings = SearchSettings(tile_rows=500, fan_out=16, beam=beam)
        return measure_io_bytes(
            spark, tmp_path, lambda: approximate_nearest(queries, members, 5, settings)
        )

    assert measure_search_io(48) < 1.5 * measure_search_io(6)


def test_beam_over_all_cells_is_exact_when_a_cell_exceeds_region_size(spark):
    vectors = np.concatenate([VECTORS[:300], np.repeat(VECTORS[:1], 300, axis=0)])
    members = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "member long, vector array<double>"
    )
    queries = members.selectExpr(
        "member AS query", "vector", "array(member, 7L, 9999L) AS excluded"
    )
    result = approximate_nearest(
        queries, members, 3, SearchSettings(120, fan_out=16, beam=200, region_tiles=1)
    )

    scores = np.round(vectors @ vectors.T, 9)
    np.fill_diagonal(scores, -np.inf)
    scores[:, 7] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [
        row.member for row in result.orderBy("query", "place").collect()
    ] == top_k.ravel().tolist()


def test_norm_pruning_first_band_fits_in_one_tile(spark, monkeypatch):
    band_sizes = []

    def exact_nearest_spy(queries, members, *args):
        band_sizes.append(members.count())
        return exact_nearest(queries, members, *args)

    monkeypatch.setattr(neighbours, "exact_nearest", exact_nearest_spy)
    members = spark.range(100_000).selectExpr(
        "id AS member", "array(double(id * 7919 % 100000)) AS vector"
    )
    queries = spark.range(1).selectExpr("id AS query", "array(1d) AS vector")
    result = nearest_with_norm_pruning(
        queries, members, 1, queries.selectExpr("query", "query AS member")
    )
    assert [row.similarity for row in result.collect()] == [99_999]
    assert (
        0.99 * SearchSettings().tile_rows < band_sizes[0] <= SearchSettings().tile_rows
    )
