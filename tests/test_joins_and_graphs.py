"""Test skew-resistant joins, co-occurrence counts and graph algorithms against brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_duckdb_query, to_multiset
from tests.conftest import LARGE_INPUT_CONF
from trendloom.analytics.word_graph import keyword_graph_rank
from trendloom.operators import graphs
from trendloom.operators.graphs import page_rank, with_components
from trendloom.operators.itemsets import co_occurrences
from trendloom.operators.joins import (
    fits_broadcast,
    lookup,
    filter_new_rows,
    salted_join,
)
from trendloom.session import session_settings
from trendloom.sources.scratch import stage


def skewed_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 1, F.col("id") % 400)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    lookup_df = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    assert to_multiset(
        lookup(skewed_rows(spark), lookup_df, ["key"], how)
    ) == to_multiset(skewed_rows(spark).join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_hot_key_across_partitions(spark):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        joined_df = salted_join(
            skewed_rows(spark), spark.range(400).toDF("key"), ["key"]
        )
        partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 10


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_distributes_duplicate_rows_including_null_keys(spark, hot_key):
    key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    skewed_df = spark.range(0, 6000, 1, numPartitions=32).select(key)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        partition_sizes = to_multiset(
            salted_join(
                skewed_df, spark.range(400).toDF("key"), ["key"], "left"
            ).select(F.spark_partition_id())
        )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < partition_sizes.total() / 10


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["small batch", "large batch"]
)
def test_filter_new_rows_keeps_keys_missing_from_history(spark, settings):
    with session_settings(spark, settings):
        new_df = filter_new_rows(
            spark.range(4990, 5010), spark.range(0, 5000, 2), ["id"]
        )
        assert to_multiset(new_df) == {
            (key,): 1 for key in range(4990, 5010) if key % 2 or key >= 5000
        }


def test_high_row_count_prevents_broadcast_regardless_of_compression(spark):
    assert fits_broadcast(stage(spark.range(1000)))
    assert not fits_broadcast(
        stage(spark.range(2_000_000).select(F.lit(0).alias("same")))
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "joined"]
)
def test_co_occurrences_counts_pairs_for_any_basket_size(spark, settings):
    rng = random.Random(3)
    items = [str(i) for i in range(160)]
    baskets = [rng.sample(items, size) for size in (0, 1, 2, 5, 64, 65, 66, 129, 150)]
    baskets_df = spark.createDataFrame(
        [(basket, 1) for basket in [*baskets, None]], "items array<string>, n int"
    )
    with session_settings(spark, settings):
        pairs = to_multiset(
            co_occurrences(baskets_df, "item", "n", 2).select("item_a", "item_b", "n")
        )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert pairs == {(*pair, n): 1 for pair, n in expected.items() if n >= 2}


def test_connected_components_handle_long_chains_and_stars_without_python_udfs(
    spark, monkeypatch
):
    staged_results = []

    def stage_spy(df):
        assert not re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
        staged_results.append(stage(df))
        return staged_results[-1]

    monkeypatch.setattr(graphs, "stage", stage_spy)
    chain = random.Random(4).sample(range(600), 600)
    star = range(600, 900)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (900, 900),
        *pairwise(chain[:9]),
    ]
    labelled_df = with_components(
        spark.range(902), "id", spark.createDataFrame(edges, "a long, b long")
    )
    components = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("id")))
        .collect()
    )
    assert sorted(members for _, members in components) == [
        list(range(600)),
        list(star),
        [900],
        [901],
    ]
    assert not any(
        staged.rows and staged.folder.exists()
        for staged in staged_results
        if "_a" in staged.frame.columns
    )


def exact_page_rank(edges: list[tuple]) -> dict:
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    transition_matrix = weights / weights.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, ranks, strict=True))


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_converges_within_tolerance_on_slow_mixing_graphs(spark):
    chain = [(a, b, 1 + a**3) for a, b in pairwise(range(30))]
    star = [(30, leaf, 1) for leaf in range(31, 200)]
    edges = [*chain, *star, (-1, -2, 9)]
    ranks = page_rank(spark.createDataFrame(edges, "a long, b long, weight long"))
    assert dict(ranks.select("node", "centrality").collect()) == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )


def test_keyword_graph_rank_matches_exact_page_rank(spark, data_dir):
    edges = list(
        to_multiset(
            run_duckdb_query(
                data_dir,
                "SELECT keyword_a, keyword_b, videos FROM word_pairs WHERE videos >= 2",
            )
        )
    )
    ranks = keyword_graph_rank(spark, data_dir).collect()
    assert {row.keyword: row.centrality for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )
    assert {row.keyword: row.links for row in ranks} == Counter(
        word for edge in edges for word in edge[:2]
    )
    assert sum(row.strength for row in ranks) == 2 * sum(weight for *_, weight in edges)
