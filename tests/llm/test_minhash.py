"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import (
    assert_matches_brute_force,
    run_brute_force_sql,
    documents,
    collect_ordered,
    land,
    generate_text,
)
from trendloom.llm import buckets, minhash
from trendloom.llm.minhash import MinHash, find_near_duplicate_groups
from trendloom.llm.queries import document_duplicates


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_recorded_documents_match_brute_force(spark, recorded_dir):
    assert_matches_brute_force(spark, document_duplicates, recorded_dir)


def test_sparse_groups_chains_and_boilerplate_match_brute_force_with_small_tiles(
    spark, tmp_path, as_if_large
):
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text("loose", 150), seed, seed % 6)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed, 4 + seed % 20)}"
        for seed in range(80)
    ]
    texts += ["one", "ONE", "one two", "one\ttwo\n", "É", "é", None, "", " "]
    random.Random(1).shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=4, block_size=16)
    )
    assert_same_table(
        groups.toArrow(),
        run_brute_force_sql(
            document_duplicates, land(tmp_path, documents=enumerate(texts))
        ),
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    first, second = (generate_text(seed, 104).split() for seed in ("reached", "missed"))
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert collect_ordered(groups, "n_shingles", "component_id") == [
        (100, 0),
        (80, 0),
        (100, 2),
        (79, 3),
    ]


def test_resolves_large_near_duplicate_group_without_tiling(spark, monkeypatch):
    monkeypatch.delattr(buckets.UnresolvedBuckets, "tiles")
    texts = [
        apply_random_edits(generate_text("hot", 200), seed, 1) for seed in range(1500)
    ] + [generate_text("hot", 200)] * 500
    assert set(
        collect_ordered(
            find_near_duplicate_groups(documents(spark, texts), MinHash(block_size=32)),
            "component_id",
        )
    ) == {0}


def test_distinguishes_texts_sharing_a_passage_without_tiling(spark, monkeypatch):
    monkeypatch.delattr(buckets.UnresolvedBuckets, "tiles")
    texts = [
        f"{generate_text('passage', 74)} {generate_text(seed, 30)}"
        for seed in range(400)
    ]
    assert set(
        collect_ordered(
            find_near_duplicate_groups(documents(spark, texts), MinHash(block_size=2)),
            "kept",
        )
    ) == {True}


def test_isolated_pairs_skip_verification_against_a_representative(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        minhash, "_confirmed", confirmed_spy := Mock(wraps=minhash._confirmed)
    )
    texts = [
        apply_random_edits(generate_text(seed, 200), seed, num_edits)
        for seed in range(20)
        for num_edits in (0, 1 + seed % 10)
    ]
    texts += [texts[0], texts[1], None, ""]
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=4)
    )
    assert_same_table(
        groups.toArrow(),
        run_brute_force_sql(
            document_duplicates, land(tmp_path, documents=enumerate(texts))
        ),
    )
    assert sum(call.args[0].rows for call in confirmed_spy.call_args_list) == 0


def test_sparse_group_has_bounded_replication_across_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        minhash, "map_tiles", map_tiles_spy := Mock(wraps=minhash.map_tiles)
    )
    texts = [
        apply_random_edits(generate_text("loose", 200), seed, seed % 8)
        for seed in range(30)
    ] + [None, ""]
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=4)
    )
    assert_same_table(
        groups.toArrow(),
        run_brute_force_sql(
            document_duplicates, land(tmp_path, documents=enumerate(texts))
        ),
    )
    assert (
        0
        < max(call.args[0].count() for call in map_tiles_spy.call_args_list)
        <= 2 * len(texts)
    )


def test_component_dominating_many_buckets_is_split_into_small_pools(spark):
    component_expr = "if(id % 2 = 0, 0, id) AS clan"
    members = spark.range(2000).selectExpr(
        "id AS member", component_expr, "array(id DIV 2) AS buckets", "1 AS weight"
    )
    pooled = buckets.UnresolvedBuckets(
        members.withColumn("centrality", -members.clan), block_size=32
    ).pooled_members()
    pools = [pool for (pool,) in collect_ordered(pooled, "buckets")]
    assert len(pools) == 2000 and pools[::2] == pools[1::2]
    assert max(Counter(pools).values()) <= 2 * 32


def test_null_ids_are_not_grouped_and_duplicate_ids_are_grouped_by_text(spark):
    rows = [
        (None, "a b c"),
        (3, "a b c"),
        (7, "a b c"),
        (7, "d e f"),
        (9, "d e f"),
        (9, "d e f"),
    ]
    groups = find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert groups.orderBy("doc_id", "component_id").drop("n_shingles").collect() == [
        (None, None, True),
        (3, 3, True),
        (7, 3, False),
        (7, 7, True),
        (9, 7, False),
        (9, 7, False),
    ]


def test_min_collisions_is_derived_from_miss_rate():
    configs = [MinHash(), MinHash(miss_rate=0.01), MinHash(similarity=1)]
    assert [config.min_collisions for config in configs] == [36, 43, 64]
    with pytest.raises(ValueError, match="too few"):
        MinHash(similarity=0.1, coordinates=8)
