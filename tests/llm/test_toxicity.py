"""Tests for edit-distance fuzzy matching and context-aware toxicity scoring. The abusive sentences are synthetic."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, collect_ordered, generate_text
from trendloom.llm import levenshtein
from trendloom.llm.levenshtein import LevenshteinTrie
from trendloom.llm.queries import document_toxicity
from trendloom.llm.toxicity import fit_toxicity, with_toxicity


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    costs = [distance(left[1:], right) + 1, distance(left, right[1:]) + 1]
    costs.append(distance(left[1:], right[1:]) + (left[0] != right[0]))
    if len(left) > 1 and left[1::-1] == right[:2]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


def fit_model(spark, examples: list[tuple[str, int]], **limits: int):
    labels_df = spark.createDataFrame(
        [(i, label) for i, (_, label) in enumerate(examples)], "doc_id long, toxic int"
    )
    return fit_toxicity(
        documents(spark, [text for text, _ in examples]), labels_df, **limits
    )


def scores(model, *texts: str) -> list[float]:
    return model.scores(pa.array(texts))["score"].tolist()


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_model(spark, [])


@settings(max_examples=300)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéx")),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    def find_nearest(word: str) -> tuple[int, int]:
        candidates = [
            (distance(word, term), i)
            for i, term in enumerate(terms)
            if distance(word, term) <= terms[term]
        ]
        return min(candidates, default=(0, -1))[::-1]

    actual = LevenshteinTrie(terms).nearest(pa.array(words, pa.string()))
    assert list(zip(*actual, strict=True)) == [find_nearest(word) for word in words]


def test_state_cache_eviction_preserves_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_TRANSITIONS", 1)
    trie = LevenshteinTrie({"idiot": 1}, {"1": "i", "0": "o"})
    assert [
        trie.nearest(pa.array(["1d10t", "idoit", "idle"]))[0].tolist() for _ in range(2)
    ] == [[0, 0, -1]] * 2


def test_flags_misspelled_and_obfuscated_abuse(untrained):
    abusive = [
        "You idoit!",
        "you ST*PID thing",
        "what a 1d10t",
        "you are worthles",
        "You disgustng imbecil",
        "u m0r0n",
    ]
    assert min(scores(untrained, *abusive)) >= 0.5


def test_does_not_flag_quoted_reported_or_negated_abuse(untrained):
    benign = [
        'The post read "you idiot" and was removed.',
        "The word moron comes from Greek.",
        "You are not stupid.",
    ]
    benign += [
        "> you idiot\nPlease stay polite.",
        "Il a écrit «you loser».",
        "Lower the crown before the crash.",
        "",
    ]
    assert max(scores(untrained, *benign)) < 0.5


def test_context_does_not_cross_document_or_line_boundaries(untrained):
    (baseline,) = scores(untrained, "idiot")
    assert (
        scores(untrained, 'they said "not', "idiot", 'you"')[1]
        == scores(untrained, '"\nidiot\n"')[0]
        == baseline
    )


def test_mentions_include_term_and_offsets(spark, untrained):
    (mentions,) = collect_ordered(
        with_toxicity(documents(spark, ["é" * 50_000 + ' "Idoit"']), untrained),
        "mentions",
    )
    assert [mention[:5] for mention in mentions] == [("idiot", 1, 50_002, 50_007, True)]


def test_learns_toxic_terms_and_benign_near_matches_from_labels(spark):
    examples = [(f"{generate_text(seed, 40)} snorquil", 1) for seed in range(20)]
    examples += [
        (f"{generate_text(seed, 40)} snorquel trash", 0) for seed in range(20, 120)
    ]
    examples += [
        (f"{generate_text('copied', 200)} bystander snorquil {seed}", 1)
        for seed in range(40)
    ]
    model = fit_model(spark, examples, max_examples=150)
    assert min(scores(model, "a snorquil", "a sn0rquil")) >= 0.5
    assert max(scores(model, "a snorquel", "trash", "bystander")) < 0.5


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = document_toxicity(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    # The recorded labels are noisy: about 5% of documents labelled toxic contain no abusive word.
    assert positive_rates[1] >= 0.92 and positive_rates[0] <= 0.01
