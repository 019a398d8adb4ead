"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import random

import pyarrow as pa
import pytest

from tests.conftest import LARGE_INPUT_CONF
from tests.llm.corpus import (
    assert_matches_brute_force,
    documents,
    collect_ordered,
    land,
    generate_text,
)
from trendloom.llm import decontamination
from trendloom.llm.decontamination import benchmark_overlap, winnow
from trendloom.llm.queries import document_contamination
from trendloom.llm.words import Words, non_punctuation
from trendloom.operators.joins import lookup
from trendloom.session import session_settings


def test_recorded_documents_match_brute_force(spark, recorded_dir):
    assert_matches_brute_force(spark, document_contamination, recorded_dir)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "joined"]
)
def test_repetitive_texts_and_varying_item_lengths_match_brute_force(
    spark, tmp_path, settings
):
    rng = random.Random(3)

    def make_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "a", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(length, make_repetitive_text(length)) for length in range(7, 40)] + [
        (100 + n, generate_text(n, n)) for n in range(16)
    ]
    items += [
        (7, make_repetitive_text(20)),
        (None, "unnamed item"),
        (200, None),
        (201, "z " * 30),
    ]
    texts = [make_repetitive_text(rng.randrange(80)) for _ in range(150)] + [
        f"x {generate_text(n, n)}. y" for n in range(16)
    ]
    texts += [generate_text(n, n - 1) for n in range(1, 16)] + [
        "z " * 12,
        "z " * 500,
        "an Unnamed-Item",
        None,
    ]
    data_dir = land(tmp_path, documents=enumerate(texts), benchmark=items)
    with session_settings(spark, settings):
        assert_matches_brute_force(spark, document_contamination, data_dir)


def test_merges_hits_into_spans_and_flags_five_percent_overlap(spark):
    item_words = generate_text("item", 40).split()
    passage = " ".join(item_words[5:18])
    texts = [
        f"{generate_text(1, 247)} {passage}",
        f"{generate_text(1, 248)} {passage}",
        f"{' '.join(item_words)} gap {passage}",
    ]
    benchmark = documents(spark, [" ".join(item_words)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert collect_ordered(
        benchmark_overlap(documents(spark, texts), benchmark),
        "spans",
        "item_ids",
        "contaminated",
    ) == [
        ([(247, 260)], [0], True),
        ([(248, 261)], [0], False),
        ([(0, 40), (41, 54)], [0], True),
    ]


def test_phrases_shared_by_all_items_do_not_cause_join_explosion(spark, monkeypatch):
    join_results = []

    def lookup_spy(*args):
        join_results.append(lookup(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    short_phrase = generate_text("short", 12)
    long_phrase = generate_text("long", 30)
    num_copies = 400
    items = documents(
        spark, [f"{short_phrase} item{i} {long_phrase}" for i in range(num_copies)]
    )
    docs = documents(
        spark,
        [
            f"{short_phrase} and then {long_phrase if i % 2 else ''}"
            for i in range(num_copies)
        ],
    )
    overlap = benchmark_overlap(docs, items.withColumnRenamed("doc_id", "item_id"))
    assert collect_ordered(overlap, "n_hit", "item_ids") == [
        (0, []),
        (30, list(range(num_copies))),
    ] * (num_copies // 2)
    assert max(joined.count() for joined in join_results) < num_copies**2 / 5


def test_winnowing_density_is_about_two_sevenths():
    positions, _ = winnow(
        Words(pa.array([generate_text("dense", 20_000)]), non_punctuation), 13
    )
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)
