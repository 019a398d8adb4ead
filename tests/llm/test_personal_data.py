"""Tests for PII patterns, belief propagation and masking. All names, addresses, numbers and keys are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, collect_ordered, generate_text
from trendloom.llm.personal_data import fit_tagger, mask_personal_data
from trendloom.llm.personal_patterns import find_matching_spans
from trendloom.llm.queries import document_personal_data
from trendloom.llm.skip_chain import Graph, Potentials

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a@.-_+ (é😀1",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "+1",
    "5550123",
    CARD_NUMBER,
]


def find_reference_spans(text: str) -> list[tuple]:
    """Return email, IP, card and phone spans using a naive reference implementation."""

    def is_luhn_valid(digits: str) -> bool:
        doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
        return sum(map(int, digits[::-2] + doubled)) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in tagger.findings(pa.array([text]))["spans"][0]
    ]


@pytest.fixture(scope="module")
def tagger(spark, recorded_dir):
    return fit_tagger(spark.read.parquet(f"{recorded_dir}/documents.parquet"))


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS))))
def test_pattern_spans_match_reference(fragments):
    texts = ["".join(parts) for parts in fragments]
    assert find_matching_spans(pa.array(texts, pa.string())) == [
        find_reference_spans(text) for text in texts
    ]


def test_patterns_scan_repetitive_input_in_linear_time():
    texts = [
        "a" * 500_000 + " a@b",
        "1" * 500_000 + " 1.2.3",
        "0" * 10_000 + ".1.2.3",
        "+1" + " (" * 200_000,
    ]
    assert [len(spans) for spans in find_matching_spans(pa.array(texts))] == [
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("positions", "keys", "tolerance"),
    [
        ([0, 1, 2, 7, 8, 9], [0, 5, 0, 0, 5, 0], 1e-9),
        ([0, 1, 2, 3, 4, 5], [5, 6, 0, 0, 5, 6], 0.02),
    ],
    ids=["tree", "loops"],
)
def test_belief_propagation_matches_exact_marginals(positions, keys, tolerance):
    rng = np.random.default_rng(4)
    potentials = Potentials(
        rng.normal(size=(6, 3)), rng.normal(size=(3, 3)) / 2, np.eye(3)
    )
    graph = Graph.of(
        np.arange(6)[:, None], np.zeros(6), np.array(positions), np.array(keys)
    )
    unary = potentials.local(graph)
    exact = np.zeros((6, 3))
    for labels in map(np.array, product(range(3), repeat=6)):
        pairwise = (
            potentials.chain[*labels[graph.chain]].sum()
            + potentials.skip[*labels[graph.skip]].sum()
        )
        exact[range(6), labels] += np.exp(unary[range(6), labels].sum() + pairwise)
    assert potentials.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_skip_edges_propagate_name_label_to_distant_mentions(spark):
    def make_example(seed: int) -> tuple[str, str]:
        """Return a name and a text in which only a single "Dr." distinguishes that name from a place."""
        name, place = (
            "".join(random.Random(f"{seed}{role}").choices("abcdefghij", k=7)).title()
            for role in "np"
        )
        mentions = [
            f"Dr. {name}",
            place,
            name,
            place,
            name.upper(),
            place.upper(),
            "end",
        ]
        return name, " ".join(
            f"{generate_text((seed, i), 30)} {mention}"
            for i, mention in enumerate(mentions)
        )

    tagger = fit_tagger(
        documents(spark, [make_example(seed)[1] for seed in range(1, 1500)])
    )
    name, text = make_example(5000)
    assert detect_pii(tagger, text) == [
        ("name", name),
        ("name", name),
        ("name", name.upper()),
    ]
    assert detect_pii(tagger, text.replace("Dr. ", "the ")) == []
    linear_chain_tagger = replace(
        tagger, potentials=replace(tagger.potentials, skip=0 * tagger.potentials.skip)
    )
    assert detect_pii(linear_chain_tagger, text).count(("name", name)) <= 1


def test_tagger_learns_from_provided_annotations(spark):
    texts = [
        f"badge {seed:03}-{seed % 7}x {generate_text(seed, 20)} room {seed}"
        for seed in range(100)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "array(struct('secret', 6, 12)) AS marked"
    )
    assert detect_pii(fit_tagger(docs_df, "marked"), "my badge 555-1x for room 12") == [
        ("secret", "555-1x")
    ]


def test_crf_detects_pii_missed_by_patterns_without_false_positives(tagger):
    key = "0123456789abcdef0123456789abcdef01234567"
    text = f'{generate_text(1, 20)} 4111111111111112 {generate_text(2, 20)} token = "{key}" Version 2.0. {generate_text(3, 2000)}'
    assert detect_pii(tagger, text) == [("card", "4111111111111112"), ("secret", key)]


def test_masking_replaces_only_pii_spans(spark, tagger):
    texts = [
        f"é😀 and jo@example.com, or 10.0.0.1@example.org and {CARD_NUMBER}.",
        "nothing here",
        None,
        "",
    ]
    masked_df = mask_personal_data(
        documents(spark, texts).selectExpr("*", "1 AS row", "2 AS masked_text"), tagger
    )
    assert masked_df.columns == ["doc_id", "text", "row", "masked_text"]
    assert collect_ordered(masked_df, "text") == [
        "é😀 and [EMAIL], or [EMAIL] and [CARD].",
        *texts[1:],
    ]


def test_recorded_document_counts_and_digests_match_reference(spark, recorded_dir):
    docs_df = spark.read.parquet(f"{recorded_dir}/documents.parquet")
    for row in (
        document_personal_data(spark, recorded_dir).join(docs_df, "doc_id").collect()
    ):
        spans = find_reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", row.text) or not row.spans
