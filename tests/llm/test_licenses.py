"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from trendloom.llm.license_templates import TEMPLATES
from trendloom.llm.licenses import LicenseScanner
from trendloom.llm.patience import patience_alignment
from trendloom.llm.queries import document_licenses

SCANNER = LicenseScanner(TEMPLATES, min_coverage=0.8)

RECORDED_NOTICES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "GPL-3.0": "the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "All-Rights-Reserved": "All rights reserved",
}


def scan_licenses(*texts: str) -> list[list[dict]]:
    return SCANNER.scan(pa.array(texts))["licenses"].to_pylist()


def names(text: str) -> list[str]:
    return [match["license"] for match in scan_licenses(text)[0]]


@settings(max_examples=200)
@given(st.permutations(range(8)))
def test_alignment_of_unique_words_has_longest_common_subsequence_length(text):
    lcs_length = max(
        size
        for size in range(9)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_alignment(text, range(8))) == lcs_length


@settings(max_examples=300)
@given(st.text("abc", max_size=15), st.text("abc", max_size=15))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_alignment(template, template)) == len(template)


def test_aligns_repeated_words_within_gaps():
    assert patience_alignment("?x?A?x?B?x?", "xAxBx") == [
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
        (9, 4),
    ]


def test_each_template_matches_only_its_own_license():
    texts = [
        f"é {generate_text(1, 30)}\n{template.text.upper()}\n{generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(
        TEMPLATES, texts, scan_licenses(*texts), strict=True
    ):
        (match,) = matches
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip("./")


def test_coverage_is_fraction_of_template_words_matched():
    words = TEMPLATES[0].text.replace("and/or", "and or").split()
    edited_words = [
        *words[:20],
        *generate_text("holder", 8).split(),
        *words[20:40],
        *words[50:],
    ]
    ((match,),) = scan_licenses(" * ".join(edited_words))
    assert (match["license"], match["coverage"]) == (
        "MIT",
        pytest.approx(1 - 10 / len(words)),
    )
    assert (
        names(" ".join(words[: len(words) // 2]))
        == names(" ".join(reversed(words)))
        == []
    )


def test_scattered_words_and_unknown_licenses_do_not_match():
    assert names(f"all rights {generate_text(1, 30)} rights reserved") == []
    assert (
        names(
            "Released under the Zlib License. Under the GNU General Public License, version 7."
        )
        == []
    )


def test_detects_multiple_and_repeated_notices_throughout_long_text():
    text = f"Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0. {generate_text(1, 50_000)} "
    assert names(text + "All rights reserved. " * 1000) == [
        "CC-BY-NC-4.0",
        "Apache-2.0",
        "All-Rights-Reserved",
    ]


def test_detects_recorded_notices_at_any_position(spark, recorded_dir):
    docs = spark.read.parquet(f"{recorded_dir}/documents.parquet")
    scanned_docs = document_licenses(spark, recorded_dir).join(docs, "doc_id")
    for row in scanned_docs.collect():
        expected = {
            name for name, notice in RECORDED_NOTICES.items() if notice in row.text
        }
        assert {match.license for match in row.licenses} == expected
