"""Tests for language identification on held-out documents and unseen languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, collect_ordered, generate_text
from trendloom.llm.languages import fit_languages, term_weights, with_language
from trendloom.llm.queries import document_languages

_LETTERS = "bdfgkmnpvzaeiou"
GREEK = str.maketrans(_LETTERS, "βδφγκμνπωζαειου")
CYRILLIC = str.maketrans(_LETTERS, "бдфгкмнпвзаеиоу")
ARMENIAN = str.maketrans(_LETTERS, "բդֆգկմնպվզաեիոյ")


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(seed, 20 + seed).translate(GREEK), "el") for seed in range(60)
    ]
    examples += [
        (generate_text(seed, 20 + seed).translate(CYRILLIC if seed % 3 else {}), "sr")
        for seed in range(120)
    ]
    return fit_languages(
        spark.createDataFrame(examples, "text string, lang string"), max_examples=100
    )


def test_term_weights_are_square_roots_of_ngram_counts_per_text():
    words = [" abab ", " ab ", " c "]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (2, 3, 4)
        for i in range(len(word) + 1 - n)
    )
    (weights,) = term_weights(pa.array(["xyz", "Abab, AB 12 c", ""]))
    assert sorted(np.rint(weights[1][weights[1] > 0] ** 2)) == sorted(
        ngram_counts.values()
    )
    assert not weights[2].any()
    (repeated_weights,) = term_weights(
        pa.array(["x", "Abab, AB 12 c " * 90_000, "xyz"])
    )
    assert np.array_equal(repeated_weights[1:], [300 * weights[1], weights[0]])


def test_language_with_two_scripts_has_centroids_for_both(spark, model):
    texts = [
        generate_text("new", 200).translate(script) for script in ({}, CYRILLIC, GREEK)
    ]
    predictions = with_language(documents(spark, texts), model)
    assert collect_ordered(predictions, "language") == ["sr", "sr", "el"]
    assert min(collect_ordered(predictions, "score")) > 0.6


def test_rejects_unseen_languages_but_accepts_short_texts(spark, model):
    texts = [
        generate_text("new", 200).translate(ARMENIAN),
        "the quick rhythms which crush",
        generate_text("new", 2).translate(GREEK),
    ]
    predictions = with_language(documents(spark, texts), model)
    assert collect_ordered(predictions, "language") == ["und", "und", "el"]
    assert set(collect_ordered(predictions, "nearest_language")) <= {"el", "sr"}


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        f"{generate_text(1, 500)} {generate_text(2, 20_000).translate(GREEK)}",
        None,
        "",
        "12 + 3 😀",
    ]
    predictions = with_language(documents(spark, texts), model)
    assert collect_ordered(predictions, "nearest_language") == [
        "el",
        "und",
        "und",
        "und",
    ]
    assert collect_ordered(predictions, "score")[1:] == [0, 0, 0]


def test_identifies_language_of_held_out_documents(spark, recorded_dir):
    docs = spark.read.parquet(f"{recorded_dir}/documents.parquet")
    held_out = (
        document_languages(spark, recorded_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.rejected.mean() <= 0.02
