"""Tests for the array helpers against pure-Python reference implementations."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendloom.llm.fitting import sample_by_row_limit, sample_by_size_limit
from trendloom.llm.tasks import iter_chunks
from trendloom.llm.words import Words, alphanumeric, non_punctuation, non_space

TEXTS = st.lists(
    st.text("ab1 \n\t\x0b\x1c.é\xa0😀", max_size=12), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (non_space, r"[^\x20\x09-\x0D]+"),
        (non_punctuation, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(max_examples=200)
@given(texts=TEXTS)
def test_words_and_offsets_match_regex(rule, pattern, texts):
    words = Words(pa.array(["skipped", *texts]).slice(1), rule)
    actual = zip(
        words.text_of,
        words.characters_before(words.starts),
        words.strings.to_pylist(),
        strict=True,
    )
    assert list(actual) == [
        (i, m.start(), m[0])
        for i, text in enumerate(texts)
        for m in re.finditer(pattern, text)
    ]


@settings(max_examples=200)
@given(TEXTS)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    ngrams = [
        tuple(words[i : i + 3])
        for words in (text.encode().split() for text in texts)
        for i in range(len(words))
    ]
    hashes = Words(pa.array(texts), non_space).gram_hashes(3).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_splits_words_on_unicode_punctuation_and_emoji():
    words = Words(pa.array(["«été»—“да”😀日本。x"]), alphanumeric)
    assert words.strings.to_pylist() == ["été", "да", "日本", "x"]


def test_chunks_respect_size_limit_without_splitting_texts():
    texts = pa.array(["a" * size for size in [10] * 50 + [5000] + [300] * 20])
    chunks = list(iter_chunks(texts, 1000))
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks)


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    samples = [
        sorted(
            sample_by_row_limit(
                spark.range(0, 5000, 1, partitions), "id", 100
            ).collect()
        )
        for partitions in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]
    assert (
        0 < sample_by_size_limit(spark.range(1000), "id", F.lit(10), 500).count() <= 50
    )
