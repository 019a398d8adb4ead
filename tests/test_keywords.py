"""Test that keyword extraction gives the same results whether the vocabulary is broadcast or joined."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, to_multiset
from tests.conftest import LARGE_INPUT_CONF
from trendloom.functions.text import words
from trendloom.operators.keywords import (
    Vocabulary,
    keywords_by_meaning,
    extract_tfidf_keywords,
    with_title_vectors,
)
from trendloom.operators.word_lists import unit_mean_embedding
from trendloom.session import session_settings
from trendloom.sources.inputs import read_stop_words, read_table


@pytest.fixture
def titles(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stored_videos").select(
        "video_id", "title", "views"
    )


@pytest.fixture
def compass(spark):
    embeddings = {
        "north": [0.0, 1.0],
        "south": [0.0, -1.0],
        "east": [1.0, 0.0],
        "este": [1.0, 0.0],
        "nil": [0.0, 0.0],
    }
    word_vectors = spark.createDataFrame(
        list(embeddings.items()), "word string, embedding array<float>"
    )
    return Vocabulary.of(word_vectors, word_vectors.limit(0), dimensions=2)


def test_broadcast_and_join_produce_same_keywords_and_vectors(
    spark, awkward_dir, titles
):
    vocabulary = Vocabulary.read(spark, awkward_dir)
    stop_words = read_stop_words(spark, awkward_dir)

    def run_operators():
        vector_elements = with_title_vectors(titles, vocabulary).select(
            *titles.columns, F.posexplode("vector")
        )
        keyword_dfs = [
            keywords_by_meaning(titles, vocabulary, 2),
            extract_tfidf_keywords(titles, stop_words, 4),
        ]
        return [df.toArrow() for df in (vector_elements, *keyword_dfs)]

    with session_settings(spark, LARGE_INPUT_CONF):
        join_results = run_operators()
    for broadcast_result, expected in zip(run_operators(), join_results, strict=True):
        assert len(expected) > 0
        assert_same_table(broadcast_result, expected)


def test_ties_break_alphabetically_and_titles_with_zero_or_missing_vectors_are_dropped(
    spark, compass
):
    texts = ["este EAST east", "north south", "nil", "unknown", "", None]
    videos = spark.createDataFrame(list(enumerate(texts)), "video_id int, title string")
    assert to_multiset(keywords_by_meaning(videos, compass)) == {
        (0, "east", 1.0, 1): 1,
        (0, "este", 1.0, 2): 1,
    }
    assert with_title_vectors(videos, compass).select(
        "video_id", "vector"
    ).collect() == [(0, [1.0, 0.0])]


def test_empty_vocabulary_produces_no_keywords(spark, empty_dir, titles):
    vocabulary = Vocabulary.read(spark, empty_dir)
    assert (
        keywords_by_meaning(titles, vocabulary).collect()
        == with_title_vectors(titles, vocabulary).collect()
        == []
    )


@pytest.mark.parametrize("operator", [keywords_by_meaning, with_title_vectors])
def test_small_vocabulary_uses_one_udf_pass_and_no_shuffle(
    titles, compass, capsys, operator
):
    operator(titles, compass).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_broadcasting_large_vocabulary_raises(spark, compass):
    with session_settings(spark, LARGE_INPUT_CONF), pytest.raises(
        ValueError, match="too large"
    ):
        unit_mean_embedding(words("title"), compass.table)
