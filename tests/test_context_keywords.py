"""Tests for keyword extraction with the recorded sentence model, using unbatched inference as the reference."""

from functools import cache
from heapq import nlargest
from itertools import permutations

import numpy as np
import onnxruntime
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import run_duckdb_query, assert_same_table, to_multiset
from tests.conftest import LARGE_INPUT_CONF, reopen_warehouse
from tests.faults import Stopped, inject_failure
from tests.samples import STOP_WORDS, land, sentence_encoder, stored, utc
from trendloom.functions.scores import audience_averages
from trendloom.models.context_keywords import (
    ModelError,
    SentenceModel,
    title_keywords_language_model,
)
from trendloom.plans import gold
from trendloom.session import session_settings
from trendloom.sources.tables import ReplaceTable


@pytest.fixture(scope="module")
def cosines():
    """Return a function that computes the cosine similarity between a title and each of its words."""
    files = {row["file_name"]: row["content"] for row in sentence_encoder()}
    model = onnxruntime.InferenceSession(files["model.onnx"])
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])

    @cache
    def embed(text: str) -> np.ndarray:
        ids = np.array([tokenizer.encode(text).ids])
        mean = model.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[
            0
        ][0].mean(axis=0, dtype=float)
        return mean / np.linalg.norm(mean)

    def compute_similarities(title: str) -> dict[str, float]:
        words = set(regex.findall(r"\p{L}{2,}", title.lower())) - set(STOP_WORDS)
        return {word: embed(word) @ embed(title) for word in words}

    return compute_similarities


def write_inputs_with_encoder(data_dir, videos: list[dict]) -> str:
    stop_words = [{"word": word} for word in STOP_WORDS]
    return land(
        data_dir,
        {
            "stored_videos": videos,
            "stop_words": stop_words,
            "sentence_encoder": sentence_encoder(),
        },
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "joined"]
)
def test_extracts_most_similar_words_per_title(spark, awkward_dir, cosines, settings):
    with session_settings(spark, settings):
        keywords = (
            title_keywords_language_model(spark, awkward_dir).orderBy("place").collect()
        )
    for video_id, title in to_multiset(
        run_duckdb_query(awkward_dir, "SELECT video_id, title FROM valid_videos")
    ):
        expected, rows = cosines(title), [
            row for row in keywords if row.video_id == video_id
        ]
        assert [row.place for row in rows] == [1, 2, 3][: len(expected)]
        assert [row.similarity for row in rows] == pytest.approx(
            sorted(expected.values(), reverse=True)[:3], abs=1e-5
        )
        assert [row.similarity for row in rows] == pytest.approx(
            [expected[row.keyword] for row in rows], abs=1e-5
        )


def test_keywords_reflect_word_order_and_end_of_long_title(spark, tmp_path, cosines):
    titles = [" ".join(order) for order in permutations(["guitar", "pasta", "goal"])]
    titles.append("the " * 3000 + "zyxnewname")
    data_dir = write_inputs_with_encoder(
        tmp_path, [stored(title, title=title) for title in titles]
    )
    keywords = title_keywords_language_model(spark, data_dir).orderBy("place").collect()
    actual = {
        title: tuple(row.keyword for row in keywords if row.video_id == title)
        for title in titles
    }
    assert actual == {
        title: tuple(nlargest(3, cosines(title), key=cosines(title).get))
        for title in titles
    }
    assert len({actual[title] for title in titles[:-1]}) > 1


def test_loads_model_from_directory(spark, tmp_path):
    (tmp_path / "model").mkdir()
    for row in sentence_encoder():
        (tmp_path / "model" / row["file_name"]).write_bytes(row["content"])
    data_dir = land(tmp_path, {"stored_videos": [stored("a")]})
    assert (
        title_keywords_language_model(spark, data_dir, model_dir=f"{tmp_path}/model")
        .first()
        .keyword
        == "guitar"
    )


def test_missing_or_corrupt_model_raises_model_error(spark, tmp_path):
    # The files are deliberately corrupted for the test.
    corrupt_files = [
        row | {"content": row["content"][:100]} for row in sentence_encoder()
    ]
    for files, error_message in [
        ([], "has no model.onnx"),
        (corrupt_files, "can't be loaded"),
    ]:
        with pytest.raises(ModelError, match=error_message):
            title_keywords_language_model(
                spark, land(tmp_path, {"sentence_encoder": files})
            )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "joined"]
)
def test_rejects_keyword_count_above_limit_for_any_input_size(
    spark, awkward_dir, settings
):
    with session_settings(spark, settings), pytest.raises(
        ValueError, match="from 1 to 1000"
    ):
        gold.gold_keywords_hashtags(spark, awkward_dir, keywords_per_title=2000)


def test_incremental_hashtags_match_full_recompute(spark, awkward_dir):
    videos_df = spark.read.parquet(f"{awkward_dir}/stored_videos.parquet")
    keywords_df = title_keywords_language_model(spark, awkward_dir).join(
        videos_df, "video_id"
    )
    expected_df = keywords_df.groupBy("keyword").agg(
        F.count("*").alias("videos"), *audience_averages()
    )
    hashtags = gold.gold_model_hashtags(spark, awkward_dir).toArrow()
    assert_same_table(
        hashtags,
        expected_df.withColumn("hashtag", F.concat(F.lit("#"), "keyword")).toArrow(),
    )
    assert hashtags["avg_views"].to_pylist() == sorted(
        hashtags["avg_views"].to_pylist(), reverse=True
    )


def test_extracts_keywords_only_for_new_and_changed_videos(
    spark, warehouse, tmp_path, monkeypatch
):
    processed_batches = []
    original_pick = SentenceModel.pick

    def spy_pick(model, videos, count):
        processed_batches.append(sorted(row.video_id for row in videos.collect()))
        return original_pick(model, videos, count)

    def run_job(name: str, videos: list[dict]) -> list[tuple]:
        data_dir = write_inputs_with_encoder(tmp_path / name, videos)
        return gold.gold_model_hashtags(
            spark, data_dir, warehouse=reopen_warehouse(warehouse)
        ).collect()

    monkeypatch.setattr(SentenceModel, "pick", spy_pick)
    unchanged_videos = [
        stored("a", views=10, likes=5),
        stored("b", views=0, processed_time=utc(2024, 1, 20)),
    ]
    unchanged_videos.append(stored("c", title=""))
    first_result = run_job(
        "first",
        [*unchanged_videos, stored("d", title="pasta"), stored("e", title="rocket")],
    )
    assert [row.keyword for row in first_result] == ["guitar", "pasta", "rocket"]
    second_result = run_job(
        "second", [*unchanged_videos, stored("d", title="zyxnewname", views=0)]
    )
    assert second_result == [
        ("guitar", 2, 5, 0.5, "#guitar"),
        ("zyxnewname", 1, 0, None, "#zyxnewname"),
    ]

    files_before = set((tmp_path / "warehouse").rglob("*"))
    assert (
        gold.gold_model_hashtags(
            spark, str(tmp_path / "second"), warehouse=reopen_warehouse(warehouse)
        ).collect()
        == second_result
    )
    assert set((tmp_path / "warehouse").rglob("*")) == files_before
    assert processed_batches == [["a", "c", "d", "e"], ["b"], ["d"]]


@pytest.mark.parametrize(
    "replacements", [5, 6, 7], ids=["at the sums", "at the keywords", "at the hashtags"]
)
def test_rerun_after_failure_does_not_double_count_videos(
    spark, warehouse, tmp_path, monkeypatch, replacements
):
    data_dir = write_inputs_with_encoder(
        tmp_path,
        [stored("a", views=2), stored("b", views=4, processed_time=utc(2024, 1, 20))],
    )
    inject_failure(monkeypatch, ReplaceTable, "replace", calls_before=replacements)
    with pytest.raises(Stopped):
        gold.gold_model_hashtags(spark, data_dir, warehouse=warehouse)
    hashtags_df = gold.gold_model_hashtags(
        spark, data_dir, warehouse=reopen_warehouse(warehouse)
    )
    assert hashtags_df.collect() == [("guitar", 2, 3.0, 0.375, "#guitar")]
