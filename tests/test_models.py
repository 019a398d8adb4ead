"""Evaluate fitted models on held-out data or against brute-force results."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_duckdb_query, to_multiset
from tests.conftest import LARGE_INPUT_CONF
from trendloom.models import embeddings, launches, niche_models, similarity
from trendloom.models.evaluation import REPORT_TABLE
from trendloom.operators.keywords import Vocabulary, keywords_by_meaning
from trendloom.operators.neighbours import DEFAULT_SEARCH, SearchSettings
from trendloom.session import session_settings
from trendloom.sources.inputs import read_stop_words, read_valid_videos

LAUNCHES_SQL = """
    WITH aged AS (SELECT *, epoch(ingestion_time - published_at) / 3600 AS age FROM readings WHERE views > 0),
    firsts AS (
        SELECT * FROM aged WHERE (age > 0 AND age <= 24) OR age >= 72
        QUALIFY row_number() OVER (PARTITION BY video_id, age >= 72 ORDER BY ingestion_time, snapshot_id) = 1
    )
    SELECT video_id, if(early.published_at < '2024-01-18', 'train', 'test') AS data_split,
        early.views AS early_views, outcome.views AS outcome_views, outcome.views >= 100000 AS went_viral
    FROM firsts early JOIN firsts outcome USING (video_id) WHERE early.age <= 24 AND outcome.age >= 72"""

TOPICS = {
    "music": "guitar chord riff melody tempo amp solo tuning strum drums bass scales".split(),
    "food": "pasta sauce garlic oven dough basil roast broth curry spice salad grill".split(),
    "space": "rocket orbit lunar comet probe nebula rover launch crater galaxy booster quasar".split(),
}


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.data_split == "train"], df[df.data_split == "test"]


def unit_title_vectors(data_dir: str) -> pd.DataFrame:
    titles = run_duckdb_query(data_dir, "SELECT * FROM title_vectors")
    vectors = np.array(titles["vector"].to_pylist())
    return pd.DataFrame(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        titles["video_id"].to_pylist(),
    )


@pytest.mark.parametrize(
    "job", [launches.predict_viral_videos, launches.forecast_view_counts]
)
def test_launch_models_return_valid_prediction_for_every_launch(spark, data_dir, job):
    predictions = job(spark, data_dir).toArrow()
    input_columns = predictions.column_names[:-1]
    assert to_multiset(predictions.select(input_columns)) == to_multiset(
        run_duckdb_query(data_dir, LAUNCHES_SQL).select(input_columns)
    )
    assert all(
        0 <= prediction < float("inf")
        for prediction in predictions.columns[-1].to_pylist()
    )


def test_virality_model_beats_base_rate_on_test_split(
    spark, recorded_dir, warehouse, tmp_path
):
    train, test = split_train_test(
        launches.predict_viral_videos(
            spark, recorded_dir, warehouse=warehouse
        ).toPandas()
    )
    model_error, baseline_error = (
        ((prediction - test.went_viral) ** 2).mean()
        for prediction in (test.probability, train.went_viral.mean())
    )
    assert model_error <= 0.5 * baseline_error
    report = (
        warehouse.read(REPORT_TABLE)
        .select("test_videos", "model_value", "baseline_value")
        .first()
    )
    assert tuple(report) == pytest.approx((len(test), model_error, baseline_error))
    assert any(tmp_path.glob("warehouse/models/virality/*/metadata"))


def test_view_forecast_beats_median_growth_baseline_on_test_split(spark, recorded_dir):
    train, test = split_train_test(
        launches.forecast_view_counts(spark, recorded_dir).toPandas()
    )
    baseline_views = (
        test.early_views * (train.outcome_views / train.early_views).median()
    )
    model_error, baseline_error = (
        np.log(prediction / test.outcome_views).abs().mean()
        for prediction in (test.predicted_views, baseline_views)
    )
    assert model_error <= 0.7 * baseline_error


def test_niche_classifier_beats_majority_class_on_test_split(spark, recorded_dir):
    train, test = split_train_test(
        niche_models.infer_video_niche(spark, recorded_dir).toPandas()
    )
    majority_class = train.known_niche.mode()[0]
    assert (test.known_niche != test.predicted_niche).sum() <= 0.5 * (
        test.known_niche != majority_class
    ).sum()


def test_each_title_gets_one_niche_from_training_labels(spark, awkward_dir):
    videos = run_duckdb_query(
        awkward_dir, "SELECT video_id, title FROM valid_videos"
    ).to_pandas()
    predictions = (
        niche_models.infer_video_niche(spark, awkward_dir)
        .toPandas()
        .merge(videos, "outer", validate="1:1")
    )
    assert set(predictions.predicted_niche) <= set(
        split_train_test(predictions)[0].known_niche
    )
    assert predictions.groupby("title").predicted_niche.nunique().max() == 1


def test_niche_predictions_match_with_and_without_broadcast(spark, awkward_dir):
    broadcast_result = to_multiset(niche_models.infer_video_niche(spark, awkward_dir))
    with session_settings(spark, LARGE_INPUT_CONF):
        assert (
            to_multiset(niche_models.infer_video_niche(spark, awkward_dir))
            == broadcast_result
        )


def test_like_rate_models_match_closed_form_ridge_regression(spark, data_dir):
    videos = run_duckdb_query(
        data_dir,
        r"""SELECT niche, ln((likes + 1) / (views + 1)) AS target, 1 AS intercept, '?' IN title AS question,
            '!' IN title AS exclamation, regexp_matches(title, '\d') AS number,
            regexp_matches(title, '[(\[]') AS bracket, '#' IN title AS hashtag, isodow(published_at) >= 6 AS weekend
        FROM valid_videos WHERE niche IS NOT NULL QUALIFY count(*) OVER (PARTITION BY niche) >= 30""",
    ).to_pandas()
    terms, expected = videos.columns[2:], {}
    for niche, niche_df in videos.groupby("niche"):
        design_matrix = niche_df[terms].to_numpy(float)
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag(terms != "intercept"),
            design_matrix.T @ niche_df.target,
        )
        expected |= {
            (niche, term, len(niche_df)): value
            for term, value in zip(terms, coefficients, strict=True)
        }
    models = niche_models.engagement_driver_models(spark, data_dir).collect()
    assert {
        (row.niche, row.term, row.videos): row.coefficient for row in models
    } == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "search",
    [DEFAULT_SEARCH, SearchSettings(tile_rows=150, fan_out=32)],
    ids=["exact", "index"],
)
def test_related_videos_meet_top_five_recall_threshold(spark, data_dir, search):
    videos = read_valid_videos(spark, data_dir)
    vocabulary = Vocabulary.read(spark, data_dir)
    related = (
        similarity.related_videos(videos, vocabulary, search=search)
        .toPandas()
        .sort_values(["video_id", "place"])
    )
    vectors = unit_title_vectors(data_dir)
    cosine_similarities = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(cosine_similarities, -np.inf)
    rows, columns = (
        vectors.index.get_indexer(related[name])
        for name in ("video_id", "related_video_id")
    )

    assert related.place.tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert not related.duplicated(["video_id", "related_video_id"]).any()
    assert related.similarity.to_numpy() == pytest.approx(
        cosine_similarities[rows, columns], abs=1e-9
    )
    assert related.groupby("video_id").similarity.diff().max() < 1e-9
    assert (
        np.mean(related.similarity >= np.sort(cosine_similarities)[rows, -5] - 1e-9)
        >= 0.8
    )


def test_related_videos_match_whether_titles_are_shuffled_as_words_or_vectors(
    spark, themed_videos
):
    words = [word for topic_words in TOPICS.values() for word in topic_words]
    entries = list(
        zip(
            words,
            np.random.default_rng(2).normal(size=(len(words), 4)).tolist(),
            strict=True,
        )
    )
    word_vectors = spark.createDataFrame(entries, "word string, embedding array<float>")
    vocabulary = Vocabulary.of(
        word_vectors, spark.createDataFrame([("the",)], "word string"), dimensions=4
    )
    duplicate_titles = themed_videos.limit(20).selectExpr(
        "concat('copy ', video_id) AS video_id", "'rocket orbit' AS title"
    )
    videos = themed_videos.select("video_id", "title").union(duplicate_titles)

    def find_related_videos() -> pd.DataFrame:
        related = similarity.related_videos(
            videos, vocabulary, search=SearchSettings(tile_rows=100, fan_out=16)
        )
        return related.toPandas().sort_values(["video_id", "place"], ignore_index=True)

    broadcast_result = find_related_videos()
    with session_settings(spark, LARGE_INPUT_CONF):
        pd.testing.assert_frame_equal(
            find_related_videos(), broadcast_result, rtol=0, atol=2e-9
        )


def test_topic_clusters_meet_niche_inertia_baseline_and_support_assignment(
    spark, recorded_dir, warehouse
):
    def compute_squared_distances(labels: pd.Series) -> pd.Series:
        return ((vectors - vectors.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    vectors = unit_title_vectors(recorded_dir)
    topics = (
        similarity.cluster_title_topics(spark, recorded_dir, warehouse=warehouse)
        .toPandas()
        .set_index("video_id")
    )
    assert topics.squared_distance.to_dict() == pytest.approx(
        compute_squared_distances(topics.topic_no).to_dict(), abs=1e-9
    )

    niches = (
        run_duckdb_query(recorded_dir, "SELECT * FROM silver")
        .to_pandas()
        .set_index("video_id")
        .niche[vectors.index]
    )
    niche_labels = niches.where(
        niches.isin(niches.value_counts().index[:23]), "the rest"
    )
    assert (
        topics.squared_distance.sum()
        <= 1.05 * compute_squared_distances(niche_labels).sum()
    )

    videos = read_valid_videos(spark, recorded_dir)
    vocabulary = Vocabulary.read(spark, recorded_dir)
    assignments = (
        similarity.assign_topics(videos, vocabulary, warehouse)
        .toPandas()
        .set_index("video_id")
    )
    assert (assignments.topic_no[topics.index] == topics.topic_no).mean() >= 0.95


@pytest.fixture(scope="module")
def themed_videos(spark):
    """Generate videos for 20 channels per topic, each using 8 of the topic's 12 words."""
    rng, rows = random.Random(6), []
    for topic, words in TOPICS.items():
        for channel in range(20):
            channel_words = rng.sample(words, 8)
            titles = [
                channel_words[:4],
                channel_words[4:],
                *(rng.sample(channel_words, 4) for _ in range(4)),
            ]
            rows += [
                (f"{topic} {channel}", f"the {' '.join(title)}", rng.randrange(10_000))
                for title in titles
            ]
    rows += [
        ("music 0", "guitar riff newslang", 5),
        (None, "pasta sauce", 0),
        ("silent", "", 1),
        ("silent", None, 1),
    ]
    rows_with_ids = [(str(i), *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "video_id string, channel string, title string, views long"
    )


def test_learned_embeddings_cluster_by_topic_including_words_seen_once(
    spark, themed_videos, awkward_dir
):
    stop_words = read_stop_words(spark, awkward_dir)
    embeddings_df = embeddings.learn_word_vectors(
        themed_videos, stop_words, dimensions=4
    )
    vectors = {row.word: np.array(row.embedding) for row in embeddings_df.collect()}
    topic_by_word = {
        word: topic for topic, words in TOPICS.items() for word in words
    } | {"newslang": "music"}
    assert vectors.keys() == topic_by_word.keys()
    for word, vector in vectors.items():
        _, nearest_word = max(
            (vector @ vectors[other], other) for other in vectors if other != word
        )
        assert topic_by_word[nearest_word] == topic_by_word[word]

    keywords_df = keywords_by_meaning(
        themed_videos, Vocabulary.of(embeddings_df, stop_words, dimensions=4)
    )
    assert keywords_df.where("keyword = 'newslang'").count() == 1


def test_recommends_unused_words_from_channel_topic(spark, themed_videos, awkward_dir):
    used_pairs = {
        (row.channel, word)
        for row in themed_videos.collect()
        for word in (row.title or "").split()
    }
    recommendations = embeddings.recommend_words(
        themed_videos, read_stop_words(spark, awkward_dir), 2, dimensions=4
    )
    recommended_pairs = list(to_multiset(recommendations.select("channel", "keyword")))
    assert len(recommended_pairs) == 2 * 20 * len(TOPICS)
    assert not used_pairs.intersection(recommended_pairs)
    assert (
        np.mean(
            [word in TOPICS[channel.split()[0]] for channel, word in recommended_pairs]
        )
        >= 0.95
    )
