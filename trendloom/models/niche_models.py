"""Niche models: a title classifier and per-niche like-rate regressions."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import (
    distinct_words,
    fold_text,
    title_pattern_flags,
    words,
)
from trendloom.functions.times import utc_weekday
from trendloom.models.evaluation import report_metric, split_by_upload
from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.operators.keywords import repartition_by_video
from trendloom.operators.ranking import top_per_group
from trendloom.operators.word_lists import top_voted_label
from trendloom.registry import job
from trendloom.sources.inputs import read_valid_videos
from trendloom.sources.scratch import Staged, materialize, stage
from trendloom.sources.tables import ReplaceTable
from trendloom.sources.warehouse import Warehouse

FIRST_TEST_UPLOAD = datetime(2024, 1, 21, tzinfo=UTC)

# Votes are scaled to integers so that sums are order-independent and identical titles get identical predictions.
_VOTE_SCALE = 10**9


class NicheClassifier:
    """Predicts a video's niche from its title. The model is stored in two tables, so vocabulary size is unbounded.

    A word votes for each niche that has at least `min_share` of its titles, weighted by the squared share.
    One discriminative word therefore outweighs many generic ones, and the number of votes per word stays
    small regardless of the number of niches. `smoothing` is a pseudocount added to each word's title count
    to down-weight rare words.
    """

    def __init__(self, warehouse: Warehouse):
        self.votes = ReplaceTable(warehouse, "niche_model_votes")
        self.sizes = ReplaceTable(warehouse, "niche_model_sizes")

    def fit(
        self, train_df: DataFrame, smoothing: float = 1.0, min_share: float = 0.15
    ) -> None:
        """Train on the `title` and `niche` columns, and save the model."""
        title_words = train_df.select(
            "niche", F.explode(distinct_words("title")).alias("word")
        )
        counts = materialize(title_words.groupBy("word", "niche").count())
        totals = counts.groupBy("word").agg((F.sum("count") + smoothing).alias("total"))
        share = F.col("count") / F.col("total")
        predictive_df = lookup(counts, totals, ["word"]).where(share >= min_share)
        self.votes.replace(
            predictive_df.select(
                "word",
                "niche",
                F.round(_VOTE_SCALE * share**2).cast("long").alias("vote"),
            )
        )
        self.sizes.replace(train_df.groupBy("niche").agg(F.count("*").alias("videos")))

    def commonest_niche(self) -> str | None:
        """Return the niche with the most training videos, or None if the training set was empty."""
        return (
            self.sizes.read()
            .agg(F.min_by("niche", F.struct(-F.col("videos"), "niche")))
            .first()[0]
        )

    def predict(self, videos: DataFrame) -> DataFrame:
        """Replace `title` with the saved model's `predicted_niche`, using the majority class if no word is known."""
        votes = F.collect_list(F.struct(F.col("niche").alias("label"), "vote")).alias(
            "votes"
        )
        votes_by_word = stage(
            self.votes.read().groupBy(F.col("word").alias("keyword")).agg(votes)
        )
        prediction = F.coalesce("label", F.lit(self.commonest_niche())).alias(
            "predicted_niche"
        )
        return _with_predicted_label(videos, votes_by_word).select(
            *videos.drop("title").columns, prediction
        )


def _with_predicted_label(videos: DataFrame, votes_by_word: Staged) -> DataFrame:
    """Add the top-voted `label` for each title. Avoids a shuffle if the model is small enough to broadcast."""
    if fits_broadcast(votes_by_word):
        return videos.withColumn(
            "label", top_voted_label(words("title"), votes_by_word)
        )
    passthrough_cols = videos.drop("title").columns
    title_words = repartition_by_video(videos).withColumn(
        "keyword", F.explode_outer(distinct_words("title"))
    )
    votes = lookup(title_words, votes_by_word, ["keyword"], "left").select(
        *passthrough_cols, F.inline_outer("votes")
    )
    vote_totals = votes.groupBy(*passthrough_cols, "label").agg(
        F.sum("vote").alias("votes")
    )
    return top_per_group(vote_totals, ["video_id"], [F.desc("votes"), "label"], 1)


def infer_niches(
    videos: DataFrame, warehouse: Warehouse, test_start: datetime = FIRST_TEST_UPLOAD
) -> DataFrame:
    """Train on labelled videos uploaded before `test_start`, predict every video's niche, and report test accuracy."""
    data_split = F.when(F.isnull("niche"), "unlabelled").otherwise(
        split_by_upload(test_start)
    )
    split_df = videos.select(
        "video_id",
        "title",
        data_split.alias("data_split"),
        fold_text("niche").alias("known_niche"),
    )
    classifier = NicheClassifier(warehouse)
    classifier.fit(
        split_df.where(F.col("data_split") == "train").withColumnRenamed(
            "known_niche", "niche"
        )
    )
    scored_df = materialize(classifier.predict(split_df))
    predictions = (F.col("predicted_niche"), classifier.commonest_niche())
    correct_flags = [(F.col("known_niche") == pred).cast("int") for pred in predictions]
    report_metric(scored_df, warehouse, "niche_classifier", "accuracy", *correct_flags)
    return scored_df


def fit_like_rate_models(
    videos: DataFrame, min_videos: int = 30, penalty: float = 1.0
) -> DataFrame:
    """Fit one ridge regression per niche of the log like rate on title-pattern and weekend-upload flags.

    All features are binary, so a niche's videos aggregate to a count and a sum for each of at most 64
    feature combinations. These are sufficient statistics for the fit, and the only data sent to Python.
    """
    features = title_pattern_flags("title") | {
        "weekend": utc_weekday("published_at") >= 6
    }
    flag_cols = list(features)

    def fit_ridge(pdf: pd.DataFrame) -> pd.DataFrame:
        flags = pdf[flag_cols].to_numpy(float)
        counts = pdf["videos"].to_numpy()
        sums = pdf["target_sum"].to_numpy()
        total = counts.sum()
        means = counts @ flags / total
        centred = flags - means
        slopes = np.linalg.solve(
            (centred.T * counts) @ centred + penalty * np.eye(len(flag_cols)),
            centred.T @ sums,
        )
        slopes[np.ptp(flags, axis=0) == 0] = 0.0
        coefficients = [sums.sum() / total - means @ slopes, *slopes]
        terms = pd.DataFrame(
            {"term": ["intercept", *flag_cols], "coefficient": coefficients}
        )
        return terms.assign(niche=pdf["niche"].iloc[0], videos=total)

    target = F.log((F.col("likes") + 1.0) / (F.col("views") + 1.0))
    features_df = videos.where(F.isnotnull("niche")).withColumns(features)
    stats = features_df.groupBy("niche", *flag_cols).agg(
        F.count("*").alias("videos"), F.sum(target).alias("target_sum")
    )
    schema = "niche string, term string, coefficient double, videos long"
    return (
        stats.groupBy("niche")
        .applyInPandas(fit_ridge, schema)
        .where(F.col("videos") >= min_videos)
    )


@job
def infer_video_niche(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a niche classifier on titles, and infer the niche of unlabelled videos."""
    return infer_niches(
        read_valid_videos(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


@job
def engagement_driver_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the like rate on title features and weekend uploads per niche, controlling each for the others."""
    return fit_like_rate_models(read_valid_videos(spark, data_dir))
