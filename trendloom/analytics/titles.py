"""Video performance by title features: phrases, hashtags, punctuation and copied titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records
from trendloom.functions.scores import audience_averages, engagement_rate
from trendloom.functions.text import (
    extract_bigrams,
    title_pattern_flags,
    words,
    extract_hashtags,
)
from trendloom.operators.quantiles import medians
from trendloom.operators.words import remove_stop_words
from trendloom.registry import job
from trendloom.sources.inputs import read_stop_words, read_valid_videos
from trendloom.sources.scratch import materialize

LONG_TITLE_CHARACTERS = 60


def extract_keyphrases(
    videos: DataFrame, stop_words: DataFrame, min_videos: int = 3
) -> DataFrame:
    """Return bigrams that appear in at least `min_videos` titles, with average views and engagement."""
    phrases = videos.select(
        F.explode(extract_bigrams("title")).alias("phrase"), "views", "likes"
    )
    totals = phrases.groupBy("phrase").agg(
        F.count("*").alias("videos"), *audience_averages()
    )
    frequent_phrases = totals.filter(F.col("videos") >= min_videos).withColumns(
        {
            "_first": F.substring_index("phrase", " ", 1),
            "_second": F.substring_index("phrase", " ", -1),
        }
    )
    for word_col in ("_first", "_second"):
        frequent_phrases = remove_stop_words(frequent_phrases, stop_words, word_col)
    return frequent_phrases.select(*totals.columns)


def summarize_hashtag_performance(videos: DataFrame) -> DataFrame:
    """Aggregate video and channel counts, average views and engagement for each hashtag used in titles."""
    hashtags = videos.select(
        F.explode(extract_hashtags("title")).alias("hashtag"),
        "channel",
        "views",
        "likes",
    )
    return hashtags.groupBy("hashtag").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel").alias("channels"),
        *audience_averages(),
    )


def compare_title_patterns(videos: DataFrame) -> DataFrame:
    """Return one row per title pattern, comparing matching and non-matching videos."""
    patterns = title_pattern_flags("title") | {
        "long": F.length("title") > LONG_TITLE_CHARACTERS
    }
    rate = engagement_rate()
    keys = ["title_pattern", "matches"]
    # Pre-aggregate by pattern flags and views before exploding into one row per pattern.
    grouped = videos.withColumns(patterns).groupBy(*patterns, "views")
    totals = materialize(
        grouped.agg(
            F.count("*").alias("ties"),
            F.sum(rate).alias("rates"),
            F.count(rate).alias("rated"),
        )
    )
    exploded = totals.select(
        "*",
        explode_records(
            {"title_pattern": name, "matches": F.col(name)} for name in patterns
        ),
    )
    averages = exploded.groupBy(*keys).agg(
        F.try_divide(F.sum("rates"), F.sum("rated")).alias("avg_engagement")
    )
    metrics = medians(
        exploded, keys, "views", "median_views", count="videos", weight="ties"
    ).join(averages, keys)

    all_patterns = videos.sparkSession.range(1).select(
        explode_records({"title_pattern": name} for name in patterns)
    )
    pivot_cols = [
        F.max(F.when(F.col("matches") == matches, F.col(metric))).alias(
            f"{metric}_{suffix}"
        )
        for metric in ("videos", "median_views", "avg_engagement")
        for suffix, matches in (("with", True), ("without", False))
    ]
    pivoted = (
        metrics.unionByName(all_patterns, allowMissingColumns=True)
        .groupBy("title_pattern")
        .agg(*pivot_cols)
    )
    return pivoted.fillna(0, ["videos_with", "videos_without"])


def find_copied_titles(videos: DataFrame, min_words: int = 3) -> DataFrame:
    """Return titles reused by other channels after the first upload, with the copies' share of views.

    Titles with fewer than `min_words` words are excluded, since they can match by chance.
    """
    by_title_and_channel = videos.filter(F.isnotnull("channel")).groupBy(
        "title", "channel"
    )
    channel_stats = by_title_and_channel.agg(
        F.min(F.struct("published_at", "video_id")).alias("upload"),
        F.count("*").alias("videos"),
        F.sum(F.col("views").cast("double")).alias("views"),
    )
    title_stats = channel_stats.groupBy("title").agg(
        F.min(F.struct("upload", "channel", "videos", "views")).alias("first"),
        F.count("*").alias("channels"),
        F.sum("videos").alias("videos"),
        F.sum("views").alias("views"),
    )
    return title_stats.filter(
        (F.col("channels") > 1) & (F.size(words("title")) >= min_words)
    ).select(
        "title",
        F.col("first.upload.video_id").alias("first_video_id"),
        F.col("first.channel").alias("first_channel"),
        F.col("first.upload.published_at").alias("first_published_at"),
        (F.col("videos") - F.col("first.videos")).alias("copies"),
        (F.col("channels") - 1).alias("copying_channels"),
        F.try_divide(F.col("views") - F.col("first.views"), "views").alias(
            "copied_view_share"
        ),
    )


@job
def title_keyphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring bigrams in titles, with their average views and engagement."""
    return extract_keyphrases(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def written_hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure usage and video performance for each hashtag that appears in titles."""
    return summarize_hashtag_performance(read_valid_videos(spark, data_dir))


@job
def title_pattern_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance by title pattern: questions, exclamations, numbers, brackets, hashtags and long titles."""
    return compare_title_patterns(read_valid_videos(spark, data_dir))


@job
def copied_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely re-uploads (titles later reused by other channels) and their share of views."""
    return find_copied_titles(read_valid_videos(spark, data_dir))
