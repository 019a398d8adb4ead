"""Title keyword analytics: extraction, frequency, and rankings by niche and publish date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import row_count
from trendloom.functions.scores import audience_averages
from trendloom.functions.text import hashtag
from trendloom.functions.times import utc_date
from trendloom.operators.joins import lookup
from trendloom.operators.keywords import (
    Vocabulary,
    keywords_by_meaning,
    extract_tfidf_keywords,
)
from trendloom.operators.ranking import top_per_group
from trendloom.operators.words import count_title_words, explode_title_words
from trendloom.plans.gold import score_videos
from trendloom.registry import job
from trendloom.settings import AS_OF
from trendloom.sources.inputs import read_stop_words, read_valid_videos
from trendloom.sources.scratch import materialize


def compute_word_frequencies(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each title word's video, occurrence and channel counts, and its share of all videos."""
    by_word = count_title_words(videos.select("title", "channel"), stop_words).groupBy(
        "keyword"
    )
    totals = by_word.agg(
        F.count("*").alias("videos"),
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("channel").alias("channels"),
    )
    return totals.withColumn("video_share", F.col("videos") / row_count(videos))


def top_videos_by_word(
    scored: DataFrame, stop_words: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` videos by trend score for each title word."""
    title_words = explode_title_words(
        scored.filter(F.isnotnull("trend_score")), stop_words
    )
    top_videos = top_per_group(
        title_words, ["keyword"], [F.desc("trend_score"), "video_id"], count
    )
    return top_videos.select(
        "keyword", "place", "video_id", "channel", "views", "trend_score"
    )


def hashtags_by_niche(
    videos: DataFrame, stop_words: DataFrame, count: int = 10, min_videos: int = 2
) -> DataFrame:
    """Return each niche's top TF-IDF keywords by average views, formatted as hashtags."""
    keywords = extract_tfidf_keywords(
        videos.select("video_id", "title", "niche", "views", "likes"), stop_words
    )
    by_keyword = keywords.filter(F.isnotnull("niche")).groupBy("niche", "keyword")
    totals = by_keyword.agg(F.count("*").alias("videos"), *audience_averages()).filter(
        F.col("videos") >= min_videos
    )
    top_words = top_per_group(
        totals, ["niche"], [F.desc("avg_views"), "keyword"], count
    )
    return top_words.select(
        "niche",
        "place",
        hashtag("keyword").alias("hashtag"),
        "videos",
        "avg_views",
        "avg_engagement",
    )


def find_rising_words(
    videos: DataFrame,
    stop_words: DataFrame,
    count: int = 10,
    days: int = 7,
    min_videos: int = 2,
) -> DataFrame:
    """Return the fastest-growing words per publish date versus their add-one smoothed mean over the prior `days`."""
    titles = videos.select(utc_date("published_at").alias("publish_date"), "title")
    daily = (
        explode_title_words(titles, stop_words)
        .groupBy("publish_date", "keyword")
        .agg(F.count("*").alias("videos"))
    )

    # Each word has one row per date, so window partition size is bounded by the number of dates.
    lookback_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("publish_date"))
        .rangeBetween(-days, -1)
    )
    with_baseline = daily.withColumn(
        "prior_videos", F.zeroifnull(F.sum("videos").over(lookback_window))
    )
    with_growth = with_baseline.withColumn(
        "growth", days * F.col("videos") / (F.col("prior_videos") + days)
    )
    rising = with_growth.filter((F.col("videos") >= min_videos) & (F.col("growth") > 1))
    top_words = top_per_group(
        rising, ["publish_date"], [F.desc("growth"), F.desc("videos"), "keyword"], count
    )
    return top_words.select(
        "publish_date", "place", "keyword", "videos", "prior_videos", "growth"
    )


def find_distinctive_words(
    videos: DataFrame, stop_words: DataFrame, count: int = 10, min_videos: int = 3
) -> DataFrame:
    """Return the top words per niche, ranked by the fraction of each word's videos that belong to the niche."""
    titles = videos.filter(F.isnotnull("niche")).select("niche", "title")
    by_niche_and_word = explode_title_words(titles, stop_words).groupBy(
        "niche", "keyword"
    )
    niche_counts = materialize(
        by_niche_and_word.agg(F.count("*").alias("niche_videos"))
    )
    overall_counts = niche_counts.groupBy("keyword").agg(
        F.sum("niche_videos").alias("all_videos")
    )
    frequent_words = lookup(
        niche_counts.filter(F.col("niche_videos") >= min_videos),
        overall_counts.filter(F.col("all_videos") >= min_videos),
        ["keyword"],
    )

    niche_share = F.col("niche_videos") / F.col("all_videos")
    top_words = top_per_group(
        frequent_words,
        ["niche"],
        [niche_share.desc(), F.desc("niche_videos"), "keyword"],
        count,
    )
    niche_sizes = titles.groupBy("niche").agg(F.count("*").alias("size"))
    lift = (niche_share / (F.col("size") / row_count(titles))).alias("lift")
    return top_words.join(niche_sizes, "niche").select(
        "niche", "place", "keyword", "niche_videos", "all_videos", lift
    )


@job
def title_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three keywords of each title by TF-IDF score."""
    titles = read_valid_videos(spark, data_dir).select("video_id", "title")
    return extract_tfidf_keywords(titles, read_stop_words(spark, data_dir)).select(
        "video_id", "place", "keyword", "score"
    )


@job
def title_keywords_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three keywords of each title by semantic similarity to the full title."""
    titles = read_valid_videos(spark, data_dir).select("video_id", "title")
    keywords = keywords_by_meaning(titles, Vocabulary.read(spark, data_dir))
    return keywords.select("video_id", "place", "keyword", "similarity")


@job
def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word is used in titles, and by how many videos and channels."""
    return compute_word_frequencies(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def keyword_top_videos(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the top five videos by trend score for each title word."""
    scored = score_videos(read_valid_videos(spark, data_dir), as_of)
    return top_videos_by_word(scored, read_stop_words(spark, data_dir))


@job
def niche_hashtag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten hashtags per niche from the title keywords with the highest average views."""
    return hashtags_by_niche(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten fastest-growing title words per publish date, relative to the previous week."""
    return find_rising_words(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def niche_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten title words most specific to each niche."""
    return find_distinctive_words(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )
