"""Trending video analytics: rankings, rollups and score comparisons."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records, first_matching_label
from trendloom.functions.scores import (
    DEFAULT_WEIGHTS,
    TrendWeights,
    round_score,
    hours_since_publish,
    trend_score,
)
from trendloom.functions.times import end_of_day, utc_date
from trendloom.operators.cleaning import READING_ORDER, first_seen, readings
from trendloom.operators.quality import valid_videos
from trendloom.operators.quantiles import with_rank_counts
from trendloom.operators.ranking import last_per_key, top_per_group
from trendloom.operators.running import rows_before, with_running_measures
from trendloom.plans.gold import score_videos
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.settings import AS_OF
from trendloom.sources.inputs import read_snapshots, read_valid_videos

CHART_SIZE = 20

# Like rates are unreliable below this view count.
MIN_VIEWS_FOR_RATE = 100

WEIGHTS_WITHOUT_REACH = TrendWeights(velocity=0.6, engagement=0.4, reach=0.0)


def top_trending(
    snapshots: DataFrame,
    as_of: datetime = AS_OF,
    count: int = CHART_SIZE,
    weights: TrendWeights = DEFAULT_WEIGHTS,
    ties: Sequence[str] = ("snapshot_id",),
) -> DataFrame:
    """Return the top videos by the trend score of their first-seen snapshot; `ties` columns break timestamp ties."""
    events = snapshots.select(*EVENT_FIELDS, *ties).drop("channel")
    scored = score_videos(valid_videos(first_seen(events, ties)), as_of, weights)
    top_videos = top_per_group(
        scored.filter(F.isnotnull("trend_score")),
        [],
        [F.desc("trend_score"), "video_id"],
        count,
    )
    return top_videos.select(
        "place", "video_id", "title", "niche", "views", "likes", "trend_score"
    )


def top_engagement(
    scored: DataFrame, count: int = CHART_SIZE, min_views: int = MIN_VIEWS_FOR_RATE
) -> DataFrame:
    """Return the top videos by like rate in each age bucket."""
    order = [F.desc("engagement_rate"), F.desc("views"), "video_id"]
    top_videos = top_per_group(
        scored.filter(F.col("views") >= min_views), ["time_bucket"], order, count
    )
    return top_videos.select(
        "time_bucket", "place", "video_id", "title", "views", "likes", "engagement_rate"
    )


def roll_up_scores(scored: DataFrame) -> DataFrame:
    """Roll up views and scores by niche and age bucket, by niche, and overall; `grain` identifies the level."""
    grain = first_matching_label(
        {
            "niche_bucket": F.grouping("time_bucket") == 0,
            "niche": F.grouping("niche") == 0,
        },
        "all",
    )
    totals = scored.rollup("niche", "time_bucket").agg(
        grain.alias("grain"),
        F.count("*").alias("videos"),
        F.sum("views").alias("total_views"),
        F.count("trend_score").alias("scored_videos"),
        F.avg("trend_score").alias("avg_trend_score"),
        F.max("trend_score").alias("max_trend_score"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compare_weights(
    scored: DataFrame, alt_weights: TrendWeights = WEIGHTS_WITHOUT_REACH
) -> DataFrame:
    """Compare each scored video's global rank under its current score and under `alt_weights`."""
    alt_score = trend_score(F.col("hours_since_publish"), alt_weights).alias(
        "alt_score"
    )
    scores = scored.filter(F.isnotnull("trend_score")).select(
        "video_id", "trend_score", alt_score
    )
    ranked = _with_rank(
        _with_rank(scores, "trend_score", "trend_place"), "alt_score", "alt_place"
    )
    return ranked.withColumn("place_shift", F.col("trend_place") - F.col("alt_place"))


def _with_rank(videos: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    with_sort_key = videos.withColumn("_descending", -round_score(score_col))
    numbered = with_running_measures(
        with_sort_key, [], ["_descending", "video_id"], _better=rows_before()
    )
    return numbered.select(*videos.columns, (F.col("_better") + 1).alias(rank_col))


def score_within_niche(
    scored: DataFrame, weights: TrendWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score videos by their weighted within-niche percentiles (as in `cume_dist`) of velocity, engagement and views."""
    measures = {
        "velocity_standing": ("view_velocity", weights.velocity),
        "engagement_standing": ("engagement_rate", weights.engagement),
        "views_standing": ("views", weights.reach),
    }
    rounded = [
        round_score(column).cast("double").alias(name)
        for name, (column, _) in measures.items()
    ]
    unpivoted = filter_comparable_videos(scored).unpivot(
        ["video_id", "niche"], rounded, "measure", "value"
    )
    ranked = with_rank_counts(unpivoted, ["niche", "measure"], "value")
    cume_dist = F.col("rows_at_most") / F.col("group_rows")
    percentiles = ranked.groupBy("video_id", "niche").agg(
        *(
            F.max(F.when(F.col("measure") == name, cume_dist)).alias(name)
            for name in measures
        )
    )
    return percentiles.withColumn(
        "relative_score",
        sum(weight * F.col(name) for name, (_, weight) in measures.items()),
    )


def filter_comparable_videos(scored: DataFrame) -> DataFrame:
    """Return scored videos that have a niche, are already published and have at least one view."""
    return scored.filter(
        F.isnotnull("niche") & (F.col("views") > 0) & (F.col("hours_since_publish") > 0)
    )


def _compute_daily_scores(
    snapshots: DataFrame, weights: TrendWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each video's latest snapshot per day as of end of day; the score is null if unviewed or unpublished."""
    with_date = readings(snapshots).select(
        utc_date("ingestion_time").alias("chart_date"),
        "video_id",
        "published_at",
        "views",
        "likes",
        *READING_ORDER
    )
    daily_latest = last_per_key(with_date, ["chart_date", "video_id"], READING_ORDER)
    age_hours = hours_since_publish(end_of_day("chart_date"))
    return daily_latest.withColumn(
        "trend_score", F.when(age_hours > 0, trend_score(age_hours, weights))
    )


def build_daily_charts(snapshots: DataFrame, count: int = CHART_SIZE) -> DataFrame:
    """Build daily charts from end-of-day trend scores, including each video's previous-day rank."""
    scored = _compute_daily_scores(snapshots).filter(F.isnotnull("trend_score"))
    charts = top_per_group(
        scored, ["chart_date"], [F.desc("trend_score"), "video_id"], count
    )

    # Each video has at most one chart row per day, so window partition size is bounded by the number of dates.
    previous_day_window = (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date("chart_date"))
        .rangeBetween(-1, -1)
    )
    previous_rank = F.max("place").over(previous_day_window).alias("previous_place")
    return charts.select(
        "chart_date", "place", "video_id", "views", "trend_score", previous_rank
    )


def backtest(
    snapshots: DataFrame,
    weights: TrendWeights = DEFAULT_WEIGHTS,
    count: int = CHART_SIZE,
) -> DataFrame:
    """Compare the next-day view gain of each day's top videos under three ranking strategies.

    `score_gain` ranks by trend score, `views_gain` by view count (the baseline), and `best_gain` by
    actual gain (the upper bound). Only scored videos that also have a snapshot on the next day are
    included, and negative gains are clipped to zero.
    """
    # Each video has one row per day, so window partition size is bounded by the number of dates.
    video_window = Window.partitionBy("video_id").orderBy("chart_date")
    has_next_day = (
        F.datediff(F.lead("chart_date").over(video_window), "chart_date") == 1
    )
    gain = F.when(
        has_next_day,
        F.greatest(F.lead("views").over(video_window) - F.col("views"), F.lit(0)),
    )
    with_gain = (
        _compute_daily_scores(snapshots, weights)
        .withColumn("gain", gain)
        .dropna(subset=["gain", "trend_score"])
    )

    rankings = {"score_gain": "trend_score", "views_gain": "views", "best_gain": "gain"}
    metrics = explode_records(
        {"ranking": name, "merit": F.col(column).cast("double")}
        for name, column in rankings.items()
    )
    candidates = with_gain.select("chart_date", "video_id", "gain", metrics)
    charts = top_per_group(
        candidates, ["chart_date", "ranking"], [F.desc("merit"), "video_id"], count
    )
    daily_gains = (
        charts.groupBy("chart_date").pivot("ranking", list(rankings)).sum("gain")
    )
    return daily_gains.withColumn(
        "captured_share", F.try_divide("score_gain", "best_gain")
    )


@job
def top_trending_videos(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the top 20 videos by trend score, computed from raw snapshots."""
    return top_trending(read_snapshots(spark, data_dir), as_of)


@job
def top_engagement_videos(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the top 20 videos by like rate in each age bucket."""
    return top_engagement(score_videos(read_valid_videos(spark, data_dir), as_of))


@job
def viral_metrics_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize views and trend scores by niche and age bucket, with subtotals and a grand total."""
    return roll_up_scores(score_videos(read_valid_videos(spark, data_dir), as_of))


@job
def trend_weight_comparison(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all videos with and without the reach term to show how changing the weights affects each rank."""
    return compare_weights(score_videos(read_valid_videos(spark, data_dir), as_of))


@job
def niche_relative_trend_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score videos by within-niche percentiles, so that raw velocity doesn't dominate the other terms."""
    return score_within_niche(score_videos(read_valid_videos(spark, data_dir), as_of))


@job
def daily_trending_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily top-20 charts, including each video's previous-day rank."""
    return build_daily_charts(read_snapshots(spark, data_dir))


@job
def trend_score_backtest(
    spark: SparkSession, data_dir: str, *, weights: TrendWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Backtest each day's trend chart against next-day view growth to help tune the weights."""
    return backtest(read_snapshots(spark, data_dir), weights)
