"""View growth metrics computed from irregularly sampled video snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trendloom.analytics.trending import CHART_SIZE
from trendloom.functions.columns import explode_records
from trendloom.functions.times import HOUR_MICROS, hours_between, utc_date
from trendloom.operators.cleaning import READING_ORDER, deduplicate_readings, readings
from trendloom.operators.joins import lookup
from trendloom.operators.ranking import top_per_group
from trendloom.operators.running import (
    next_value,
    previous_value,
    with_running_measures,
)
from trendloom.registry import job
from trendloom.settings import AS_OF
from trendloom.sources.inputs import read_snapshots
from trendloom.sources.scratch import materialize

LAUNCH_AGES_HOURS = (1, 6, 24, 168)
REFRESHES_PER_NICHE = 50


def compute_growth_intervals(snapshots: DataFrame) -> DataFrame:
    """Compute view gain, like gain and view velocity between consecutive readings of each video."""
    series = deduplicate_readings(readings(snapshots), "views", "likes")
    reading = F.struct("ingestion_time", "views", "likes")
    with_previous = with_running_measures(
        series, ["video_id"], ["ingestion_time"], before=previous_value(reading)
    )
    view_gain = F.col("views") - F.col("before.views")
    like_gain = F.col("likes") - F.col("before.likes")
    return with_previous.filter(F.isnotnull("before")).select(
        "video_id",
        F.col("before.ingestion_time").alias("from_time"),
        F.col("ingestion_time").alias("to_time"),
        view_gain.alias("view_gain"),
        like_gain.alias("like_gain"),
        _views_per_hour(F.col("before"), reading).alias("views_per_hour"),
        ((view_gain < 0) | (like_gain < 0)).alias("counter_fell"),
    )


def detect_title_changes(snapshots: DataFrame) -> DataFrame:
    """Return each title change with the views per hour before and after it.

    The exact change time between two readings is unknown, so that interval is excluded. The rates come from the
    last full interval with the old title and the first with the new title, and are null if there is none.
    """
    series = deduplicate_readings(
        readings(snapshots.filter(F.isnotnull("title"))), "views", "title"
    )
    reading = F.struct("ingestion_time", "views", "title")
    prev_reading = F.col("before")
    next_reading = F.col("after")
    with_adjacent = with_running_measures(
        series,
        ["video_id"],
        ["ingestion_time"],
        before=previous_value(reading),
        after=next_value(reading),
    )

    def build_change_record(
        start: Column, end: Column, is_old: bool, velocity: Column
    ) -> dict[str, object]:
        changed_at = F.when(start["title"] != end["title"], end["ingestion_time"])
        return {"seen_at": changed_at, "is_old": is_old, "pace": velocity}

    def velocity_if_same_title(start: Column, end: Column) -> Column:
        return F.when(start["title"] == end["title"], _views_per_hour(start, end))

    pre_change = build_change_record(
        reading, next_reading, True, velocity_if_same_title(prev_reading, reading)
    )
    post_change = build_change_record(
        prev_reading, reading, False, velocity_if_same_title(reading, next_reading)
    )
    change_records = with_adjacent.select(
        "video_id", "title", explode_records([pre_change, post_change])
    ).filter(F.isnotnull("seen_at"))
    return change_records.groupBy("video_id", "seen_at").agg(
        F.max_by("title", "is_old").alias("old_title"),
        F.min_by("title", "is_old").alias("new_title"),
        F.max_by("pace", "is_old").alias("views_per_hour_before"),
        F.min_by("pace", "is_old").alias("views_per_hour_after"),
    )


def find_stalest_videos(
    snapshots: DataFrame, as_of: datetime = AS_OF, count: int = REFRESHES_PER_NICHE
) -> DataFrame:
    """Return the top videos per niche by `unseen_views`: latest velocity times the hours since the last reading.

    Velocity is computed from a video's last two readings up to `as_of`. The niche comes from the latest of them.
    """
    series = deduplicate_readings(
        readings(snapshots).filter(F.col("ingestion_time") <= F.lit(as_of)),
        "views",
        "niche",
    )
    last_two = top_per_group(series, ["video_id"], [F.desc("ingestion_time")], 2)
    reading = F.struct("ingestion_time", "views", "niche")
    videos = last_two.groupBy("video_id").agg(
        F.min(reading).alias("before"), F.max(reading).alias("latest")
    )
    velocity = _views_per_hour(F.col("before"), F.col("latest"))
    growing_videos = videos.filter(
        F.isnotnull("latest.niche") & (F.col("latest.views") > F.col("before.views"))
    ).select(
        "latest.niche",
        "video_id",
        F.col("latest.ingestion_time").alias("last_read"),
        "latest.views",
        velocity.alias("views_per_hour"),
        (velocity * hours_between("latest.ingestion_time", F.lit(as_of))).alias(
            "unseen_views"
        ),
    )
    return top_per_group(
        growing_videos, ["niche"], [F.desc("unseen_views"), "video_id"], count
    )


def _views_per_hour(start: Column, end: Column) -> Column:
    return (end["views"] - start["views"]) / hours_between(
        start["ingestion_time"], end["ingestion_time"]
    )


def build_daily_series(snapshots: DataFrame) -> DataFrame:
    """Return forward-filled closing views and daily gains for every date from a video's first reading to its last."""
    daily_views = (
        deduplicate_readings(readings(snapshots), "views")
        .groupBy("video_id", utc_date("ingestion_time").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.max_by("views", "ingestion_time").alias("closing_views"),
        )
    )
    date_ranges = daily_views.withColumns(
        {
            "view_gain": F.col("closing_views")
            - F.lag("closing_views").over(_video_date_window()),
            "holds_until": F.coalesce(
                F.date_sub(F.lead("date").over(_video_date_window()), 1), "date"
            ),
        }
    )
    filled = date_ranges.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.datediff("holds_until", "date")))
    )
    has_reading = F.col("days_on") == 0
    return filled.select(
        "video_id",
        F.date_add("date", "days_on").alias("series_date"),
        F.when(has_reading, F.col("readings")).otherwise(0).alias("readings"),
        "closing_views",
        F.when(has_reading, F.col("view_gain")).otherwise(0).alias("view_gain"),
    )


def find_fastest_accelerating(
    snapshots: DataFrame, count: int = CHART_SIZE
) -> DataFrame:
    """Return the top videos per date by day-over-day increase in view gain.

    Videos need readings on three consecutive days. The previous gain must be non-negative, because a counter
    that dropped and recovered would otherwise look like a spike.
    """
    by_video_date = readings(snapshots).groupBy(
        "video_id", utc_date("ingestion_time").alias("date")
    )
    daily_views = by_video_date.agg(
        F.max_by("views", F.struct(*READING_ORDER)).alias("closing_views")
    )
    today, yesterday, two_days_ago = (
        F.lag("closing_views", offset).over(_video_date_window()) for offset in range(3)
    )
    gains = daily_views.withColumns(
        {
            "view_gain": today - yesterday,
            "previous_gain": yesterday - two_days_ago,
            "unbroken": F.datediff("date", F.lag("date", 2).over(_video_date_window()))
            == 2,
        }
    )
    accelerating = gains.filter(
        "unbroken AND previous_gain >= 0 AND view_gain > previous_gain"
    )
    with_acceleration = accelerating.withColumn(
        "acceleration", F.col("view_gain") - F.col("previous_gain")
    )
    top_videos = top_per_group(
        with_acceleration, ["date"], [F.desc("acceleration"), "video_id"], count
    )
    return top_videos.selectExpr(
        "date AS chart_date",
        "place",
        "video_id",
        "view_gain",
        "previous_gain",
        "acceleration",
    )


def _video_date_window() -> WindowSpec:
    """Return a per-video window ordered by date. Expects one row per video and date, which bounds partition size."""
    return Window.partitionBy("video_id").orderBy("date")


def interpolate_views_at_ages(
    snapshots: DataFrame, ages_hours: Sequence[int] = LAUNCH_AGES_HOURS
) -> DataFrame:
    """Estimate each video's views at fixed ages by linear interpolation between the surrounding readings.

    The nearest readings are found by aggregation, which avoids sorting or collecting each video's readings.
    """
    series = materialize(
        deduplicate_readings(readings(snapshots), "views", "published_at")
    )
    upload_times = (
        series.groupBy("video_id")
        .agg(F.min("published_at").alias("upload"))
        .filter(F.isnotnull("upload"))
    )
    age_micros = F.unix_micros("ingestion_time") - F.unix_micros("upload")
    by_video = (
        lookup(series, upload_times, ["video_id"])
        .withColumn("age", age_micros)
        .groupBy("video_id")
    )
    estimates = by_video.agg(
        *(
            _interpolate_views(hours * HOUR_MICROS).alias(f"at_{hours}")
            for hours in ages_hours
        )
    )
    views_by_age = explode_records(
        {"age_hours": hours, "estimated_views": F.col(f"at_{hours}")}
        for hours in ages_hours
    )
    return estimates.select("video_id", views_by_age).filter(
        F.isnotnull("estimated_views")
    )


def _interpolate_views(target_age: int) -> Column:
    """Build an aggregate that interpolates `views` at `target_age`; null unless there are readings on both sides."""
    age = F.col("age")
    age_before = F.when(age <= target_age, age)
    age_after = F.when(age >= target_age, age)
    start_views = F.max_by("views", age_before)
    end_views = F.min_by("views", age_after)
    fraction = F.zeroifnull(
        F.try_divide(
            target_age - F.max(age_before), F.min(age_after) - F.max(age_before)
        )
    )
    return start_views + (end_views - start_views) * fraction


def growth_curves(snapshots: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit ln(views) = log_scale + growth_exponent * ln(age in hours) per video using regression aggregates."""
    series = deduplicate_readings(readings(snapshots), "views", "published_at")
    points = series.withColumn(
        "age", hours_between("published_at", "ingestion_time")
    ).filter("views > 0 AND age > 0")
    x, y = F.log("age"), F.log("views")
    fits = points.groupBy("video_id").agg(
        F.count("*").alias("points"),
        F.regr_slope(y, x).alias("growth_exponent"),
        F.regr_intercept(y, x).alias("log_scale"),
        F.regr_r2(y, x).alias("r_squared"),
        ((F.min("age") < F.max("age")) & (F.min("views") < F.max("views"))).alias(
            "varies"
        ),
    )
    return fits.filter((F.col("points") >= min_points) & F.col("varies")).drop("varies")


@job
def view_growth_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure view velocity between consecutive snapshots and flag counter decreases."""
    return compute_growth_intervals(read_snapshots(spark, data_dir))


@job
def title_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views per hour before and after each title change to measure its impact."""
    return detect_title_changes(read_snapshots(spark, data_dir))


@job
def daily_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular snapshots into a gap-filled daily series of closing views and gains per video."""
    return build_daily_series(read_snapshots(spark, data_dir))


@job
def accelerating_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top twenty videos by acceleration, to detect renewed growth that lifetime velocity hides."""
    return find_fastest_accelerating(read_snapshots(spark, data_dir))


@job
def views_at_fixed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate views at 1, 6, 24 and 168 hours after upload, so that launches can be compared fairly."""
    return interpolate_views_at_ages(read_snapshots(spark, data_dir))


@job
def fit_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each tracked video to distinguish growing videos from those that have plateaued."""
    return growth_curves(read_snapshots(spark, data_dir))


@job
def refresh_priorities(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    count: int = REFRESHES_PER_NICHE,
) -> DataFrame:
    """List the videos with the stalest view counts in each niche (fifty by default) for its poller to refresh first."""
    return find_stalest_videos(read_snapshots(spark, data_dir), as_of, count)
