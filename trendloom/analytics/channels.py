"""Channel analytics: rankings, breakout videos and alias resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import whole_second_hours
from trendloom.operators.graphs import with_components
from trendloom.operators.joins import lookup
from trendloom.operators.quantiles import medians, with_rank_counts
from trendloom.operators.running import (
    previous_value,
    with_running_measures,
    with_trailing_values,
)
from trendloom.registry import job
from trendloom.sources.inputs import read_snapshots, read_valid_videos
from trendloom.sources.scratch import materialize, stage

_UPLOAD_ORDER = ("published_at", "video_id")


def rank_channels(videos: DataFrame) -> DataFrame:
    """Rank channels by views, with their totals, median views, top video and median upload interval."""
    uploads = videos.filter(F.isnotnull("channel")).select(
        "channel", *_UPLOAD_ORDER, "views", "likes"
    )
    totals = uploads.groupBy("channel").agg(
        F.count("*").alias("videos"),
        F.sum("views").alias("total_views"),
        F.try_divide(F.sum("likes"), F.sum("views")).alias("engagement_rate"),
        F.min_by("video_id", F.struct(-F.col("views"), "video_id")).alias(
            "top_video_id"
        ),
    )
    ranked = with_rank_counts(materialize(totals), [], "total_views")
    return ranked.join(_compute_upload_medians(uploads), "channel").select(
        "channel",
        "videos",
        "total_views",
        "engagement_rate",
        "median_views",
        "top_video_id",
        "median_gap_hours",
        (F.col("group_rows") - F.col("rows_at_most") + 1).alias("place"),
    )


def _compute_upload_medians(uploads: DataFrame) -> DataFrame:
    """Compute each channel's median views and median hours between uploads in a single pass."""
    with_previous = with_running_measures(
        uploads.drop("likes"),
        ["channel"],
        _UPLOAD_ORDER,
        _before=previous_value("published_at"),
    )
    measures = {
        "median_views": F.col("views").cast("double"),
        "median_gap_hours": whole_second_hours("_before", "published_at"),
    }
    unpivoted = with_previous.unpivot(
        "channel",
        [value.alias(name) for name, value in measures.items()],
        "measure",
        "value",
    )
    channel_medians = medians(unpivoted, ["channel", "measure"], "value", "median")
    return channel_medians.groupBy("channel").agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
            for name in measures
        )
    )


def find_breakout_videos(
    videos: DataFrame,
    multiplier: float = 5,
    baseline_size: int = 10,
    min_baseline_size: int = 3,
) -> DataFrame:
    """Return videos with at least `multiplier` times the median views of their channel's preceding uploads."""
    uploads = videos.filter(F.isnotnull("channel")).select(
        "video_id", "channel", "published_at", "views"
    )
    trailing = with_trailing_values(
        uploads, ["channel"], _UPLOAD_ORDER, "views", baseline_size, "_recent"
    )
    size = F.size("_recent")
    median_low, median_high = (
        F.get("_recent", ((size - shift) / 2).cast("int")) for shift in (1, 0)
    )
    baselines = trailing.withColumn("_recent", F.sort_array("_recent")).select(
        *uploads.columns,
        size.alias("baseline_videos"),
        ((median_low.cast("double") + median_high) / 2).alias("baseline_views")
    )
    baseline_views = F.col("baseline_views")
    is_breakout = (
        (F.col("baseline_videos") >= min_baseline_size)
        & (baseline_views > 0)
        & (F.col("views") >= multiplier * baseline_views)
    )
    return baselines.filter(is_breakout).withColumn(
        "multiple", F.col("views") / baseline_views
    )


def group_channel_aliases(snapshots: DataFrame) -> DataFrame:
    """Group channel names into connected components by shared videos, labeling each with its most recent name.

    Each of a video's channel names is linked to the lexicographically smallest one (the anchor), which
    connects them without generating all pairs.
    """
    valid_snapshots = snapshots.withColumn("channel", F.trim("channel")).filter(
        "trim(video_id) != '' AND channel != ''"
    )
    last_use = F.max(F.struct("received_at", "snapshot_id")).alias("last_use")
    video_channels = materialize(
        valid_snapshots.groupBy("video_id", "channel").agg(last_use)
    )
    anchors = stage(
        video_channels.groupBy("video_id").agg(F.min("channel").alias("anchor"))
    )
    edges = lookup(video_channels, anchors, ["video_id"])

    # Count each video only under its anchor name so that it is counted once per component.
    vertices = edges.groupBy("channel").agg(
        F.max("last_use").alias("last_use"),
        F.count_if(F.col("channel") == F.col("anchor")).alias("videos"),
    )
    components = materialize(
        with_components(vertices, "channel", edges.select("channel", "anchor"))
    )
    component_stats = components.groupBy("component").agg(
        F.max_by("channel", "last_use").alias("current_name"),
        F.count("*").alias("group_names"),
        F.sum("videos").alias("group_videos"),
    )
    return lookup(components, component_stats, ["component"]).select(
        "channel", "current_name", "group_names", "group_videos"
    )


@job
def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by total views, with their engagement, median views, top video and upload cadence."""
    return rank_channels(read_valid_videos(spark, data_dir))


@job
def channel_breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with at least five times the median views of their channel's previous ten uploads."""
    return find_breakout_videos(read_valid_videos(spark, data_dir))


@job
def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve channel identity across renames by grouping display names that share a video."""
    return group_channel_aliases(read_snapshots(spark, data_dir))
