"""Search analytics: top results, listing streaks, point-in-time view counts and poller outages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import hours_between
from trendloom.operators.joins import lookup
from trendloom.operators.polls import (
    hit_ids,
    list_length,
    deduplicate_responses,
    explode_search_hits,
    filter_successful,
)
from trendloom.operators.ranking import first_per_key, last_per_key, top_per_group
from trendloom.operators.running import (
    as_of_join,
    next_value,
    group_sum,
    rows_before,
    sum_before,
    with_running_measures,
)
from trendloom.registry import job
from trendloom.settings import AS_OF
from trendloom.sources.inputs import read_snapshots, read_table

RESULTS_PER_SEARCH = 10


def most_viewed_by_niche(
    snapshots: DataFrame, count: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Return the most viewed videos per niche, using each video's snapshot with the highest view count."""
    valid_snapshots = snapshots.filter(
        F.isnotnull("video_id") & F.isnotnull("niche") & (F.col("views") >= 0)
    )
    projected = valid_snapshots.select(
        "niche", "video_id", "title", "channel", "views", "snapshot_id"
    )
    peak_snapshots = first_per_key(
        projected, ["niche", "video_id"], [-F.col("views"), "snapshot_id"]
    )
    top_videos = top_per_group(
        peak_snapshots, ["niche"], [F.desc("views"), "video_id"], count
    )
    return top_videos.select("niche", "place", "video_id", "title", "channel", "views")


def filter_searched_videos(videos: DataFrame, searches: DataFrame) -> DataFrame:
    """Return videos that appear in at least one successful search."""
    return videos.join(
        explode_search_hits(filter_successful(searches)).select("video_id").distinct(),
        "video_id",
        "left_semi",
    )


def find_listing_streaks(searches: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive polls that list the same video within a niche.

    Uses the gaps-and-islands technique: the number of earlier polls of the niche that missed the video
    is constant within a streak and increases between streaks, so it serves as the grouping key.
    """
    non_empty = filter_successful(searches).filter(
        F.isnotnull("niche") & (list_length("hits") > 0)
    )
    polls = deduplicate_responses(
        non_empty.select("niche", "poll_id", "polled_at", hit_ids().alias("ids"))
    )
    numbered_polls = with_running_measures(
        polls,
        ["niche"],
        ["polled_at", "poll_id"],
        poll_no=rows_before(),
        niche_polls=group_sum(F.lit(1)),
    )
    hits = numbered_polls.withColumn(
        "video_id", F.explode(F.array_distinct("ids"))
    ).filter(F.isnotnull("video_id"))
    with_position = hits.withColumn(
        "position", F.array_position("ids", F.col("video_id")).cast("int")
    ).drop("ids")
    numbered_hits = with_running_measures(
        with_position, ["niche", "video_id"], ["poll_no"], listed_before=rows_before()
    )
    streaks = numbered_hits.groupBy(
        "niche", "video_id", (F.col("poll_no") - F.col("listed_before")).alias("missed")
    ).agg(
        F.min_by("poll_id", "poll_no").alias("first_poll_id"),
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        F.count("*").alias("polls"),
        F.min("position").alias("best_position"),
        F.bool_or(F.col("poll_no") + 1 == F.col("niche_polls")).alias("still_listed"),
    )
    return streaks.drop("missed")


def join_snapshots_as_of_search(searches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each search hit to its video's latest snapshot received at or before the search time."""
    hits = explode_search_hits(
        deduplicate_responses(
            filter_successful(searches).select("poll_id", "polled_at", "hits")
        ),
        "poll_id",
        "polled_at",
    )
    view_counts = snapshots.filter(F.col("views") >= 0).select(
        "video_id",
        "snapshot_id",
        F.col("received_at").alias("known_at"),
        F.col("views").alias("known_views"),
    )
    matched_counts = lookup(
        view_counts, hits.select("video_id").distinct(), ["video_id"], "left_semi"
    )
    deduplicated = last_per_key(
        matched_counts, ["video_id", "known_at"], ["snapshot_id"]
    )
    hit_key = ["poll_id", "list_position"]
    hit_times = hits.select(*hit_key, "video_id", "polled_at")
    return as_of_join(
        hit_times,
        deduplicated,
        "video_id",
        left_time="polled_at",
        right_time="known_at",
        left_id=hit_key,
    )


def find_outages(
    searches: DataFrame, as_of: datetime = AS_OF, min_hours: float = 6
) -> DataFrame:
    """Find intervals longer than `min_hours`, up to `as_of`, in which a niche had no successful search.

    An interval starts at a successful poll or the niche's first poll, and `ended_at` is null while it is ongoing.
    `failed_polls` distinguishes a service that rejected requests from a poller that sent none.
    """
    attempts = searches.filter(
        F.isnotnull("niche") & (F.col("polled_at") <= F.lit(as_of))
    )
    order = ["polled_at", "poll_id"]
    failed = F.isnotnull("error_text").cast("int").alias("failed")
    measures = {
        "poll_no": rows_before(),
        "failures": sum_before("failed"),
        "all_failures": group_sum("failed"),
    }
    polls = with_running_measures(
        deduplicate_responses(attempts.select("niche", *order, failed)),
        ["niche"],
        order,
        **measures
    )
    starts = polls.filter("failed = 0 OR poll_no = 0").drop("failed", "poll_no")
    intervals = with_running_measures(
        starts, ["niche"], order, success=next_value(F.struct("polled_at", "failures"))
    ).select(
        "niche",
        F.col("polled_at").alias("started_at"),
        F.col("success.polled_at").alias("ended_at"),
        hours_between("polled_at", F.coalesce("success.polled_at", F.lit(as_of))).alias(
            "hours"
        ),
        (F.coalesce("success.failures", "all_failures") - F.col("failures")).alias(
            "failed_polls"
        ),
    )
    return intervals.filter(F.col("hours") > min_hours)


@job
def top_videos_per_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most viewed videos per niche, reproducing the pollers' search from ingested data."""
    return most_viewed_by_niche(read_snapshots(spark, data_dir))


@job
def lookup_searched_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored statistics of every video that any search returned."""
    videos = read_table(spark, data_dir, "stored_videos").drop(
        "niche", "ingestion_time", "processed_time"
    )
    return filter_searched_videos(
        videos, read_table(spark, data_dir, "search_responses")
    )


@job
def search_chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks in a niche's search results, with their length and best position."""
    return find_listing_streaks(read_table(spark, data_dir, "search_responses"))


@job
def search_hits_known_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each search hit with its point-in-time view count from bronze, without lookahead."""
    return join_snapshots_as_of_search(
        read_table(spark, data_dir, "search_responses"), read_snapshots(spark, data_dir)
    )


@job
def poller_outages(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, min_hours: float = 6
) -> DataFrame:
    """Find each niche's polling outages longer than six hours, including ongoing ones."""
    return find_outages(
        read_table(spark, data_dir, "search_responses"), as_of, min_hours
    )
