"""Flatten and join the nested responses from the search and statistics services."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import first_matching_label
from trendloom.functions.text import parse_count
from trendloom.functions.times import format_utc_timestamp

OUTCOMES = (
    "search_missing",
    "search_error",
    "search_empty",
    "stats_missing",
    "stats_error",
    "stats_empty",
    "ok",
)


def filter_successful(responses: DataFrame) -> DataFrame:
    """Return the responses that have no error."""
    return responses.filter(F.col("error_text").isNull())


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `poll_id`, since a response may be ingested more than once."""
    return responses.dropDuplicates(["poll_id"])


def list_length(col_name: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return F.zeroifnull(F.array_size(col_name))


def hit_ids() -> Column:
    """Return the video IDs of the search hits in list order, with null for hits that have no ID."""
    return F.col("hits.id.video_id")


def explode_search_hits(searches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per search hit with a non-null `video_id`, including its 1-based `list_position`."""
    hits = searches.select(
        *passthrough_cols, F.posexplode(hit_ids()).alias("list_position", "video_id")
    )
    return hits.filter(F.col("video_id").isNotNull()).withColumn(
        "list_position", F.col("list_position") + 1
    )


def explode_videos(statistics: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `videos` into one row per video in the event schema, including its 1-based `list_position`."""
    return statistics.select(
        "*", F.posexplode("videos").alias("_index", "_entry")
    ).select(
        *passthrough_cols,
        (F.col("_index") + 1).alias("list_position"),
        F.col("_entry.id").alias("video_id"),
        F.col("_entry.snippet.title").alias("title"),
        F.col("_entry.snippet.channel_title").alias("channel"),
        F.col("_entry.snippet.published_at").alias("published_at"),
        parse_count("_entry.stats.view_count").alias("views"),
        parse_count("_entry.stats.like_count").alias("likes"),
        F.col("_entry.stats.like_count").isNull().alias("likes_hidden"),
        format_utc_timestamp("fetched_at").alias("ingestion_time"),
    )


def successful_polls(searches: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return one row per poll where both calls succeeded with non-empty results, including `hit_ids` and `videos`."""
    non_empty_searches = filter_successful(searches).filter(list_length("hits") > 0)
    search_df = non_empty_searches.select(
        "poll_id", "run_id", "niche", hit_ids().alias("hit_ids")
    )
    stats_df = (
        filter_successful(statistics)
        .filter(list_length("videos") > 0)
        .select("poll_id", "fetched_at", "videos")
    )
    return deduplicate_responses(search_df).join(
        deduplicate_responses(stats_df), "poll_id"
    )


def poll_outcomes(
    searches: DataFrame, statistics: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per poll in either table, with its `poll_time`, `outcome`, and hit and video counts.

    `passthrough_cols` selects additional columns from those returned by `successful_polls`.
    """
    has_error = F.col("error_text").isNotNull()
    search_df = searches.withColumns(
        {
            "search_failed": has_error,
            "hit_entries": list_length("hits"),
            "hit_ids": hit_ids(),
        }
    )
    stats_df = statistics.withColumns(
        {"stats_failed": has_error, "video_entries": list_length("videos")}
    )
    outcome = first_matching_label(
        {
            "search_missing": F.isnull("polled_at"),
            "search_error": F.col("search_failed"),
            "search_empty": F.col("hit_entries") == 0,
            "stats_missing": F.isnull("fetched_at"),
            "stats_error": F.col("stats_failed"),
            "stats_empty": F.col("video_entries") == 0,
        },
        otherwise="ok",
    )
    polls = deduplicate_responses(search_df).join(
        deduplicate_responses(stats_df), "poll_id", "full"
    )
    return polls.select(
        "poll_id",
        F.coalesce("polled_at", "fetched_at").alias("poll_time"),
        outcome.alias("outcome"),
        F.zeroifnull("hit_entries").alias("hit_entries"),
        F.zeroifnull("video_entries").alias("video_entries"),
        *passthrough_cols,
    )
