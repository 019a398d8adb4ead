"""Publish landed poll responses or stored rows to the topic as keyed JSON events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import format_iso_timestamp, format_utc_timestamp
from trendloom.operators.messages import decode_events, encode_events
from trendloom.operators.polls import (
    OUTCOMES,
    explode_videos,
    deduplicate_responses,
    poll_outcomes,
    filter_successful,
)
from trendloom.operators.ranking import first_per_key
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.sources.files import Folder
from trendloom.sources.inputs import read_responses, read_table
from trendloom.sources.scratch import scratch_scope, stage
from trendloom.sources.tables import AppendTable
from trendloom.sources.topics import FolderTopic, Topic, build_headers, get_header
from trendloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SENT_TABLE = "sent_videos"

_SENT_KEY = ["run_id", "video_id"]
_FETCH_ORDER = ["fetched_at", "poll_id", "list_position"]


def poll_events(successful_polls: DataFrame) -> DataFrame:
    """Return the earliest fetched event per poller run and video, limited to each poll's search hits."""
    videos = explode_videos(
        successful_polls, "run_id", "niche", "poll_id", "fetched_at", "hit_ids"
    )
    matched = videos.filter(F.array_contains("hit_ids", F.col("video_id")))
    events = matched.select("run_id", *EVENT_FIELDS, *_FETCH_ORDER)
    return first_per_key(events, _SENT_KEY, _FETCH_ORDER).drop(*_FETCH_ORDER)


def publish_polls(
    searches: DataFrame, statistics: DataFrame, topic: Topic, warehouse: Warehouse
) -> dict[str, int]:
    """Publish the poll events that aren't marked as sent, and return the number of polls per outcome.

    Events are marked as sent only after publishing, so an interruption loses none. A journal records whether
    the last attempt was interrupted. Only then is the topic read, to avoid duplicates by skipping events that
    were published but not marked. These are matched on message key and `run_id` header.
    """
    sent_table = AppendTable(warehouse, SENT_TABLE, "run_id BIGINT, video_id STRING")
    journal = Folder(warehouse.spark, warehouse.checkpoint_path(SENT_TABLE)).create()
    attempt = len(journal.find("*.finished"))
    with scratch_scope():
        poll_results = poll_outcomes(
            searches, statistics, "run_id", "niche", "fetched_at", "hit_ids", "videos"
        )
        polls = stage(
            poll_results,
            **{
                outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
            },
        )
        outcome_counts = {
            outcome: count for outcome, count in polls.metrics.items() if count
        }
        logger.info("Polls by outcome; all but 'ok' are skipped: %s", outcome_counts)

        pending = stage(
            poll_events(polls.frame.filter("outcome = 'ok'")).join(
                sent_table.read(), _SENT_KEY, "left_anti"
            )
        )
        if pending.rows:
            unpublished = (
                _filter_unpublished(pending.frame, topic)
                if journal.find(f"{attempt}.started")
                else pending.frame
            )
            journal.touch(f"{attempt}.started")
            topic.publish(encode_events(unpublished, build_headers("run_id")))
            sent_table.append(pending.frame.select(*_SENT_KEY))
            journal.touch(f"{attempt}.finished")
    return outcome_counts


def _filter_unpublished(events: DataFrame, topic: Topic) -> DataFrame:
    published_keys = _with_run_id(topic.read()).select(
        "run_id", F.col("msg_key").cast("string").alias("video_id")
    )
    return events.join(published_keys, _SENT_KEY, "left_anti")


def republish_videos(videos: DataFrame, topic: Topic) -> None:
    """Republish cleaned rows as events, using the same timestamp formats as the pollers."""
    timestamps = {
        "published_at": format_iso_timestamp("published_at"),
        "ingestion_time": format_utc_timestamp("ingestion_time"),
    }
    topic.publish(encode_events(videos.withColumns(timestamps)))


def find_unpublished_videos(statistics: DataFrame, messages: DataFrame) -> DataFrame:
    """Return fetched videos with no matching message key, each with its first fetch and poll count."""
    videos = explode_videos(
        filter_successful(statistics), "poll_id", "fetched_at"
    ).filter(F.isnotnull("video_id"))
    fetched = videos.groupBy("video_id").agg(
        F.min_by(
            F.struct("poll_id", "fetched_at", "title"), F.struct(*_FETCH_ORDER)
        ).alias("first"),
        F.count_distinct("poll_id").alias("polls"),
    )
    published_keys = messages.select("msg_key").distinct()
    unpublished = fetched.join(
        published_keys,
        F.col("video_id").cast("binary") == F.col("msg_key"),
        "left_anti",
    )
    return unpublished.select("video_id", "first.*", "polls")


def _with_run_id(messages: DataFrame) -> DataFrame:
    return messages.withColumn("run_id", get_header("run_id").try_cast("long"))


@job
def poll_publish_events(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish each video once per poller run from the landed responses, and return the decoded messages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    topic = topic or FolderTopic.at(spark, warehouse.table_path("published_events"))
    publish_polls(*read_responses(spark, data_dir), topic, warehouse)
    return decode_events(_with_run_id(topic.read())).select(
        "run_id", F.col("msg_key").cast("string"), *EVENT_FIELDS
    )


@job
def replay_stored_to_topic(
    spark: SparkSession, data_dir: str, *, topic: Topic | None = None
) -> DataFrame:
    """Replay the silver table to a topic, then read back and return the decoded messages."""
    topic = topic or FolderTopic.scratch(spark)
    republish_videos(read_table(spark, data_dir, "stored_videos"), topic)
    string_columns = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return decode_events(topic.read()).select(*string_columns, *EVENT_FIELDS)


@job
def flatten_stats_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the statistics responses to one row per listed video, defaulting missing counts to 0."""
    return explode_videos(
        deduplicate_responses(
            filter_successful(read_table(spark, data_dir, "stats_responses"))
        ),
        "poll_id",
    )


@job
def unsent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched videos that were never published to the topic."""
    statistics = read_table(spark, data_dir, "stats_responses")
    return find_unpublished_videos(
        statistics, read_table(spark, data_dir, "topic_messages")
    )
