"""The rules that turn raw events into clean rows. They apply to batches and streams alike."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import pushdown_barrier
from trendloom.functions.text import fold_text
from trendloom.functions.times import iso_time
from trendloom.operators.ranking import first_per_key, last_per_key

# Among readings of one video, the later in this order is the newer.
READING_ORDER = ("ingestion_time", "snapshot_id")

_CLEANING_RULES = {
    "title": fold_text,
    "channel": F.trim,
    "published_at": iso_time,
    "ingestion_time": iso_time,
}


def is_usable() -> Column:
    """Whether an event names a video and has counts of at least 0."""
    return F.expr("video_id IS NOT NULL AND views >= 0 AND likes >= 0")


def normalize(events: DataFrame) -> DataFrame:
    """Fold the title, trim the channel and read the two times, as far as the frame has these as text."""
    texts = [
        name
        for name, kind in events.dtypes
        if name in _CLEANING_RULES and kind == "string"
    ]
    return events.withColumns({name: _CLEANING_RULES[name](name) for name in texts})


def clean_events(events: DataFrame) -> DataFrame:
    """The usable events, normalised. Null titles and times stay; they are a matter for validation."""
    return normalize(events.filter(is_usable()))


def parse_ingestion_time(events: DataFrame) -> DataFrame:
    """The raw events whose ingestion time is readable, with that time read and all else as it was."""
    read = events.withColumn(
        "ingestion_time", pushdown_barrier(iso_time("ingestion_time"))
    )
    return read.filter(F.isnotnull("ingestion_time"))


def readings(snapshots: DataFrame) -> DataFrame:
    """The clean snapshots that tell when their counts were seen."""
    return normalize(parse_ingestion_time(snapshots.filter(is_usable())))


def deduplicate_readings(rows: DataFrame, *values: str) -> DataFrame:
    """One row per video and ingestion time, with the `values` of its highest snapshot.

    Rows with the same snapshot id are copies, so the values can be picked one by one. Unlike a struct,
    that leaves the aggregation free to use a hash table.
    """
    picks = [F.max_by(name, "snapshot_id").alias(name) for name in values]
    return rows.groupBy("video_id", "ingestion_time").agg(*picks)


def first_seen(
    snapshots: DataFrame, ties: Sequence[str] = ("snapshot_id",)
) -> DataFrame:
    """Each video's usable snapshot with the earliest ingestion time, unknown times last. Only these are cleaned."""
    usable = snapshots.filter(is_usable()).withColumn(
        "ingestion_time", iso_time("ingestion_time")
    )
    return normalize(
        first_per_key(
            usable, ["video_id"], [F.isnull("ingestion_time"), "ingestion_time", *ties]
        )
    )


def latest_readings(snapshots: DataFrame) -> DataFrame:
    """Each video's newest reading. Only these are cleaned."""
    return normalize(
        last_per_key(
            parse_ingestion_time(snapshots.filter(is_usable())),
            ["video_id"],
            READING_ORDER,
        )
    )
