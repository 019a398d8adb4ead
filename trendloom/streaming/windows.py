"""Windowed streaming aggregations: niche activity, keyword counts and data quality."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.times import (
    HOUR_SECONDS,
    iso_time,
    time_bucket_index,
    time_bucket_start,
)
from trendloom.operators.cleaning import readings
from trendloom.operators.joins import fits_broadcast, lookup, filter_new_rows
from trendloom.operators.words import explode_title_words
from trendloom.registry import job
from trendloom.sources.inputs import read_stop_words, stream_table
from trendloom.sources.scratch import materialize, stage
from trendloom.sources.tables import BATCH_ID, BatchTable, BatchStateTable, MergeTable
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.ordered import DEFAULT_LATENESS_POLICY, Lateness, OrderedRunner
from trendloom.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)

ACTIVITY_TABLE = "niche_activity"
KEYWORD_WINDOW_TABLE = "keyword_windows"
QUALITY_TABLE = "hourly_quality"

_KEYWORD_SLIDE_SECONDS = 6 * HOUR_SECONDS
_SLIDES_PER_KEYWORD_WINDOW = 4
_PENDING_TITLE_SCHEMA = (
    "video_id STRING, title STRING, first_step BIGINT, last_step BIGINT"
)

_ACTIVITY_SCHEMA = "window_start TIMESTAMP, niche STRING, readings BIGINT, videos BIGINT, max_views BIGINT"
_PROCESSED_FACTS_SCHEMA = "window_start TIMESTAMP, niche STRING, snapshot_id BIGINT, video_id STRING, views BIGINT, day BIGINT"
_ACTIVITY_KEY_COLUMNS = ["window_start", "niche"]


def track_niche_activity(
    snapshots: DataFrame, runner: StreamRunner, window_seconds: int = 600
) -> StreamingQuery:
    """Maintain each niche's reading count, distinct video count and max views per ingestion-time window.

    Readings are counted however late they arrive, so deduplication state can never be evicted. It grows
    with the data and is therefore kept in a table rather than executor state. Each batch deduplicates its
    snapshots and videos against the affected windows and adds the new ones to the totals.
    """
    processed = BatchTable(
        runner.warehouse, f"{ACTIVITY_TABLE}_counted", _PROCESSED_FACTS_SCHEMA
    )
    merge_aggs = {"readings": "sum", "videos": "sum", "max_views": "max"}
    totals = MergeTable(
        runner.warehouse,
        ACTIVITY_TABLE,
        _ACTIVITY_SCHEMA,
        _ACTIVITY_KEY_COLUMNS,
        merge_aggs,
    )

    def update_totals(facts: DataFrame, batch_id: int) -> None:
        new_facts = (
            filter_unprocessed_facts(facts.distinct(), processed.before(batch_id))
            if batch_id
            else facts.distinct()
        )
        processed.write(new_facts.sortWithinPartitions("day"), batch_id)
        batch_aggs = [
            F.count("snapshot_id").alias("readings"),
            F.count("video_id").alias("videos"),
            F.max("views").alias("max_views"),
        ]
        totals.merge(
            processed.batch(batch_id).groupBy(*_ACTIVITY_KEY_COLUMNS).agg(*batch_aggs),
            batch_id,
        )

    # Unpivot each reading into two facts: one records its snapshot in the window, the other its video.
    stack_expr = F.expr(
        "stack(2, snapshot_id, NULL, views, NULL, video_id, NULL) AS (snapshot_id, video_id, views)"
    )
    window_start = time_bucket_start("ingestion_time", window_seconds).alias(
        "window_start"
    )
    facts = (
        readings(snapshots)
        .filter(F.isnotnull("niche"))
        .select(window_start, "niche", stack_expr)
    )
    facts_with_day = facts.withColumn(
        "day", time_bucket_index("window_start", 24 * HOUR_SECONDS)
    )
    return runner.for_each_batch(facts_with_day, ACTIVITY_TABLE, update_totals)


def filter_unprocessed_facts(facts: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the batch's facts that are not in `processed`. Only history rows with the batch's keys are shuffled.

    Files are sorted by `day`, so the scan skips days that are not in the batch. If the batch is too large
    to broadcast, the history is still filtered to the batch's windows.
    """
    batch = stage(facts, days=F.collect_set("day"))
    history = processed.filter(F.col("day").isin(batch.metrics["days"]))
    if not fits_broadcast(batch):
        history = lookup(
            history,
            batch.frame.select(*_ACTIVITY_KEY_COLUMNS).distinct(),
            _ACTIVITY_KEY_COLUMNS,
            "left_semi",
        )
    return filter_new_rows(
        batch, history, [*_ACTIVITY_KEY_COLUMNS, "snapshot_id", "video_id"]
    )


def track_keyword_counts(
    snapshots: DataFrame,
    stop_words: DataFrame,
    runner: OrderedRunner,
    min_videos: int = 3,
) -> StreamingQuery:
    """Write the distinct video count per title keyword over 24-hour windows that slide every six hours.

    State holds each video's distinct titles per open six-hour bucket, so a title is shuffled and stored once
    for the four windows that share a bucket. A closed bucket is buffered in a table until the last of those
    windows closes. Titles are tokenized only when a window closes, once, however often the video was seen.
    """
    table = BatchTable(
        runner.warehouse,
        KEYWORD_WINDOW_TABLE,
        "window_start TIMESTAMP, keyword STRING, videos BIGINT",
    )
    pending = BatchStateTable(
        runner.warehouse, f"{KEYWORD_WINDOW_TABLE}_waiting", _PENDING_TITLE_SCHEMA
    )

    def write_keyword_counts(batch: DataFrame, batch_id: int) -> None:
        titles = materialize(batch).unionByName(pending.carried_into(batch_id))
        first_open = (
            _get_last_closed_window(runner.batch_watermark(KEYWORD_WINDOW_TABLE)) + 1
        )
        windowed = titles.withColumn(
            "step", F.explode(F.sequence("first_step", "last_step"))
        )
        closed = windowed.filter(F.col("step") < first_open)
        table.write(
            _count_videos_per_keyword(closed, stop_words).filter(
                F.col("videos") >= min_videos
            ),
            batch_id,
        )
        still_open = titles.filter(F.col("last_step") >= first_open)
        pending.write(
            still_open.withColumn("first_step", F.greatest("first_step", first_open)),
            batch_id,
        )

    valid = snapshots.select("video_id", "title", "received_at").dropna()
    watermarked = runner.watermarked(valid, KEYWORD_WINDOW_TABLE, "received_at")
    # Aggregate instead of using dropDuplicates, because partial aggregation reduces a hot key before the shuffle.
    buckets = (
        _add_tumbling_window(watermarked).groupBy("window", "video_id", "title").count()
    )
    first_step = _get_last_closed_window(F.col("window.end")).alias("first_step")
    last_step = time_bucket_index("window.start", _KEYWORD_SLIDE_SECONDS).alias(
        "last_step"
    )
    closed_buckets = buckets.select("video_id", "title", first_step, last_step).filter(
        "first_step <= last_step"
    )
    return runner.for_each_batch(
        closed_buckets, KEYWORD_WINDOW_TABLE, write_keyword_counts
    )


def _add_tumbling_window(df: DataFrame) -> DataFrame:
    """Add a six-hour tumbling `window` column, preserving the input's watermark.

    Spark's watermark starts at the Unix epoch and drops windows that end by then. The buckets just before the
    epoch also belong to later sliding windows, so they stay open as long as the first bucket of 1970.
    """
    windowed = df.select(
        "*", F.window("received_at", f"{_KEYWORD_SLIDE_SECONDS} seconds")
    )
    bucket = F.col("window").withField(
        "end",
        F.greatest("window.end", F.timestamp_seconds(F.lit(_KEYWORD_SLIDE_SECONDS))),
    )
    return windowed.withColumn("window", bucket).withMetadata(
        "window", windowed.schema["window"].metadata
    )


def _get_last_closed_window(timestamp: Column) -> Column:
    """Return the starting bucket index of the latest keyword window that ends at or before `timestamp`."""
    return (
        time_bucket_index(timestamp, _KEYWORD_SLIDE_SECONDS)
        - _SLIDES_PER_KEYWORD_WINDOW
    )


def _count_videos_per_keyword(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count distinct videos per keyword and window.

    A backlog closes many windows at once, so blocks of 32 are packed into bitmaps and a title is tokenized once per
    block. A block's windows are aggregated together, so a task shuffles a keyword once per block, not per window.
    """
    packed = titles.groupBy(
        "video_id", "title", F.shiftright("step", 5).alias("block")
    ).agg(F.expr("bit_or(shiftleft(1, int(step & 31))) AS steps"))
    keywords = (
        explode_title_words(packed, stop_words)
        .groupBy("video_id", "keyword", "block")
        .agg(F.bit_or("steps").alias("steps"))
    )
    counts = [F.sum(F.getbit("steps", F.lit(bit))) for bit in range(32)]
    block_counts = keywords.groupBy("keyword", "block").agg(
        F.array(*counts).alias("counts")
    )
    unpacked = block_counts.select(
        "keyword", "block", F.posexplode("counts").alias("bit", "videos")
    ).filter("videos > 0")
    window_start = F.timestamp_seconds(
        (32 * F.col("block") + F.col("bit")) * _KEYWORD_SLIDE_SECONDS
    )
    return unpacked.select(window_start.alias("window_start"), "keyword", "videos")


def monitor_quality(
    snapshots: DataFrame, runner: StreamRunner, min_rows_per_failure: int = 10
) -> StreamingQuery:
    """Count quality check failures per arrival hour; alert if the failure rate exceeds 1 / `min_rows_per_failure`.

    The state is one row per hour, so it needs no watermark and late rows are never dropped.
    """
    failure_conditions = {
        "missing_video_id": F.isnull("video_id"),
        "missing_title": F.isnull("title"),
        "missing_published_at": F.isnull(iso_time("published_at")),
        "bad_views": F.isnull("views") | (F.col("views") < 0),
        "bad_likes": F.isnull("likes") | (F.col("likes") < 0),
    }
    by_hour = snapshots.withColumns(failure_conditions).groupBy(
        F.window("received_at", "1 hour")["start"].alias("hour_start")
    )
    counts = by_hour.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in failure_conditions),
        F.count_if(F.greatest(*failure_conditions)).alias("failed_rows"),
    )
    results = counts.withColumn(
        "alert", min_rows_per_failure * F.col("failed_rows") > F.col("row_count")
    )
    table = MergeTable(
        runner.warehouse, QUALITY_TABLE, results.schema, keys=["hour_start"]
    )

    def upsert_and_alert(batch: DataFrame, batch_id: int) -> None:
        updates = stage(batch, alerts=F.count_if("alert"))
        table.merge(updates.frame, batch_id)
        if updates.metrics["alerts"]:
            logger.warning(
                "%d hours have too many bad rows; see %s.",
                updates.metrics["alerts"],
                table.qualified,
            )

    return runner.for_each_batch(
        results, QUALITY_TABLE, upsert_and_alert, mode="update"
    )


@job
def stream_niche_activity(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count readings and videos per niche in ten-minute event-time windows over the snapshot stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    track_niche_activity(
        stream_table(spark, data_dir, "video_snapshots"), StreamRunner(warehouse)
    )
    return warehouse.read(ACTIVITY_TABLE)


@job
def stream_keyword_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Count distinct videos per title keyword over 24-hour windows that slide every six hours."""
    snapshots = stream_table(spark, data_dir, "video_snapshots", in_order=True)
    stop_words = read_stop_words(spark, data_dir)
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    track_keyword_counts(snapshots, stop_words, runner)
    return runner.warehouse.read(KEYWORD_WINDOW_TABLE).drop(BATCH_ID)


@job
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the five quality checks on the raw stream in hourly windows, and alert when too many rows fail."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monitor_quality(
        stream_table(spark, data_dir, "video_snapshots"), StreamRunner(warehouse)
    )
    return warehouse.read(QUALITY_TABLE)
