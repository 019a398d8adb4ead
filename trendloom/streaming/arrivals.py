"""Per-video streaming jobs over snapshots: downsampling, sessionization, milestone alerts and discovery.

All of them expect batches ordered by `received_at`. None shuffles all of a video's rows to one task, as
`applyInPandasWithState` would, because the data is skewed: one video can account for much of a batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.times import to_micros
from trendloom.operators.cleaning import clean_events, is_usable, normalize
from trendloom.operators.joins import lookup, filter_new_rows
from trendloom.operators.ranking import first_per_key
from trendloom.operators.thinning import throttle_timestamps, deduplicate_within_batches
from trendloom.registry import job
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.scratch import materialize, stage
from trendloom.sources.tables import BATCH_ID, BatchTable, BatchStateTable, MergeTable
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.ordered import DEFAULT_LATENESS_POLICY, Lateness, OrderedRunner

DOWNSAMPLED_TABLE = "silver_sightings"
SESSION_TABLE = "visibility_sessions"
ALERT_TABLE = "milestone_alerts"
DISCOVERY_TABLE = "discovered_videos"

MILESTONES = tuple(10**power for power in range(4, 10))

_ARRIVAL_ORDER = ("received_at", "snapshot_id")
_ALERT_SCHEMA = "video_id STRING, milestone BIGINT, snapshot_id BIGINT, received_at TIMESTAMP, views BIGINT, previous_peak BIGINT"
_DISCOVERY_SCHEMA = (
    "video_id STRING, discovered_at TIMESTAMP, niche STRING, channel STRING, views BIGINT, "
    "channel_videos BIGINT, channel_avg_views DOUBLE"
)


def downsample_snapshots(
    snapshots: DataFrame, runner: OrderedRunner, gap: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Append a cleaned snapshot to silver only if more than `gap` has passed since the video's last written one.

    The only state carried between batches is the set of videos written within the last `gap`.
    """
    valid = snapshots.where(is_usable()).drop("niche", "ingestion_time")
    silver = BatchTable(runner.warehouse, DOWNSAMPLED_TABLE, normalize(valid).schema)
    state = BatchStateTable(
        runner.warehouse,
        f"{DOWNSAMPLED_TABLE}_recent",
        "video_id STRING, blocked_until BIGINT",
    )
    arrival_us = F.unix_micros("received_at")
    keys = ["video_id", "received_at"]

    def downsample_batch(batch: DataFrame, batch_id: int) -> None:
        previous = state.carried_into(batch_id)
        timestamps = lookup(batch.select(*keys), previous, ["video_id"], "left")
        eligible = timestamps.where(
            F.isnull("blocked_until") | (arrival_us > F.col("blocked_until"))
        )
        sampled = stage(
            throttle_timestamps(eligible, *keys, gap), newest=F.max(arrival_us)
        )

        sampled_rows = first_per_key(
            lookup(batch, sampled, keys, "left_semi"), keys, ["snapshot_id"]
        )
        silver.write(normalize(sampled_rows), batch_id)
        updated = previous.unionByName(
            sampled.frame.select(
                "video_id", (arrival_us + to_micros(gap)).alias("blocked_until")
            )
        )
        state.write(
            (
                updated.where(F.col("blocked_until") >= sampled.metrics["newest"])
                if sampled.rows
                else updated
            ),
            batch_id,
        )

    return runner.for_each_settled_batch(
        valid, DOWNSAMPLED_TABLE, downsample_batch, "received_at", read_once=True
    )


def track_sessions(
    snapshots: DataFrame, runner: OrderedRunner, gap: str = "6 hours"
) -> StreamingQuery:
    """Sessionize each video's snapshots, appending a session after more than `gap` of inactivity."""
    valid = snapshots.where(F.isnotnull("video_id") & (F.col("views") >= 0))
    deduplicated = deduplicate_within_batches(
        valid.select("video_id", "views", *_ARRIVAL_ORDER), ["snapshot_id"]
    )
    sort_key = F.struct(*_ARRIVAL_ORDER)
    sessions = (
        runner.watermarked(deduplicated, SESSION_TABLE, "received_at")
        .dropDuplicates(list(_ARRIVAL_ORDER))
        .groupBy("video_id", F.session_window("received_at", gap))
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count("views").alias("sightings"),
            (F.max_by("views", sort_key) - F.min_by("views", sort_key)).alias(
                "view_gain"
            ),
        )
    )
    return runner.append_to_table(
        sessions.where(F.col("sightings") > 0).drop("session_window"), SESSION_TABLE
    )


def alert_on_milestones(
    snapshots: DataFrame, runner: OrderedRunner, milestones: Sequence[int] = MILESTONES
) -> StreamingQuery:
    """Append an alert whenever a snapshot takes a video's peak views past a milestone.

    Avoids sorting each video's snapshots. One aggregation finds the first snapshot to reach each milestone,
    and a second, limited to the videos that crossed one, finds the previous peak.
    """
    alerts = BatchTable(runner.warehouse, ALERT_TABLE, _ALERT_SCHEMA)
    peaks = MergeTable(
        runner.warehouse,
        "peak_views",
        "video_id STRING, views BIGINT",
        ["video_id"],
        {"views": "max"},
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        videos = materialize(_aggregate_milestones(batch, milestones))
        previous_peaks = peaks.before(
            batch_id, videos.select("video_id")
        ).withColumnRenamed("views", "earlier_peak")
        reached = videos.join(previous_peaks, "video_id", "left").select(
            "*", F.inline("reached")
        )
        crossed = reached.where(
            "coalesce(earlier_peak, first_views) < milestone AND milestone <= views"
        )
        alerts.write(
            _build_alerts(
                batch,
                crossed.select("video_id", "milestone", "crossing", "earlier_peak"),
            ),
            batch_id,
        )
        peaks.merge(videos.select("video_id", "views"), batch_id)

    valid = snapshots.where("video_id IS NOT NULL AND views > 0").select(
        "video_id", "views", *_ARRIVAL_ORDER
    )
    return runner.for_each_settled_batch(
        valid, ALERT_TABLE, write_alerts, "received_at"
    )


def _build_snapshot_struct() -> Column:
    return F.struct(*_ARRIVAL_ORDER, "views")


def _aggregate_milestones(batch: DataFrame, milestones: Sequence[int]) -> DataFrame:
    """Return each video's peak `views`, `first_views` and the first snapshot that `reached` each milestone."""
    snapshot = _build_snapshot_struct()
    views = F.col("views")
    reached = [
        F.struct(
            threshold.cast("long").alias("milestone"),
            F.min(F.when(views >= threshold, snapshot)).alias("crossing"),
        )
        for threshold in map(F.lit, milestones)
    ]
    return batch.groupBy("video_id").agg(
        F.max(views).alias("views"),
        F.min(snapshot)["views"].alias("first_views"),
        F.array(*reached).alias("reached"),
    )


def _build_alerts(batch: DataFrame, crossed: DataFrame) -> DataFrame:
    """Return one alert per milestone crossing, with the previous peak views across this and earlier batches."""
    previous_views = F.greatest(
        "earlier_peak",
        F.when(_build_snapshot_struct() < F.col("crossing"), F.col("views")),
    )
    crossings = lookup(batch, crossed, ["video_id"]).groupBy(
        "video_id", "milestone", "crossing"
    )
    alerts = crossings.agg(F.max(previous_views).alias("previous_peak"))
    return alerts.select(
        "video_id",
        "milestone",
        "crossing.snapshot_id",
        "crossing.received_at",
        "crossing.views",
        "previous_peak",
    )


def discover_videos(
    snapshots: DataFrame, stored_videos: DataFrame, runner: OrderedRunner
) -> StreamingQuery:
    """Append each video missing from `stored_videos` once, enriched with its channel's statistics from that table."""
    discovered = BatchTable(runner.warehouse, DISCOVERY_TABLE, _DISCOVERY_SCHEMA)
    channel_stats = stage(
        stored_videos.groupBy("channel").agg(
            F.count("*").alias("channel_videos"),
            F.avg("views").alias("channel_avg_views"),
        )
    )

    def write_new_videos(batch: DataFrame, batch_id: int) -> None:
        known_ids = stored_videos.select("video_id").union(
            discovered.before(batch_id).select("video_id")
        )
        new_videos = filter_new_rows(
            first_per_key(batch, ["video_id"], _ARRIVAL_ORDER), known_ids, ["video_id"]
        )
        enriched = lookup(new_videos, channel_stats, ["channel"], "left").fillna(
            0, ["channel_videos"]
        )
        discovered.write(
            enriched.withColumnRenamed("received_at", "discovered_at").drop(
                "snapshot_id"
            ),
            batch_id,
        )

    cleaned = clean_events(snapshots).select(
        "video_id", "niche", "channel", "views", *_ARRIVAL_ORDER
    )
    return runner.for_each_settled_batch(
        cleaned, DISCOVERY_TABLE, write_new_videos, "received_at"
    )


def _stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "video_snapshots", in_order=True)


@job
def silver_arrival_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Clean the bronze stream with bounded state: keep each video at most once an hour and drop stale uploads."""
    snapshots = _stream_snapshots(spark, data_dir)
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    downsample_snapshots(snapshots, runner)
    return runner.warehouse.read(DOWNSAMPLED_TABLE).drop(BATCH_ID)


@job
def stream_visibility_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Group each video's snapshots into visibility sessions with a six-hour inactivity gap."""
    snapshots = _stream_snapshots(spark, data_dir)
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    track_sessions(snapshots, runner)
    return runner.warehouse.read(SESSION_TABLE)


@job
def stream_milestone_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Alert once when a tracked video crosses ten thousand views, and at every further power of ten."""
    snapshots = _stream_snapshots(spark, data_dir)
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    alert_on_milestones(snapshots, runner)
    return runner.warehouse.read(ALERT_TABLE).drop(BATCH_ID)


@job
def stream_new_video_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Emit streamed videos that are not yet in the silver table, enriched with channel statistics."""
    snapshots = _stream_snapshots(spark, data_dir)
    stored_videos = read_table(spark, data_dir, "stored_videos")
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    discover_videos(snapshots, stored_videos, runner)
    return runner.warehouse.read(DISCOVERY_TABLE).drop(BATCH_ID)
