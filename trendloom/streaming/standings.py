"""Streaming current-state tables: the latest metrics per video and a leaderboard per niche."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.scores import hours_since_publish, trend_score
from trendloom.operators.cleaning import (
    READING_ORDER,
    is_usable,
    readings,
    parse_ingestion_time,
)
from trendloom.operators.joins import lookup
from trendloom.operators.messages import decode_events
from trendloom.operators.ranking import top_per_group
from trendloom.registry import job
from trendloom.sources.inputs import stream_table
from trendloom.sources.scratch import materialize, stage
from trendloom.sources.tables import BatchStateTable, MergeTable, ReplaceTable
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import StreamRunner

LATEST_METRICS_TABLE = "latest_metrics"
LEADERBOARD_TABLE = "live_leaderboard"


def track_latest_metrics(messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Upsert one row per video with its latest reading, peak views and message count.

    The running aggregates are in Spark's state store, versioned by batch, so a replay is not double-counted.
    """
    reading = F.struct("title", "views", "likes", "ingestion_time")
    videos = (
        parse_ingestion_time(decode_events(messages).filter(is_usable()))
        .groupBy("video_id")
        .agg(
            F.max_by(
                reading, F.struct("ingestion_time", "partition_no", "msg_offset")
            ).alias("newest"),
            F.max("views").alias("peak_views"),
            F.count("*").alias("messages"),
        )
        .select("video_id", "newest.*", "peak_views", "messages")
    )
    table = MergeTable(
        runner.warehouse, LATEST_METRICS_TABLE, videos.schema, keys=["video_id"]
    )
    return runner.for_each_batch(
        videos, LATEST_METRICS_TABLE, table.merge, mode="update"
    )


class Leaderboard:
    """Maintains the top videos per niche, ranked by the trend score of their latest snapshot.

    A newer snapshot can lower a score, so any video may re-enter the ranking and all scores are stored. To avoid
    re-ranking them all after each batch, the top `depth` rows per niche are kept as state. A niche is fully
    re-ranked only when fewer than `size` of those rows are still guaranteed to outrank the rest.
    """

    _KEY = ("niche", "video_id")
    _SCHEMA = "niche STRING, video_id STRING, ingestion_time TIMESTAMP, views BIGINT, trend_score DOUBLE"

    def __init__(self, runner: StreamRunner, size: int = 10, depth: int = 200):
        self.runner = runner
        self.size = size
        self.depth = max(size, depth)
        self.scores = MergeTable(
            runner.warehouse, f"{LEADERBOARD_TABLE}_scores", self._SCHEMA, self._KEY
        )
        self.heads = BatchStateTable(
            runner.warehouse, f"{LEADERBOARD_TABLE}_heads", f"{self._SCHEMA}, place INT"
        )
        self.board = ReplaceTable(runner.warehouse, LEADERBOARD_TABLE)

    def run(self, snapshots: DataFrame) -> StreamingQuery:
        """Process a stream of snapshots."""
        age_hours = hours_since_publish(F.col("ingestion_time"))
        scorable = readings(snapshots).filter(
            F.isnotnull("niche") & (F.col("views") > 0) & (age_hours > 0)
        )
        metrics = F.struct(
            "ingestion_time", "views", trend_score(age_hours).alias("trend_score")
        )
        latest = scorable.groupBy(*self._KEY).agg(
            F.max_by(metrics, F.struct(*READING_ORDER)).alias("newest")
        )
        updates = latest.select(*self._KEY, "newest.*")
        return self.runner.for_each_batch(
            updates, LEADERBOARD_TABLE, self.refresh, mode="update"
        )

    def refresh(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's updated scores and overwrite the leaderboard."""
        updates = materialize(updates)
        self.scores.merge(updates, batch_id)
        candidates = self._contenders(updates, batch_id) if batch_id else updates
        top_videos = top_per_group(
            candidates, ["niche"], [F.desc("trend_score"), "video_id"], self.depth
        )
        self.heads.write(top_videos, batch_id)
        self.board.replace(self._leaders(batch_id))

    def read(self) -> DataFrame:
        """Return the current leaderboard, which is empty until the first batch is processed."""
        return self.board.read() if self.board.versions() else self._leaders(0)

    def _leaders(self, batch_id: int) -> DataFrame:
        top_videos = self.heads.batch(batch_id).filter(F.col("place") <= self.size)
        return top_videos.select(
            "niche", "place", "video_id", "ingestion_time", "views", "trend_score"
        )

    def _contenders(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return candidates that outrank all other videos in their niche, at least `size` per niche if available."""
        sort_key = F.struct((-F.col("trend_score")).alias("descending"), "video_id")
        previous_top = self.heads.carried_into(batch_id).drop("place")
        cutoffs = previous_top.groupBy("niche").agg(F.max(sort_key).alias("tail"))
        within_cutoff = (
            lookup(updates, cutoffs, ["niche"])
            .filter(sort_key <= F.col("tail"))
            .drop("tail")
        )
        candidates = previous_top.join(
            updates, list(self._KEY), "left_anti"
        ).unionByName(within_cutoff)

        full_niches = (
            candidates.groupBy("niche").count().filter(F.col("count") >= self.size)
        )
        niches_to_rerank = stage(
            updates.select("niche").distinct().join(full_niches, "niche", "left_anti")
        )
        if not niches_to_rerank.rows:
            return candidates
        reloaded_scores = self.scores.before(batch_id + 1, niches_to_rerank.frame)
        return lookup(candidates, niches_to_rerank, ["niche"], "left_anti").unionByName(
            reloaded_scores
        )


@job
def stream_latest_metrics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest row per video from the topic, tolerating late, duplicate and malformed messages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    track_latest_metrics(
        stream_table(spark, data_dir, "topic_messages"), StreamRunner(warehouse)
    )
    return warehouse.read(LATEST_METRICS_TABLE)


@job
def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a live top ten per niche, ranked by the trend score of each video's latest snapshot."""
    snapshots = stream_table(spark, data_dir, "video_snapshots")
    leaderboard = Leaderboard(StreamRunner(warehouse or Warehouse.scratch(spark)))
    leaderboard.run(snapshots)
    return leaderboard.read()
