"""Keep the silver table in sync with the source: upsert newer metrics and delete unavailable videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.cleaning import latest_readings
from trendloom.operators.joins import lookup
from trendloom.operators.polls import successful_polls
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.sources.inputs import read_responses, read_snapshots, read_table
from trendloom.sources.scratch import materialize, scratch_scope, stage
from trendloom.sources.tables import AppendTable, MergeTable, ReplaceTable
from trendloom.sources.warehouse import Warehouse

CURRENT_TABLE = "current_videos"
AVAILABLE_TABLE = "available_videos"
DELETION_TABLE = "deleted_videos"

_REFRESHED_FIELDS = ("views", "likes", "ingestion_time")
_DELETION_SCHEMA = (
    "video_id STRING, title STRING, misses BIGINT, missing_since TIMESTAMP"
)


class CurrentVideos:
    """One row per video with its latest metrics; `merge_action` records the last merge action on the row."""

    _SCHEMA = (
        "video_id STRING, title STRING, channel STRING, published_at TIMESTAMP, views BIGINT, likes BIGINT, "
        "niche STRING, ingestion_time TIMESTAMP, merge_action STRING"
    )

    def __init__(self, warehouse: Warehouse):
        self.table = MergeTable(
            warehouse, CURRENT_TABLE, self._SCHEMA, keys=["video_id"]
        )

    def load(self, videos: DataFrame) -> None:
        """Run the initial load from silver. No-op if the table has already been loaded."""
        if not self.table.next_id():
            self.table.merge(
                videos.select(*EVENT_FIELDS, F.lit("unchanged").alias("merge_action")),
                0,
            )

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert snapshots: insert new videos and update the metrics of existing ones that have a newer reading.

        Only changed rows are written, and they become visible atomically when the write completes.
        """
        source_df = latest_readings(snapshots.select(*EVENT_FIELDS, "snapshot_id"))
        batch_id = self.table.next_id()
        target_df = self.table.before(batch_id).select(
            "video_id", F.struct(*EVENT_FIELDS).alias("stored")
        )
        is_new = F.isnull("stored")
        stored_time = F.col("stored.ingestion_time")
        is_newer = stored_time.isNull() | (stored_time < F.col("ingestion_time"))
        insert_only_cols = {
            name: F.when(is_new, F.col(name)).otherwise(F.col("stored")[name])
            for name in EVENT_FIELDS
            if name not in _REFRESHED_FIELDS
        }
        action = F.when(is_new, "inserted").otherwise("updated").alias("merge_action")
        changes = (
            source_df.join(target_df, "video_id", "left")
            .filter(is_newer)
            .withColumns(insert_only_cols)
        )
        self.table.merge(changes.select(*EVENT_FIELDS, action), batch_id)


def unavailable_videos(
    searches: DataFrame, statistics: DataFrame, min_misses: int = 2
) -> DataFrame:
    """Return videos found by search but missing from statistics in their last `min_misses` or more successful polls."""
    search_hits = successful_polls(searches, statistics).withColumn(
        "video_id", F.explode(F.array_distinct("hit_ids"))
    )
    is_listed = (
        F.array_contains("videos.id", F.col("video_id"))
        .eqNullSafe(True)
        .alias("listed")
    )
    poll_order = F.struct("fetched_at", "poll_id").alias("check")
    checks = materialize(
        search_hits.filter(F.isnotnull("video_id")).select(
            "video_id", poll_order, is_listed
        )
    )

    last_listed = (
        checks.filter("listed")
        .groupBy("video_id")
        .agg(F.max("check").alias("last_listed"))
    )
    misses = lookup(checks.filter("NOT listed"), last_listed, ["video_id"], "left")
    trailing_misses = misses.filter(
        F.isnull("last_listed") | (F.col("check") > F.col("last_listed"))
    )
    missing_since = F.min("check.fetched_at").alias("missing_since")
    miss_counts = trailing_misses.groupBy("video_id").agg(
        F.count("*").alias("misses"), missing_since
    )
    return miss_counts.filter(F.col("misses") >= min_misses)


def purge_unavailable(table: ReplaceTable, unavailable_df: DataFrame) -> DataFrame:
    """Delete unavailable videos from a table and return the full deletion log.

    The log is written first, so if the job fails before the delete, a rerun finds the same videos and deletes them.
    """
    deletion_log = AppendTable(table.warehouse, DELETION_TABLE, _DELETION_SCHEMA)
    with scratch_scope():
        to_delete = stage(
            table.read().select("video_id", "title").join(unavailable_df, "video_id")
        )
        if to_delete.rows:
            deletion_log.append_missing(
                to_delete.frame, keys=["video_id", "missing_since"]
            )
            table.replace(lookup(table.read(), to_delete, ["video_id"], "left_anti"))
    return deletion_log.read()


@job
def latest_metrics_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert snapshots into a copy of silver, replacing first-seen metrics with the latest ones.

    The copy is created on the first call for a warehouse. Later calls merge their snapshots into it.
    """
    current_videos = CurrentVideos(warehouse or Warehouse.scratch(spark))
    current_videos.load(read_table(spark, data_dir, "stored_videos"))
    current_videos.merge(read_snapshots(spark, data_dir))
    return current_videos.table.read()


@job
def purge_unavailable_videos(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete videos the statistics service no longer returns from a copy of silver, and return the deletion log.

    The copy is created only on the first call for a warehouse, so deleted videos are never reloaded.
    """
    table = ReplaceTable(warehouse or Warehouse.scratch(spark), AVAILABLE_TABLE)
    if not table.versions():
        table.replace(read_table(spark, data_dir, "stored_videos"))
    return purge_unavailable(
        table, unavailable_videos(*read_responses(spark, data_dir))
    )
