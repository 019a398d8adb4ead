"""Incrementally loaded tables whose contents match a full rebuild.

Each load takes its batch ID from the table that is written last, so an interrupted load is overwritten by the
next one. Loads are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records
from trendloom.operators.cleaning import (
    READING_ORDER,
    latest_readings,
    normalize,
    deduplicate_readings,
    parse_ingestion_time,
)
from trendloom.operators.joins import lookup
from trendloom.operators.running import (
    next_value,
    previous_value,
    rows_before,
    with_running_measures,
)
from trendloom.operators.words import explode_title_words
from trendloom.registry import job
from trendloom.settings import HALF_MONTH_CUTOFFS, TEN_DAY_CUTOFFS
from trendloom.sources.feeds import split_into_loads
from trendloom.sources.inputs import read_snapshots, read_stop_words
from trendloom.sources.scratch import materialize, scratch_scope, stage
from trendloom.sources.tables import BatchTable, MergeTable
from trendloom.sources.warehouse import Warehouse

HISTORY_TABLE = "title_history"
TOTALS_TABLE = "keyword_totals"

_VERSION_KEY = ["video_id", "version_no"]
_VERSION_SCHEMA = "video_id STRING, version_no INT, title STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN"


def build_title_versions(observations: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row, with its validity interval, for each consecutive run of a video's title."""
    deduped = deduplicate_readings(_prune_observations(observations), "title")
    lagged = with_running_measures(
        deduped, ["video_id"], ["ingestion_time"], before=previous_value("title")
    )
    changed = lagged.filter(~F.col("title").eqNullSafe(F.col("before")))
    version_starts = changed.select(
        "video_id", "title", F.col("ingestion_time").alias("valid_from")
    )
    versions = with_running_measures(
        version_starts,
        ["video_id"],
        ["valid_from"],
        earlier=rows_before(),
        valid_to=next_value("valid_from"),
    )
    version_no = (F.col("earlier") + 1).cast("int").alias("version_no")
    is_current = F.isnull("valid_to").alias("is_current")
    return versions.select(
        "video_id", version_no, "title", "valid_from", "valid_to", is_current
    )


def _prune_observations(observations: DataFrame) -> DataFrame:
    """Keep all observations of retitled videos. Most videos have one title and need only their first observation."""
    titles = observations.groupBy("video_id", "title").agg(
        F.min("ingestion_time").alias("ingestion_time")
    )
    min_exprs = [F.min(name).alias(name) for name in ("title", "ingestion_time")]
    videos = materialize(
        titles.groupBy("video_id").agg(F.count("*").alias("titles"), *min_exprs)
    )
    retitled = lookup(
        observations,
        videos.filter("titles > 1").select("video_id"),
        ["video_id"],
        "left_semi",
    )
    return retitled.unionByName(
        videos.filter("titles = 1").drop("titles").withColumn("snapshot_id", F.lit(0))
    )


class TitleHistory:
    """SCD Type 2 history of each video's titles.

    A late-arriving snapshot can split a version, and only the underlying observations show when the old title
    resumes. These are therefore stored too, and versions are recomputed for each video in a load. Only
    changed versions are written.
    """

    def __init__(self, warehouse: Warehouse):
        self.history = MergeTable(
            warehouse,
            HISTORY_TABLE,
            _VERSION_SCHEMA,
            _VERSION_KEY,
            keep="title IS NOT NULL",
        )
        self.sightings = BatchTable(
            warehouse,
            "title_sightings",
            "video_id STRING, ingestion_time TIMESTAMP, snapshot_id BIGINT, title STRING",
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Merge a batch of snapshots into the history."""
        batch_id = self.history.next_id()
        observations = snapshots.select("video_id", *READING_ORDER, "title").dropna()
        self.sightings.write(normalize(parse_ingestion_time(observations)), batch_id)
        with scratch_scope():
            self.history.merge(
                (
                    self._changes(batch_id)
                    if batch_id
                    else build_title_versions(self.sightings.read())
                ),
                batch_id,
            )

    def _changes(self, batch_id: int) -> DataFrame:
        """Return new and updated versions, plus tombstones (rows with a null title) for deleted ones."""
        affected_ids = stage(
            self.sightings.batch(batch_id).select("video_id").distinct()
        )
        rebuilt = build_title_versions(
            lookup(self.sightings.read(), affected_ids, ["video_id"], "left_semi")
        )
        version = F.struct(*rebuilt.drop(*_VERSION_KEY).columns)
        stored = self.history.before(batch_id, affected_ids.frame).select(
            *_VERSION_KEY, version.alias("stored")
        )
        return (
            rebuilt.join(stored, _VERSION_KEY, "full")
            .filter(~version.eqNullSafe(F.col("stored")))
            .drop("stored")
        )


class KeywordTotals:
    """Video and view totals per title keyword, based on each video's latest reading.

    A load only affects videos for which it has a newer reading: their previous contributions are retracted
    and the new ones added. Earlier loads are never reread.
    """

    def __init__(self, warehouse: Warehouse, stop_words: DataFrame):
        self.stop_words = stop_words
        self.counted = MergeTable(
            warehouse,
            f"{TOTALS_TABLE}_videos",
            "video_id STRING, ingestion_time TIMESTAMP, snapshot_id BIGINT, title STRING, views BIGINT",
            keys=["video_id"],
        )
        self.totals = MergeTable(
            warehouse,
            TOTALS_TABLE,
            "keyword STRING, videos BIGINT, total_views BIGINT",
            keys=["keyword"],
            folds={"videos": "sum", "total_views": "sum"},
            keep="videos > 0",
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Update the totals with a batch of snapshots."""
        batch_id = self.counted.next_id()
        latest = latest_readings(
            snapshots.select("video_id", *READING_ORDER, "title", "views", "likes")
        ).drop("likes")
        previous = self.counted.before(batch_id).select(
            "video_id",
            F.struct(*READING_ORDER).alias("old_order"),
            F.struct("title", "views").alias("old"),
        )
        is_newer = F.isnull("old_order") | (
            F.struct(*READING_ORDER) > F.col("old_order")
        )
        deltas = [
            {"title": F.col("title"), "videos": 1, "total_views": F.col("views")},
            {
                "title": F.col("old.title"),
                "videos": -1,
                "total_views": -F.col("old.views"),
            },
        ]
        with scratch_scope():
            changed = materialize(
                latest.join(previous, "video_id", "left").filter(is_newer)
            )
            by_word = explode_title_words(
                changed.select(explode_records(deltas)), self.stop_words
            ).groupBy("keyword")
            self.totals.merge(
                by_word.agg(
                    *(F.sum(name).alias(name) for name in ("videos", "total_views"))
                ),
                batch_id,
            )
            self.counted.merge(changed.select(*latest.columns), batch_id)

    def read(self) -> DataFrame:
        """Return the totals with the average views per video for each keyword."""
        return self.totals.read().withColumn(
            "avg_views", F.col("total_views") / F.col("videos")
        )


@job
def title_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cuts: Sequence[datetime] = HALF_MONTH_CUTOFFS,
) -> DataFrame:
    """Build each video's title history incrementally, handling late-arriving snapshots."""
    titles = TitleHistory(warehouse or Warehouse.scratch(spark))
    for load in split_into_loads(read_snapshots(spark, data_dir), cuts):
        titles.apply(load)
    return titles.history.read()


@job
def keyword_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cuts: Sequence[datetime] = TEN_DAY_CUTOFFS,
) -> DataFrame:
    """Update keyword totals incrementally as videos gain views or change titles, without a full rebuild."""
    totals = KeywordTotals(
        warehouse or Warehouse.scratch(spark), read_stop_words(spark, data_dir)
    )
    for load in split_into_loads(read_snapshots(spark, data_dir), cuts):
        totals.apply(load)
    return totals.read()
