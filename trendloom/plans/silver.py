"""Silver layer: one cleaned row per video, with its first-seen counts.

There are three ways to populate it. `stream_with_state` is the cheapest per batch. `OrderedSilver`
deduplicates deterministically and tracks the number of dropped rows. Both drop a row as late if its upload
time is an hour or more before the latest upload of an earlier run, which also drops old videos seen for the
first time; a rebuild recovers those. Each has its own table layout, so a warehouse uses only one of them
for `silver_videos`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendloom.functions.columns import first_matching_label
from trendloom.functions.times import to_micros
from trendloom.operators.cleaning import clean_events, first_seen, is_usable, normalize
from trendloom.operators.joins import lookup, filter_new_rows
from trendloom.operators.ranking import first_per_key
from trendloom.operators.thinning import deduplicate_within_batches
from trendloom.plans.bronze import ARRIVAL_ORDER, Bronze
from trendloom.registry import job
from trendloom.schemas import EVENT_SCHEMA, EVENT_FIELDS, INPUT_SCHEMAS, MESSAGE_SCHEMA
from trendloom.session import session_settings
from trendloom.settings import TEN_DAY_CUTOFFS
from trendloom.sources.feeds import Feed
from trendloom.sources.files import Folder
from trendloom.sources.inputs import read_snapshots
from trendloom.sources.scratch import scratch_scope, stage
from trendloom.sources.tables import (
    BATCH_ID,
    BatchTable,
    RebuildableTable,
    ReplaceTable,
)
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import StreamRunner

SILVER_TABLE = "silver_videos"
LEDGER_TABLE = "silver_batches"
REBUILD_TABLE = "silver_rebuilds"

LATE_AFTER = timedelta(hours=1)

# By default Spark filters late rows using the previous batch's watermark and runs a no-data batch to catch up.
# An interruption between the two would let late rows through. With a single stateful operator, neither is needed.
_IMMEDIATE_WATERMARK = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_LEDGER_SCHEMA = "passing_rows BIGINT, late_rows BIGINT, newest_upload TIMESTAMP"

# Each `OrderedSilver` row includes the columns that identify its source message.
_MESSAGE_COLUMNS = (*EVENT_FIELDS, *ARRIVAL_ORDER)
_ORDERED_SCHEMA = StructType(
    [*INPUT_SCHEMAS["stored_videos"], *(MESSAGE_SCHEMA[name] for name in ARRIVAL_ORDER)]
)


def _with_processed_time(df: DataFrame) -> DataFrame:
    return df.withColumn("processed_time", F.current_timestamp())


def stream_with_state(
    events: DataFrame, runner: StreamRunner, late_after: timedelta = LATE_AFTER
) -> StreamingQuery:
    """Deduplicate events by video ID using Spark's state store, and append them to silver.

    Which row is kept from a video's first batch is nondeterministic. The within-batch deduplication keeps each
    video's latest upload time and one undated row, so it changes neither the watermark nor which videos are emitted.
    """
    cleaned = clean_events(events).withColumn("_undated", F.isnull("published_at"))
    deduped = deduplicate_within_batches(
        cleaned, ["video_id", "_undated"], prefer_greatest="published_at"
    ).drop("_undated")
    new_videos = deduped.withWatermark(
        "published_at", f"{to_micros(late_after)} microseconds"
    ).dropDuplicates(["video_id"])
    with session_settings(events.sparkSession, _IMMEDIATE_WATERMARK):
        return runner.append_to_table(_with_processed_time(new_videos), SILVER_TABLE)


class OrderedSilver:
    """Appends each video's first on-time message, in arrival order, to silver, and records batch metrics in a ledger.

    The ledger has one row per batch with its passing and late row counts and latest upload time. The watermark
    depends only on earlier runs, so results are unaffected by how a source batches a run's input or where the run
    is interrupted and restarted. `late_after=None` disables late data filtering.
    """

    def __init__(self, warehouse: Warehouse, late_after: timedelta | None = LATE_AFTER):
        self.warehouse = warehouse
        self.late_after = late_after
        self.videos = RebuildableTable(warehouse, SILVER_TABLE, _ORDERED_SCHEMA)
        self.ledger = BatchTable(warehouse, LEDGER_TABLE, _LEDGER_SCHEMA)
        self._run_starts = Folder(
            warehouse.spark, warehouse.checkpoint_path(f"{SILVER_TABLE}_runs")
        )

    def run(self, bronze: DataFrame) -> None:
        """Process all new rows in the bronze stream as a single run."""
        StreamRunner(self.warehouse).for_each_batch(
            bronze, SILVER_TABLE, partial(self._apply, self._is_late())
        )
        self._run_starts.touch(f"{self.ledger.next_id():012d}")

    def rebuild(self, bronze: DataFrame) -> DataFrame:
        """Upsert each video's first usable bronze message, including late ones, and return the change log.

        The log has the `video_id`, the table `generation` and the `change`: recovered or replaced. All other rows
        are preserved, even if their messages are no longer in bronze. If there are no changes, nothing is written.
        """
        earliest = first_per_key(
            bronze.filter(is_usable()).select(*_MESSAGE_COLUMNS),
            ["video_id"],
            ARRIVAL_ORDER,
        )
        existing = self.videos.read().select(
            "video_id", F.struct(*ARRIVAL_ORDER).alias("stored")
        )
        change_type = first_matching_label(
            {
                "recovered": F.isnull("stored"),
                "replaced": F.struct(*ARRIVAL_ORDER) < F.col("stored"),
            }
        )
        change_log = BatchTable(
            self.warehouse, REBUILD_TABLE, "video_id STRING, change STRING"
        )
        with scratch_scope():
            compared = (
                earliest.join(existing, "video_id", "left")
                .withColumn("change", change_type)
                .drop("stored")
            )
            changes = stage(compared.filter(F.isnotnull("change")))
            if changes.rows:
                change_log.write(
                    changes.frame.select("video_id", "change"),
                    self.videos.generation + 1,
                )
                unchanged = lookup(
                    self.videos.read(), changes, ["video_id"], "left_anti"
                )
                self.videos.rebuild(
                    unchanged.unionByName(
                        _with_processed_time(normalize(changes.frame.drop("change")))
                    )
                )
        return change_log.batches(0, self.videos.generation).withColumnRenamed(
            BATCH_ID, "generation"
        )

    def _apply(self, is_late: Column, events: DataFrame, batch_id: int) -> None:
        """Write one batch's silver rows and ledger entry in a single pass. A retry overwrites the earlier attempt."""
        arrival_order = F.when(~is_late, F.struct(*ARRIVAL_ORDER))
        per_video = (
            clean_events(events)
            .groupBy("video_id")
            .agg(
                F.min_by(F.struct(*_MESSAGE_COLUMNS), arrival_order).alias("first"),
                F.count("*").alias("passing"),
                F.count_if(is_late).alias("late"),
                F.max(F.unix_micros("published_at")).alias("newest"),
            )
        )
        videos = stage(
            per_video,
            passing=F.sum("passing"),
            late=F.sum("late"),
            newest=F.max("newest"),
        )
        new_videos = filter_new_rows(
            videos, self.videos.batches.before(batch_id), ["video_id"]
        )
        self.videos.batches.write(
            _with_processed_time(
                new_videos.filter(F.isnotnull("first")).select("first.*")
            ),
            batch_id,
        )

        passing_count, late_count, max_upload_micros = (
            F.lit(videos.metrics[name]).cast("long")
            for name in ("passing", "late", "newest")
        )
        ledger_entry = events.sparkSession.range(0, 1, 1, 1).select(
            F.zeroifnull(passing_count).alias("passing_rows"),
            F.zeroifnull(late_count).alias("late_rows"),
            F.timestamp_micros(max_upload_micros).alias("newest_upload"),
        )
        self.ledger.write(ledger_entry, batch_id)

    def _is_late(self) -> Column:
        run_markers = self._run_starts.find("[0-9]*")
        if self.late_after is None or not run_markers:
            return F.lit(False)
        earlier_runs = self.ledger.before(int(run_markers[-1].rpartition("/")[2]))
        max_upload_micros = earlier_runs.agg(
            F.unix_micros(F.max("newest_upload"))
        ).first()[0]
        return F.coalesce(
            F.unix_micros("published_at")
            <= F.lit(max_upload_micros) - to_micros(self.late_after),
            F.lit(False),
        )


def rebuild(
    snapshots: DataFrame, warehouse: Warehouse, table_name: str = SILVER_TABLE
) -> DataFrame:
    """Overwrite the table with the first-seen row of every video in bronze, and return it."""
    videos = first_seen(snapshots.select(*EVENT_FIELDS, "snapshot_id"))
    return ReplaceTable(warehouse, table_name).replace(_with_processed_time(videos))


@job
def silver_clean_stream(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[datetime] = TEN_DAY_CUTOFFS
) -> DataFrame:
    """Stream bronze into silver with a one-hour watermark, one run per load; `run_no` is the run that wrote a video.

    Lateness depends on run boundaries, so the recorded rows are ingested one load at a time.
    """
    runner = StreamRunner(Warehouse.scratch(spark))
    for run_no, bronze in enumerate(
        Feed.growing(read_snapshots(spark, data_dir), cuts, EVENT_SCHEMA), start=1
    ):
        stream_with_state(
            bronze.read_stream().withColumn("run_no", F.lit(run_no)), runner
        )
    return runner.warehouse.read(SILVER_TABLE).drop("processed_time")


@job
def silver_rebuild_first_seen(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild silver from all of bronze in one batch, without dropping late data.

    In a pipeline's warehouse, silver is rebuilt from that pipeline's bronze table, and incremental runs can continue.
    """
    if warehouse and RebuildableTable.exists(warehouse, SILVER_TABLE):
        OrderedSilver(warehouse).rebuild(Bronze(warehouse).read())
        return warehouse.read(SILVER_TABLE).drop("processed_time")
    return rebuild(
        read_snapshots(spark, data_dir), warehouse or Warehouse.scratch(spark)
    ).drop("processed_time")
