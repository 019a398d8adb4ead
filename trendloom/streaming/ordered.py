"""Watermarks, late data and end-of-input handling for streams that expect time-ordered rows."""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendloom.functions.times import to_micros
from trendloom.sources.feeds import Feed
from trendloom.sources.files import Folder
from trendloom.sources.scratch import register_cleanup
from trendloom.sources.tables import BatchStateTable
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import BatchFunction, StreamRunner

logger = logging.getLogger(__name__)

END_OF_TIME = datetime(9000, 1, 1, tzinfo=UTC)

# A watermark closer to END_OF_TIME than to the present means the stream has been closed.
_CLOSED_THRESHOLD_MICROS = int(END_OF_TIME.timestamp()) * 10**6 // 2


@dataclass(frozen=True)
class Lateness:
    """The allowed lateness in `minutes`, and how to handle rows that exceed it.

    A late row can't be counted because the results for its timestamp are already written. By default it fails
    its batch, which stays unprocessed. With `skip`, late rows are dropped and their count is logged.
    """

    minutes: float = 10
    skip: bool = False


DEFAULT_LATENESS_POLICY = Lateness()


@dataclass(frozen=True)
class OrderedRunner(StreamRunner):
    """Runs streams that emit results once the watermark (max timestamp minus allowed lateness) has passed them.

    The watermark only advances with new data, so the final results of a finished feed would never be emitted.
    With `last_run`, a tick (a sentinel row with only a timestamp) at `END_OF_TIME` flushes them.
    After that, the stream rejects all new rows.
    """

    lateness: Lateness = DEFAULT_LATENESS_POLICY
    last_run: bool = False

    def __post_init__(self) -> None:
        if self.interval:
            raise ValueError(
                "An ordered stream checks its input once per run; schedule runs instead of an interval."
            )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        warehouse: Warehouse | None,
        lateness: Lateness,
        last_run: bool,
    ) -> Self:
        """Create a runner for a job. A run without a warehouse can't be resumed, so it implies `last_run`."""
        return cls(
            warehouse or Warehouse.scratch(spark),
            None,
            lateness,
            last_run or warehouse is None,
        )

    def watermarked(self, df: DataFrame, name: str, time_col: str) -> DataFrame:
        """Add ticks and a watermark on `time_col` to a stream input. Callers must drop rows derived from ticks."""
        if (watermark := self._committed_watermark(name)) is not None:
            observed = df.observe(
                time_col,
                F.count_if(F.unix_micros(time_col) <= watermark).alias("late_rows"),
            )
            df = self._timely(observed, name, time_col, watermark + 1)
        return (
            self._with_ticks(df, name, time_col)
            .drop("tick")
            .withWatermark(time_col, f"{self._delay} microseconds")
        )

    def batch_watermark(self, name: str) -> Column:
        """Return the watermark up to which the current batch closes windows, for use in a batch function."""
        return F.timestamp_micros(F.lit(self._committed_watermark(name) or 0))

    def for_each_settled_batch(
        self,
        df: DataFrame,
        name: str,
        batch_fn: BatchFunction,
        time_col: str,
        read_once: bool = False,
    ) -> StreamingQuery:
        """Like `for_each_batch`, but buffer rows until the watermark has passed them.

        Each call to `batch_fn` therefore receives only rows later than those of the previous call, and rows with
        the same timestamp arrive together. The watermark is stored with the buffered rows as a tick.

        Every action on a batch rereads all its columns from the source. If `batch_fn` makes several passes, set
        `read_once` to persist the batch until it completes. It uses executor disk because a backlog is unbounded.
        """
        with_ticks = self._with_ticks(df, name, time_col)
        time_us = F.unix_micros(time_col)
        buffer_table = BatchStateTable(
            self.warehouse, f"{name}_held", with_ticks.schema
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if read_once:
                batch.persist(StorageLevel.DISK_ONLY)
                register_cleanup(batch.unpersist)
            buffered = buffer_table.carried_into(batch_id)
            watermark = (
                buffered.agg(F.max(F.unix_micros("tick"))).first()[0]
                if batch_id
                else None
            )
            candidate, late_count = batch.agg(
                F.max(time_us) - self._delay, F.count_if(time_us < F.lit(watermark))
            ).first()
            incoming = batch.filter(F.isnull("tick"))
            if late_count:
                incoming = self._timely(incoming, name, time_col, watermark)
            watermark = F.greatest(F.lit(watermark), F.lit(candidate)).cast("long")
            pending = incoming.unionByName(buffered.filter(F.isnull("tick")))
            tick = (
                batch.sparkSession.range(0, 1, 1, 1)
                .select(F.timestamp_micros(watermark).alias("tick"))
                .dropna()
            )
            # Filter on the raw column so Spark can prune cached blocks that are older than the watermark.
            deferred = pending.filter(F.col(time_col) >= F.timestamp_micros(watermark))
            buffer_table.write(
                deferred.unionByName(tick, allowMissingColumns=True), batch_id
            )
            batch_fn(pending.filter(time_us < watermark).drop("tick"), batch_id)
            _log_skipped_late_rows(name, late_count)

        return self.for_each_batch(with_ticks, name, process_batch)

    @property
    def _delay(self) -> int:
        return to_micros(timedelta(minutes=self.lateness.minutes))

    def _timely(
        self, df: DataFrame, name: str, time_col: str, watermark: int
    ) -> DataFrame:
        is_on_time = F.unix_micros(time_col) >= watermark
        is_closed = watermark > _CLOSED_THRESHOLD_MICROS
        if self.lateness.skip and not is_closed:
            return df.filter(is_on_time)
        reason = (
            "was closed by its last run"
            if is_closed
            else "has moved past that; set lateness={skip=true} to go on"
        )
        time_str = F.col(time_col).cast("string")
        error_message = F.format_string(
            f"A late row has landed for %s, but the stream {name} {reason}.", time_str
        )
        return df.filter(
            F.when(is_on_time, True).otherwise(F.raise_error(error_message))
        )

    def _with_ticks(self, df: DataFrame, name: str, time_col: str) -> DataFrame:
        spark = self.warehouse.spark
        folder = Folder(spark, self.warehouse.checkpoint_path(f"{name}_clock")).create()
        ticks = Feed(spark, folder.path, "tick timestamp")
        if self.last_run and not folder.find("*.parquet"):
            ticks.append(
                spark.range(0, 1, 1, 1).select(F.lit(END_OF_TIME).alias("tick"))
            )
        return df.unionByName(
            ticks.read_stream().withColumn(time_col, F.col("tick")),
            allowMissingColumns=True,
        )

    def _committed_watermark(self, name: str) -> int | None:
        """Return the watermark, in microseconds, that Spark will use for the stream's next batch."""
        commits = Folder(
            self.warehouse.spark, self.warehouse.checkpoint_path(name)
        ).find("commits/[0-9]*")
        if not commits:
            return None
        latest_commit = max(commits, key=lambda path: int(path.rpartition("/")[2]))
        (entry,) = self.warehouse.spark.read.text(latest_commit).tail(1)
        return json.loads(entry.value)["nextBatchWatermarkMs"] * 1000

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        query = super()._start(writer, name)
        late_counts = [
            row.late_rows
            for progress in query.recentProgress
            for row in progress.observedMetrics.values()
        ]
        _log_skipped_late_rows(name, sum(late_counts))
        return query


def _log_skipped_late_rows(name: str, late_count: int) -> None:
    if late_count:
        logger.warning("The stream %s skipped %d late rows.", name, late_count)
