"""Streaming query setup: triggers, state store settings, checkpoints and sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendloom.session import session_settings
from trendloom.settings import is_local_mode, get_shuffle_partitions
from trendloom.sources.scratch import scratch_scope
from trendloom.sources.tables import AppendTable
from trendloom.sources.warehouse import Warehouse

BatchFunction = Callable[[DataFrame, int], None]

# Merge sessions on the map side first, so that a hot key is reduced to a few rows before the shuffle.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Per-video state outgrows the heap, so use RocksDB unless the session already configures a state store.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"

# On a local filesystem, Spark's default checkpoint file manager spawns several processes for every rename.
_FILESYSTEM_CHECKPOINT_CONF = {
    _CHECKPOINT_MANAGER_KEY: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries whose tables and checkpoints are stored in one warehouse.

    Without an `interval`, the query processes all available data and the call blocks until it terminates.
    With one, such as "60 seconds", the query keeps running and the call returns immediately. Either
    way, the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append_to_table(
        self, df: DataFrame, name: str, table: AppendTable | None = None
    ) -> StreamingQuery:
        """Append the stream to `table` exactly once. Defaults to the table called `name`, registered if missing."""
        table = table or AppendTable(self.warehouse, name, df.schema)
        return self._start(
            df.writeStream.format(table.format).options(
                path=table.path, mergeSchema=True
            ),
            name,
        )

    def for_each_batch(
        self, df: DataFrame, name: str, batch_fn: BatchFunction, mode: str = "append"
    ) -> StreamingQuery:
        """Call `batch_fn` on each micro-batch. It must be idempotent, as a restart can replay the last batch."""

        def apply_and_clean_up(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_fn(batch, batch_id)

        return self._start(
            df.writeStream.outputMode(mode).foreachBatch(apply_and_clean_up), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.warehouse.checkpoint_path(name)
        )
        # A streaming query copies the session's settings when it starts.
        with session_settings(self.warehouse.spark, self._state_settings()):
            query = writer.start()
        if not self.interval:
            query.awaitTermination()
        return query

    def _state_settings(self) -> dict[str, object]:
        spark = self.warehouse.spark
        settings = dict(_LOCAL_SESSION_MERGE_CONF)
        if not spark.conf.get(_STATE_PROVIDER_KEY, None):
            settings |= _ROCKSDB_STATE_CONF
        if self.warehouse.root.startswith("file:") and not spark.conf.get(
            _CHECKPOINT_MANAGER_KEY, None
        ):
            settings |= _FILESYSTEM_CHECKPOINT_CONF
        if is_local_mode(spark):
            # Every partition commits its state in every batch, so more partitions than cores only add files.
            cores = spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = min(
                cores, get_shuffle_partitions(spark)
            )
        return settings
