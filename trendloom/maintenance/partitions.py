"""Maintenance of date-partitioned tables: late-data backfills and small-file compaction, per partition."""

import math
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.cleaning import readings
from trendloom.operators.joins import lookup
from trendloom.registry import job
from trendloom.settings import MID_MONTH
from trendloom.sources.inputs import read_snapshots
from trendloom.sources.scratch import materialize, scratch_scope
from trendloom.sources.tables import SELF_DESCRIBING_FORMATS, PartitionedTable
from trendloom.sources.warehouse import Warehouse

DAILY_READINGS_TABLE = "daily_readings"
DAILY_BRONZE_TABLE = "daily_bronze"

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(Exception):
    """Raised when a table cannot be compacted safely. The table is left unchanged."""


class DailyReadings:
    """Readings table partitioned by ingestion date; `backfilled` flags rewritten partitions."""

    _SCHEMA = (
        "snapshot_id BIGINT, video_id STRING, title STRING, channel STRING, published_at TIMESTAMP, views BIGINT, "
        "likes BIGINT, niche STRING, ingestion_time TIMESTAMP, received_at TIMESTAMP, backfilled BOOLEAN, "
        "ingestion_date DATE"
    )

    def __init__(self, warehouse: Warehouse):
        self.table = PartitionedTable(
            warehouse, DAILY_READINGS_TABLE, self._SCHEMA, "ingestion_date"
        )

    def load(self, snapshots: DataFrame) -> None:
        """Overwrite the partition of every date that has readings in `snapshots`."""
        self._write(self._dated(snapshots), backfilled=False)

    def backfill(self, snapshots: DataFrame, since: datetime) -> None:
        """Rebuild, from all `snapshots`, only the partitions with a reading received at or after `since`."""
        readings_df = self._dated(snapshots)
        affected_dates = (
            readings_df.filter(F.col("received_at") >= F.lit(since))
            .select("ingestion_date")
            .distinct()
        )
        with scratch_scope():
            self._write(
                lookup(readings_df, affected_dates, ["ingestion_date"], "left_semi"),
                backfilled=True,
            )

    @staticmethod
    def _dated(snapshots: DataFrame) -> DataFrame:
        return readings(snapshots).withColumn(
            "ingestion_date", utc_date("ingestion_time")
        )

    def _write(self, rows: DataFrame, backfilled: bool) -> None:
        # Rows with the same id are identical, so a hash aggregation over all columns deduplicates them.
        self.table.replace_partitions(
            rows.distinct().withColumn("backfilled", F.lit(backfilled))
        )


def file_inventory(table: PartitionedTable) -> DataFrame:
    """Return the `files`, `bytes` and `rows` totals for each partition."""
    file_stats = (
        table.read()
        .groupBy(table.column, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(table.column).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(
    table: PartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have more files than their size requires; return the pre-compaction inventory.

    Compacted files are written to a new directory and their row counts are validated. Only then is each
    partition's location swapped, in a single catalog operation, so readers see every row exactly once even if
    the job fails. Old files are retained for in-flight readers. Do not append to a partition during compaction.
    """
    if table.format in SELF_DESCRIBING_FORMATS:
        raise CompactionError(
            f"A {table.format} table tracks its own files; use its OPTIMIZE command."
        )
    inventory = materialize(file_inventory(table))
    label = F.col(table.column).cast("string")
    # Collects only one row per daily partition.
    partitions = (
        inventory.select(label.alias("label"), "files", "bytes", "rows")
        .filter(label.isNotNull())
        .collect()
    )
    target_files = {
        part.label: math.ceil(part.bytes / target_file_bytes) for part in partitions
    }
    expected_rows = {
        part.label: part.rows
        for part in partitions
        if target_files[part.label] < part.files
    }
    if not expected_rows:
        return inventory

    output_dir = table.rewrite_folder()
    fragmented_df = table.read().filter(label.isin(*expected_rows))
    repartitioned_df = _one_task_per_file(
        fragmented_df, label, {name: target_files[name] for name in expected_rows}
    )
    repartitioned_df.write.format(table.format).partitionBy(table.column).save(
        output_dir.path
    )

    written_df = (
        table.spark.read.format(table.format)
        .schema(fragmented_df.schema)
        .load(output_dir.path)
    )
    if (
        written_rows := dict(written_df.groupBy(label).count().collect())
    ) != expected_rows:
        output_dir.remove()
        raise CompactionError(
            f"Expected rows per partition: {expected_rows}; written: {written_rows}."
        )
    for location in output_dir.find(f"{table.column}=*"):
        table.move_partition(location)
    return inventory


def _one_task_per_file(
    rows: DataFrame, label: Column, target_files: dict[str, int]
) -> DataFrame:
    """Hash-distribute each partition's rows over a dedicated range of tasks, one task per output file."""
    *offsets, num_tasks = accumulate(target_files.values(), initial=0)
    offset = F.map_from_arrays(F.lit(list(target_files)), F.lit(offsets))[label]
    num_files = F.map_from_arrays(
        F.lit(list(target_files)), F.lit(list(target_files.values()))
    )[label]
    # Include the source file path in the hash so that duplicate rows are also spread across tasks.
    task_id = offset + F.pmod(F.hash("_metadata.file_path", *rows.columns), num_files)
    return (
        rows.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def append_daily_snapshots(
    snapshots: DataFrame, warehouse: Warehouse, writers: int = 4
) -> PartitionedTable:
    """Append raw snapshots to a table partitioned by received date. Each task writes one file per date."""
    bronze_df = snapshots.withColumn("received_date", utc_date("received_at"))
    table = PartitionedTable(
        warehouse, DAILY_BRONZE_TABLE, bronze_df.schema, "received_date"
    )
    table.append(
        bronze_df
        if snapshots.rdd.getNumPartitions() > writers
        else bronze_df.repartition(writers)
    )
    return table


@job
def backfill_day_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    since: datetime = MID_MONTH,
) -> DataFrame:
    """Load readings received before `since`, backfill partitions with later arrivals, and summarise each day."""
    daily_readings = DailyReadings(warehouse or Warehouse.scratch(spark))
    snapshots = read_snapshots(spark, data_dir)
    daily_readings.load(snapshots.filter(F.col("received_at") < F.lit(since)))
    daily_readings.backfill(snapshots, since)
    by_date = daily_readings.table.read().groupBy("ingestion_date")
    return by_date.agg(
        F.count("*").alias("readings"),
        F.count_distinct("video_id").alias("videos"),
        F.max("views").alias("max_views"),
        F.bool_or("backfilled").alias("backfilled"),
    )


@job
def compact_bronze_folder(
    spark: SparkSession, data_dir: str, *, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze as small daily files, compact them without changing the data, and summarise each day."""
    table = append_daily_snapshots(
        read_snapshots(spark, data_dir), Warehouse.scratch(spark)
    )
    files_before = compact(table, target_file_bytes).select(
        "received_date", F.col("files").alias("files_before")
    )
    files_after = file_inventory(table).select(
        "received_date", F.col("files").alias("files_after")
    )
    by_date = table.read().groupBy("received_date")
    daily_stats = by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_distinct("video_id").alias("videos"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return daily_stats.join(files_before, "received_date").join(
        files_after, "received_date"
    )
