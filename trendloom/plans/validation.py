"""Validation: run data quality checks on a layer and quarantine its invalid rows."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import iso_time
from trendloom.operators.quality import (
    evaluate_expectations,
    require_success,
    valid_videos,
    validation_error,
)
from trendloom.plans.silver import SILVER_TABLE
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.settings import MID_MONTH
from trendloom.sources.inputs import read_snapshots, read_table
from trendloom.sources.tables import AppendTable, ReplaceTable, fingerprint
from trendloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

VALID_TABLE = "valid_silver_videos"
QUARANTINE_TABLE = "quarantine_videos"
CHECKS_TABLE = "silver_checks"
RAW_QUARANTINE_TABLE = "quarantine_snapshots"


def validate_silver(warehouse: Warehouse, fail_on_error: bool = False) -> None:
    """Validate the silver table, quarantine its invalid rows and overwrite the valid table with the rest.

    Check results are logged and saved to a table. With `fail_on_error`, a failed check aborts the job before the
    valid and quarantine tables are updated. Nothing is written if silver is unchanged since the last validation.
    """
    silver = warehouse.read(SILVER_TABLE)
    valid_table = ReplaceTable(warehouse, VALID_TABLE)
    source_fingerprint = fingerprint(silver)
    results = ReplaceTable(warehouse, CHECKS_TABLE).replace(
        evaluate_expectations(silver), source_fingerprint
    )
    for result in results.collect():
        logger.info("Check on %s: %s", SILVER_TABLE, result.asDict())
    if fail_on_error:
        require_success(results)

    rejected = silver.withColumn("validation_error", validation_error()).filter(
        F.isnotnull("validation_error")
    )
    quarantine_table = AppendTable(warehouse, QUARANTINE_TABLE, rejected.schema)
    if valid_table.source() != source_fingerprint:
        quarantine_table.append_missing(rejected, keys=silver.columns)
    valid_table.replace(valid_videos(silver), source_fingerprint)


def quarantine_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid raw rows unchanged, with a rejection reason, since cleaning silently drops many of them."""
    error = validation_error(published_at=iso_time("published_at")).alias(
        "validation_error"
    )
    rejected = snapshots.select("snapshot_id", *EVENT_FIELDS, error).filter(
        F.isnotnull("validation_error")
    )
    AppendTable(warehouse, RAW_QUARANTINE_TABLE, rejected.schema).append_missing(
        rejected, keys=["snapshot_id"]
    )


@job
def validate_and_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the silver table twice (the second pass is a no-op) and return each row with its destination."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.attach_input(data_dir, "stored_videos", SILVER_TABLE)
    validate_silver(warehouse)
    validate_silver(warehouse)
    valid = warehouse.read(VALID_TABLE).withColumn("destination", F.lit("valid"))
    quarantined = warehouse.read(QUARANTINE_TABLE).withColumn(
        "destination", F.lit("quarantine")
    )
    return valid.unionByName(quarantined, allowMissingColumns=True)


@job
def bronze_quarantine_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    first_pass_until: datetime = MID_MONTH
) -> DataFrame:
    """Validate raw rows received before `first_pass_until`, then all raw rows, and return the quarantine table."""
    snapshots = read_snapshots(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantine_snapshots(
        snapshots.filter(F.col("received_at") < F.lit(first_pass_until)), warehouse
    )
    quarantine_snapshots(snapshots, warehouse)
    return warehouse.read(RAW_QUARANTINE_TABLE)


@job
def expectation_report(
    spark: SparkSession, data_dir: str, *, fail_on_error: bool = False
) -> DataFrame:
    """Evaluate the five data quality checks on the bronze and silver layers, in one pass over each."""
    bronze = read_snapshots(spark, data_dir).withColumn(
        "published_at", iso_time("published_at")
    )
    silver = read_table(spark, data_dir, "stored_videos")
    bronze_results = evaluate_expectations(bronze).select(
        F.lit("bronze").alias("layer"), "*"
    )
    report = bronze_results.unionByName(
        evaluate_expectations(silver).withColumn("layer", F.lit("silver"))
    )
    if fail_on_error:
        require_success(report)
    return report
