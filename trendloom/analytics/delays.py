"""Latency reports: arrival delays, late rows dropped by watermarks and data freshness."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records
from trendloom.functions.times import (
    hours_between,
    iso_time,
    time_bucket_index,
    utc_date,
)
from trendloom.operators.cleaning import clean_events
from trendloom.operators.joins import join_null_safe, lookup
from trendloom.operators.quantiles import nearest_rank, order_statistics
from trendloom.operators.running import max_before, with_running_measures
from trendloom.registry import job
from trendloom.sources.inputs import read_snapshots, read_table

_TIME_COLUMNS = ("published_at", "ingestion_time")


def count_watermark_drops(
    snapshots: DataFrame,
    delays_hours: Sequence[int] = (1, 6, 24),
    batch_seconds: int = 600,
) -> DataFrame:
    """Count the rows and entire videos a watermark would drop, for each event-time column and delay threshold."""
    batch_index = time_bucket_index("received_at", batch_seconds).alias("batch")
    events = clean_events(snapshots).select("video_id", batch_index, *_TIME_COLUMNS)
    batch_max_times = events.groupBy("batch").agg(
        *(F.max(name).alias(name) for name in _TIME_COLUMNS)
    )
    prior_max_times = with_running_measures(
        batch_max_times,
        [],
        ["batch"],
        **{f"newest_{name}": max_before(name) for name in _TIME_COLUMNS},
    )
    with_max_times = lookup(events, prior_max_times.drop(*_TIME_COLUMNS), ["batch"])

    scenarios = {
        f"late_{name}_{hours}": (name, hours)
        for name, hours in product(_TIME_COLUMNS, delays_hours)
    }
    late_counts = [
        F.count_if(hours_between(name, f"newest_{name}") >= hours).alias(late_col)
        for late_col, (name, hours) in scenarios.items()
    ]
    video_counts = with_max_times.groupBy("video_id").agg(
        F.count("*").alias("used_rows"), *late_counts
    )
    totals = video_counts.agg(
        F.count("*").alias("videos"),
        *(F.sum(name).alias(name) for name in ("used_rows", *scenarios)),
        *(
            F.count_if(F.col(late_col) == F.col("used_rows")).alias(f"all_{late_col}")
            for late_col in scenarios
        ),
    )
    return totals.fillna(0).select(
        explode_records(
            {
                "time_column": name,
                "delay_hours": hours,
                "used_rows": F.col("used_rows"),
                "late_rows": F.col(late_col),
                "videos": F.col("videos"),
                "lost_videos": F.col(f"all_{late_col}"),
            }
            for late_col, (name, hours) in scenarios.items()
        )
    )


def measure_freshness(videos: DataFrame) -> DataFrame:
    """Summarize lag per niche, in seconds, from upload to first ingestion and from ingestion to the silver table."""
    stages = {
        "discovery": ("published_at", "ingestion_time"),
        "processing": ("ingestion_time", "processed_time"),
    }
    stage_lags = explode_records(
        {"stage": name, "lag": F.unix_seconds(end) - F.unix_seconds(start)}
        for name, (start, end) in stages.items()
    )
    return _summarize_lags(
        videos.select("niche", stage_lags), ["niche", "stage"], percents=(50, 95)
    )


def measure_arrival_delays(snapshots: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from snapshot capture to arrival, per arrival date.

    A negative lag indicates clock skew: the poller's clock is ahead.
    """
    lag = F.unix_seconds("received_at") - F.unix_seconds(iso_time("ingestion_time"))
    lags = snapshots.select(
        utc_date("received_at").alias("received_date"), lag.alias("lag")
    )
    return _summarize_lags(lags, ["received_date"], percents=(50, 95, 99))


def _summarize_lags(
    lags: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    """Count valid, null and negative lags per group, and compute exact percentiles of the valid lags."""
    valid_lag = F.when(F.col("lag") >= 0, F.col("lag"))
    counts = lags.groupBy(*keys).agg(
        F.count(valid_lag).alias("measured"),
        F.count_if(F.isnull("lag")).alias("unknown_lags"),
        F.count_if(F.col("lag") < 0).alias("negative_lags"),
    )
    ranks = {f"p{percent}_seconds": nearest_rank(percent) for percent in percents} | {
        "max_seconds": nearest_rank(100)
    }
    return join_null_safe(
        counts,
        order_statistics(lags, keys, valid_lag, ranks).drop("count"),
        keys,
        "left",
    )


@job
def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and entire videos silver would drop as late, for each event-time column and watermark delay."""
    return count_watermark_drops(read_snapshots(spark, data_dir))


@job
def freshness_by_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency per niche from upload to first ingestion, and from ingestion to the silver table."""
    return measure_freshness(read_table(spark, data_dir, "stored_videos"))


@job
def arrival_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily snapshot arrival delays to detect stalled pollers and clock skew."""
    return measure_arrival_delays(read_snapshots(spark, data_dir))
