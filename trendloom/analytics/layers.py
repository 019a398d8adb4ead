"""Data quality checks: distribution drift in bronze and bronze-to-silver reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records, first_matching_label
from trendloom.functions.times import utc_date
from trendloom.operators.cleaning import first_seen
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.sources.inputs import read_snapshots, read_table


def measure_distribution_drift(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Compute distribution drift per received date and measure, relative to the previous `days` days.

    Values are binned by digit count, with separate bins for null, zero and negative values, and
    `shift` is the total variation distance between the two histograms. This detects issues that pass
    row-level validation, such as zeroed counts or truncated titles. Dates with no baseline data
    are excluded.
    """
    measures = {
        "views": F.col("views"),
        "likes": F.col("likes"),
        "title_length": F.length("title"),
    }
    bins = explode_records(
        {"measure": name, "magnitude": _magnitude(value)}
        for name, value in measures.items()
    )
    binned = snapshots.select(utc_date("received_at").alias("received_date"), bins)

    # Window partition size is bounded by the number of dates times the number of bins.
    def sum_counts(start_offset: int, end_offset: int, *keys: str) -> Column:
        date_window = Window.partitionBy("measure", *keys).orderBy(
            F.unix_date("received_date")
        )
        return F.zeroifnull(
            F.sum("count").over(date_window.rangeBetween(start_offset, end_offset))
        )

    window_sums = {
        "row_count": sum_counts(0, 0),
        "prior_rows": sum_counts(-days, -1),
        "prior_count": sum_counts(-days, -1, "magnitude"),
    }
    histograms = (
        binned.groupBy(*binned.columns)
        .count()
        .withColumns(window_sums)
        .filter(F.col("prior_rows") > 0)
    )
    excess = F.greatest(
        F.col("count") / F.col("row_count")
        - F.col("prior_count") / F.col("prior_rows"),
        F.lit(0.0),
    )
    return histograms.groupBy(
        "received_date", "measure", "row_count", "prior_rows"
    ).agg(F.sum(excess).alias("shift"))


def _magnitude(value: Column) -> Column:
    return F.when(value > 0, F.length(value.cast("string"))).otherwise(
        F.signum(value).cast("int")
    )


def reconcile_layers(snapshots: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile bronze and silver, returning the `first_seen` time and `finding` for each video in either layer.

    Silver should hold the first usable snapshot. `missing_in_silver` and `stored_later` indicate dropped
    rows, usually late-arriving data. `missing_in_bronze` and `stored_earlier` indicate rows that rebuilding
    silver would not reproduce. Rows are `equal` only if all event fields match under null-safe comparison.
    """
    event_struct = F.struct(*EVENT_FIELDS)
    first_snapshots = first_seen(snapshots.select(*EVENT_FIELDS, "snapshot_id"))
    joined = first_snapshots.select("video_id", event_struct.alias("raw")).join(
        silver.select("video_id", event_struct.alias("kept")), "video_id", "full"
    )
    bronze_time = F.col("raw.ingestion_time")
    silver_time = F.col("kept.ingestion_time")
    finding = first_matching_label(
        {
            "missing_in_silver": F.isnull("kept"),
            "missing_in_bronze": F.isnull("raw"),
            "stored_later": silver_time > bronze_time,
            "stored_earlier": silver_time < bronze_time,
            "values_differ": F.col("kept") != F.col("raw"),
        },
        otherwise="equal",
    )
    return joined.select(
        "video_id",
        F.least(bronze_time, silver_time).alias("first_seen"),
        finding.alias("finding"),
    )


@job
def bronze_value_drift(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Measure daily drift in views, likes and title lengths relative to the previous week."""
    return measure_distribution_drift(read_snapshots(spark, data_dir), days)


@job
def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos that a silver rebuild would add, drop, change or leave unchanged, by first-seen date."""
    videos = reconcile_layers(
        read_snapshots(spark, data_dir), read_table(spark, data_dir, "stored_videos")
    )
    return videos.groupBy(
        utc_date("first_seen").alias("first_seen_date"), "finding"
    ).agg(F.count("*").alias("videos"))
