"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.trending import filter_comparable_videos
from trendloom.functions.columns import explode_records
from trendloom.functions.times import utc_date
from trendloom.operators.joins import lookup
from trendloom.operators.words import explode_title_words
from trendloom.plans.gold import score_videos
from trendloom.registry import job
from trendloom.settings import AS_OF, get_shuffle_partitions
from trendloom.sources.inputs import read_snapshots, read_stop_words, read_valid_videos
from trendloom.sources.tables import ReplaceTable
from trendloom.sources.warehouse import Warehouse

REACH_TABLE = "daily_reach_sketches"

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total count.
_FREQUENT_ITEMS_ERROR = 3.5
SKETCH_COUNTERS = 40_000


def daily_reach_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of video IDs and an exact row count per niche and received date."""
    valid_snapshots = snapshots.filter(F.isnotnull("video_id") & F.isnotnull("niche"))
    # Hash IDs first because the sketch ignores the empty string, which is a valid ID.
    return valid_snapshots.groupBy(
        "niche", utc_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("video_id"), _HLL_BITS).alias("sketch"),
    )


def compute_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per day and per trailing week using only the daily sketches."""
    exploded = sketches.withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("days_on") == 0
    rolling_reach = exploded.groupBy(
        "niche", F.date_add("received_date", "days_on").alias("received_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias("day_videos"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_videos"),
    )
    return rolling_reach.filter(F.isnotnull("row_count"))


def estimate_viral_thresholds(
    scored: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of views, like rate and velocity per niche."""
    metrics = ("views", "engagement_rate", "view_velocity")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = [
        F.percentile_approx(
            F.col(name).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias(name)
        for name in metrics
    ]
    niche_stats = (
        filter_comparable_videos(scored)
        .groupBy("niche")
        .agg(F.count("*").alias("videos"), *quantiles)
    )
    return niche_stats.select(
        "niche",
        explode_records(
            {
                "metric": name,
                "pct": percentile,
                "videos": F.col("videos"),
                "threshold": F.col(name)[index],
            }
            for name in metrics
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_words(
    snapshots: DataFrame,
    stop_words: DataFrame,
    min_share: float = 0.005,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Return words that appear in at least `min_share` of the rows with a title, with their counts.

    Frequent-items sketches of `counters` words each select all candidates that may reach the threshold, and only
    those are counted exactly. Longer titles need more sketches, each covering one hash bucket of the vocabulary.
    """
    titles = snapshots.filter(F.isnotnull("title")).select("title")
    # Upper bound on the word count: each word needs at least two characters and a separator.
    total_rows, avg_words_bound = titles.agg(
        F.count("*"), F.avg((F.length("title") + 1) / 3)
    ).first()
    num_buckets = math.ceil(
        _FREQUENT_ITEMS_ERROR * (avg_words_bound or 1) / (min_share / 2) / counters
    )
    words = explode_title_words(titles, stop_words).select("keyword")
    candidates = _build_frequency_sketches(words, num_buckets, counters).filter(
        F.col("count") >= min_share / 2 * total_rows
    )
    counts = (
        lookup(words, candidates.select("keyword"), ["keyword"], "left_semi")
        .groupBy("keyword")
        .count()
    )
    frequent = counts.filter(F.col("count") / total_rows >= min_share)
    return frequent.withColumnRenamed("count", "estimated_rows").withColumn(
        "total_rows", F.lit(total_rows).cast("long")
    )


def _build_frequency_sketches(
    words: DataFrame, num_buckets: int, counters: int
) -> DataFrame:
    """Estimate word counts using one sketch per hash bucket and input shard.

    Sharding avoids merging all sketches in one task. The summed error bound equals that of a single sketch.
    """
    sharded = words.withColumn(
        "shard", F.spark_partition_id() % get_shuffle_partitions(words.sparkSession)
    )
    grouped = sharded.groupBy(
        "shard", F.pmod(F.xxhash64("keyword"), F.lit(num_buckets))
    )
    counts = grouped.agg(
        F.expr(f"approx_top_k(keyword, {counters}, {counters}) AS counts")
    ).select(F.inline("counts"))
    return counts.groupBy(F.col("item").alias("keyword")).agg(
        F.sum("count").alias("count")
    )


@job
def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct videos per niche for each day and trailing week from stored daily sketches."""
    sketches = daily_reach_sketches(read_snapshots(spark, data_dir))
    return compute_rolling_reach(
        ReplaceTable(warehouse or Warehouse.scratch(spark), REACH_TABLE).replace(
            sketches
        )
    )


@job
def approx_viral_thresholds(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of views, like rate and velocity per niche."""
    return estimate_viral_thresholds(
        score_videos(read_valid_videos(spark, data_dir), as_of)
    )


@job
def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and count heavy-hitter title words in the raw snapshots using bounded memory."""
    return find_heavy_hitter_words(
        read_snapshots(spark, data_dir), read_stop_words(spark, data_dir)
    )
