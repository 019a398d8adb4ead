"""Niche analytics: publish time slots, channel concentration, engagement outliers and overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.analytics.trending import MIN_VIEWS_FOR_RATE
from trendloom.functions.scores import engagement_rate
from trendloom.functions.text import fold_text
from trendloom.functions.times import utc_hour, utc_weekday
from trendloom.operators.itemsets import co_occurrences
from trendloom.operators.joins import lookup
from trendloom.operators.quantiles import medians
from trendloom.operators.running import group_sum, sum_before, with_running_measures
from trendloom.registry import job
from trendloom.sources.inputs import read_snapshots, read_valid_videos


def compare_publish_slots(videos: DataFrame) -> DataFrame:
    """Compare median views per niche, publish weekday and hour with the niche's overall median."""
    slot_cols = {
        "publish_weekday": utc_weekday("published_at"),
        "publish_hour": utc_hour("published_at"),
    }
    with_slot = videos.filter(F.isnotnull("niche")).withColumns(slot_cols)
    # Also emit each video with a null slot, so one pass computes both slot-level and niche-level medians.
    both_grains = with_slot.select(
        "niche", F.inline(F.array(F.struct(*slot_cols), F.lit(None))), "views"
    )
    stats = medians(
        both_grains, ["niche", *slot_cols], "views", "median_views", count="videos"
    )

    # Window partition size is bounded by the number of hours in a week.
    niche_window = Window.partitionBy("niche")
    niche_median = F.max(F.when(F.isnull("publish_hour"), F.col("median_views"))).over(
        niche_window
    )
    slots = stats.withColumn("lift", F.try_divide("median_views", niche_median)).filter(
        F.isnotnull("publish_hour")
    )
    return slots.withColumn(
        "place",
        F.row_number().over(niche_window.orderBy(F.desc("median_views"), *slot_cols)),
    )


def concentration(videos: DataFrame) -> DataFrame:
    """Measure the concentration of each niche's views across channels, including the Herfindahl-Hirschman index."""
    by_channel = videos.filter(F.isnotnull("niche") & F.isnotnull("channel")).groupBy(
        "niche", "channel"
    )
    channels = by_channel.agg(F.sum("views").alias("views")).withColumn(
        "_descending", -F.col("views")
    )
    order = ["_descending", "channel"]
    ranked = with_running_measures(
        channels, ["niche"], order, ahead=sum_before("views"), total=group_sum("views")
    )
    share = F.col("views") / F.col("total")
    return (
        ranked.filter(F.col("total") > 0)
        .groupBy("niche")
        .agg(
            F.count("*").alias("channels"),
            F.sum("views").alias("total_views"),
            F.min_by("channel", F.struct(*order)).alias("top_channel"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("concentration"),
            F.count_if(F.col("ahead") < F.col("total") - F.col("ahead")).alias(
                "channels_for_half"
            ),
        )
    )


def find_like_rate_outliers(
    videos: DataFrame, threshold: float = 6, min_views: int = MIN_VIEWS_FOR_RATE
) -> DataFrame:
    """Return videos whose like rate is more than `threshold` median absolute deviations from their niche's median."""
    eligible = videos.filter(F.isnotnull("niche") & (F.col("views") >= min_views))
    rates = eligible.select(
        "video_id", "niche", engagement_rate().alias("engagement_rate")
    )
    with_median = lookup(
        rates, medians(rates, ["niche"], "engagement_rate", "niche_median"), ["niche"]
    )
    residual = F.col("engagement_rate") - F.col("niche_median")
    with_mad = lookup(
        with_median,
        medians(with_median, ["niche"], F.abs(residual), "spread"),
        ["niche"],
    )
    deviation = F.try_divide(residual, "spread").alias("deviation")
    return with_mad.select(*rates.columns, "niche_median", "spread", deviation).filter(
        F.abs("deviation") > threshold
    )


def compute_niche_overlaps(snapshots: DataFrame) -> DataFrame:
    """Return pairs of niches that share videos, with the Jaccard index of their video sets."""
    valid_snapshots = snapshots.filter(F.isnotnull("video_id") & F.isnotnull("niche"))
    video_niches = valid_snapshots.select(
        "video_id", fold_text("niche").alias("niche")
    ).distinct()
    # Each collected list is bounded by the number of poller search terms, regardless of the snapshot count.
    baskets = video_niches.groupBy("video_id").agg(
        F.sort_array(F.collect_list("niche")).alias("items")
    )
    pairs = co_occurrences(
        baskets.groupBy("items").agg(F.count("*").alias("videos")), "niche", "videos"
    )
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("videos")
    return pairs.withColumn("overlap", F.col("videos") / union_size).withColumnRenamed(
        "videos", "shared_videos"
    )


@job
def best_publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each niche's publish slots (weekday and hour) by median views."""
    return compare_publish_slots(read_valid_videos(spark, data_dir))


@job
def niche_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure view concentration to identify niches dominated by a few channels."""
    return concentration(read_valid_videos(spark, data_dir))


@job
def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose like rate is an outlier within their niche."""
    return find_like_rate_outliers(read_valid_videos(spark, data_dir))


@job
def niche_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find niches with overlapping search results, which suggest related audiences or redundant pollers."""
    return compute_niche_overlaps(read_snapshots(spark, data_dir))
