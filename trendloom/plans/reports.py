"""Reports built from the pipeline's output tables."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.channels import rank_channels
from trendloom.analytics.keywords import compute_word_frequencies
from trendloom.analytics.trending import top_trending
from trendloom.plans.bronze import POSITION_COLUMNS, Bronze
from trendloom.plans.pipeline import REPLAY_SETTINGS, Pipeline, PipelineSettings
from trendloom.plans.silver import OrderedSilver
from trendloom.plans.validation import VALID_TABLE
from trendloom.registry import job
from trendloom.settings import AS_OF
from trendloom.sources.inputs import read_stop_words
from trendloom.sources.scratch import scratch_scope
from trendloom.sources.tables import ReplaceTable
from trendloom.sources.topics import FolderTopic, Topic
from trendloom.sources.warehouse import Warehouse

TRENDING_REPORT = "report_top_trending"
CHANNEL_REPORT = "report_channel_leaderboard"
KEYWORD_REPORT = "report_keyword_frequency"

# Number of low bits in a snapshot ID that hold the message offset. The high bits hold the partition.
_OFFSET_BITS = 44


def publish_reports(
    warehouse: Warehouse, stop_words: DataFrame, settings: PipelineSettings
) -> None:
    """Overwrite the trending, channel and keyword reports using a pipeline's bronze and valid tables."""
    valid = ReplaceTable(warehouse, VALID_TABLE).read()
    as_of = settings.as_of or datetime.now(UTC)
    with scratch_scope():
        trending = top_trending(
            Bronze(warehouse).read(),
            as_of,
            weights=settings.weights,
            ties=POSITION_COLUMNS,
        )
        ReplaceTable(warehouse, TRENDING_REPORT).replace(trending)
        ReplaceTable(warehouse, CHANNEL_REPORT).replace(rank_channels(valid))
        ReplaceTable(warehouse, KEYWORD_REPORT).replace(
            compute_word_frequencies(valid, stop_words)
        )


def layers_as_inputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a pipeline's bronze and silver tables keyed by input table name, for use with `inputs_from`."""
    partition, offset = map(F.col, POSITION_COLUMNS)
    in_range = partition.between(0, 2 ** (63 - _OFFSET_BITS) - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    snapshot_id = F.when(in_range, F.shiftleft(partition, _OFFSET_BITS) + offset)
    checked_id = snapshot_id.otherwise(
        F.raise_error("A message's partition and offset don't fit into a snapshot id.")
    )
    return {
        "video_snapshots": Bronze(warehouse)
        .read()
        .withColumn("snapshot_id", checked_id),
        "stored_videos": OrderedSilver(warehouse).videos.read(),
    }


@job
def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the pipeline through validation, publish the three dashboard reports, and return their key metrics."""
    topic, warehouse = topic or FolderTopic.recorded(
        spark, data_dir
    ), warehouse or Warehouse.scratch(spark)
    settings = replace(REPLAY_SETTINGS, as_of=as_of)
    Pipeline(topic, warehouse, settings=settings).run(stop_after="validation")
    publish_reports(warehouse, read_stop_words(spark, data_dir), settings)
    summaries = [
        warehouse.read(table).selectExpr(
            f"'{report}' AS report", f"{item} AS item", f"double({metric}) AS figure"
        )
        for report, table, item, metric in (
            ("trending", TRENDING_REPORT, "video_id", "trend_score"),
            ("channels", CHANNEL_REPORT, "channel", "total_views"),
            ("keywords", KEYWORD_REPORT, "keyword", "videos"),
        )
    ]
    return reduce(DataFrame.union, summaries)
