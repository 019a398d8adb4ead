"""Stream-stream join of search and statistics responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.operators.polls import list_length, filter_successful
from trendloom.operators.thinning import deduplicate_within_batches
from trendloom.registry import job
from trendloom.sources.inputs import stream_table
from trendloom.sources.tables import BATCH_ID, BatchTable
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.ordered import DEFAULT_LATENESS_POLICY, Lateness, OrderedRunner

POLL_PAIRS_TABLE = "poll_pairs"


def join_poll_responses(
    searches: DataFrame,
    statistics: DataFrame,
    runner: OrderedRunner,
    timeout_seconds: int = 60,
) -> StreamingQuery:
    """Append each successful search with its statistics response, or as unanswered after `timeout_seconds`.

    Watermarks on both streams and the join's time range condition let Spark evict each row from state
    soon after its timeout. Only the list lengths are kept in state, not the lists themselves.
    """

    def deduplicate(responses: DataFrame, time_col: str) -> DataFrame:
        deduplicated = deduplicate_within_batches(responses, ["poll_id"])
        return runner.watermarked(
            deduplicated, POLL_PAIRS_TABLE, time_col
        ).dropDuplicates(["poll_id", time_col])

    hit_counts = filter_successful(searches).select(
        "poll_id", "niche", "polled_at", list_length("hits").alias("hit_entries")
    )
    unique_searches = deduplicate(
        hit_counts.filter(F.col("hit_entries") > 0), "polled_at"
    )
    video_counts = filter_successful(statistics).select(
        "poll_id", "fetched_at", list_length("videos").alias("video_entries")
    )
    unique_stats = deduplicate(video_counts, "fetched_at").withColumnRenamed(
        "poll_id", "answered_poll"
    )

    # Use null-safe equality, or Spark would filter out the ticks (null id) before they advance the watermark.
    same_poll = F.col("poll_id").eqNullSafe(F.col("answered_poll"))
    within_timeout = F.expr(
        f"fetched_at >= polled_at AND fetched_at <= polled_at + INTERVAL {timeout_seconds} SECONDS"
    )
    pairs = unique_searches.join(
        unique_stats, same_poll & within_timeout, "left"
    ).select(
        *unique_searches.columns,
        F.isnotnull("fetched_at").alias("answered"),
        "fetched_at",
        "video_entries",
    )
    table = BatchTable(runner.warehouse, POLL_PAIRS_TABLE, pairs.schema)

    def append_searches(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.filter(F.isnotnull("poll_id")), batch_id)

    return runner.for_each_batch(pairs, POLL_PAIRS_TABLE, append_searches)


@job
def stream_poll_pairing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    lateness: Lateness = DEFAULT_LATENESS_POLICY,
    last_run: bool = False,
) -> DataFrame:
    """Join the search and statistics response streams, and flag searches with no match within a minute."""
    searches = stream_table(spark, data_dir, "search_responses", in_order=True)
    statistics = stream_table(spark, data_dir, "stats_responses", in_order=True)
    runner = OrderedRunner.of(spark, warehouse, lateness, last_run)
    join_poll_responses(searches, statistics, runner)
    return runner.warehouse.read(POLL_PAIRS_TABLE).drop(BATCH_ID)
