"""End-to-end pipeline for scheduled runs: topic, bronze, silver, validation, gold."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import DEFAULT_WEIGHTS, TrendWeights
from trendloom.operators.keywords import (
    KEYWORDS_PER_TITLE,
    KeywordExtractor,
    Vocabulary,
)
from trendloom.operators.quality import ExpectationError
from trendloom.plans import bronze, gold, silver, validation
from trendloom.registry import job
from trendloom.settings import AS_OF, TEN_DAY_CUTOFFS
from trendloom.sources.feeds import split_into_loads
from trendloom.sources.inputs import read_table
from trendloom.sources.scratch import scratch_scope
from trendloom.sources.tables import BATCH_ID, BatchTable
from trendloom.sources.topics import FolderTopic, Topic
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)

RUNS_TABLE = "pipeline_runs"

STAGES = ("bronze", "silver", "validation", "gold")


@dataclass(frozen=True)
class PipelineSettings:
    """Scoring, validation and retry settings. If `as_of` is unset, each run scores as of the current time."""

    as_of: datetime | None = None
    weights: TrendWeights = DEFAULT_WEIGHTS
    keywords_per_title: int = KEYWORDS_PER_TITLE
    late_after: timedelta | None = silver.LATE_AFTER
    fail_on_error: bool = False
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)


@dataclass(frozen=True)
class Pipeline:
    """Processes a topic's new messages through all warehouse layers.

    Each stage reads the previous stage's output and is idempotent, so an interrupted run can simply be
    restarted. A stage whose input hasn't changed writes nothing. `keywords` is a `Vocabulary` or a
    `SentenceModel`; if it is unset, no keyword tables are created.
    """

    topic: Topic
    warehouse: Warehouse
    keywords: KeywordExtractor | None = None
    settings: PipelineSettings = PipelineSettings()

    def run(self, stop_after: str = "gold") -> None:
        """Run the stages in order through `stop_after`, each only after the previous one has succeeded."""
        if stop_after not in STAGES:
            raise ValueError(
                f"The stages are {', '.join(STAGES)}; there is no {stop_after!r}."
            )
        for name, stage in zip(
            STAGES, (self.ingest, self.clean, self.validate, self.publish), strict=True
        ):
            self._with_retries(name, stage)
            if name == stop_after:
                return

    def ingest(self) -> None:
        """Append messages received since the last run to bronze."""
        bronze.Bronze(self.warehouse).ingest(
            self.topic.read_stream(), StreamRunner(self.warehouse)
        )

    def clean(self) -> None:
        """Clean and deduplicate new bronze rows, and append them to silver."""
        silver.OrderedSilver(self.warehouse, self.settings.late_after).run(
            bronze.Bronze(self.warehouse).read_stream()
        )

    def recover_late(self) -> DataFrame:
        """Rebuild silver from bronze and return the change log. The next run propagates the changes to gold."""
        return silver.OrderedSilver(self.warehouse).rebuild(
            bronze.Bronze(self.warehouse).read()
        )

    def validate(self) -> None:
        """Validate silver and split it into the valid and quarantine tables."""
        validation.validate_silver(self.warehouse, self.settings.fail_on_error)

    def publish(self) -> None:
        """Refresh the gold tables from the valid table."""
        gold.refresh_trending(
            self.warehouse,
            self.settings.as_of or datetime.now(UTC),
            self.settings.weights,
        )
        if self.keywords:
            gold.refresh_keywords(
                self.warehouse, self.keywords, self.settings.keywords_per_title
            )

    def totals(self) -> DataFrame:
        """Return a single row of current totals, computed from each layer's tables."""
        read, one = self.warehouse.read, F.lit(1)
        layers = [
            read(bronze.BRONZE_TABLE).select(one.alias("bronze_rows")),
            read(silver.LEDGER_TABLE).select("late_rows"),
            read(silver.SILVER_TABLE).select(one.alias("silver_rows")),
            read(validation.QUARANTINE_TABLE).select(one.alias("quarantine_rows")),
            read(gold.TRENDING_TABLE).select(
                one.alias("trending_rows"), F.col("views").alias("trending_views")
            ),
        ]
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), layers
        )
        return metrics.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns)
        )

    def record_totals(self, run_no: int) -> None:
        """Write the current totals to the run history table under `run_no`."""
        run_totals = self.totals().select(F.lit(run_no).alias("run_no"), "*")
        BatchTable(self.warehouse, RUNS_TABLE, run_totals.schema).write(
            run_totals, run_no
        )

    def _with_retries(self, name: str, stage: Callable[[], None]) -> None:
        for retries_left in reversed(range(self.settings.retries + 1)):
            try:
                with scratch_scope():
                    return stage()
            except Exception as error:
                # Don't retry data quality failures: the same rows would fail the same check again.
                if not retries_left or isinstance(error, ExpectationError):
                    raise
                logger.warning(
                    "Stage %s failed; %d more tries.", name, retries_left, exc_info=True
                )
                time.sleep(self.settings.retry_delay.total_seconds())


# Recorded input is static, so replays retry without a delay.
REPLAY_SETTINGS = PipelineSettings(as_of=AS_OF, retry_delay=timedelta(0))


@job
def topic_to_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline once on a topic (the recorded one by default) and return the trending table."""
    topic = topic or FolderTopic.recorded(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    Pipeline(
        topic,
        warehouse,
        Vocabulary.read(spark, data_dir),
        replace(REPLAY_SETTINGS, as_of=as_of),
    ).run()
    video_columns = (
        "video_id",
        "title",
        "channel",
        "niche",
        "published_at",
        "views",
        "likes",
    )
    return warehouse.read(gold.TRENDING_TABLE).select(
        *video_columns,
        "hours_since_publish",
        "engagement_rate",
        "trend_score",
        "time_bucket",
    )


@job
def scheduled_runs_with_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = TEN_DAY_CUTOFFS,
    interrupted_run: int = 2,
) -> DataFrame:
    """Run the pipeline once per incremental load, restarting one run after silver, and return each run's totals."""
    topic = FolderTopic.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    pipeline = Pipeline(topic, warehouse, settings=REPLAY_SETTINGS)
    for run_no, load in enumerate(
        split_into_loads(read_table(spark, data_dir, "topic_messages"), cuts), start=1
    ):
        topic.feed.append(load)
        if run_no == interrupted_run:
            pipeline.run(stop_after="silver")
        pipeline.run()
        pipeline.record_totals(run_no)
    return warehouse.read(RUNS_TABLE).drop(BATCH_ID)


@job
def recover_late_videos(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[datetime] = TEN_DAY_CUTOFFS
) -> DataFrame:
    """Backfill gold with videos dropped as late data by rebuilding silver before the last of several runs.

    Returns each video in the final silver table with its `origin`: recovered, replaced or kept by the rebuild,
    or new in the last run. To rebuild a deployed silver table, use the `recover` command.
    """
    *earlier_loads, last_load = split_into_loads(
        read_table(spark, data_dir, "topic_messages"), cuts
    )
    topic = FolderTopic.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    pipeline = Pipeline(topic, warehouse, settings=REPLAY_SETTINGS)
    for load in earlier_loads:
        topic.feed.append(load)
        pipeline.run()
    changes = pipeline.recover_late()
    first_new_batch = silver.OrderedSilver(warehouse).ledger.next_id()
    topic.feed.append(last_load)
    pipeline.run()

    rebuilt = (
        silver.OrderedSilver(warehouse)
        .videos.batches.before(first_new_batch)
        .select("video_id")
    )
    origins = rebuilt.join(changes, "video_id", "left").selectExpr(
        "video_id", "coalesce(change, 'kept') AS origin"
    )
    scored = warehouse.read(gold.TRENDING_TABLE).select(
        "video_id", F.lit(True).alias("in_gold")
    )
    videos = warehouse.read(silver.SILVER_TABLE).select(
        "video_id", *bronze.POSITION_COLUMNS, "views", "likes"
    )
    enriched = videos.join(origins, "video_id", "left").join(scored, "video_id", "left")
    return enriched.fillna({"origin": "new", "in_gold": False})
