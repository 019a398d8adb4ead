"""Incremental keyword averages over the valid videos, extracting keywords only for new or changed videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.scores import engagement_rate
from trendloom.operators.joins import lookup
from trendloom.operators.keywords import KeywordExtractor
from trendloom.sources.scratch import materialize, scratch_scope, stage
from trendloom.sources.tables import BatchTable, ReplaceTable, fingerprint
from trendloom.sources.warehouse import Warehouse

ENTRY_TABLE = "gold_keyword_entries"
SUM_TABLE = "gold_keyword_sums"

_ENTRY_SCHEMA = "video_id STRING, state BIGINT, views BIGINT, likes BIGINT, keyword STRING, sign INT"
_VIDEO_STATE_KEY = ["video_id", "state"]


class KeywordLedger:
    """Maintains a changelog with one entry per video and keyword, plus running totals per keyword.

    Each video also has a null-keyword entry that marks it as processed. Its `state` is a hash of all inputs
    to its entries. If the hash changes or the video is deleted, the entries are retracted by appending them
    with the opposite `sign`. Totals are decimals, so retractions leave no rounding error.

    The totals table records the number of committed batches and the last batch's input fingerprint. Any
    later batch was interrupted and is overwritten.
    """

    def __init__(
        self, warehouse: Warehouse, extractor: KeywordExtractor, keywords_per_title: int
    ):
        self.picker = extractor
        self.keywords_per_title = keywords_per_title
        self.entries = BatchTable(warehouse, ENTRY_TABLE, _ENTRY_SCHEMA)
        self.sums = ReplaceTable(warehouse, SUM_TABLE)

    def follow(self, videos: DataFrame) -> None:
        """Sync the totals with a full snapshot of the valid videos. Nothing is written if they are up to date."""
        batch_count, _, last_fingerprint = self.sums.source().partition("_")
        batch_id = int(batch_count or 0)
        source_fingerprint = fingerprint(
            videos, self.picker.identity, self.keywords_per_title
        )
        if source_fingerprint == last_fingerprint:
            return
        state_hash = F.xxhash64(
            "title",
            "views",
            "likes",
            F.lit(f"{self.picker.identity} {self.keywords_per_title}"),
        )
        snapshot = videos.select(
            "video_id", state_hash.alias("state"), "views", "likes", "title"
        )
        with scratch_scope():
            entries = (
                self._corrections(snapshot, batch_id)
                if batch_id
                else self._booked(snapshot)
            )
            if entries is not None:
                self.entries.write(entries, batch_id)
                self.sums.replace(
                    self._summed(batch_id), f"{batch_id + 1}_{source_fingerprint}"
                )

    def averages(self) -> DataFrame:
        """Return `videos`, `avg_views` and `avg_engagement` for each `keyword`."""
        return self.sums.read().selectExpr(
            "keyword",
            "videos",
            "double(views) / videos AS avg_views",
            "try_divide(double(engagement), rated_videos) AS avg_engagement",
        )

    def _booked(self, videos: DataFrame) -> DataFrame:
        markers = videos.drop("title")
        video_keywords = self.picker.pick(videos, self.keywords_per_title).select(
            *markers.columns, "keyword"
        )
        return video_keywords.unionByName(markers, allowMissingColumns=True).withColumn(
            "sign", F.lit(1)
        )

    def _corrections(self, snapshot: DataFrame, batch_id: int) -> DataFrame | None:
        """Return new entries and retractions, if any. Only IDs and state hashes are shuffled for processed videos."""
        history = self.entries.before(batch_id)
        processed = history.filter(F.isnull("keyword")).select(
            *_VIDEO_STATE_KEY, -F.col("sign")
        )
        grouped = (
            snapshot.select(*_VIDEO_STATE_KEY, F.lit(1).alias("due"))
            .union(processed)
            .groupBy(*_VIDEO_STATE_KEY)
        )
        changes = stage(
            grouped.agg(F.sum("due").alias("due")).filter("due != 0"),
            gone=F.expr("count_if(due < 0)"),
        )
        if not changes.rows:
            return None
        new_entries = self._booked(
            materialize(lookup(snapshot, changes, _VIDEO_STATE_KEY, "left_semi"))
        )
        if not changes.metrics["gone"]:
            return new_entries
        retractions = (
            lookup(history, changes, _VIDEO_STATE_KEY)
            .filter("due < 0")
            .drop("due")
            .withColumn("sign", F.lit(-1))
        )
        return new_entries.unionByName(retractions.distinct())

    def _summed(self, batch_id: int) -> DataFrame:
        sign = F.col("sign").cast("long")
        rate = engagement_rate()
        metrics = (
            self.entries.batch(batch_id)
            .filter(F.isnotnull("keyword"))
            .select(
                "keyword",
                sign.alias("videos"),
                (sign * F.col("views")).cast("decimal(38, 0)").alias("views"),
                F.when(rate.isNotNull(), sign).alias("rated_videos"),
                (sign * rate).cast("decimal(38, 16)").alias("engagement"),
            )
        )
        metrics = metrics.unionByName(self.sums.read()) if batch_id else metrics
        totals = metrics.groupBy("keyword").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )
        return totals.filter("videos > 0")
