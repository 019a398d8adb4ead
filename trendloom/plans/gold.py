"""The analytics layer: the trending, keyword and hashtag tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import scores
from trendloom.functions.scores import DEFAULT_WEIGHTS, TrendWeights
from trendloom.functions.text import hashtag
from trendloom.models.context_keywords import SentenceModel
from trendloom.operators.keywords import (
    KEYWORDS_PER_TITLE,
    KeywordExtractor,
    Vocabulary,
    keywords_by_meaning,
)
from trendloom.plans.keyword_ledger import KeywordLedger
from trendloom.plans.validation import VALID_TABLE
from trendloom.registry import job
from trendloom.settings import AS_OF, HALF_MONTH_CUTOFFS
from trendloom.sources.inputs import read_valid_videos
from trendloom.sources.tables import ReplaceTable, fingerprint
from trendloom.sources.warehouse import Warehouse

TRENDING_TABLE = "gold_trending_videos"
KEYWORD_TABLE = "gold_keywords"
HASHTAG_TABLE = "gold_hashtags"


def score_videos(
    videos: DataFrame, as_of: datetime = AS_OF, weights: TrendWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the trend score, its components and the age bucket. Rows are scored independently, without a shuffle."""
    hours = scores.hours_since_publish(as_of)
    return videos.withColumns(
        {
            "engagement_rate": scores.engagement_rate(),
            "hours_since_publish": hours,
            "view_velocity": scores.view_velocity(hours),
            "log_views": scores.log_views(),
            "time_bucket": scores.time_bucket(hours),
            "trend_score": scores.trend_score(hours, weights),
        }
    )


def refresh_trending(
    warehouse: Warehouse, as_of: datetime, weights: TrendWeights
) -> DataFrame:
    """Rebuild the trending table from the valid videos unless it is already up to date, and return it."""
    valid_videos = ReplaceTable(warehouse, VALID_TABLE).read()
    scored = score_videos(valid_videos, as_of, weights)
    source_fingerprint = fingerprint(valid_videos, as_of, weights)
    return ReplaceTable(warehouse, TRENDING_TABLE).replace(scored, source_fingerprint)


def refresh_keywords(
    warehouse: Warehouse,
    extractor: KeywordExtractor,
    keywords_per_title: int = KEYWORDS_PER_TITLE,
) -> DataFrame:
    """Incrementally refresh the keyword and hashtag tables from the valid videos, and return the hashtag table.

    Keywords are extracted only for new or changed videos. Nothing is written if there are no changes.
    """
    ledger = KeywordLedger(warehouse, extractor, keywords_per_title)
    ledger.follow(ReplaceTable(warehouse, VALID_TABLE).read())
    return _replace_keyword_tables(ledger.averages(), warehouse, ledger.sums.source())


def publish_keywords(
    videos: DataFrame,
    vocabulary: Vocabulary,
    warehouse: Warehouse,
    keywords_per_title: int = KEYWORDS_PER_TITLE,
) -> DataFrame:
    """Fully rebuild the keyword and hashtag tables, and return the hashtag table.

    View and like counts are passed through keyword extraction to avoid a join back to the videos.
    """
    video_keywords = keywords_by_meaning(
        videos.select("video_id", "title", "views", "likes"),
        vocabulary,
        keywords_per_title,
    )
    return _replace_keyword_tables(
        video_keywords.groupBy("keyword").agg(*scores.audience_averages()), warehouse
    )


def _replace_keyword_tables(
    averages: DataFrame, warehouse: Warehouse, source: str = ""
) -> DataFrame:
    keywords = ReplaceTable(warehouse, KEYWORD_TABLE).replace(averages, source)
    return ReplaceTable(warehouse, HASHTAG_TABLE).replace(
        keywords.withColumn("hashtag", hashtag("keyword")), source
    )


@job
def gold_trending_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    weights: TrendWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score every valid video by velocity, engagement and reach, then overwrite and return the trending table."""
    scored = score_videos(read_valid_videos(spark, data_dir), as_of, weights)
    return ReplaceTable(warehouse or Warehouse.scratch(spark), TRENDING_TABLE).replace(
        scored
    )


@job
def gold_keywords_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    keywords_per_title: int = KEYWORDS_PER_TITLE,
) -> DataFrame:
    """Average views and engagement per title keyword, and return the hashtag table, most viewed first."""
    videos = read_valid_videos(spark, data_dir)
    vocabulary = Vocabulary.read(spark, data_dir)
    hashtags = publish_keywords(
        videos, vocabulary, warehouse or Warehouse.scratch(spark), keywords_per_title
    )
    return hashtags.orderBy(F.desc("avg_views"), "keyword")


@job
def gold_model_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
    keywords_per_title: int = KEYWORDS_PER_TITLE,
    cuts: Sequence[datetime] = HALF_MONTH_CUTOFFS,
) -> DataFrame:
    """Refresh the keyword and hashtag tables, running a sentence model on new or changed videos only.

    A new warehouse is backfilled with a snapshot of the valid videos at each cutoff. If the valid table
    already exists, only the latest snapshot is loaded, so a rerun never rolls data back.
    """
    videos = read_valid_videos(spark, data_dir)
    model = SentenceModel.read(spark, data_dir, model_dir)
    valid_table = ReplaceTable(warehouse or Warehouse.scratch(spark), VALID_TABLE)
    for cutoff in [] if valid_table.versions() else sorted(cuts):
        valid_table.replace(videos.filter(F.col("processed_time") < F.lit(cutoff)))
        refresh_keywords(valid_table.warehouse, model, keywords_per_title)
    valid_table.replace(videos, fingerprint(videos))
    return refresh_keywords(valid_table.warehouse, model, keywords_per_title).orderBy(
        F.desc("avg_views"), "keyword"
    )
