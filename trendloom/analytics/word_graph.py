"""Title word co-occurrence graph: pair lift, PageRank centrality and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records, row_count
from trendloom.functions.text import distinct_words
from trendloom.operators.graphs import page_rank, with_components
from trendloom.operators.itemsets import co_occurrences, encoded_pairs
from trendloom.operators.joins import lookup
from trendloom.registry import job
from trendloom.sources.inputs import read_stop_words, read_valid_videos
from trendloom.sources.scratch import materialize


def word_pairs(videos: DataFrame, stop_words: DataFrame, min_videos: int) -> DataFrame:
    """Return word pairs that co-occur in at least `min_videos` titles."""
    return co_occurrences(
        _build_title_baskets(videos),
        "keyword",
        "videos",
        min_videos,
        summed=["views"],
        ignored=stop_words,
    )


def _build_title_baskets(videos: DataFrame) -> DataFrame:
    """Build one basket of words per distinct title, so duplicate titles generate pairs only once."""
    total_views = F.sum(F.col("views").cast("double")).alias("views")
    titles = videos.groupBy("title").agg(F.count("*").alias("videos"), total_views)
    return titles.withColumn("items", distinct_words("title"))


def compute_word_pair_lift(
    videos: DataFrame, stop_words: DataFrame, min_videos: int = 3
) -> DataFrame:
    """Compute average views and lift (observed over expected co-occurrence) for each word pair."""
    avg_views = F.col("views") / F.col("videos")
    lift = (
        F.col("videos").cast("double")
        * row_count(videos)
        / (F.col("videos_a").cast("double") * F.col("videos_b"))
    )
    pairs = word_pairs(videos, stop_words, min_videos)
    return pairs.select(
        "keyword_a",
        "keyword_b",
        "videos",
        avg_views.alias("avg_views"),
        lift.alias("lift"),
    )


def compute_word_centrality(
    videos: DataFrame, stop_words: DataFrame, min_videos: int = 2
) -> DataFrame:
    """Compute each word's PageRank, with edges weighted by the number of titles containing both words."""
    edges, vocabulary = encoded_pairs(
        _build_title_baskets(videos), "videos", min_videos, ignored=stop_words
    )
    ranks = lookup(
        page_rank(edges), vocabulary.renamed(code="node", item="keyword"), ["node"]
    )
    return ranks.select("keyword", "links", "strength", "centrality")


def find_word_clusters(
    videos: DataFrame,
    stop_words: DataFrame,
    min_videos: int = 3,
    max_inverse_jaccard: int = 20,
) -> DataFrame:
    """Find connected components of words, linking pairs with a Jaccard index of at least 1 / `max_inverse_jaccard`."""
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("videos")
    pairs = word_pairs(videos, stop_words, min_videos).drop("views")
    edges = materialize(
        pairs.filter(max_inverse_jaccard * F.col("videos") >= union_size)
    )
    nodes = explode_records(
        {"keyword": F.col(f"keyword_{side}"), "videos": F.col(f"videos_{side}")}
        for side in "ab"
    )
    components = with_components(
        edges.select(nodes).distinct(),
        "keyword",
        edges.select("keyword_a", "keyword_b"),
    )
    themes = components.groupBy("component").agg(
        F.min("keyword").alias("theme"), F.count("*").alias("theme_words")
    )
    return lookup(components, themes, ["component"]).select(
        "keyword", "theme", "theme_words", "videos"
    )


@job
def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs that co-occur in titles, with their lift and average views."""
    return compute_word_pair_lift(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def keyword_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank title words by PageRank centrality in the co-occurrence graph."""
    return compute_word_centrality(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )


@job
def keyword_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster title words connected by strong co-occurrence into themes, usable as hashtag sets."""
    return find_word_clusters(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )
