"""Semantic similarity of titles: hashtag recommendations, related videos and topic clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import vectors
from trendloom.functions.scores import round_score_fast
from trendloom.functions.text import distinct_words, hashtag, words
from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.operators.keywords import Vocabulary, with_title_vectors
from trendloom.operators.neighbours import (
    DEFAULT_SEARCH,
    SearchSettings,
    approximate_nearest,
    exact_nearest,
)
from trendloom.operators.ranking import top_per_group
from trendloom.operators.tiles import plain_vectors
from trendloom.operators.word_lists import packed_mean_embedding
from trendloom.registry import job
from trendloom.sources.inputs import read_valid_videos
from trendloom.sources.scratch import materialize, stage
from trendloom.sources.tables import ReplaceTable
from trendloom.sources.warehouse import Warehouse

CENTROID_TABLE = "topic_centres"


def recommend_hashtags(
    videos: DataFrame, vocabulary: Vocabulary, count: int = 3
) -> DataFrame:
    """Return the vocabulary words nearest to each video's title as hashtags, excluding words already in the title."""
    titles = with_title_vectors(videos.select("video_id", "title"), vocabulary)
    queries = titles.select(
        F.col("video_id").alias("query"),
        "vector",
        distinct_words("title").alias("excluded"),
    )
    nearest = exact_nearest(
        queries,
        vocabulary.table.frame.selectExpr("keyword AS member", "embedding AS vector"),
        count,
        by_direction=True,
    )
    return nearest.select(
        F.col("query").alias("video_id"),
        "place",
        hashtag("member").alias("hashtag"),
        "similarity",
    )


def related_videos(
    videos: DataFrame,
    vocabulary: Vocabulary,
    count: int = 5,
    search: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return each video's `count` approximate nearest neighbours by title embedding.

    Among videos with identical vectors, `count + 1` are enough to fill any neighbour list, so only those
    are searched. The remaining duplicates are assigned `count` of them directly, as no other video can be closer.

    If the vocabulary is small enough to broadcast, titles are shuffled as word indices, which are much
    smaller than their vectors, and each task reconstructs the vectors.
    """
    packed, unpack = F.col("vector"), plain_vectors
    if fits_broadcast(vocabulary.table):
        packed, unpack = packed_mean_embedding(words("title"), vocabulary.table)
    titles = _with_duplicate_groups(
        with_title_vectors(videos.select("video_id", "title"), vocabulary),
        packed,
        count + 1,
    )
    is_excess_duplicate = F.isnotnull("twins") & ~F.array_contains(
        "twins", F.col("video_id")
    )
    members = titles.filter(~is_excess_duplicate).selectExpr(
        "video_id AS member", "vector"
    )
    queries = members.selectExpr(
        "member AS query", "vector", "array(member) AS excluded"
    )
    nearest = approximate_nearest(queries, members, count, search, unpack).withColumn(
        "similarity", round_score_fast("similarity")
    )
    ann_df = nearest.selectExpr(
        "query AS video_id", "place", "member AS related_video_id", "similarity"
    )
    first_duplicates = F.posexplode(F.slice("twins", 1, count)).alias(
        "place", "related_video_id"
    )
    duplicates_df = titles.filter(is_excess_duplicate).select(
        "video_id", first_duplicates
    )
    return ann_df.unionByName(
        duplicates_df.withColumns(
            {"place": F.col("place") + 1, "similarity": F.lit(1.0)}
        )
    )


def _with_duplicate_groups(titles: DataFrame, packed: Column, count: int) -> DataFrame:
    """Replace `vector` with `packed` and add `twins`: the first `count` ids with the same vector, or null if fewer."""
    # Vectors are compared by two 64-bit hashes, which sort many times faster than arrays.
    hashes = {f"_hash_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in range(2)}
    hashed_df = materialize(
        titles.withColumns(hashes).select("video_id", *hashes, packed.alias("vector"))
    )
    representatives = top_per_group(
        hashed_df.drop("vector"), list(hashes), ["video_id"], count
    )
    groups = representatives.groupBy(*hashes).agg(
        F.sort_array(F.collect_list("video_id")).alias("twins")
    )
    duplicate_groups = stage(groups.filter(F.size("twins") == count))
    joined_df = lookup(hashed_df, duplicate_groups, list(hashes), "left").drop(*hashes)
    # The search reads this many times, so materialize a shuffle join to avoid recomputing it.
    return joined_df if fits_broadcast(duplicate_groups) else materialize(joined_df)


def cluster_titles(
    videos: DataFrame,
    vocabulary: Vocabulary,
    warehouse: Warehouse,
    num_topics: int = 24,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on unit title vectors, store the centroids, and return each video's topic and squared distance."""
    dims = vocabulary.dimensions
    titles = stage(
        with_title_vectors(videos.select("video_id", "title"), vocabulary).drop("title")
    )
    assignments = titles.frame.withColumn("topic_no", F.lit(0))
    if titles.rows:
        features_df = titles.frame.withColumn("features", array_to_vector("vector"))
        model = KMeans(
            k=num_topics, seed=seed, maxIter=20, tol=0.005, predictionCol="topic_no"
        ).fit(features_df)
        assignments = model.transform(features_df)

    sums = assignments.groupBy("topic_no").agg(
        F.count("*").alias("videos"),
        (1 / F.count("*")).alias("part"),
        vectors.vector_sum("vector", dims).alias("sum"),
    )
    means = sums.select(
        "topic_no", "videos", vectors.scale_vector("sum", "part", dims).alias("centre")
    )
    centroids = ReplaceTable(warehouse, CENTROID_TABLE).replace(means)
    distance = vectors.squared_distance("vector", "centre", dims).alias(
        "squared_distance"
    )
    # Safe to broadcast: there are at most `num_topics` centroids.
    return assignments.join(F.broadcast(centroids), "topic_no").select(
        "video_id", "topic_no", distance
    )


def assign_topics(
    videos: DataFrame, vocabulary: Vocabulary, warehouse: Warehouse
) -> DataFrame:
    """Assign new videos to the topic of the nearest centroid stored by `cluster_titles`."""
    centroids = (
        ReplaceTable(warehouse, CENTROID_TABLE)
        .read()
        .agg(F.collect_list(F.struct("topic_no", "centre")))
        .scalar()
    )
    titles = with_title_vectors(
        videos.select("video_id", "title"), vocabulary
    ).withColumn("centres", centroids)
    distance = vectors.squared_distance(
        "vector", "centre", vocabulary.dimensions
    ).alias("squared_distance")
    distances = titles.select("video_id", "vector", F.inline("centres")).select(
        "video_id", "topic_no", distance
    )
    return top_per_group(
        distances, ["video_id"], ["squared_distance", "topic_no"], 1
    ).drop("place")


@job
def suggest_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags per video: the most similar vocabulary words that are not already in its title."""
    return recommend_hashtags(
        read_valid_videos(spark, data_dir), Vocabulary.read(spark, data_dir)
    )


@job
def approx_related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five videos with the most similar titles for each video, to identify competing content."""
    return related_videos(
        read_valid_videos(spark, data_dir), Vocabulary.read(spark, data_dir)
    )


@job
def cluster_title_topics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster videos into 24 topics by title embedding, regardless of the search term that found them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return cluster_titles(
        read_valid_videos(spark, data_dir), Vocabulary.read(spark, data_dir), warehouse
    )
