"""Embeddings trained on the stored titles: word vectors and keyword recommendations for channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import vectors
from trendloom.functions.scores import log_views
from trendloom.operators.factorization import SparseMatrix, normalise_weights
from trendloom.operators.joins import lookup
from trendloom.operators.keywords import normalise_vectors
from trendloom.operators.neighbours import nearest_with_norm_pruning
from trendloom.operators.words import explode_title_words
from trendloom.registry import job
from trendloom.sources.inputs import read_stop_words, read_table, read_valid_videos
from trendloom.sources.scratch import materialize, stage
from trendloom.sources.tables import ReplaceTable
from trendloom.sources.warehouse import Warehouse

LEARNED_VECTOR_TABLE = "learned_word_vectors"

# Additive smoothing: each word is down-weighted as if it had about ten more occurrences.
_TITLE_COUNT_SMOOTHING = 10
_CHANNEL_WEIGHT_SMOOTHING = 100


def learn_word_vectors(
    videos: DataFrame, stop_words: DataFrame, dimensions: int = vectors.DIMENSIONS
) -> DataFrame:
    """Learn a unit `embedding` for every title `word`, however rare, along with its count of distinct `titles`.

    Uses latent semantic analysis: words that occur in similar titles get similar vectors. The result has
    the schema of the `word_vectors` table, so `Vocabulary.of` accepts it in place of the pretrained model.
    """
    title_words = explode_title_words(videos.select("title").distinct(), stop_words)
    entries = materialize(
        title_words.selectExpr(
            "xxhash64(title) AS row", "keyword AS column", "1d AS weight"
        )
    )
    basis = SparseMatrix(
        normalise_weights(entries, _TITLE_COUNT_SMOOTHING), dimensions, short_rows=True
    ).column_basis()
    embeddings = normalise_vectors(basis, dimensions).join(
        entries.groupBy("column").agg(F.count("*").alias("titles")), "column"
    )
    return embeddings.selectExpr(
        "column AS word", "cast(vector AS array<float>) AS embedding", "titles"
    )


def recommend_words(
    videos: DataFrame,
    stop_words: DataFrame,
    count: int = 10,
    min_channels: int = 2,
    dimensions: int = vectors.DIMENSIONS,
) -> DataFrame:
    """Recommend each channel's top unused words, scored by a low-rank factorization of the channel-word matrix.

    A channel's weight for a word is the sum of the log views of its videos containing that word. Missing
    weights are estimated from channels with similar vocabularies, so a word scores high if those channels
    use it often and get many views with it. Words used by fewer than `min_channels` channels are excluded.
    The top-k search is exact regardless of vocabulary size.
    """
    title_words = explode_title_words(videos.filter(F.isnotnull("channel")), stop_words)
    entries = materialize(
        title_words.groupBy(
            F.col("channel").alias("row"), F.col("keyword").alias("column")
        ).agg(
            F.sum(1 + log_views()).alias("weight"),
            F.count("*").alias("videos"),
            F.sum(F.col("views").cast("double")).alias("views"),
        )
    )
    matrix = SparseMatrix(
        normalise_weights(entries, _CHANNEL_WEIGHT_SMOOTHING), dimensions
    )
    basis = stage(matrix.column_basis())
    word_stats = entries.groupBy("column").agg(
        F.count("*").alias("channels"),
        (F.sum("views") / F.sum("videos")).alias("avg_views"),
        F.sqrt(F.sum("weight") + _CHANNEL_WEIGHT_SMOOTHING).alias("popularity"),
    )
    candidates = stage(word_stats.filter(F.col("channels") >= min_channels))

    # Undo the weight normalisation of each word vector to restore the weight of popular words.
    scaled_vector = vectors.scale_vector("vector", "popularity", dimensions)
    words = basis.frame.join(candidates.frame, "column").withColumn(
        "vector", scaled_vector
    )
    top_words = _top_unused_words(
        normalise_vectors(matrix.project_rows(basis), dimensions), words, entries, count
    )
    enriched_df = lookup(top_words, candidates.renamed(column="keyword"), ["keyword"])
    return enriched_df.select(
        "channel", "place", "keyword", "score", "channels", "avg_views"
    )


def _top_unused_words(
    channels: DataFrame, words: DataFrame, entries: DataFrame, count: int
) -> DataFrame:
    queries = channels.selectExpr("row AS query", "vector")
    members = words.selectExpr("column AS member", "vector")
    nearest = nearest_with_norm_pruning(
        queries,
        members,
        count,
        barred=entries.selectExpr("row AS query", "column AS member"),
    )
    return nearest.selectExpr(
        "query AS channel", "place", "member AS keyword", "similarity AS score"
    )


@job
def learn_title_word_vectors(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and store word vectors on the titles, to cover new names and slang missing from the pretrained model."""
    embeddings = learn_word_vectors(
        read_table(spark, data_dir, "stored_videos"), read_stop_words(spark, data_dir)
    )
    return ReplaceTable(
        warehouse or Warehouse.scratch(spark), LEARNED_VECTOR_TABLE
    ).replace(embeddings)


@job
def recommend_channel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten title words per channel that it hasn't used and that drive views for similar channels."""
    return recommend_words(
        read_valid_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )
