"""Keyword extraction from titles by TF-IDF or embedding similarity.

The word table is staged first to measure its size. If it can be broadcast, titles are scored without
a shuffle. Otherwise it is joined to the exploded title words, with the same result.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import vectors
from trendloom.functions.columns import pushdown_barrier, row_count
from trendloom.functions.scores import round_score_fast
from trendloom.functions.text import distinct_words, words
from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.operators.ranking import validate_rank_limit, top_per_group
from trendloom.operators.word_lists import (
    top_words_by_similarity,
    top_words_by_weight,
    unit_mean_embedding,
)
from trendloom.operators.words import (
    count_title_words,
    explode_title_words,
    remove_stop_words,
)
from trendloom.settings import get_shuffle_partitions
from trendloom.sources.inputs import read_table
from trendloom.sources.scratch import Staged, stage

KEYWORDS_PER_TITLE = 3


class KeywordExtractor(Protocol):
    """Interface for semantic keyword extraction. A title's keywords must not depend on other videos."""

    @property
    def identity(self) -> str:
        """A fingerprint that changes whenever the extractor's output might change."""

    def pick(self, videos: DataFrame, count: int) -> DataFrame:
        """Return one row per video and keyword, replacing `title` with `keyword`, `similarity` and `place`."""


@dataclass(frozen=True)
class Vocabulary:
    """Candidate keywords, stored as a table of `keyword`, `embedding` and `embedding_length`."""

    table: Staged
    dimensions: int

    @classmethod
    def of(
        cls,
        word_vectors: DataFrame,
        stop_words: DataFrame,
        dimensions: int = vectors.DIMENSIONS,
    ) -> "Vocabulary":
        """Build a vocabulary of the non-stop words with a finite, non-zero embedding of size `dimensions`."""
        entries = word_vectors.select(
            F.col("word").alias("keyword"), F.col("embedding").cast("array<double>")
        )
        norm = F.when(
            F.size("embedding") == dimensions, vectors.length("embedding", dimensions)
        )
        with_norms = remove_stop_words(entries, stop_words).withColumn(
            "embedding_length", pushdown_barrier(norm)
        )
        # Spark orders NaN above infinity, so the upper bound excludes both.
        is_valid = (F.col("embedding_length") > 0) & (
            F.col("embedding_length") < float("inf")
        )
        return cls(
            stage(
                with_norms.filter(is_valid),
                digest=F.bit_xor(F.xxhash64("keyword", "embedding")),
            ),
            dimensions,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Vocabulary":
        """Load the vocabulary from the `word_vectors` and `stop_words` input tables."""
        return cls.of(
            read_table(spark, data_dir, "word_vectors"),
            read_table(spark, data_dir, "stop_words"),
        )

    @property
    def identity(self) -> str:
        """A digest of the words and their embeddings."""
        return f"vectors {self.table.metrics['digest']}"

    def pick(self, videos: DataFrame, count: int) -> DataFrame:
        """Extract each video's keywords using `keywords_by_meaning`."""
        return keywords_by_meaning(videos, self, count)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Explode each title into its distinct words and inner-join them to the vocabulary."""
        return lookup(
            df.withColumn("keyword", F.explode(distinct_words("title"))),
            self.table,
            ["keyword"],
        )


def repartition_by_video(videos: DataFrame) -> DataFrame:
    """Repartition by `video_id` before exploding titles, so later per-video steps don't shuffle the words."""
    return videos.repartition(get_shuffle_partitions(videos.sparkSession), "video_id")


def top_keywords(scored: DataFrame, score_col: str, count: int) -> DataFrame:
    """Return each video's top `count` words by score, ranked in `place`. Ties are broken by ascending keyword."""
    return top_per_group(
        scored, ["video_id"], [round_score_fast(score_col).desc(), "keyword"], count
    )


def extract_tfidf_keywords(
    videos: DataFrame, stop_words: DataFrame, count: int = KEYWORDS_PER_TITLE
) -> DataFrame:
    """Return each video's top TF-IDF keywords, one per row, with `keyword`, `score` and `place`."""
    validate_rank_limit(videos.sparkSession, count)
    doc_frequencies = (
        explode_title_words(videos.select("title"), stop_words)
        .groupBy("keyword")
        .count()
    )
    idf = F.log((1 + row_count(videos)) / (1 + F.col("count"))).alias("weight")
    idf_table = stage(doc_frequencies.select("keyword", idf))
    if fits_broadcast(idf_table):
        return explode_keywords(
            videos, top_words_by_weight(words("title"), idf_table, count), "score"
        )
    term_frequencies = count_title_words(repartition_by_video(videos), stop_words).drop(
        "title"
    )
    terms = lookup(term_frequencies, idf_table.renamed(weight="_rarity"), ["keyword"])
    score = (F.col("occurrences") * F.col("_rarity")).alias("score")
    return top_keywords(
        terms.select(*videos.drop("title").columns, "keyword", score), "score", count
    )


def keywords_by_meaning(
    videos: DataFrame, vocabulary: Vocabulary, count: int = KEYWORDS_PER_TITLE
) -> DataFrame:
    """Return one row per video and keyword, with `keyword`, `similarity` and `place`.

    Keywords are the title words whose embeddings have the highest cosine similarity to the title vector.
    """
    validate_rank_limit(videos.sparkSession, count)
    if fits_broadcast(vocabulary.table):
        return explode_keywords(
            videos,
            top_words_by_similarity(words("title"), vocabulary.table, count),
            "similarity",
        )
    titles, sum_cols = _sum_embeddings(videos, vocabulary)
    cosine = (
        vectors.dot("embedding", sum_cols, vocabulary.dimensions)
        * F.col("_scale")
        / F.col("embedding_length")
    )
    scored = vocabulary.candidates(titles).select(
        *videos.drop("title").columns, "keyword", cosine.alias("similarity")
    )
    return top_keywords(scored, "similarity", count)


def with_title_vectors(videos: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `vector`, the L2-normalised mean embedding of the title's distinct words.

    Videos are dropped if their title has no in-vocabulary words or its embeddings sum to zero.
    """
    if fits_broadcast(vocabulary.table):
        unit_vector = pushdown_barrier(
            unit_mean_embedding(words("title"), vocabulary.table)
        )
        return videos.withColumn("vector", unit_vector).filter(F.isnotnull("vector"))
    titles, sum_cols = _sum_embeddings(videos, vocabulary)
    return titles.select(
        *videos.columns,
        vectors.scale_vector(sum_cols, "_scale", vocabulary.dimensions).alias("vector"),
    )


def normalise_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """L2-normalise the `vector` column, dropping rows with a zero vector."""
    with_scale = _with_unit_scale(df, "vector", dimensions)
    return with_scale.withColumn(
        "vector", vectors.scale_vector("vector", "_scale", dimensions)
    ).drop("_scale")


def explode_keywords(
    videos: DataFrame, ranked_words: Column, score_col: str
) -> DataFrame:
    """Explode `ranked_words` into one row per word, replacing `title` with `keyword`, `score_col` and `place`."""
    return videos.select(
        *videos.drop("title").columns,
        F.inline(ranked_words).alias("keyword", score_col, "place"),
    )


def _sum_embeddings(
    videos: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, list[str]]:
    """Return the videos with their summed word embeddings and `_scale`, and the names of the sum columns.

    Videos whose sum is zero are dropped. Using one column per dimension keeps the generated code small
    enough for the JVM to compile.
    """
    sum_cols = [f"_sum_{index}" for index in range(vocabulary.dimensions)]
    sum_exprs = [
        F.expr(f"sum(embedding[{index}]) AS {name}")
        for index, name in enumerate(sum_cols)
    ]
    summed = (
        vocabulary.candidates(repartition_by_video(videos))
        .groupBy(*videos.columns)
        .agg(*sum_exprs)
    )
    return _with_unit_scale(summed, sum_cols, vocabulary.dimensions), sum_cols


def _with_unit_scale(
    df: DataFrame, vector: vectors.Vector, dimensions: int
) -> DataFrame:
    """Add `_scale`, the reciprocal of the vector's L2 norm, dropping rows with a zero vector."""
    scale = F.try_divide(F.lit(1.0), vectors.length(vector, dimensions))
    return df.withColumn("_scale", pushdown_barrier(scale)).filter(
        F.isnotnull("_scale")
    )
