"""Title tokenization.

Stop words are removed with an unhinted anti-join, so Spark broadcasts the list when its file is small
and shuffles otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.text import distinct_words, words


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, column: str = "keyword"
) -> DataFrame:
    """Drop rows whose `column` is a stop word."""
    return df.join(stop_words.select(F.col("word").alias(column)), column, "left_anti")


def explode_title_words(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode each video into one row per distinct title word (`keyword`), excluding stop words."""
    return remove_stop_words(
        videos.withColumn("keyword", F.explode(distinct_words("title"))), stop_words
    )


def count_title_words(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode titles like `explode_title_words`, adding each word's `occurrences` in the title without a shuffle.

    Counts are run lengths in the sorted word array. Most titles have no repeated words and skip that step.
    """
    sorted_words = F.col("_words")
    word_count = F.size("_words")
    run_bounds = F.filter(
        F.sequence(F.lit(0), word_count),
        lambda i: ~F.get(sorted_words, i).eqNullSafe(F.get(sorted_words, i - 1)),
    )
    tokenized = videos.withColumn("_words", F.sort_array(words("title"))).withColumn(
        "_distinct", F.array_distinct(sorted_words)
    )
    with_bounds = tokenized.withColumn(
        "_bounds", F.when(F.size("_distinct") < word_count, run_bounds)
    )
    # Unlike posexplode, posexplode_outer adds no non-empty filter, which would tokenize the title a second time.
    exploded = with_bounds.select(
        "*", F.posexplode_outer("_distinct").alias("_run", "keyword")
    ).filter(F.isnotnull("keyword"))
    occurrences = F.coalesce(
        F.get("_bounds", F.col("_run") + 1) - F.get("_bounds", "_run"), F.lit(1)
    )
    return remove_stop_words(
        exploded.select(*videos.columns, "keyword", occurrences.alias("occurrences")),
        stop_words,
    )
