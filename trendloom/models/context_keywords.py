"""Keyword extraction with a pretrained sentence model: contextual embeddings, with subwords for unknown words."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import distinct_words
from trendloom.operators.joins import fits_broadcast
from trendloom.operators.keywords import (
    KEYWORDS_PER_TITLE,
    top_keywords,
    explode_keywords,
)
from trendloom.operators.ranking import validate_rank_limit
from trendloom.operators.sentence_encoder import SentenceEncoder
from trendloom.operators.word_lists import RANKED_WORDS_TYPE
from trendloom.operators.words import remove_stop_words
from trendloom.registry import job
from trendloom.sources.inputs import (
    read_stop_words,
    read_table,
    read_valid_videos,
    require_input_path,
)
from trendloom.sources.scratch import Staged, stage

MODEL_FILES = ("model.onnx", "tokenizer.json")

# The files are broadcast, and every Python worker loads the model.
MAX_MODEL_BYTES = 2**30


class ModelError(Exception):
    """Raised when the sentence model is missing or cannot be loaded and run."""


@dataclass(frozen=True)
class SentenceModel:
    """The files of an ONNX sentence encoder, and the stop words to exclude from keywords."""

    files: tuple[bytes, ...] = field(repr=False)
    stop_words: Staged

    @classmethod
    def of(cls, files: DataFrame, stop_words: DataFrame) -> "SentenceModel":
        """Load the model from a DataFrame of `file_name` and `content`, and smoke-test it to fail fast."""
        model_files = (
            files.filter(F.col("file_name").isin(*MODEL_FILES))
            .select("file_name", "content")
            .dropna()
        )
        contents = dict(
            model_files.filter(F.length("content") <= MAX_MODEL_BYTES).take(
                len(MODEL_FILES)
            )
        )
        if missing := [name for name in MODEL_FILES if name not in contents]:
            raise ModelError(
                f"The sentence model has no {' and no '.join(missing)} of up to {MAX_MODEL_BYTES} bytes."
            )
        artifacts = tuple(bytes(contents[name]) for name in MODEL_FILES)
        try:
            SentenceEncoder(*artifacts).directions(["a title"])
        except Exception as error:
            raise ModelError(
                f"The sentence model can't be loaded and run: {error}"
            ) from error
        return cls(artifacts, stage(stop_words, digest=F.bit_xor(F.xxhash64("word"))))

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "SentenceModel":
        """Load the model from `model_dir` if given, else from the `sentence_encoder` table, along with `stop_words`."""
        if model_dir:
            files = (
                spark.read.format("binaryFile")
                .load(model_dir)
                .select("_metadata.file_name", "content")
            )
        else:
            require_input_path(spark, data_dir, "sentence_encoder")
            files = read_table(spark, data_dir, "sentence_encoder")
        return cls.of(files, read_stop_words(spark, data_dir))

    @cached_property
    def identity(self) -> str:
        """A digest of the model files and the stop words."""
        return f"model {sha256(b''.join(self.files)).hexdigest()} {self.stop_words.metrics['digest']}"

    def pick(self, videos: DataFrame, count: int = KEYWORDS_PER_TITLE) -> DataFrame:
        """Return one row per video and keyword, selecting the words whose embeddings are closest to the title's.

        Titles are scored without a shuffle, so a title shared by many videos is not a hot key. If the stop words
        are too large to broadcast, all words are scored and the top ones are selected after an anti-join.
        """
        validate_rank_limit(videos.sparkSession, count)
        if fits_broadcast(self.stop_words):
            return self._ranked(
                videos, self.stop_words.frame.toArrow()["word"].combine_chunks(), count
            )
        scored_df = self._ranked(videos, pa.array([], pa.string()), None).drop("place")
        return top_keywords(
            remove_stop_words(scored_df, self.stop_words.frame), "similarity", count
        )

    def _ranked(
        self, videos: DataFrame, excluded_words: pa.Array, count: int | None
    ) -> DataFrame:
        model_broadcast = videos.sparkSession.sparkContext.broadcast(
            (self.files, excluded_words)
        )

        @F.arrow_udf(RANKED_WORDS_TYPE)
        def rank_words(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            files, stop_words = model_broadcast.value
            encoder = SentenceEncoder(*files)
            return (
                encoder.ranked_words(titles, words, stop_words, count)
                for titles, words in batches
            )

        return explode_keywords(
            videos, rank_words("title", distinct_words("title")), "similarity"
        )


@job
def title_keywords_language_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = KEYWORDS_PER_TITLE,
) -> DataFrame:
    """Extract `count` keywords per title with the sentence model from `model_dir` or, by default, the input table."""
    videos = read_valid_videos(spark, data_dir).select("video_id", "title")
    keywords = SentenceModel.read(spark, data_dir, model_dir).pick(videos, count)
    return keywords.select("video_id", "place", "keyword", "similarity")
