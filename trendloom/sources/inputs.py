"""Readers for the input tables: one Parquet file or directory per table, named `<table>.parquet`."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators.quality import valid_videos
from trendloom.schemas import INPUT_SCHEMAS
from trendloom.settings import get_max_batch_bytes
from trendloom.sources.feeds import Feed
from trendloom.sources.files import Folder

_input_overrides: ContextVar[Mapping[str, DataFrame]] = ContextVar("stand_ins")


class MissingInputError(FileNotFoundError):
    """Raised when a required input table is missing from the data directory."""


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def require_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of an input table, raising `MissingInputError` if it does not exist.

    Without this check, streams and the catalog would treat a missing table as empty.
    """
    location = Folder(spark, get_input_path(data_dir, name))
    if not location.exists():
        raise MissingInputError(f"There is no input table at {location.path}.")
    return location.path


def get_input_glob(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path as a glob, which streaming reads need to accept either a file or a directory."""
    parent, _, basename = require_input_path(spark, data_dir, name).rpartition("/")
    return f"{parent}/{{{basename}}}"


@contextmanager
def inputs_from(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Override the named input tables with the given DataFrames for batch reads within this context."""
    token = _input_overrides.set(tables)
    try:
        yield
    finally:
        _input_overrides.reset(token)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its predefined schema."""
    if (override_df := _input_overrides.get({}).get(name)) is not None:
        return override_df.select(*INPUT_SCHEMAS[name].names)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_order: bool = False
) -> DataFrame:
    """Stream an input table in place, reading existing files first and then new files as they arrive.

    A backlog is split into size-limited micro-batches. Its files are not necessarily in arrival order, so
    `in_order` disables the limit and reads all files added since the last micro-batch at once.
    """
    max_batch_bytes = None if in_order else get_max_batch_bytes(spark)
    return Feed(
        spark,
        get_input_glob(spark, data_dir, name),
        INPUT_SCHEMAS[name],
        max_batch_bytes,
    ).read_stream()


def read_valid_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored videos that pass validation, the input to most reports."""
    return valid_videos(read_table(spark, data_dir, "stored_videos"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words excluded from keyword extraction."""
    return read_table(spark, data_dir, "stop_words")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw video snapshots."""
    return read_table(spark, data_dir, "video_snapshots")


def read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw responses from the search and statistics APIs."""
    return read_table(spark, data_dir, "search_responses"), read_table(
        spark, data_dir, "stats_responses"
    )
