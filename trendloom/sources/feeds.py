"""Append-only directories used as streaming file sources."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.sources.scratch import create_scratch_dir


def append_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Append rows to a directory.

    Every write uses its own staging directory. With the default shared one, output from the completed
    tasks of a killed write would be committed along with the next write.
    """
    writer = df.write.format(file_format).option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").save(path)


def split_into_loads(
    df: DataFrame, cutoffs: Sequence[datetime], time_column: str = "received_at"
) -> list[DataFrame]:
    """Split rows by arrival time into `len(cutoffs) + 1` loads. Rows exactly at a cutoff go to the later load."""
    boundary_filters = [
        F.lit(True),
        *(F.col(time_column) >= F.lit(cutoff) for cutoff in sorted(cutoffs)),
        F.lit(False),
    ]
    return [df.filter(start & ~end) for start, end in pairwise(boundary_filters)]


@dataclass(frozen=True)
class Feed:
    """A Parquet directory that producers append to and streams read from."""

    spark: SparkSession
    path: str
    schema: StructType | str
    max_batch_bytes: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, schema: StructType | str) -> "Feed":
        """Create an empty feed in scratch space."""
        return cls(spark, create_scratch_dir(spark, "feed").path, schema)

    @classmethod
    def growing(
        cls, df: DataFrame, cutoffs: Sequence[datetime], schema: StructType
    ) -> list["Feed"]:
        """Return one cumulative scratch feed per load, split as in `split_into_loads`. The rows are written once."""
        feed_dir = create_scratch_dir(df.sparkSession, "feed").path
        load_id = sum(
            ((F.col("received_at") >= F.lit(cutoff)).cast("int") for cutoff in cutoffs),
            F.lit(0),
        )
        df.select(*schema.names, load_id.alias("load")).write.partitionBy("load").mode(
            "append"
        ).parquet(feed_dir)
        cumulative_ids = accumulate(map(str, range(len(cutoffs) + 1)), "{},{}".format)
        return [
            cls(df.sparkSession, f"{feed_dir}/load={{{load_ids}}}/*.parquet", schema)
            for load_ids in cumulative_ids
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows to the feed."""
        append_files(df, self.path)

    def read(self) -> DataFrame:
        """Read all rows currently in the feed."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self) -> DataFrame:
        """Read the feed as a stream, starting from the earliest file."""
        # By default Spark skips a new file whose modification time is a week behind the newest one.
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(self.path)
