"""The event topic, backed by either Kafka or a directory of files.

Both implementations use the same columns. Messages are published with `msg_key`, `msg_value` and optional
`headers`, and are read back with `topic`, `partition_no`, `msg_offset` and `received_at` added.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendloom.schemas import MESSAGE_WITH_HEADERS_SCHEMA
from trendloom.settings import get_max_batch_bytes
from trendloom.sources.feeds import Feed
from trendloom.sources.files import Folder
from trendloom.sources.inputs import get_input_glob
from trendloom.sources.scratch import create_scratch_dir

# Consumer defaults: start from the earliest offset, with timeouts that allow for a hosted broker's latency.
KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": "true",
    "kafka.request.timeout.ms": "60000",
    "kafka.session.timeout.ms": "30000",
}

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_OFFSETS_PER_TASK = 2**33

# Spark readers ignore directories whose names start with an underscore.
_END_OFFSETS_DIR = "_published_ends"


class Topic(Protocol):
    """A log of keyed messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the topic."""


class FolderTopic:
    """A Parquet-backed topic for recorded message logs and deployments without a broker."""

    def __init__(self, spark: SparkSession, path: str, name: str = "video-events"):
        self.name = name
        self.feed = Feed(
            spark, path, MESSAGE_WITH_HEADERS_SCHEMA, get_max_batch_bytes(spark)
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Open the topic at `path`, creating the directory if it does not exist."""
        return cls(spark, Folder(spark, path).create().path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderTopic":
        """Create an empty topic in scratch storage."""
        return cls(spark, create_scratch_dir(spark, "topic").path)

    @classmethod
    def recorded(cls, spark: SparkSession, data_dir: str) -> "FolderTopic":
        """Open the `topic_messages` input table as a topic without copying it."""
        return cls(spark, get_input_glob(spark, data_dir, "topic_messages"))

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.feed.read()

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return self.feed.read_stream()

    def land(self, messages_df: DataFrame) -> None:
        """Append recorded messages with their original partitions and offsets, skipping any already present."""
        join_keys = ["partition_no", "msg_offset"]
        self.feed.append(
            messages_df.join(self.read().select(*join_keys), join_keys, "left_anti")
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages without a shuffle.

        Each Spark partition maps to a topic partition, with offsets continuing from the topic's highest offset.
        """
        topic_dir = Folder(self.feed.spark, self.feed.path)
        observation = Observation()
        envelope = {
            "msg_offset": F.monotonically_increasing_id() % _OFFSETS_PER_TASK
            + self._next_offset(topic_dir),
            "partition_no": F.spark_partition_id().cast("long"),
            "topic": F.lit(self.name),
            "received_at": F.current_timestamp(),
        }
        self.feed.append(
            messages_df.withColumns(envelope).observe(
                observation, (F.max("msg_offset") + 1).alias("end")
            )
        )
        if end_offset := observation.get["end"]:
            topic_dir.touch(f"{_END_OFFSETS_DIR}/{end_offset:020d}")

    def _next_offset(self, topic_dir: Folder) -> int:
        """Return the end offset of the last completed write, or of any messages written beyond it.

        Parquet statistics let the scan skip all earlier messages.
        """
        if not topic_dir.find("[^_]*"):
            return 0
        end = max(
            (
                int(path.rpartition("/")[2])
                for path in topic_dir.find(f"{_END_OFFSETS_DIR}/[0-9]*")
            ),
            default=0,
        )
        tail_df = self.read().filter(F.col("msg_offset") >= end)
        return tail_df.agg(F.coalesce(F.max("msg_offset") + 1, F.lit(end))).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            **KAFKA_READ_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages to Kafka. Delivery is at-least-once, so task retries may produce duplicates."""
        records_df = messages_df.withColumnsRenamed(
            {"msg_key": "key", "msg_value": "value"}
        )
        records_df.write.format("kafka").options(**self.write_options()).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic message schema."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "headers",
    )


def build_sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Build Kafka connector options for SASL/PLAIN authentication over TLS."""
    user, secret = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (username, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f'{login_module} required username="{user}" password="{secret}";',
    }


def build_headers(*columns: str) -> Column:
    """Build message headers from the given columns, encoding the values as UTF-8."""
    headers = [
        F.struct(F.lit(name).alias("key"), F.encode(name, "UTF-8").alias("value"))
        for name in columns
    ]
    return F.array(*headers).alias("headers")


def get_header(name: str) -> Column:
    """Return the value of a message header as a string, or null if the header is missing."""
    return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")
