"""The raw layer: one row per topic message, parsed but not cleaned."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendloom.functions.columns import explode_records
from trendloom.operators.messages import Field, decode_events
from trendloom.registry import job
from trendloom.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from trendloom.settings import TEN_DAY_CUTOFFS
from trendloom.sources.feeds import split_into_loads
from trendloom.sources.inputs import read_table
from trendloom.sources.tables import AppendTable, ReplaceTable
from trendloom.sources.topics import FolderTopic, Topic
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import StreamRunner

BRONZE_TABLE = "bronze_videos"
BRONZE_SCHEMA = StructType(
    [
        MESSAGE_SCHEMA["partition_no"],
        MESSAGE_SCHEMA["msg_offset"],
        *EVENT_SCHEMA,
        MESSAGE_SCHEMA["received_at"],
    ]
)

# A message's unique key, and the sort key for arrival order in the topic.
POSITION_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS)

# Fields that newer pollers send in addition to the eight base event fields.
POLLER_FIELDS = (
    Field("comments", "bigint", "comments"),
    Field("poller_version", "bigint", "poller.version"),
    Field("poller_region", "string", "poller.region"),
)

# Pollers run once a minute, so a long-running stream doesn't need to trigger more often.
POLL_INTERVAL = "60 seconds"

_REPLAYED_MESSAGES = "replayed_messages"


class Bronze:
    """The bronze table, with additive schema evolution. It is registered in the catalog on construction.

    The streaming sink appends to one directory and logs each file, so committed files can't be rewritten.
    A backfill writes a copy of the older rows instead, and the table is replaced by a view over that copy
    and the rows ingested since. Streams reading the directory never see a row twice.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._fields = ReplaceTable(warehouse, f"{BRONZE_TABLE}_fields")
        self._register()

    def read(self) -> DataFrame:
        """Read the current rows by table name."""
        return self.warehouse.read(BRONZE_TABLE)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, with only the columns common to all schema versions."""
        return self._landed.read_stream().select(*BRONZE_SCHEMA.names)

    def ingest(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Append a stream of messages. Malformed messages are kept as rows with null event fields."""
        events = decode_events(messages, self.added).withColumn(
            "schema_version", F.lit(self.version)
        )
        return runner.append_to_table(
            events.select(*self._landed.schema.names), BRONZE_TABLE, self._landed
        )

    def add_fields(self, fields: Sequence[Field]) -> None:
        """Add any missing fields under a new `schema_version`. A running stream must be restarted."""
        merged_fields = list(dict.fromkeys([*self.added, *fields]))
        names = [
            *MESSAGE_SCHEMA.names,
            *EVENT_SCHEMA.names,
            "schema_version",
            *(field.name for field in merged_fields),
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                "An added field can't take the name of an existing column or change its type or path."
            )
        if merged_fields != self.added:
            field_records = (
                {"place": i, "version": self.version + 1, **asdict(field)}
                for i, field in enumerate(merged_fields)
            )
            self._fields.replace(
                self.warehouse.spark.range(0, 1, 1, 1).select(
                    explode_records(field_records)
                )
            )
            self._register()

    def fill_added_fields(self, messages: DataFrame) -> None:
        """Backfill the added fields for rows of earlier schema versions from the topic's messages.

        Rows whose messages have expired from the topic keep their values. Nothing is written if already backfilled.
        """
        if not self.added:
            return
        old_rows = (
            self._landed.read()
            .fillna(1, ["schema_version"])
            .filter(F.col("schema_version") < self.version)
        )
        names = [field.name for field in self.added]
        backfill_table = self._filled(self.version)
        decoded = decode_events(messages, self.added).select(*POSITION_COLUMNS, *names)
        combined = decoded.union(self.read().select(*decoded.columns))
        values = (
            combined.dropna(how="all", subset=names)
            .groupBy(*POSITION_COLUMNS)
            .agg(*(F.max(n).alias(n) for n in names))
        )
        backfill_table.replace(
            old_rows.drop(*names).join(values, list(POSITION_COLUMNS), "left"),
            source=f"{old_rows.count()}_rows",
        )
        self._register()
        self.warehouse.mark_superseded(self._filled(self.version - 1).versions())

    def _filled(self, version: int) -> ReplaceTable:
        return ReplaceTable(self.warehouse, f"{BRONZE_TABLE}_before_v{version}")

    def _register(self) -> None:
        field_records = (
            self._fields.read().orderBy("place").collect()
            if self._fields.versions()
            else []
        )
        self.added = [
            Field(record.name, record.type, record.path) for record in field_records
        ]
        self.version = field_records[0].version if field_records else 1
        if not field_records:
            self._landed = AppendTable(self.warehouse, BRONZE_TABLE, BRONZE_SCHEMA)
            return
        added_schema = StructType.fromDDL(
            ", ".join(
                ["schema_version int", *(f"{f.name} {f.type}" for f in self.added)]
            )
        )
        schema = StructType([*BRONZE_SCHEMA, *added_schema])
        path = self.warehouse.table_path(BRONZE_TABLE)
        self._landed = AppendTable(
            self.warehouse, f"{BRONZE_TABLE}_v{self.version}", schema, path
        )

        spark = self.warehouse.spark
        name = self.warehouse.qualified(BRONZE_TABLE)
        query = self._view_query()
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "VIEW"
        ):
            # The table is external, so this removes the catalog entry but keeps the data files.
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _view_query(self) -> str:
        def build_select(table: AppendTable | ReplaceTable) -> str:
            expressions = {name: name for name in table.read().columns} | {
                "schema_version": "coalesce(schema_version, 1)"
            }
            columns = (
                f"{expressions.get(name, 'NULL')} AS {name}"
                for name in self._landed.schema.names
            )
            return f"SELECT {', '.join(columns)} FROM {table.qualified}"

        for version in range(self.version, 1, -1):
            if (backfill_table := self._filled(version)).versions():
                return f"{build_select(backfill_table)} UNION ALL {build_select(self._landed)} WHERE schema_version >= {version}"
        return build_select(self._landed)


@job
def bronze_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
    keep_reading: bool = False,
) -> DataFrame:
    """Stream a topic, by default the recorded one, into the bronze table exactly once, and return the table.

    A rerun with the same warehouse resumes from the checkpoint. With `keep_reading`, the call returns
    immediately and the stream keeps running on a 60-second trigger.
    """
    topic = topic or FolderTopic.recorded(spark, data_dir)
    runner = StreamRunner(
        warehouse or Warehouse.scratch(spark), POLL_INTERVAL if keep_reading else None
    )
    bronze = Bronze(runner.warehouse)
    bronze.ingest(topic.read_stream(), runner)
    return bronze.read().select(*BRONZE_SCHEMA.names).drop("received_at")


@job
def bronze_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
    fields: Sequence[Field] = POLLER_FIELDS,
    upgrade_at: datetime = TEN_DAY_CUTOFFS[1],
) -> DataFrame:
    """Add the fields that newer pollers send to a live bronze table, and backfill them for existing rows.

    A table fed by a topic, by default the recorded one, is upgraded at its current checkpoint. Otherwise the
    recorded messages are replayed into a new table, with the upgrade applied at `upgrade_at`.
    """
    runner = StreamRunner(warehouse or Warehouse.scratch(spark))
    post_upgrade = None
    if topic is None and _accepts_replays(runner.warehouse):
        pre_upgrade, post_upgrade = split_into_loads(
            read_table(spark, data_dir, "topic_messages"), [upgrade_at]
        )
        topic = FolderTopic.at(spark, runner.warehouse.table_path(_REPLAYED_MESSAGES))
        topic.land(pre_upgrade)
        Bronze(runner.warehouse).ingest(topic.read_stream(), runner)

    topic = topic or FolderTopic.recorded(spark, data_dir)
    bronze = Bronze(runner.warehouse)
    bronze.add_fields(fields)
    if post_upgrade is not None:
        topic.land(post_upgrade)
    bronze.ingest(topic.read_stream(), runner)
    bronze.fill_added_fields(topic.read())
    return bronze.read().select(
        *POSITION_COLUMNS,
        "schema_version",
        "video_id",
        "views",
        *(field.name for field in fields),
    )


def _accepts_replays(warehouse: Warehouse) -> bool:
    """Return True if no other topic has been ingested. Otherwise a replay would duplicate messages."""
    return bool(warehouse.folder.find(_REPLAYED_MESSAGES)) or not warehouse.folder.find(
        f"checkpoints/{BRONZE_TABLE}"
    )
