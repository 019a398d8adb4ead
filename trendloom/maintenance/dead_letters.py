"""Dead-letter handling: store invalid topic messages and repair the recoverable ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import first_matching_label
from trendloom.functions.json_values import as_text
from trendloom.operators.cleaning import is_usable
from trendloom.operators.messages import COUNT_FIELDS, decode_events, with_entries
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.sources.inputs import read_table
from trendloom.sources.tables import AppendTable, ReplaceTable
from trendloom.sources.warehouse import Warehouse

DEAD_LETTER_TABLE = "dead_letters"
REPAIRED_TABLE = "repaired_events"

_POSITION = ["partition_no", "msg_offset"]

# A non-negative integer with optional padding or an all-zero fractional part: "7", " 7 ", 7.0.
_INTEGER_PATTERN = r"^ *([0-9]+)(?:\.0+)? *\z"


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their partition, offset, first matching reject reason and raw bytes."""
    value_bytes = F.octet_length("msg_value").cast("long")
    reason = first_matching_label(
        {
            "empty_value": F.zeroifnull(value_bytes) == 0,
            "not_json_object": ~F.col("is_json_object"),
            "missing_video_id": F.isnull("video_id"),
            "bad_views": F.isnull("views") | (F.col("views") < 0),
            "bad_likes": F.isnull("likes") | (F.col("likes") < 0),
        }
    )
    classified = decode_events(messages).select(
        *_POSITION,
        "received_at",
        reason.alias("reject_reason"),
        value_bytes.alias("value_bytes"),
        "msg_key",
        "msg_value"
    )
    return classified.filter(F.isnotnull("reject_reason"))


def store_dead_letters(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append rejected messages that aren't already in the dead-letter table, and return its contents."""
    rejected = rejected_messages(messages)
    table = AppendTable(warehouse, DEAD_LETTER_TABLE, rejected.schema)
    table.append_missing(rejected, keys=_POSITION)
    return table.read()


def repaired_events(dead_letters: DataFrame) -> DataFrame:
    """Reparse dead letters leniently and return the valid events with their partition, offset and reject reason.

    Only two unambiguous errors are repaired: field names in the wrong case, and integer counts written as
    strings or with an all-zero fractional part. Pass the result to `encode_events` to prepare it for publishing.
    """
    json_objects = dead_letters.filter(
        ~F.col("reject_reason").isin("empty_value", "not_json_object")
    )
    fields = {name: _last_field_value(name) for name in EVENT_FIELDS}
    for name in COUNT_FIELDS:
        fields[name] = F.regexp_extract(fields[name], _INTEGER_PATTERN, 1).try_cast(
            "long"
        )
    events = with_entries(json_objects).withColumns(fields)
    return events.filter(is_usable()).select(*_POSITION, "reject_reason", *EVENT_FIELDS)


def _last_field_value(name: str) -> Column:
    matching_entries = F.filter("entries", lambda entry: F.lower(entry["key"]) == name)
    return as_text(F.try_element_at(matching_entries, F.lit(-1))["value"])


@job
def dead_letter_messages(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store invalid messages in the dead-letter table and list them with their reject reasons."""
    messages = read_table(spark, data_dir, "topic_messages")
    warehouse = warehouse or Warehouse.scratch(spark)
    return store_dead_letters(messages, warehouse).drop("msg_key", "msg_value")


@job
def repair_dead_letters(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover events from messages rejected only because of field name casing or count formatting."""
    repaired = repaired_events(
        rejected_messages(read_table(spark, data_dir, "topic_messages"))
    )
    return ReplaceTable(warehouse or Warehouse.scratch(spark), REPAIRED_TABLE).replace(
        repaired
    )
