"""Serialisation of events to and from JSON messages."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions import json_values
from trendloom.functions.columns import pushdown_barrier
from trendloom.functions.json_values import object_body, parse_json_object
from trendloom.schemas import EVENT_FIELDS

COUNT_FIELDS = ("views", "likes")

_PARSERS_BY_TYPE = {
    "string": json_values.as_text,
    "bigint": json_values.as_long,
    "double": json_values.as_double,
    "boolean": json_values.as_boolean,
}


@dataclass(frozen=True)
class Field:
    """A column to extract from messages, defined by its name, SQL type and JSON path (e.g. `poller.region`)."""

    name: str
    type: str
    path: str

    def __post_init__(self) -> None:
        if self.type not in _PARSERS_BY_TYPE:
            raise ValueError(
                f"The type of {self.name} must be one of {', '.join(_PARSERS_BY_TYPE)}, not {self.type!r}."
            )
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", self.name) or not re.fullmatch(
            r"[^.`]+(\.[^.`]+)*", self.path
        ):
            raise ValueError(
                f"{self.name!r} must be a lower-case column name, and {self.path!r} a path of JSON names."
            )

    def value(self, body: Column) -> Column:
        """Extract this field from a parsed JSON object, returning null if it is missing or has the wrong type."""
        root_key, *nested_keys = self.path.split(".")
        return _PARSERS_BY_TYPE[self.type](
            reduce(json_values.member, nested_keys, body[root_key])
        ).alias(self.name)


_EVENT_FIELD_SPECS = [
    Field(name, "bigint" if name in COUNT_FIELDS else "string", name)
    for name in EVENT_FIELDS
]


def decode_events(messages: DataFrame, extra_fields: Sequence[Field] = ()) -> DataFrame:
    """Parse each message, adding the eight event fields, any `extra_fields` and `is_json_object`.

    Anything other than a single well-formed JSON object yields nulls. Unknown fields are ignored, and
    duplicate keys use the last value. Count fields accept only 64-bit JSON integers; string fields
    return non-string values as JSON text.
    """
    fields = [*_EVENT_FIELD_SPECS, *extra_fields]
    root_keys = list(dict.fromkeys(field.path.partition(".")[0] for field in fields))
    parsed = parse_json_object(
        F.col("msg_value"), root_keys, mark_strings=bool(extra_fields)
    )
    # Generators block predicate pushdown, which would otherwise re-parse the JSON for each downstream filter.
    bodies = messages.withColumn("_parsed", parsed).withColumn(
        "_body", pushdown_barrier(object_body("_parsed"))
    )
    values = [field.value(F.col("_body")) for field in fields]
    return bodies.select(
        *messages.columns, *values, F.isnotnull("_body").alias("is_json_object")
    )


def with_entries(messages: DataFrame) -> DataFrame:
    """Add `entries`, holding the `key` and `value` of every top-level field, with string values marked.

    The column is null unless the message is a single JSON object.
    """
    parsed = messages.withColumn(
        "_parsed", parse_json_object(F.col("msg_value"), mark_strings=True)
    )
    return parsed.select(
        *messages.columns,
        pushdown_barrier(F.map_entries(object_body("_parsed"))).alias("entries"),
    )


def encode_events(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Serialise each event with the video ID as `msg_key` and the JSON object as `msg_value`, both UTF-8 encoded."""
    key = F.col("video_id")
    value = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        *extra_cols,
    )


def top_level_fields(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per distinct top-level field of each JSON object message, with `field_name` and `json_type`.

    Duplicate keys use the type of the last value.
    """
    entries = F.col("entries")
    keys = F.col("entries.key")
    last_entries = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    deduplicated = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), entries
    ).otherwise(last_entries)
    fields = with_entries(messages).select(*passthrough_cols, F.inline(deduplicated))
    json_type = json_values.json_type(F.col("value"))
    return fields.select(
        *passthrough_cols,
        F.col("key").alias("field_name"),
        json_type.alias("json_type"),
    )
