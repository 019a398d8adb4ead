"""Schemas for events and input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_BYTES = BinaryType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Counts are 64-bit because popular videos exceed 2^31 views. Timestamps remain strings until cleaning.
_EVENT_FIELD_TYPES = {
    "video_id": _TEXT,
    "title": _TEXT,
    "channel": _TEXT,
    "published_at": _TEXT,
    "views": _LONG,
    "likes": _LONG,
    "niche": _TEXT,
    "ingestion_time": _TEXT,
}
EVENT_SCHEMA = _struct(**_EVENT_FIELD_TYPES)
EVENT_FIELDS = tuple(_EVENT_FIELD_TYPES)

_SEARCH_RESULT_SCHEMA = _struct(id=_struct(kind=_TEXT, video_id=_TEXT))
_VIDEO_ITEM_SCHEMA = _struct(
    id=_TEXT,
    snippet=_struct(title=_TEXT, channel_title=_TEXT, published_at=_TEXT),
    stats=_struct(view_count=_TEXT, like_count=_TEXT),
)

MESSAGE_SCHEMA = _struct(
    msg_offset=_LONG,
    partition_no=_LONG,
    topic=_TEXT,
    received_at=_TIME,
    msg_key=_BYTES,
    msg_value=_BYTES,
)
MESSAGE_WITH_HEADERS_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA,
        StructField("headers", ArrayType(_struct(key=_TEXT, value=_BYTES))),
    ]
)

INPUT_SCHEMAS = {
    "search_responses": _struct(
        poll_id=_LONG,
        run_id=_LONG,
        niche=_TEXT,
        polled_at=_TIME,
        error_text=_TEXT,
        hits=ArrayType(_SEARCH_RESULT_SCHEMA),
    ),
    "stats_responses": _struct(
        poll_id=_LONG,
        fetched_at=_TIME,
        error_text=_TEXT,
        videos=ArrayType(_VIDEO_ITEM_SCHEMA),
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "video_snapshots": _struct(
        snapshot_id=_LONG, **_EVENT_FIELD_TYPES, received_at=_TIME
    ),
    "stored_videos": _struct(
        **_EVENT_FIELD_TYPES | {"published_at": _TIME, "ingestion_time": _TIME},
        processed_time=_TIME
    ),
    "word_vectors": _struct(word=_TEXT, embedding=ArrayType(FloatType())),
    "stop_words": _struct(word=_TEXT),
    "sentence_encoder": _struct(file_name=_TEXT, content=_BYTES),
}
