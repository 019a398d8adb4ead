"""Test decoding and encoding of topic messages."""

from pyspark.sql import functions as F

from tests.comparison import run_duckdb_query, to_multiset
from tests.samples import land, recorded, utc
from trendloom.analytics.audits import message_schema_drift
from trendloom.maintenance.dead_letters import dead_letter_messages, repair_dead_letters
from trendloom.operators.messages import decode_events, top_level_fields
from trendloom.plans.bronze import bronze_ingest_stream
from trendloom.plans.publishing import replay_stored_to_topic
from trendloom.schemas import MESSAGE_WITH_HEADERS_SCHEMA
from trendloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    get_header,
    build_sasl_plain_options,
)

# Synthetic payloads that are intentionally not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    b"",
    b"null",
    b'"text"',
    b'{"video_id":"a"',
    b'{"video_id":"a"} trailing',
    b'{"video_id":"a"},{"video_id":"b"}',
    b'{"video_id":"a"}]}',
    b'[{"video_id":"a"}]',
    b"{'video_id':'a'}",
    b'{"video_id":"a","views":NaN}',
    b'{"video_id":"a","title":"\\u12","views":1}',
    b'{"video_id":"\xff"}',
    b'{"video_id":"a",1:2}',
    b'{"video_id":"a","views":01}',
    b'{"video_id":"a","views":1.}',
    b'{"video_id":"a","views":+1}',
    b'{"video_id":"a","views":1 2}',
    b'{"video_id":"a","extra":[1,]}',
]


def messages(spark, payloads):
    return spark.createDataFrame(
        [(payload,) for payload in payloads], "msg_value binary"
    )


def test_invalid_json_objects_decode_to_nulls(spark):
    decoded = decode_events(messages(spark, INVALID_JSON_OBJECTS)).drop("msg_value")
    assert to_multiset(decoded) == {(*[None] * 8, False): len(INVALID_JSON_OBJECTS)}


def test_invalid_field_does_not_affect_other_fields(spark):
    expected = {
        b'{"video_id":"a","views":3000000000,"likes":-1}': (
            "a",
            None,
            3_000_000_000,
            -1,
        ),
        b'{"views":"7","likes":1.0,"video_id":"a"}': ("a", None, None, None),
        b'{"views":9223372036854775808,"likes":9223372036854775807}': (
            None,
            None,
            None,
            2**63 - 1,
        ),
        b'{"views":true,"likes":1e2,"title":"\\u00e9\\n"}': (None, "é\n", None, None),
        b'{"video_id":9,"title":{"x": [1, 2]}}': ("9", '{"x":[1,2]}', None, None),
        b'{"views":5,"views":"x","likes":"x","likes":5}': (None, None, None, 5),
        b' {"VIDEO_ID":"a","message":"hello"} ': (None, None, None, None),
    }
    decoded = decode_events(messages(spark, expected)).filter("is_json_object")
    fields = to_multiset(
        decoded.select("msg_value", "video_id", "title", "views", "likes")
    )
    assert {row[0]: row[1:] for row in fields} == expected


def test_field_types_are_inferred_from_json_literals(spark):
    payload = (
        b'{"a":1,"b":1.0,"c":"1","d":null,"e":[],"f":{},"g":false,"h":1e3,"i":'
        + b"9" * 50
        + b',"a":"last"}'
    )
    expected_types = [
        "string",
        "decimal",
        "string",
        "null",
        "array",
        "object",
        "boolean",
        "decimal",
        "integer",
    ]
    fields = top_level_fields(messages(spark, [payload, *INVALID_JSON_OBJECTS]))
    assert sorted(fields.collect()) == list(
        zip("abcdefghi", expected_types, strict=True)
    )


def test_well_formed_messages_decode_despite_edge_case_values(spark, tmp_path):
    payloads = [
        b'{"video_id":"a","views":{"x":1,"x":2},"likes":1}',
        b'{"video_id":"b","views":' + b"9" * 1200 + b',"likes":1}',
        b'{"video_id":20240105.5,"title":12345678901234567890.123,"views":1,"likes":1}',
        b'{"video_id":"c 1, \\"2\\": 3}\\\\","title":[1.50, {"k": -2E+3}, "4"],"views":-0,"likes":1}',
        {"video_id": "long", "title": '1, "' * 100_000, "views": 1, "likes": 1},
        b'{"message": "hello"}',
    ]
    data_dir = land(tmp_path, {"topic_messages": recorded(payloads)})
    events = bronze_ingest_stream(spark, data_dir).orderBy("msg_offset")
    assert events.select("video_id", "title", "views", "likes").collect() == [
        ("a", None, None, 1),
        ("b", None, None, 1),
        ("20240105.5", "12345678901234567890.123", 1, 1),
        ('c 1, "2": 3}\\', '[1.50,{"k":-2E+3},"4"]', 0, 1),
        ("long", '1, "' * 100_000, 1, 1),
        (None, None, None, None),
    ]
    reasons = dead_letter_messages(spark, data_dir).select(
        "msg_offset", "reject_reason"
    )
    assert dict(reasons.collect()) == {
        0: "bad_views",
        1: "bad_views",
        5: "missing_video_id",
    }


def test_duplicate_nested_key_does_not_affect_other_fields(spark, tmp_path):
    payload = (
        b'{"video_id":"{}","title":"true","views":"7","likes":1,"extra":{"x":1,"x":2}}'
    )
    data_dir = land(tmp_path, {"topic_messages": recorded([payload])})
    assert sorted(
        message_schema_drift(spark, data_dir)
        .select("field_name", "json_type", "expected")
        .collect()
    ) == [
        ("extra", "object", False),
        ("likes", "integer", True),
        ("title", "string", True),
        ("video_id", "string", True),
        ("views", "string", False),
    ]
    assert repair_dead_letters(spark, data_dir).select(
        "video_id", "title", "views"
    ).collect() == [("{}", "true", 7)]


def test_stored_videos_round_trip_through_topic(spark, data_dir):
    expected = run_duckdb_query(
        data_dir,
        """SELECT video_id AS msg_key, video_id, title, channel, strftime(published_at, '%Y-%m-%dT%H:%M:%SZ'),
            views, likes, niche, strftime(ingestion_time, '%Y-%m-%d %H:%M:%S'), 8 FROM silver""",
    )
    replayed = replay_stored_to_topic(spark, data_dir).withColumn(
        "fields", F.size(F.json_object_keys("msg_value"))
    )
    assert to_multiset(replayed.drop("msg_value")) == to_multiset(expected)


def test_kafka_records_map_to_message_schema(spark):
    records = spark.createDataFrame(
        [(b"k", b"v", "videos", 3, 17, utc(2024, 1, 1), 0, [("run_id", b"5")])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
        "headers array<struct<key string, value binary>>",
    )
    messages_df = from_kafka_records(records)
    assert messages_df.schema == MESSAGE_WITH_HEADERS_SCHEMA
    assert messages_df.select(
        "partition_no", "msg_offset", get_header("run_id"), get_header("none")
    ).first() == (3, 17, "5", None)


def test_kafka_credentials_are_in_options_but_not_in_repr(spark):
    # These are dummy credentials.
    sasl_options = build_sasl_plain_options("someone", 'made"up')
    topic = KafkaTopic(spark, "broker.example.com:9093", "videos", sasl_options)
    assert (
        topic.read_options().items()
        >= {
            "subscribe": "videos",
            "startingOffsets": "earliest",
            **sasl_options,
        }.items()
    )
    assert topic.write_options().items() >= {"topic": "videos", **sasl_options}.items()
    assert sasl_options["kafka.sasl.jaas.config"].endswith(
        'username="someone" password="made\\"up";'
    )
    assert "someone" not in repr(topic)


def test_folder_topic_continues_offsets_without_rescanning_published_messages(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic.at(spark, str(tmp_path / "topic"))
    queried_dfs = []
    messages_df = spark.range(0, 3, 1, 1).select(
        *(F.lit(b"x").alias(name) for name in ("msg_key", "msg_value"))
    )
    for batch in (messages_df, messages_df.limit(0), messages_df):
        topic.publish(batch)
    topic.land(
        topic.read()
        .filter("msg_offset = 0")
        .withColumn("msg_offset", F.lit(10).cast("long"))
    )
    original_first = type(messages_df).first
    monkeypatch.setattr(
        type(messages_df),
        "first",
        lambda df: queried_dfs.append(df) or original_first(df),
    )
    topic.publish(messages_df)
    assert sorted(row.msg_offset for row in topic.read().collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        10,
        11,
        12,
        13,
    ]
    assert (
        "GreaterThanOrEqual(msg_offset,6)"
        in queried_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
