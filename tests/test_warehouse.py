"""Tests for warehouse maintenance: late video recovery, bronze schema evolution and reporting."""

from dataclasses import replace

import pytest

from tests.comparison import to_multiset
from tests.conftest import reopen_warehouse
from tests.faults import Stopped, inject_failure
from tests.samples import land, recorded
from trendloom.operators.keywords import Vocabulary
from trendloom.operators.messages import Field
from trendloom.plans import bronze, gold, reports, silver, validation
from trendloom.plans.pipeline import REPLAY_SETTINGS, Pipeline, recover_late_videos
from trendloom.sources.tables import BatchTable, ReplaceTable
from trendloom.sources.topics import FolderTopic


def make_event(video_id: str, year: int = 2024, **fields: object) -> dict:
    published_at = f"{year}-01-01T00:00:00Z"
    return {
        "video_id": video_id,
        "title": "guitar",
        "published_at": published_at,
        "views": 10,
        "likes": 1,
        **fields,
    }


@pytest.fixture
def pipeline(spark, warehouse) -> Pipeline:
    return Pipeline(FolderTopic.scratch(spark), warehouse, settings=REPLAY_SETTINGS)


def test_late_recovery_lists_every_video_with_its_origin(spark, tmp_path):
    messages = [
        *recorded([make_event("kept")], day=1),
        *recorded(
            [make_event("late", 2020), make_event("untitled", 2020, title=None)],
            day=12,
            first_offset=1,
        ),
        *recorded(
            [make_event("twice", 2020), make_event("twice")], day=13, first_offset=3
        ),
        *recorded(
            [make_event("late"), make_event("new"), make_event("still late", 2020)],
            day=22,
            first_offset=5,
        ),
    ]
    videos = recover_late_videos(spark, land(tmp_path, {"topic_messages": messages}))
    assert videos.orderBy("msg_offset").select(
        "video_id", "msg_offset", "origin", "in_gold"
    ).collect() == [
        ("kept", 0, "kept", True),
        ("late", 1, "recovered", True),
        ("untitled", 2, "recovered", False),
        ("twice", 3, "replaced", True),
        ("new", 6, "new", True),
    ]


def test_rebuild_is_atomic_and_propagates_to_gold(
    spark, pipeline, awkward_dir, tmp_path, monkeypatch
):
    pipeline = replace(pipeline, keywords=Vocabulary.read(spark, awkward_dir))
    late_events = [
        make_event("late", 2020, title="pasta"),
        make_event("twice", 2020, views=30),
        make_event("twice", title="rocket"),
    ]
    for messages in (
        recorded([make_event("a"), make_event("bad", title=None)]),
        recorded(late_events, 2, 2),
    ):
        pipeline.topic.feed.append(spark.createDataFrame(messages))
        pipeline.run()
    silver_before = to_multiset(pipeline.warehouse.read(silver.SILVER_TABLE))

    inject_failure(monkeypatch, BatchTable, "write", after=True, calls_before=1)
    with pytest.raises(Stopped):
        pipeline.recover_late()
    assert (
        to_multiset(
            silver.OrderedSilver(reopen_warehouse(pipeline.warehouse)).videos.read()
        )
        == silver_before
    )

    assert (
        silver.silver_rebuild_first_seen(
            spark, awkward_dir, warehouse=pipeline.warehouse
        ).count()
        == 4
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert sorted(pipeline.recover_late().collect()) == [
        ("late", "recovered", 1),
        ("twice", "replaced", 1),
    ]
    assert set(tmp_path.rglob("*.parquet")) == files_before

    pipeline = replace(pipeline, warehouse=reopen_warehouse(pipeline.warehouse))
    pipeline.run()
    read = pipeline.warehouse.read
    assert dict(read(gold.TRENDING_TABLE).select("video_id", "views").collect()) == {
        "a": 10,
        "late": 10,
        "twice": 30,
    }
    assert sorted(read(gold.KEYWORD_TABLE).drop("avg_engagement").collect()) == [
        ("guitar", 2, 20),
        ("pasta", 1, 10),
    ]
    assert read(validation.QUARANTINE_TABLE).count() == 1


def test_reports_reflect_incremental_pipeline_writes(spark, warehouse, tmp_path):
    first_batch = [
        make_event("a", channel=" One ", views=720, likes=0),
        make_event("undated", published_at=None),
    ]
    second_batch = [make_event("b", channel="One", title="guitar solo", views=0)]
    for part, events in enumerate([first_batch, second_batch]):
        data_dir = land(
            tmp_path, {"topic_messages": recorded(events, first_offset=10 * part)}, part
        )
        metrics = reports.warehouse_reports(
            spark, data_dir, warehouse=reopen_warehouse(warehouse)
        )
    assert sorted(metrics.collect()) == [
        ("channels", "One", 720),
        ("keywords", "guitar", 2),
        ("keywords", "solo", 1),
        ("trending", "a", pytest.approx(0.5 + 0.2 * 6.580639)),
    ]


def test_added_fields_are_parsed_strictly_from_old_and_new_messages(
    spark, warehouse, tmp_path
):
    payloads = [
        b'{"video_id":"a","comments":3,"poller":{"version":1,"version":2,"region":"eu"}}',
        b'{"comments":"3","poller":{"version":2.0,"region":{"zone": 1.50}}}',
        b'{"poller":{"region":"eu"},"poller":"{\\"region\\":\\"us\\"}","views":4}',
        b'{"poller":[{"region":"eu"}],"Comments":1}',
        b'{"comments":3',
    ]
    expected_fields = [
        ("a", None, 3, 2, "eu"),
        (*[None] * 4, '{"zone":1.50}'),
        (None, 4, None, None, None),
        *[(None,) * 5] * 2,
    ]
    expected = [
        (0, offset, 1 + offset // 5, *expected_fields[offset % 5])
        for offset in range(10)
    ]
    data_dir = land(
        tmp_path,
        {
            "topic_messages": recorded(payloads)
            + recorded(payloads, day=25, first_offset=5)
        },
    )
    assert (
        sorted(
            bronze.bronze_schema_upgrade(spark, data_dir, warehouse=warehouse).collect()
        )
        == expected
    )
    assert (
        sorted(
            bronze.bronze_schema_upgrade(
                spark, data_dir, warehouse=reopen_warehouse(warehouse)
            ).collect()
        )
        == expected
    )


def test_bronze_table_from_recorded_topic_is_upgraded_in_place(
    spark, warehouse, tmp_path
):
    data_dir = land(
        tmp_path, {"topic_messages": recorded([make_event("old", comments=1)], day=25)}
    )
    bronze.bronze_ingest_stream(spark, data_dir, warehouse=warehouse)
    land(
        tmp_path,
        {
            "topic_messages": recorded(
                [make_event("new", comments=2)], day=26, first_offset=1
            )
        },
        part=1,
    )
    result = bronze.bronze_schema_upgrade(spark, data_dir, warehouse=warehouse)
    assert sorted(
        result.select("schema_version", "video_id", "comments").collect()
    ) == [(1, "old", 1), (2, "new", 2)]


def test_pipeline_handles_interrupted_and_repeated_schema_upgrades(
    spark, pipeline, monkeypatch
):
    def ingest_event(offset: int) -> bronze.Bronze:
        message = make_event(f"video {offset}", comments=offset, live=True)
        pipeline.topic.feed.append(
            spark.createDataFrame(recorded([message], first_offset=offset))
        )
        pipeline.run(stop_after="silver")
        return bronze.Bronze(pipeline.warehouse)

    ingest_event(0).add_fields([Field("comments", "bigint", "comments")])
    table = ingest_event(1)
    inject_failure(monkeypatch, ReplaceTable, "replace", after=True)
    with pytest.raises(Stopped):
        table.fill_added_fields(pipeline.topic.read())
    assert sorted(table.read().select("schema_version", "comments").collect()) == [
        (1, None),
        (2, 1),
    ]

    table.add_fields([Field("is_live", "boolean", "live")])
    table = ingest_event(2)
    table.fill_added_fields(pipeline.topic.read().filter("msg_offset > 0"))
    result = table.read().select("schema_version", "title", "comments", "is_live")
    assert sorted(result.collect()) == [
        (1, "guitar", 0, None),
        (2, "guitar", 1, True),
        (3, "guitar", 2, True),
    ]
    assert (
        pipeline.warehouse.read(silver.LEDGER_TABLE)
        .groupBy()
        .sum("passing_rows")
        .first()[0]
        == 3
    )
    for conflicting_field in (
        Field("comments", "string", "comments"),
        Field("views", "bigint", "other"),
    ):
        with pytest.raises(ValueError, match="existing column"):
            table.add_fields([conflicting_field])
