"""Tests for the pipeline from the pollers to gold: late data, reruns, retries and failure recovery."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import (
    run_duckdb_query,
    assert_same_table,
    to_multiset,
    run_reference_sql,
)
from tests.conftest import reopen_warehouse
from tests.faults import Stopped, inject_failure
from tests.samples import land, recorded, utc
from trendloom.operators.keywords import Vocabulary
from trendloom.operators.quality import ExpectationError, valid_videos, validation_error
from trendloom.plans import bronze, gold, silver, validation
from trendloom.plans.pipeline import Pipeline, PipelineSettings, topic_to_gold_refresh
from trendloom.plans.publishing import poll_publish_events
from trendloom.settings import AS_OF
from trendloom.sources.feeds import Feed
from trendloom.sources.tables import AppendTable, BatchTable, ReplaceTable
from trendloom.sources.topics import FolderTopic
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.runner import StreamRunner

SETTINGS = PipelineSettings(as_of=AS_OF, retry_delay=timedelta(0))

# One entry per run: the incoming (video_id, published_at) pairs and the IDs expected to be added to silver.
LATENESS_TRACE = [
    (
        [
            ("a", "2024-01-10 12:00"),
            ("a", "2024-01-10 12:00"),
            ("old", "2020-01-01 00:00"),
            ("n", None),
        ],
        "a old n",
    ),
    (
        [
            ("late", "2024-01-10 10:59"),
            ("edge", "2024-01-10 11:00"),
            ("ok", "2024-01-10 11:01"),
            ("m", None),
        ],
        "ok m",
    ),
    ([], ""),
    (
        [
            ("far", "2024-03-10 12:00"),
            ("edge", "2024-01-10 11:00"),
            ("late", "2024-01-10 11:30"),
        ],
        "far late",
    ),
    ([("a", "2024-03-10 12:00"), ("ok", "2024-03-11 12:00")], ""),
    ([("behind_a_repeat", "2024-03-10 23:00")], ""),
]


def make_event(video_id: str, published_at: str | None = "2024-01-10 12:00") -> dict:
    return {
        "video_id": video_id,
        "title": "t",
        "published_at": published_at and f"{published_at}:00",
        "views": 5,
        "likes": 1,
    }


def publish_events(topic: FolderTopic, events: list[dict]) -> None:
    messages = [
        (event["video_id"].encode(), json.dumps(event).encode()) for event in events
    ]
    topic.publish(
        topic.feed.spark.createDataFrame(messages, "msg_key binary, msg_value binary")
    )


@pytest.mark.parametrize("ordered", [False, True])
def test_silver_drops_late_uploads_and_deduplicates_across_runs(
    spark, warehouse, ordered
):
    feed = Feed.scratch(spark, bronze.BRONZE_SCHEMA)
    expected = []
    run_stateful = partial(silver.stream_with_state, runner=StreamRunner(warehouse))
    run = silver.OrderedSilver(warehouse).run if ordered else run_stateful
    for arrivals, added_ids in LATENESS_TRACE:
        if arrivals:
            feed.append(
                spark.createDataFrame(
                    [make_event(*arrival) for arrival in arrivals], bronze.BRONZE_SCHEMA
                )
            )
        run(feed.read_stream())
        expected += added_ids.split()
        assert sorted(
            row.video_id for row in warehouse.read(silver.SILVER_TABLE).collect()
        ) == sorted(expected)


def test_silver_stream_keeps_one_on_time_row_from_each_videos_first_run(
    spark, data_dir
):
    candidates = run_duckdb_query(
        data_dir,
        """WITH runs AS (
            SELECT *, 1 + (received_at >= '2024-01-11')::INT + (received_at >= '2024-01-21')::INT AS run_no
            FROM usable_snapshots
        )
        SELECT * EXCLUDE (snapshot_id, received_at) FROM runs
        WHERE (published_at + INTERVAL 1 HOUR <= (SELECT max(published_at) FROM runs r WHERE r.run_no < runs.run_no))
            IS NOT TRUE
        QUALIFY run_no = min(run_no) OVER (PARTITION BY video_id)""",
    )
    actual = to_multiset(silver.silver_clean_stream(spark, data_dir))
    assert actual.keys() <= to_multiset(candidates).keys()
    assert sorted(row[0] for row in actual.elements()) == sorted(
        set(candidates["video_id"].to_pylist())
    )


_texts = st.sampled_from([None, "", "x"])
_counts = st.sampled_from([None, -1, 0, 2**40])


@given(
    st.lists(
        st.tuples(
            _texts, _texts, st.sampled_from([None, utc(2030, 1, 1)]), _counts, _counts
        ),
        min_size=60,
    )
)
def test_every_row_is_either_valid_or_has_a_validation_error(spark, rows):
    schema = (
        "video_id string, title string, published_at timestamp, views long, likes long"
    )
    videos = spark.createDataFrame(rows, schema)
    assert to_multiset(valid_videos(videos)) + to_multiset(
        videos.filter(validation_error().isNotNull())
    ) == to_multiset(videos)


def test_rerun_after_restart_writes_no_new_data(
    spark, awkward_dir, warehouse, tmp_path
):
    def refresh_and_read_tables(warehouse: Warehouse) -> dict:
        topic_to_gold_refresh(spark, awkward_dir, warehouse=warehouse)
        return {
            table.name: to_multiset(warehouse.read(table.name))
            for table in spark.catalog.listTables(warehouse.database)
        }

    initial_tables = refresh_and_read_tables(warehouse)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert {
        validation.QUARANTINE_TABLE,
        gold.KEYWORD_TABLE,
        gold.HASHTAG_TABLE,
    } <= initial_tables.keys()
    assert all(initial_tables.values())
    assert refresh_and_read_tables(reopen_warehouse(warehouse)) == initial_tables
    assert set(tmp_path.rglob("*.parquet")) == initial_files


def test_no_rows_are_late_within_a_run_regardless_of_batching_or_retries(
    spark, warehouse, tmp_path, monkeypatch
):
    def read_one_file_per_trigger(table: AppendTable):
        return (
            spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(table.path)
        )

    for part, year in enumerate([2024, 2020, 2016]):
        messages = recorded(
            [make_event(str(year), f"{year}-01-01 00:00")], first_offset=part
        )
        bronze.bronze_ingest_stream(
            spark,
            land(tmp_path, {"topic_messages": messages}, part),
            warehouse=warehouse,
        )
    monkeypatch.setattr(AppendTable, "read_stream", read_one_file_per_trigger)
    inject_failure(monkeypatch, silver.OrderedSilver, "_apply", calls_before=1)
    trending = topic_to_gold_refresh(spark, str(tmp_path), warehouse=warehouse)
    assert sorted(row.video_id for row in trending.collect()) == [
        "2016",
        "2020",
        "2024",
    ]
    assert warehouse.read(silver.LEDGER_TABLE).count() == 3


def test_pipeline_supports_orc_table_format(spark, awkward_dir, tmp_path):
    trending = topic_to_gold_refresh(
        spark, awkward_dir, warehouse=Warehouse(spark, str(tmp_path), "in_orc", "orc")
    )
    assert_same_table(
        trending.toArrow(), run_reference_sql(topic_to_gold_refresh, awkward_dir)
    )
    assert any(tmp_path.rglob("*.orc")) and not any(tmp_path.rglob("*.parquet"))


@pytest.fixture
def pipeline(spark, warehouse) -> Pipeline:
    topic = FolderTopic.scratch(spark)
    publish_events(
        topic,
        [
            make_event("a"),
            make_event("a"),
            make_event("b"),
            make_event("undated", None),
        ],
    )
    return Pipeline(topic, warehouse, settings=SETTINGS)


def test_stage_retries_after_write_are_idempotent(pipeline, monkeypatch):
    inject_failure(monkeypatch, BatchTable, "write", times=2, after=True)
    inject_failure(monkeypatch, AppendTable, "append", times=2, after=True)
    pipeline.run()
    assert pipeline.totals().first() == (4, 0, 3, 1, 2, 10)


def test_third_failure_aborts_run_before_next_stage(spark, pipeline, monkeypatch):
    inject_failure(monkeypatch, validation, "validate_silver", times=3)
    with pytest.raises(Stopped):
        pipeline.run()
    assert not spark.catalog.tableExists(
        pipeline.warehouse.qualified(gold.TRENDING_TABLE)
    )


def test_failed_expectation_aborts_run_when_fail_on_error_is_set(
    spark, pipeline, awkward_dir
):
    with pytest.raises(ExpectationError, match=r"not_null\(published_at\): 1 rows"):
        replace(pipeline, settings=replace(SETTINGS, fail_on_error=True)).run()
    assert not spark.catalog.tableExists(
        pipeline.warehouse.qualified(validation.VALID_TABLE)
    )
    with pytest.raises(ExpectationError):
        validation.expectation_report(spark, awkward_dir, fail_on_error=True)


def test_old_uploads_are_kept_when_lateness_threshold_is_disabled(pipeline):
    lenient_pipeline = replace(pipeline, settings=replace(SETTINGS, late_after=None))
    lenient_pipeline.run(stop_after="silver")
    publish_events(
        pipeline.topic, [make_event("old", "2015-01-01 00:00"), make_event("a")]
    )
    lenient_pipeline.run()
    assert lenient_pipeline.totals().first() == (6, 0, 4, 1, 3, 15)


def test_ingestion_with_processing_time_trigger_reads_new_messages(pipeline):
    runner = StreamRunner(pipeline.warehouse, "100 milliseconds")
    query = bronze.Bronze(pipeline.warehouse).ingest(
        pipeline.topic.read_stream(), runner
    )
    try:
        query.processAllAvailable()
        publish_events(pipeline.topic, [make_event("c")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len(
            to_multiset(
                pipeline.warehouse.read(bronze.BRONZE_TABLE).select(
                    "partition_no", "msg_offset"
                )
            )
        )
        == 5
    )


def test_keyword_tables_are_overwritten_even_when_result_is_empty(
    spark, awkward_dir, warehouse
):
    vocabulary = Vocabulary.read(spark, awkward_dir)
    schema = "video_id string, title string, views long, likes long"
    for title, expected_count in [("guitar pasta rocket launch", 2), ("cat dog", 0)]:
        gold.publish_keywords(
            spark.createDataFrame([("a", title, 4, 1)], schema),
            vocabulary,
            warehouse,
            2,
        )
        for table_name in (gold.KEYWORD_TABLE, gold.HASHTAG_TABLE):
            assert ReplaceTable(warehouse, table_name).read().count() == expected_count


@pytest.mark.parametrize("after_writing", [False, True])
def test_publisher_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, warehouse, monkeypatch, after_writing
):
    inject_failure(monkeypatch, FolderTopic, "publish", after=after_writing)
    with pytest.raises(Stopped):
        poll_publish_events(spark, awkward_dir, warehouse=warehouse)
    for _ in range(2):
        published = poll_publish_events(
            spark, awkward_dir, warehouse=reopen_warehouse(warehouse)
        )
        assert_same_table(
            published.toArrow(), run_reference_sql(poll_publish_events, awkward_dir)
        )
