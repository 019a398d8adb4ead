"""Tests that streaming results are unaffected by batch boundaries, restarts and mid-batch failures."""

import inspect
from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_table,
    to_multiset,
    run_reference_sql,
    count_shuffled_rows,
)
from tests.conftest import reopen_warehouse
from tests.faults import inject_failure
from tests.samples import split_by_arrival_time, land, make_snapshot, utc
from trendloom.plans.bronze import bronze_ingest_stream
from trendloom.plans.validation import validate_and_quarantine
from trendloom.registry import all_jobs
from trendloom.session import session_settings
from trendloom.settings import MAX_BATCH_BYTES_KEY, MID_MONTH, TEN_DAY_CUTOFFS
from trendloom.sources.inputs import MissingInputError, stream_table
from trendloom.sources.tables import BatchTable
from trendloom.streaming import arrivals, pairing, windows
from trendloom.streaming.ordered import Lateness, OrderedRunner
from trendloom.streaming.runner import StreamRunner
from trendloom.streaming.standings import Leaderboard

STREAMS = [
    bronze_ingest_stream,
    *(job for job in all_jobs().values() if ".streaming." in job.__module__),
]
ORDERED_STREAMS = [
    job for job in STREAMS if "last_run" in inspect.signature(job).parameters
]


def append_until_stopped(runner, rows, *where, append=StreamRunner.append_to_table):
    """Append to a file sink, failing tasks on about one in five rows after the preceding rows have been written."""
    return append(
        runner, rows.filter(F.assert_true(F.rand(1) > 0.2, "Stopped").isNull()), *where
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_reference_after_recovery(
    spark, awkward_tables, awkward_dir, warehouse, tmp_path, monkeypatch, job
):
    first, second, third = split_by_arrival_time(
        awkward_tables, [MID_MONTH, TEN_DAY_CUTOFFS[1] + timedelta(seconds=1)]
    )
    job(spark, land(tmp_path, first), warehouse=warehouse)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure(patch, BatchTable, "write", after=True)
        patch.setattr(StreamRunner, "append_to_table", append_until_stopped)
        job(spark, land(tmp_path, second, part=1), warehouse=warehouse)

    last_run_kwargs = (
        {"last_run": True} if "last_run" in inspect.signature(job).parameters else {}
    )
    result = job(
        spark,
        land(tmp_path, third, part=2),
        warehouse=reopen_warehouse(warehouse),
        **last_run_kwargs,
    )
    assert_same_table(result.toArrow(), run_reference_sql(job, awkward_dir))


@pytest.mark.parametrize(
    "name",
    ["stream_niche_activity", "stream_latest_metrics", "stream_live_leaderboard"],
)
def test_out_of_order_backlog_is_processed_in_bounded_batches(
    spark, awkward_tables, warehouse, tmp_path, name
):
    for part in range(3):
        data_dir = land(
            tmp_path,
            {table: rows[part::3] for table, rows in awkward_tables.items()},
            part,
        )
    job = all_jobs()[name]
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: 1}):
        result = job(spark, data_dir, warehouse=warehouse)
    assert_same_table(result.toArrow(), run_reference_sql(job, data_dir))
    assert len(list(tmp_path.glob("warehouse/checkpoints/*/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    "job", [*STREAMS, validate_and_quarantine], ids=lambda job: job.__name__
)
def test_missing_data_dir_raises_before_any_write(spark, warehouse, tmp_path, job):
    last_run_kwargs = (
        {"last_run": True} if "last_run" in inspect.signature(job).parameters else {}
    )
    with pytest.raises(MissingInputError):
        job(spark, str(tmp_path / "mistyped"), warehouse=warehouse, **last_run_kwargs)
    assert not any(tmp_path.glob("warehouse/*"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_niche_activity",
        "stream_latest_metrics",
        "stream_live_leaderboard",
        "stream_quality_monitor",
    ],
)
def test_stream_starts_with_empty_input_directories(spark, tmp_path, name):
    for table in ("video_snapshots", "topic_messages"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert all_jobs()[name](spark, str(tmp_path)).isEmpty()


def test_restart_without_new_input_returns_stored_result(spark, awkward_dir, warehouse):
    windows.stream_quality_monitor(spark, awkward_dir, warehouse=warehouse)
    result = windows.stream_quality_monitor(
        spark, awkward_dir, warehouse=reopen_warehouse(warehouse)
    )
    assert_same_table(
        result.toArrow(), run_reference_sql(windows.stream_quality_monitor, awkward_dir)
    )


def snapshot(snapshot_id: int, video_id: str, hour: int) -> dict:
    counts = {"views": 1, "likes": 1}
    return {
        "snapshot_id": snapshot_id,
        "video_id": video_id,
        **counts,
        "received_at": utc(2024, 1, 1, hour),
    }


def make_stream_inputs(*hours: int) -> dict:
    """Build inputs for all ordered streams. Each hour has one poll and three new videos that cross a view milestone."""
    snapshots = [
        make_snapshot(
            100 * hour + 10 * video + step,
            f"{hour}-{video}",
            hour,
            title="guitar",
            views=views,
        )
        for hour in hours
        for video in range(3)
        for step, views in enumerate([1, 20_000])
    ]
    searches = [
        {
            "poll_id": hour,
            "run_id": 1,
            "polled_at": utc(2024, 1, 1, hour),
            "hits": [None],
        }
        for hour in hours
    ]
    stats_responses = [
        {"poll_id": hour, "fetched_at": utc(2024, 1, 1, hour)} for hour in hours
    ]
    return {
        "video_snapshots": snapshots,
        "search_responses": searches,
        "stats_responses": stats_responses,
    }


@pytest.mark.parametrize("job", ORDERED_STREAMS, ids=lambda job: job.__name__)
def test_closed_stream_rejects_new_rows(spark, warehouse, tmp_path, job):
    assert not job(
        spark, land(tmp_path, make_stream_inputs(1)), warehouse=warehouse, last_run=True
    ).isEmpty()
    with pytest.raises(StreamingQueryException, match="was closed"):
        job(
            spark,
            land(tmp_path, make_stream_inputs(5), 1),
            warehouse=warehouse,
            lateness=Lateness(skip=True),
        )


@pytest.mark.parametrize(
    "job", [arrivals.stream_visibility_sessions, arrivals.stream_new_video_discovery]
)
def test_row_behind_watermark_fails_batch_until_skip_is_enabled(
    spark, warehouse, tmp_path, caplog, job
):
    job(spark, land(tmp_path, make_stream_inputs(5)), warehouse=warehouse)
    with pytest.raises(
        StreamingQueryException, match="late row has landed for 2024-01-01 04:00:00"
    ):
        job(spark, land(tmp_path, make_stream_inputs(4, 6), 1), warehouse=warehouse)
    result = job(
        spark,
        str(tmp_path),
        warehouse=warehouse,
        lateness=Lateness(skip=True),
        last_run=True,
    )
    assert to_multiset(result.select(F.substring("video_id", 1, 1))) == {
        ("5",): 3,
        ("6",): 3,
    }
    assert "skipped 6 late rows" in caplog.text


@pytest.mark.parametrize(
    "job", [arrivals.stream_visibility_sessions, arrivals.stream_new_video_discovery]
)
def test_rows_within_allowed_lateness_are_accepted(spark, warehouse, tmp_path, job):
    job(
        spark,
        land(tmp_path, make_stream_inputs(5)),
        warehouse=warehouse,
        lateness=Lateness(90),
    )
    result = job(
        spark,
        land(tmp_path, make_stream_inputs(4), 1),
        warehouse=warehouse,
        lateness=Lateness(90),
        last_run=True,
    )
    assert to_multiset(result.select(F.substring("video_id", 1, 1))) == {
        ("4",): 3,
        ("5",): 3,
    }


def test_niche_activity_shuffles_only_history_matching_batch_keys(spark):
    facts = spark.range(5000).selectExpr(
        "timestamp_seconds(600 * id) AS window_start",
        "'n' AS niche",
        "id AS snapshot_id",
        "string(NULL) AS video_id",
    )
    facts = facts.withColumn("day", F.expr("snapshot_id DIV 144"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        unprocessed = windows.filter_unprocessed_facts(
            facts.filter("snapshot_id IN (0, 4998, 4999)"),
            facts.filter("snapshot_id < 4999"),
        )
        assert [row.snapshot_id for row in unprocessed.collect()] == [4999]
        assert count_shuffled_rows(unprocessed) == 3 + 2


def test_keyword_is_not_shuffled_once_per_window(spark):
    titles = spark.range(-2, 30, 1, 2).selectExpr(
        "id AS step", "'v' AS video_id", "'guitar' AS title"
    )
    counts = windows._count_videos_per_keyword(
        titles, spark.sql("SELECT 'the' AS word")
    )
    assert [row.videos for row in counts.collect()] == [1] * 32
    assert count_shuffled_rows(counts) < 16


def test_keyword_windows_count_distinct_videos_despite_title_changes_and_duplicates(
    spark, tmp_path
):
    with_keywords = [
        ("a", "Guitar solo"),
        ("a", "GUITAR guitar"),
        ("b", "guitar solo"),
        ("", "guitar"),
        (None, "guitar solo"),
    ]
    without_keywords = [("c", None), ("d", ""), ("e", "1 ? x")]
    rows = [
        snapshot(i, video_id, 1) | {"title": title}
        for i, (video_id, title) in enumerate(with_keywords + without_keywords)
    ]
    counts = windows.stream_keyword_windows(
        spark, land(tmp_path, {"video_snapshots": rows * 2})
    )
    assert to_multiset(counts.select("keyword", "videos")) == {("guitar", 3): 4}


def test_title_just_before_epoch_counts_in_windows_ending_after_epoch(spark, tmp_path):
    timestamps = [utc(1969, 12, 1), utc(1969, 12, 31, 23, 59, 59)]
    events = enumerate(product("abc", timestamps))
    rows = [
        snapshot(i, video_id, 0) | {"title": "guitar", "received_at": ts}
        for i, (video_id, ts) in events
    ]
    counts = windows.stream_keyword_windows(
        spark, land(tmp_path, {"video_snapshots": rows})
    )
    assert to_multiset(
        counts.select(F.unix_seconds("window_start") / 3600, "videos")
    ) == {(-18, 3): 1, (-12, 3): 1, (-6, 3): 1}


def test_title_updates_state_once_for_four_overlapping_windows(
    spark, warehouse, tmp_path
):
    snapshots = stream_table(
        spark, land(tmp_path, make_stream_inputs(1)), "video_snapshots", in_order=True
    )
    query = windows.track_keyword_counts(
        snapshots, spark.sql("SELECT 'the' AS word"), OrderedRunner(warehouse)
    )
    assert (
        sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 3
    )


def test_keyword_window_is_emitted_on_close_even_if_last_hours_are_empty(
    spark, warehouse, tmp_path
):
    start_hour = (F.unix_seconds("window_start") - utc(2024, 1, 1).timestamp()) / 3600
    expected = []
    for part, (hour, closed_windows) in enumerate(
        [(1, []), (18, [(-18, 3), (-12, 3)]), (19, []), (20, [(-6, 3)])]
    ):
        data_dir = land(tmp_path, make_stream_inputs(hour), part)
        counts = windows.stream_keyword_windows(
            spark, data_dir, warehouse=warehouse, lateness=Lateness(120)
        )
        expected += closed_windows
        assert sorted(counts.select(start_hour, "videos").collect()) == expected


def test_downsampling_reads_source_once_and_leaks_no_persisted_rdds(
    spark, warehouse, tmp_path
):
    snapshots = stream_table(
        spark,
        land(tmp_path, make_stream_inputs(1, 5)),
        "video_snapshots",
        in_order=True,
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    query = arrivals.downsample_snapshots(snapshots, OrderedRunner(warehouse))
    assert sum(progress.numInputRows for progress in query.recentProgress) == 12
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_downsampling_drops_duplicates_and_invalid_rows_but_keeps_null_titles(
    spark, tmp_path
):
    invalid = [
        snapshot(1, None, 0),
        snapshot(2, "a", 0) | {"views": None},
        snapshot(3, "a", 0) | {"likes": -1},
    ]
    valid = [
        snapshot(5, "a", 0),
        snapshot(4, "a", 0),
        snapshot(6, "a", 1),
        snapshot(7, "a", 2),
        snapshot(8, "", 2),
    ]
    result = arrivals.silver_arrival_dedup_stream(
        spark, land(tmp_path, {"video_snapshots": (invalid + valid) * 2})
    )
    assert to_multiset(result.select("snapshot_id", "title")) == {
        (4, None): 1,
        (7, None): 1,
        (8, None): 1,
    }


def test_downsampling_evicts_video_state_after_one_hour(spark, warehouse, tmp_path):
    for part, row in enumerate(
        [snapshot(1, "early", 0), snapshot(2, "later", 2), snapshot(3, "held over", 3)]
    ):
        data_dir = land(tmp_path, {"video_snapshots": [row]}, part)
        arrivals.silver_arrival_dedup_stream(spark, data_dir, warehouse=warehouse)
    state = warehouse.read(f"{arrivals.DOWNSAMPLED_TABLE}_recent").select(
        "batch_id", "video_id"
    )
    assert sorted(state.collect()) == [(1, "early"), (2, "later")]


def test_rows_with_same_timestamp_are_processed_together_even_if_last_run_is_empty(
    spark, warehouse, tmp_path
):
    for part, snapshot_id in enumerate([2, 1]):
        data_dir = land(
            tmp_path,
            {
                "video_snapshots": [
                    snapshot(snapshot_id, "new", 0) | {"views": snapshot_id}
                ]
            },
            part,
        )
        assert arrivals.stream_new_video_discovery(
            spark, data_dir, warehouse=warehouse
        ).isEmpty()
    discovered = arrivals.stream_new_video_discovery(
        spark, data_dir, warehouse=warehouse, last_run=True
    )
    assert discovered.select("video_id", "views").collect() == [("new", 1)]


def test_session_is_emitted_only_after_it_ends(spark, warehouse, tmp_path):
    data_dir = land(
        tmp_path, {"video_snapshots": [snapshot(1, "ended", 0), snapshot(2, "open", 9)]}
    )
    sessions = arrivals.stream_visibility_sessions(spark, data_dir, warehouse=warehouse)
    assert [row.video_id for row in sessions.collect()] == ["ended"]


def test_unmatched_search_is_emitted_after_both_streams_advance(
    spark, warehouse, tmp_path
):
    searches = [
        {
            "poll_id": hour,
            "run_id": 1,
            "polled_at": utc(2024, 1, 1, hour),
            "hits": [None],
        }
        for hour in (0, 5)
    ]
    stats_responses = [{"poll_id": 9, "fetched_at": utc(2024, 1, 1, 5)}]
    data_dir = land(
        tmp_path, {"search_responses": searches, "stats_responses": stats_responses}
    )
    pairs = pairing.stream_poll_pairing(spark, data_dir, warehouse=warehouse)
    assert pairs.select("poll_id", "answered").collect() == [(0, False)]


def test_quality_monitor_logs_hours_with_too_many_invalid_rows(spark, tmp_path, caplog):
    windows.stream_quality_monitor(
        spark, land(tmp_path, {"video_snapshots": [snapshot(1, "untitled", 0)]})
    )
    assert "1 hours have too many bad rows" in caplog.text


def test_leaderboard_promotes_videos_beyond_retained_depth_when_top_scores_drop(
    spark, warehouse
):
    leaderboard = Leaderboard(StreamRunner(warehouse), size=2, depth=3)
    schema = "niche string, video_id string, ingestion_time timestamp, views long, trend_score double"
    batches = [
        ({"a": 9, "b": 8, "c": 7, "d": 6, "e": 5}, "ab"),
        ({"a": 1}, "bc"),
        ({"b": 2, "f": 4}, "cd"),
        ({"g": 7}, "cg"),
    ]
    for batch_id, (scores, expected_ids) in enumerate(batches):
        updates = [
            ("niche", video_id, None, 1, float(score))
            for video_id, score in scores.items()
        ]
        leaderboard.refresh(spark.createDataFrame(updates, schema), batch_id)
        assert (
            "".join(
                row.video_id
                for row in leaderboard.board.read().orderBy("place").collect()
            )
            == expected_ids
        )
