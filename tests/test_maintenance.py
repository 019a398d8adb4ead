"""Test that merges, deletions, backfills and compaction are idempotent and safe to interrupt."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    run_duckdb_query,
    assert_same_table,
    to_multiset,
    run_reference_sql,
)
from tests.conftest import reopen_warehouse
from tests.faults import Stopped, inject_failure
from tests.samples import land, make_snapshot, stored, utc
from trendloom.maintenance import dead_letters, incremental, partitions, upserts
from trendloom.plans.validation import validate_and_quarantine
from trendloom.settings import AS_OF, TEN_DAY_CUTOFFS
from trendloom.sources.feeds import split_into_loads
from trendloom.sources.inputs import (
    read_responses,
    read_snapshots,
    read_stop_words,
    read_table,
)
from trendloom.sources.tables import MergeTable, PartitionedTable, ReplaceTable


@pytest.fixture
def snapshots(spark, awkward_dir):
    return read_snapshots(spark, awkward_dir)


def make_duplicated_batches(snapshots) -> list:
    """Split the snapshots into two batches and return each twice, out of order."""
    early, late = split_into_loads(snapshots, TEN_DAY_CUTOFFS[1:])
    return [late, early, early, late]


def test_incremental_title_history_matches_full_rebuild(
    snapshots, awkward_dir, warehouse
):
    titles = incremental.TitleHistory(warehouse)
    for batch in make_duplicated_batches(snapshots):
        titles.apply(batch)
    assert_same_table(
        titles.history.read().toArrow(),
        run_reference_sql(incremental.title_history_merge, awkward_dir),
    )


def test_incremental_keyword_totals_match_full_rebuild(
    spark, snapshots, awkward_dir, warehouse
):
    totals = incremental.KeywordTotals(warehouse, read_stop_words(spark, awkward_dir))
    for batch in make_duplicated_batches(snapshots):
        totals.apply(batch)
    assert_same_table(
        totals.read().toArrow(),
        run_reference_sql(incremental.keyword_totals_incremental, awkward_dir),
    )


def test_snapshot_merge_is_idempotent(spark, snapshots, awkward_dir, warehouse):
    merged = to_multiset(
        upserts.latest_metrics_upsert(spark, awkward_dir, warehouse=warehouse)
    )
    current = upserts.CurrentVideos(warehouse)
    current.merge(snapshots)
    assert to_multiset(current.table.read()) == merged


def test_upsert_merges_successive_batches(spark, warehouse, tmp_path):
    silver = [
        stored("known", views=5),
        stored("fresh", views=900, ingestion_time=utc(2024, 1, 2)),
    ]
    first_batch = [
        make_snapshot(1, "known", 1, views=100),
        make_snapshot(2, "added", 1, views=7),
    ]
    second_batch = [
        make_snapshot(3, "later", 2, views=8),
        make_snapshot(4, "fresh", 2, views=100),
    ]
    for name, snapshots in (
        ("first", first_batch),
        ("second", second_batch),
        ("empty", []),
    ):
        data_dir = land(
            tmp_path / name, {"stored_videos": silver, "video_snapshots": snapshots}
        )
        merged = upserts.latest_metrics_upsert(
            spark, data_dir, warehouse=reopen_warehouse(warehouse)
        )
    assert sorted(merged.select("video_id", "views", "merge_action").collect()) == [
        ("added", 7, "inserted"),
        ("fresh", 900, "unchanged"),
        ("known", 100, "updated"),
        ("later", 8, "inserted"),
    ]


def test_keyword_totals_resume_after_completed_or_interrupted_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_batch(name: str, *snapshots: dict):
        data_dir = land(tmp_path / name, {"video_snapshots": list(snapshots)})
        return incremental.keyword_totals_incremental(
            spark, data_dir, warehouse=reopen_warehouse(warehouse), cuts=()
        )

    run_batch(
        "first",
        make_snapshot(1, "a", 1, title="guitar", views=10),
        make_snapshot(2, "b", 1, title="pasta", views=1),
    )
    updated_snapshot = make_snapshot(3, "b", 2, title="guitar rocket", views=30)
    inject_failure(monkeypatch, MergeTable, "merge", after=True)
    with pytest.raises(Stopped):
        run_batch("stopped", updated_snapshot)
    assert sorted(run_batch("second", updated_snapshot).collect()) == [
        ("guitar", 2, 40, 20.0),
        ("rocket", 1, 30, 30.0),
    ]


def test_title_history_resumes_from_previous_batch_and_writes_only_changes(
    spark, warehouse, tmp_path
):
    first_batch = [
        make_snapshot(1, "a", 1, title="old"),
        make_snapshot(2, "idle", 1, title="same"),
    ]
    first_batch += [
        make_snapshot(3, "b", 1, title="kept"),
        make_snapshot(4, "b", 2, title="overruled"),
    ]
    second_batch = [
        make_snapshot(5, "a", 3, title="new"),
        make_snapshot(6, "b", 2, title="kept"),
    ]
    for name, snapshots in (("first", first_batch), ("second", second_batch)):
        data_dir = land(tmp_path / name, {"video_snapshots": snapshots})
        history = incremental.title_history_merge(
            spark, data_dir, warehouse=warehouse, cuts=()
        )
    assert sorted(
        history.select("video_id", "version_no", "title", "is_current").collect()
    ) == [
        ("a", 1, "old", False),
        ("a", 2, "new", True),
        ("b", 1, "kept", True),
        ("idle", 1, "same", True),
    ]
    changes_df = warehouse.read(f"{incremental.HISTORY_TABLE}_changes").filter(
        "batch_id = 1"
    )
    assert sorted(changes_df.select("video_id", "version_no").collect()) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]


def test_repeated_purge_writes_no_new_files(spark, awkward_dir, warehouse, tmp_path):
    purge_log = to_multiset(
        upserts.purge_unavailable_videos(spark, awkward_dir, warehouse=warehouse)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        to_multiset(
            upserts.purge_unavailable_videos(
                spark, awkward_dir, warehouse=reopen_warehouse(warehouse)
            )
        )
        == purge_log
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_validation_reads_current_contents_of_input_directory(
    spark, warehouse, tmp_path
):
    for folder, video_id in [
        ("first", "a"),
        ("second", "b"),
        ("second", "written over"),
    ]:
        data_dir = land(tmp_path / folder, {"stored_videos": [stored(video_id)]})
        validated_df = validate_and_quarantine(spark, data_dir, warehouse=warehouse)
        assert validated_df.select("video_id", "destination").collect() == [
            (video_id, "valid")
        ]


def test_interrupted_purge_completes_on_retry(
    spark, awkward_dir, warehouse, monkeypatch
):
    stored_df = read_table(spark, awkward_dir, "stored_videos")
    videos_table = ReplaceTable(warehouse, "videos")
    videos_table.replace(stored_df)
    unavailable = upserts.unavailable_videos(*read_responses(spark, awkward_dir))
    inject_failure(monkeypatch, ReplaceTable, "replace")
    with pytest.raises(Stopped):
        upserts.purge_unavailable(videos_table, unavailable)
    for _ in range(2):
        purge_log = upserts.purge_unavailable(videos_table, unavailable)
        assert_same_table(
            purge_log.toArrow(),
            run_reference_sql(upserts.purge_unavailable_videos, awkward_dir),
        )
        assert to_multiset(videos_table.read()) == to_multiset(
            stored_df.join(purge_log, "video_id", "left_anti")
        )


def test_store_dead_letters_is_idempotent_and_preserves_raw_bytes(
    spark, awkward_dir, warehouse
):
    messages = read_table(spark, awkward_dir, "topic_messages")
    first_run_rows = to_multiset(dead_letters.store_dead_letters(messages, warehouse))
    stored_df = dead_letters.store_dead_letters(messages, warehouse)
    source_columns = ["partition_no", "msg_offset", "msg_key", "msg_value"]
    assert to_multiset(stored_df) == first_run_rows
    assert to_multiset(stored_df.select(*source_columns)) <= to_multiset(
        messages.select(*source_columns)
    )


def test_backfill_does_not_rewrite_other_partitions(spark, recorded_dir, warehouse):
    snapshots = read_snapshots(spark, recorded_dir)
    daily_readings = partitions.DailyReadings(warehouse)

    def get_file_paths(condition: str) -> set:
        return set(
            to_multiset(
                daily_readings.table.read()
                .filter(condition)
                .select("_metadata.file_path")
            )
        )

    daily_readings.load(snapshots)
    initial_rows = to_multiset(daily_readings.table.read().drop("backfilled"))
    initial_files = get_file_paths("true")
    for _ in range(2):
        daily_readings.backfill(snapshots, since=AS_OF - timedelta(days=3))
        assert (
            to_multiset(daily_readings.table.read().drop("backfilled")) == initial_rows
        )
        assert set() < get_file_paths("NOT backfilled") < initial_files
        assert not get_file_paths("backfilled") & initial_files


def test_compaction_writes_one_file_per_small_partition(spark, data_dir):
    partition_stats = partitions.compact_bronze_folder(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        """SELECT received_at::DATE, count(*), count(DISTINCT snapshot_id), count(DISTINCT video_id),
            min(received_at), max(received_at), 1 FROM snapshots GROUP BY ALL""",
    )
    assert to_multiset(partition_stats.drop("files_before")) == to_multiset(expected)
    assert not partition_stats.filter("files_before > 1").isEmpty()


def test_compaction_respects_target_file_size(snapshots, warehouse):
    table = partitions.append_daily_snapshots(snapshots, warehouse, writers=8)
    largest_partition = partitions.file_inventory(table).orderBy("bytes").tail(1)[0]
    partitions.compact(table, target_file_bytes=largest_partition.bytes // 3 + 1)
    file_counts = dict(
        partitions.file_inventory(table).select("received_date", "files").collect()
    )
    assert (largest_partition.files, file_counts[largest_partition.received_date]) == (
        8,
        3,
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    snapshots, warehouse, monkeypatch
):
    table = partitions.append_daily_snapshots(snapshots, warehouse)
    inject_failure(monkeypatch, PartitionedTable, "move_partition", after=True)
    with pytest.raises(Stopped):
        partitions.compact(table)
    assert to_multiset(table.read().drop("received_date")) == to_multiset(snapshots)
    partitions.compact(table)
    assert to_multiset(table.read().drop("received_date")) == to_multiset(snapshots)
    assert partitions.file_inventory(table).filter("files > 1").isEmpty()


def test_compacted_partitions_accept_writes_and_are_discovered_without_catalog(
    spark, warehouse
):
    def reopen_table() -> PartitionedTable:
        return PartitionedTable(
            reopen_warehouse(warehouse), "numbers", "id long, part string", "part"
        )

    def make_rows(start: int, end: int, partition_value: str):
        return spark.range(start, end).withColumn("part", F.lit(partition_value))

    reopen_table().append(
        make_rows(0, 4, "a: b").union(make_rows(4, 8, "c")).union(make_rows(8, 9, "d"))
    )
    partitions.compact(reopen_table())
    reopen_table().append(make_rows(10, 12, "a: b"))
    reopen_table().replace_partitions(make_rows(20, 21, "c"))
    partitions.compact(reopen_table())
    result_df = reopen_table().read()
    assert sorted(row.id for row in result_df.collect()) == [0, 1, 2, 3, 8, 10, 11, 20]
    assert len(result_df.inputFiles()) == len(warehouse.superseded()) == 3


def test_compaction_aborts_when_output_is_missing_rows(
    snapshots, warehouse, monkeypatch
):
    table = partitions.append_daily_snapshots(snapshots, warehouse)
    monkeypatch.setattr(partitions, "_one_task_per_file", lambda df, *_: df.distinct())
    with pytest.raises(partitions.CompactionError):
        partitions.compact(table)
    assert to_multiset(table.read().drop("received_date")) == to_multiset(snapshots)
