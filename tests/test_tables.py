"""Tests for tables and scratch storage, covering retries, failed writes and catalog recovery."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import to_multiset
from tests.conftest import reopen_warehouse
from trendloom.sources import scratch
from trendloom.sources.tables import (
    AppendTable,
    BatchTable,
    BatchStateTable,
    MergeTable,
    ReplaceTable,
    TableKindError,
)
from trendloom.sources.warehouse import Warehouse


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_missing_deduplicates_by_key(spark, warehouse):
    table = AppendTable(warehouse, "log", "id long, note string")
    table.append_missing(
        spark.createDataFrame([(1, None), (1, None), (None, "a")], table.schema),
        ["id", "note"],
    )
    table.append_missing(
        spark.createDataFrame([(1, None), (None, "a"), (2, "b")], table.schema),
        ["id", "note"],
    )
    assert to_multiset(table.read()) == {(1, None): 1, (None, "a"): 1, (2, "b"): 1}


def test_replace_supports_self_overwrite_and_schema_changes(spark, warehouse):
    table = ReplaceTable(warehouse, "numbers")
    table.replace(spark.range(4))
    assert ids(table.replace(table.read().filter("id > 1"))) == [2, 3]
    assert to_multiset(
        table.replace(table.read().withColumn("twice", 2 * F.col("id")))
    ) == {(2, 4): 1, (3, 6): 1}
    assert to_multiset(
        ReplaceTable(reopen_warehouse(warehouse), "numbers").read()
    ) == to_multiset(table.read())


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    table = ReplaceTable(warehouse, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert (
        ids(table.read())
        == ids(ReplaceTable(reopen_warehouse(warehouse), "numbers").read())
        == [0, 1]
    )


def test_replayed_batch_overwrites_its_partition(spark, warehouse):
    table = BatchTable(warehouse, "batches", "id long")
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 7)),
    ]:
        table.write(batch_df, batch_id)
    assert (
        ids(table.read())
        == ids(BatchTable(reopen_warehouse(warehouse), "batches", "id long").read())
        == [0, 1, 5, 6]
    )
    assert ids(table.before(1)) == [0, 1]


def test_replayed_empty_batch_clears_its_partition(spark, warehouse):
    table = BatchTable(warehouse, "batches", "id long")
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(0)),
        (2, spark.range(0)),
    ]:
        table.write(batch_df, batch_id)
    assert (
        ids(table.read())
        == ids(BatchTable(reopen_warehouse(warehouse), "batches", "id long").read())
        == [0, 1]
    )
    assert table.next_id() == 3


def test_replace_skips_write_when_source_is_unchanged(spark, warehouse):
    table = ReplaceTable(warehouse, "numbers")
    assert [
        ids(table.replace(spark.range(n), source))
        for n, source in [(1, "a"), (2, "a"), (3, ""), (1, "a")]
    ] == [
        [0],
        [0],
        [0, 1, 2],
        [0],
    ]
    assert len(table.versions()) == 3


def test_merge_is_idempotent_across_compactions_and_replays(spark, warehouse):
    schema = "key string, note string, total long"
    batches = [
        [("a", "first", 1), ("b", "gone", 2)],
        [("a", None, 2)],
        [("b", "gone", -2), (None, "odd", 1)],
        [],
        [],
    ]
    for batch_id, changes in enumerate([*batches, [("c", "late", 5)]]):
        table = MergeTable(
            reopen_warehouse(warehouse),
            "totals",
            schema,
            ["key"],
            {"total": "sum"},
            "total > 0",
            fold_every=2,
        )
        for _ in range(2):
            table.merge(spark.createDataFrame(changes, schema), batch_id)
    assert to_multiset(table.read()) == {
        ("a", None, 3): 1,
        (None, "odd", 1): 1,
        ("c", "late", 5): 1,
    }
    assert to_multiset(table.before(2)) == {("a", None, 3): 1, ("b", "gone", 2): 1}


def test_compaction_empties_table_when_no_keys_remain(spark, warehouse):
    schema = "key string, total long"
    table = MergeTable(
        warehouse,
        "totals",
        schema,
        ["key"],
        {"total": "sum"},
        "total > 0",
        fold_every=1,
    )
    for batch_id, delta in enumerate([1, -1]):
        table.merge(spark.createDataFrame([("a", delta)], schema), batch_id)
    assert table.read().isEmpty()


def test_superseded_excludes_directories_needed_for_replay(spark, warehouse):
    replace_table = ReplaceTable(warehouse, "replaced")
    state_table = BatchStateTable(warehouse, "carried", "id long")
    merge_table = MergeTable(
        warehouse, "merged", "id long, note string", ["id"], fold_every=2
    )
    for batch_id in range(5):
        merge_table.merge(
            spark.createDataFrame([(batch_id, "")], "id long, note string"), batch_id
        )
    for batch_id in range(3):
        state_table.write(replace_table.replace(spark.range(1)), batch_id)
    partitions = [
        "carried/batch_id=0",
        "merged_changes/batch_id=0",
        "merged_changes/batch_id=1",
    ]
    assert warehouse.superseded() == [
        *map(warehouse.table_path, partitions),
        *replace_table.versions()[:2],
    ]


def test_rejects_name_used_by_another_table_kind(warehouse):
    BatchTable(warehouse, "videos", "id long")
    with pytest.raises(TableKindError):
        ReplaceTable(warehouse, "videos")


def test_rejects_sql_injection_in_identifiers(spark, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        Warehouse(spark, str(tmp_path), "videos; SELECT 1")


def test_scratch_scope_cleans_up_only_its_own_data(spark, awkward_dir):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        warehouse = Warehouse.scratch(spark)
        warehouse.attach_input(awkward_dir, "stop_words", "attached")
        assert urlparse(warehouse.root).path.startswith(
            urlparse(scratch.get_scratch_root(spark)).path
        )
    assert not Path(urlparse(warehouse.root).path).exists()
    assert not spark.catalog.databaseExists(warehouse.database)
    assert any(Path(awkward_dir, "stop_words.parquet").iterdir())
    assert ids(outer_df) == [0, 1, 2]


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    def files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    def compute():
        intermediates.append(scratch.materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    intermediates = []
    with scratch.scratch_scope():
        result = scratch.materialize_with_cleanup(compute)
        assert ids(result) == [1, 2] and not files_exist(intermediates[0])
    assert not files_exist(result)
