"""Tests for ordered-group operators against brute-force results, with and without hot-key splitting."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import to_multiset
from trendloom.operators import running
from trendloom.operators.quantiles import medians, with_rank_counts
from trendloom.operators.ranking import first_per_key, top_per_group
from trendloom.operators.slices import SLICE_COLUMN, slice_groups
from trendloom.operators.thinning import throttle_timestamps, deduplicate_within_batches
from trendloom.session import session_settings
from trendloom.settings import SKEW_THRESHOLD_ROWS_KEY

_rng = random.Random(2)
ROWS = [
    (
        _rng.choice(["hot", "hot", None, str(_rng.randrange(40))]),
        time,
        _rng.choice([None, 7, _rng.randrange(99)]),
    )
    for time in _rng.sample(range(-500, 5000), 900)
]


@pytest.fixture(params=["whole", "split"])
def rows(spark, request):
    if request.param == "split":
        request.getfixturevalue("as_if_large")
    return spark.createDataFrame(ROWS, "key string, time long, value long")


def test_running_measures_match_window_functions(rows):
    window = Window.partitionBy("key").orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "position": (running.rows_before(), F.row_number().over(window) - 1),
        "so_far": (
            running.sum_before("value"),
            F.zeroifnull(F.sum("value").over(preceding)),
        ),
        "total": (
            running.group_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "peak": (running.max_before("value"), F.max("value").over(preceding)),
        "before": (
            running.previous_value("value"),
            F.last("value", ignorenulls=True).over(preceding),
        ),
        "after": (
            running.next_value("value"),
            F.first("value", ignorenulls=True).over(following),
        ),
    }
    result = running.with_running_measures(
        rows,
        ["key"],
        ["time"],
        **{name: measure for name, (measure, _) in cases.items()},
    )
    assert to_multiset(result) == to_multiset(
        rows.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        )
    )


def test_row_positions_are_global_without_partition_keys(rows):
    numbered = running.with_running_measures(
        rows, [], ["time"], position=running.rows_before()
    )
    assert sorted(numbered.select("position", "time").collect()) == list(
        enumerate(sorted(row[1] for row in ROWS))
    )


def test_trailing_values_span_block_boundaries(spark):
    df = spark.range(9000).withColumn("key", F.lit("hot"))
    trailing = running.with_trailing_values(
        df, ["key"], ["id"], "id", 3, "recent"
    ).select("id", "recent")
    assert sorted(trailing.collect()) == [
        (i, list(range(max(i - 3, 0), i))) for i in range(9000)
    ]


def test_as_of_join_matches_latest_row_at_or_before_probe_time(spark, rows):
    probes = [
        (probe_id, key, time + probe_id % 3 - 1)
        for probe_id, (key, time, _) in enumerate(ROWS)
        if key
    ]
    left = spark.createDataFrame(
        [*probes, (-1, "unknown", 0)], "probe long, key string, asked long"
    )
    joined = running.as_of_join(
        left, rows.drop("value"), "key", "asked", "time", ["probe"]
    )
    expected = {
        probe_id: max(
            (
                time
                for right_key, time, _ in ROWS
                if right_key == key and time <= probe_time
            ),
            default=None,
        )
        for probe_id, key, probe_time in probes
    }
    assert dict(joined.select("probe", "time").collect()) == expected | {-1: None}


def test_medians_are_exact(rows):
    values_by_key = defaultdict(list)
    for key, _, value in ROWS:
        if value is not None:
            values_by_key[key].append(value)
    expected = {
        (key, len(group), statistics.median(group)): 1
        for key, group in values_by_key.items()
    }
    value_counts = rows.groupBy("key", "value").count()
    assert (
        to_multiset(medians(rows, ["key"], "value", "median", count="rows")) == expected
    )
    assert (
        to_multiset(
            medians(
                value_counts, ["key"], "value", "median", count="rows", weight="count"
            )
        )
        == expected
    )


def test_rank_counts_are_equal_for_ties(rows):
    non_null_df = rows.dropna().select("key", "value", "time")
    window = Window.partitionBy("key")
    expected = non_null_df.select(
        "*", F.count("*").over(window.orderBy("value")), F.count("*").over(window)
    )
    assert to_multiset(with_rank_counts(non_null_df, ["key"], "value")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("gap", [7, 400, 9000])
def test_throttle_timestamps_matches_sequential_reference(rows, gap):
    expected, last_emitted = [], {}
    for key, time in sorted(row[:2] for row in ROWS if row[0]):
        if key not in last_emitted or time > last_emitted[key] + gap:
            last_emitted[key] = time
            expected.append((key, time))
    events = rows.filter(F.isnotnull("key")).withColumn(
        "time", F.timestamp_seconds("time")
    )
    throttled = throttle_timestamps(
        events.union(events), "key", "time", timedelta(seconds=gap)
    )
    assert sorted(throttled.select("key", F.unix_seconds("time")).collect()) == expected


def test_deduplicate_within_batches_keeps_latest_row_per_key(spark):
    df = spark.createDataFrame(ROWS, "key string, time long, value long").coalesce(1)
    assert to_multiset(deduplicate_within_batches(df, ["key"], "time")) == to_multiset(
        first_per_key(df, ["key"], [-F.col("time")])
    )


@pytest.mark.parametrize("partitions", [4, 2000])
def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(spark, partitions):
    """2,000 partitions yield thousands of slice boundaries, as on a cluster; the lookup must still plan quickly."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(60_000).select(key.alias("key"), F.pow("id", 9).alias("value"))
    with session_settings(
        spark, {SKEW_THRESHOLD_ROWS_KEY: 16, "spark.sql.shuffle.partitions": partitions}
    ):
        groups = slice_groups(df, ["key"], ["value"])
    slice_sizes = (
        groups.large_groups()
        .filter(F.isnotnull(SLICE_COLUMN))
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert {row.key for row in slice_sizes} == {-1}
    assert max(row["count"] for row in slice_sizes) < 60_000 / partitions


def test_top_per_group_rejects_limit_too_large_for_early_pruning(spark):
    with pytest.raises(ValueError, match="from 1 to"):
        top_per_group(spark.range(3), [], ["id"], 10**6)
