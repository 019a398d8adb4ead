"""Row deduplication and time-based throttling."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records
from trendloom.functions.times import to_micros
from trendloom.operators.joins import lookup
from trendloom.operators.running import next_value, with_running_measures
from trendloom.settings import get_skew_threshold_rows
from trendloom.sources.scratch import materialize, stage

# A timestamp takes only eight bytes, so a task can hold this many in place of each full row.
_TIMES_PER_ROW = 40


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], prefer_greatest: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch of a task, without a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation and sends every row of a hot key to one task.
    Call this first to deduplicate on the map side.
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(prefer_greatest, "descending")])
                if prefer_greatest
                else batch
            )
            indexed = pa.table(
                {**{key: ordered[key] for key in keys}, "_row": np.arange(len(ordered))}
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield ordered.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def throttle_timestamps(
    df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Keep each key's first timestamp, then each one more than `gap` after the last retained timestamp.

    This is inherently sequential, so rows are counted per key first. Small keys are scanned in a single task,
    while hot keys are processed with distributed joins. Keys and timestamps must not be null.
    """
    gap_micros = to_micros(gap)
    skew_threshold = _TIMES_PER_ROW * get_skew_threshold_rows(df.sparkSession)
    timestamps = df.select(key, F.unix_micros(time_col).alias("_time"))
    hot_keys = stage(
        timestamps.groupBy(key)
        .count()
        .filter(F.col("count") > skew_threshold)
        .select(key)
    )
    if hot_keys.rows:
        non_skewed = _throttle_sequentially(
            lookup(timestamps, hot_keys, [key], "left_anti"), key, gap_micros
        )
        throttled = non_skewed.unionByName(
            _throttle_by_pointer_doubling(
                lookup(timestamps, hot_keys, [key], "left_semi"), key, gap_micros
            )
        )
    else:
        throttled = _throttle_sequentially(timestamps, key, gap_micros)
    return throttled.select(key, F.timestamp_micros("_time").alias(time_col))


def _throttle_sequentially(
    timestamps: DataFrame, key: str, gap_micros: int
) -> DataFrame:
    def append_if_past_gap(acc: Column, timestamp: Column) -> Column:
        within_gap = timestamp <= F.try_element_at(acc, F.lit(-1)) + gap_micros
        return F.when(within_gap, acc).otherwise(F.concat(acc, F.array(timestamp)))

    throttled = F.aggregate(
        F.sort_array(F.collect_list("_time")),
        F.array().cast("array<long>"),
        append_if_past_gap,
    )
    return (
        timestamps.groupBy(key)
        .agg(throttled.alias("_kept"))
        .select(key, F.explode_outer("_kept").alias("_time"))
    )


def _throttle_by_pointer_doubling(
    timestamps: DataFrame, key: str, gap_micros: int
) -> DataFrame:
    """Throttle by pointer doubling: each iteration doubles every pointer's jump length and the retained chain."""
    distinct = materialize(timestamps.distinct())
    throttled = stage(distinct.groupBy(key).agg(F.min("_time").alias("_time")))
    pointers = stage(_find_successors(distinct, key, gap_micros))
    while pointers.rows:
        previous_results = (throttled, pointers)
        successors = lookup(
            pointers.frame, throttled, [key, "_time"], "left_semi"
        ).select(key, "_target")
        throttled = stage(throttled.frame.union(successors))
        first_hop = pointers.frame.select(
            key, F.col("_time").alias("_start"), F.col("_target").alias("_time")
        )
        second_hop = lookup(first_hop, pointers, [key, "_time"])
        pointers = stage(
            second_hop.select(key, F.col("_start").alias("_time"), "_target")
        )
        for staged in previous_results:
            staged.discard()
    return throttled.frame


def _find_successors(timestamps: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Pair each timestamp with the first one more than `gap_micros` later as `_target`, omitting those with none."""
    markers = [
        {"_at": F.col("_time"), "_ends_gap": False},
        {"_at": F.col("_time") + gap_micros, "_ends_gap": True},
    ]
    next_time = next_value(F.when(~F.col("_ends_gap"), F.col("_at")))
    timeline = with_running_measures(
        timestamps.select(key, explode_records(markers)),
        [key],
        ["_at", "_ends_gap"],
        _target=next_time,
    )
    gap_ends = timeline.filter(F.col("_ends_gap") & F.isnotnull("_target"))
    return gap_ends.select(key, (F.col("_at") - gap_micros).alias("_time"), "_target")
