"""Running totals, lag/lead values and row numbers for ordered groups of any size.

Results match standard window functions, but large groups are split across tasks. Each slice of a group
is its own window partition, and one-row slice summaries supply the contribution of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName, as_column
from trendloom.operators.slices import SLICE_COLUMN, SlicedGroups, slice_groups

_GLOBAL_GROUP_KEY = "_whole_table"
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class RunningMeasure:
    """A window calculation that can be evaluated per slice and merged across a group.

    `over` applies the window function to a named column, `summarize` aggregates a slice's values given
    their sort keys, and `combine` merges the result within the slice with that of the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value_col: ColumnOrName) -> RunningMeasure:
    """Return a measure for the sum of all preceding rows, or 0 for the first row."""
    return RunningMeasure(
        as_column(value_col),
        over=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        summarize=lambda values, _: F.sum(values),
        combine=lambda in_slice, cross_slice: F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


def rows_before() -> RunningMeasure:
    """Return a measure for the number of preceding rows, i.e. the 0-based row number."""
    return sum_before(F.lit(1))


def group_sum(value_col: ColumnOrName) -> RunningMeasure:
    """Return a measure for the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningMeasure(
        as_column(value_col),
        over=lambda name, window: F.sum(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


def max_before(value_col: ColumnOrName) -> RunningMeasure:
    """Return a measure for the maximum of all preceding rows, or null for the first row."""
    return RunningMeasure(
        as_column(value_col),
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarize=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def previous_value(value_col: ColumnOrName) -> RunningMeasure:
    """Return a measure for the last non-null value before the current row."""
    return RunningMeasure(
        as_column(value_col),
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value_col: ColumnOrName) -> RunningMeasure:
    """Return a measure for the first non-null value after the current row."""
    return RunningMeasure(
        as_column(value_col),
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=lambda values, sort_key: F.min_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, computed in ascending `order_by` order per key, or globally if `keys` is empty.

    `order_by` must uniquely identify rows within a group. For descending order, sort by a negated column.
    """
    keyed = rows if keys else rows.withColumn(_GLOBAL_GROUP_KEY, F.lit(True))
    groups = slice_groups(keyed, keys or [_GLOBAL_GROUP_KEY], order_by)
    window = Window.partitionBy(*groups.slice_keys).orderBy(*order_by)
    with_aggregates = _with_cross_slice_aggregates(groups, measures)
    with_values = with_aggregates.withColumns(
        {f"_value_{name}": measure.value for name, measure in measures.items()}
    )
    measure_cols = [
        measure.combine(
            measure.over(f"_value_{name}", window), F.col(f"_others_{name}")
        ).alias(name)
        for name, measure in measures.items()
    ]
    return with_values.select(*rows.columns, *measure_cols)


def _with_cross_slice_aggregates(
    groups: SlicedGroups, measures: dict[str, RunningMeasure]
) -> DataFrame:
    """Add an `_others_<measure>` column per measure with the contribution of the group's other slices."""
    if not groups.cuts:
        return groups.rows.withColumns(
            {f"_others_{name}": F.lit(None) for name in measures}
        )
    sort_key = F.struct(*groups.order)
    agg_exprs = [
        measure.summarize(measure.value, sort_key).alias(name)
        for name, measure in measures.items()
    ]
    summaries = groups.large_groups().groupBy(*groups.slice_keys).agg(*agg_exprs)
    window = Window.partitionBy(*groups.keys).orderBy(SLICE_COLUMN)
    cross_slice_cols = [
        measure.over(name, window).alias(f"_others_{name}")
        for name, measure in measures.items()
    ]
    return groups.with_slice_facts(
        summaries.select(*groups.slice_keys, *cross_slice_cols)
    )


def with_trailing_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add an array column with the values of up to `count` immediately preceding rows.

    Rows are numbered and partitioned into blocks. The last `count` rows of each block are replicated to the next.
    """
    block_size = max(_BLOCK_ROWS, count)
    numbered = with_running_measures(rows, keys, order_by, _position=rows_before())
    primary_block = F.expr(f"_position div {block_size}")
    last_block = F.expr(f"(_position + {count}) div {block_size}")
    blocks = numbered.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_block))
    )
    window = (
        Window.partitionBy(*keys, "_block").orderBy("_position").rowsBetween(-count, -1)
    )
    trailing = blocks.withColumn(output_col, F.collect_list(value_col).over(window))
    return trailing.filter(F.col("_block") == primary_block).select(
        *rows.columns, output_col
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_time: str,
    right_time: str,
    left_id: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Unmatched rows get nulls. Both sides are unioned and forward-filled in time order, which avoids a range
    join. `right` must have one row per key and timestamp, and `left_id` must uniquely identify left rows.
    """
    right_cols = [name for name in right.columns if name != join_key]
    right_events = right.select(
        join_key,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_is_left"),
        F.struct(*right_cols).alias("_fact"),
    )
    left_events = left.withColumns({"_time": F.col(left_time), "_is_left": F.lit(True)})
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    filled = with_running_measures(
        timeline,
        [join_key],
        ["_time", "_is_left", *left_id],
        _match=previous_value("_fact"),
    )
    return filled.filter("_is_left").select(*left.columns, "_match.*")
