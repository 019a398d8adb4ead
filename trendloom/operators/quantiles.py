"""Exact order statistics and ranks for groups of any size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName, as_column
from trendloom.operators.joins import lookup
from trendloom.operators.running import group_sum, sum_before, with_running_measures
from trendloom.operators.slices import SLICE_COLUMN, SlicedGroups, slice_groups

Rank = Callable[[Column], Column]


def nearest_rank(percentile: int) -> Rank:
    """Return a function that computes a percentile's rank among n values: ceil(percentile * n / 100)."""
    return lambda count: F.ceil(count * percentile / 100)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    ranks: Mapping[str, Rank],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's `count` of non-null values and the values at the given ranks, in ascending order.

    Each rank function maps the group's value count to a 1-based position. Spark's `percentile` holds all
    values of a group in one task. This instead counts the slices of a large group, then shuffles and sorts
    only those that contain a requested rank. Equal values are aggregated into one row before the shuffle.
    For pre-aggregated input, `weight` names the frequency column.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values = df.select(
        *keys, as_column(value_col).alias("_value"), frequency.alias("_ties")
    ).filter(F.isnotnull("_value"))
    groups = slice_groups(values, keys, ["_value"])
    candidates = _slices_containing_ranks(groups, ranks.values())
    value_counts = candidates.groupBy(
        *groups.slice_keys, "_skipped", "_total", "_value"
    ).agg(F.sum("_ties").alias("_ties"))

    slice_window = Window.partitionBy(*groups.slice_keys)
    ranked = value_counts.withColumns(
        {
            "_last": F.zeroifnull("_skipped")
            + F.sum("_ties").over(slice_window.orderBy("_value")),
            "_count": F.coalesce("_total", F.sum("_ties").over(slice_window)),
        }
    )
    min_rank = F.col("_last") - F.col("_ties") + 1
    max_rank = F.col("_last")
    agg_exprs = [
        F.max(
            F.when(rank(F.col("_count")).between(min_rank, max_rank), F.col("_value"))
        ).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("_count").alias("count"), *agg_exprs)


def _slices_containing_ranks(groups: SlicedGroups, ranks: Iterable[Rank]) -> DataFrame:
    """Keep unsliced groups and slices containing a requested rank, adding each slice's row offset and group size."""
    if not groups.cuts:
        return groups.rows.withColumns(
            dict.fromkeys(("_skipped", "_total"), F.lit(None).cast("long"))
        )
    window = Window.partitionBy(*groups.keys)
    slice_sizes = (
        groups.large_groups()
        .groupBy(*groups.slice_keys)
        .agg(F.sum("_ties").alias("_size"))
    )
    slice_offsets = slice_sizes.withColumns(
        {
            "_skipped": F.sum("_size").over(window.orderBy(SLICE_COLUMN))
            - F.col("_size"),
            "_total": F.sum("_size").over(window),
        }
    )
    contains_rank = [
        (rank(F.col("_total")) - F.col("_skipped")).between(1, F.col("_size"))
        for rank in ranks
    ]
    return groups.with_slice_facts(slice_offsets).filter(
        reduce(or_, contains_rank, F.isnull("_total"))
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    count: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact median of each group that has at least one non-null value.

    If `count` is given, also return the number of non-null values in a column with that name.
    """
    middle_ranks = {
        "_low": nearest_rank(50),
        "_high": lambda size: F.floor(size / 2) + 1,
    }
    middle_values = order_statistics(df, keys, value_col, middle_ranks, weight)
    count_cols = [F.col("count").alias(count)] if count else []
    return middle_values.select(
        *keys,
        *count_cols,
        ((F.col("_low").cast("double") + F.col("_high")) / 2).alias(output_col)
    )


def with_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `rows_at_most` (the number of rows in the group with a value <= this row's) and `group_rows` (group size).

    Ranks and cumulative distributions can be derived from these columns. Ties are aggregated first, so each
    distinct value is a single row in the window. Keys and values must be non-null, and `df` is read twice.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    ranked = with_running_measures(
        value_counts,
        keys,
        [value_col],
        _below=sum_before("_ties"),
        group_rows=group_sum("_ties"),
    )
    rank_counts = ranked.select(
        *keys,
        value_col,
        (F.col("_below") + F.col("_ties")).alias("rows_at_most"),
        "group_rows"
    )
    return lookup(df, rank_counts, [*keys, value_col])
