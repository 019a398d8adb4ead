"""Range-partition large ordered groups into slices that each fit in one task.

A window partitioned by key sends all rows for that key to one task. To handle skew, rows are sampled by
hash. A group with many sampled rows is considered large, and those rows become its boundaries: a row's slice
is the number of boundaries at or before it. Slices are therefore roughly equal in size regardless of the value
distribution, and small groups are not split. Boundaries are materialized once, so slice assignment stays
deterministic when a task is recomputed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import pushdown_barrier
from trendloom.operators.joins import join_null_safe
from trendloom.settings import get_shuffle_partitions, get_skew_threshold_rows
from trendloom.sources.scratch import Staged, stage

SLICE_COLUMN = "_slice"

# Hard limit on the number of boundaries, which also bounds the size of all broadcast slice metadata.
MAX_BOUNDARIES = 2**17

_LARGE_GROUP_BOUNDARIES = 8
_BOUNDARIES_PER_PARTITION = 32


@dataclass(frozen=True)
class SlicedGroups:
    """Materialized rows and the slice boundaries of their large groups. `cuts` is None if no group is large."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    cuts: Staged | None

    @property
    def slice_keys(self) -> list[str]:
        """The columns to partition a window by."""
        return [*self.keys, SLICE_COLUMN] if self.cuts else self.keys

    def large_groups(self) -> DataFrame:
        """Return the rows of the sliced groups, with their `_slice` index."""
        return self._numbered("inner")

    def with_slice_facts(self, slice_stats: DataFrame) -> DataFrame:
        """Return all rows with `_slice` and the columns of `slice_stats`, which are null for unsliced groups.

        `slice_stats` has one row per slice of `large_groups`, so fewer than 2 * MAX_BOUNDARIES rows are broadcast.
        """
        return join_null_safe(
            self._numbered("left"), F.broadcast(slice_stats), self.slice_keys, "left"
        )

    def _numbered(self, how: str) -> DataFrame:
        """Assign each row's `_slice` by binary search over its group's boundaries.

        The search is unrolled so that it is code-generated with the join and avoids copying the array.
        """
        df = join_null_safe(self.rows, F.broadcast(self.cuts.frame), self.keys, how)
        df = df.withColumns(
            {
                "_place": F.struct(*self.order),
                "_passed": F.when(F.isnotnull("_cuts"), 0),
            }
        )
        for bit in reversed(range(self.cuts.metrics["longest"].bit_length())):
            probe_idx = f"_passed + {2**bit}"
            df = df.withColumn(
                "_passed",
                F.expr(
                    f"if(try_element_at(_cuts, {probe_idx}) <= _place, {probe_idx}, _passed)"
                ),
            )
        return df.select(
            *self.rows.columns, pushdown_barrier(F.col("_passed")).alias(SLICE_COLUMN)
        )


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedGroups:
    """Split large groups into slices in ascending `order_by` order. Rows with equal sort keys share a slice."""
    staged = stage(df)
    boundaries = (
        _find_boundaries(staged, keys, order_by)
        if staged.rows > get_skew_threshold_rows(df.sparkSession)
        else None
    )
    return SlicedGroups(staged.frame, list(keys), list(order_by), boundaries)


def _find_boundaries(
    staged: Staged, keys: Sequence[str], order_by: Sequence[str]
) -> Staged | None:
    spark = staged.frame.sparkSession
    target_count = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark), MAX_BOUNDARIES // 2
    )
    sample_interval = max(
        get_skew_threshold_rows(spark) // _LARGE_GROUP_BOUNDARIES,
        staged.rows // target_count,
        1,
    )
    sampled = staged.frame.filter(
        F.pmod(F.xxhash64(*keys, *order_by), F.lit(sample_interval)) == 0
    )
    candidates = (
        sampled.select(*keys, F.struct(*order_by).alias("_cut"))
        .distinct()
        .limit(MAX_BOUNDARIES)
    )
    by_group = candidates.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_cut")).alias("_cuts")
    )
    boundaries = stage(
        by_group.filter(F.size("_cuts") >= _LARGE_GROUP_BOUNDARIES),
        longest=F.max(F.size("_cuts")),
    )
    return boundaries if boundaries.rows else None
