"""Select the first, last or top N rows per group. Each operator reduces groups map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the minimum `order_by` value for each key. Nulls sort first."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the maximum `order_by` value for each key. Nulls sort first."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows per group, or overall if `keys` is empty, with a 1-based rank in `place`.

    Spark optimizes a small `row_number` filter into a window group limit, so each map task emits only its
    local top rows per group. A count above that threshold is rejected, as it would send a whole group to one task.
    """
    validate_rank_limit(df.sparkSession, count)
    candidates = df if keys else df.orderBy(*order_by).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= count)


def validate_rank_limit(spark: SparkSession, count: int) -> None:
    """Raise `ValueError` if `count` is outside the range that `top_per_group` supports.

    Jobs that use a different ranking strategy at some input sizes call this up front.
    """
    max_count = int(spark.conf.get(_GROUP_LIMIT_SETTING))
    if not 1 <= count <= max_count:
        raise ValueError(
            f"The count must be from 1 to {max_count} ({_GROUP_LIMIT_SETTING}), not {count}."
        )
