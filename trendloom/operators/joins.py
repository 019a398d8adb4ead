"""Joins for inputs with skewed or null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.settings import (
    get_broadcast_threshold_bytes,
    get_shuffle_partitions,
    get_skew_threshold_rows,
)
from trendloom.sources.scratch import Staged, stage

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_TASK = 20

# Minimum in-memory size of a broadcast row, however well it compresses on disk.
_MIN_ROW_BYTES = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(table: Staged) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return max(
        table.bytes, table.rows * _MIN_ROW_BYTES
    ) <= get_broadcast_threshold_bytes(table.frame.sparkSession)


def lookup(
    df: DataFrame, table: DataFrame | Staged, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key; `how` is inner, left, left_semi or left_anti.

    The table is staged first to measure its size. Small tables are broadcast; large ones use a salted
    join. Adaptive query execution alone is not enough: it skips skew join optimisation when the other
    side comes directly from an aggregation on the join key, which is the usual case here.
    """
    table = table if isinstance(table, Staged) else stage(table)
    if fits_broadcast(table):
        return df.join(F.broadcast(table.frame), list(keys), how)
    return salted_join(df, table.frame, keys, how)


def filter_new_rows(
    incoming: DataFrame | Staged, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not in the much larger `history` table.

    Keys must be unique on both sides and are compared with null-safe equality.

    An anti-join can broadcast only its right side, so it would shuffle the full history for every batch.
    The keys of a small batch are broadcast in a semi-join first, so the history is only scanned.
    """
    batch = incoming if isinstance(incoming, Staged) else stage(incoming)
    existing_keys = history.select(*keys)
    if fits_broadcast(batch):
        existing_keys = join_null_safe(
            existing_keys, F.broadcast(batch.frame.select(*keys)), keys, "left_semi"
        )
    return join_null_safe(batch.frame, existing_keys, keys, "left_anti")


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that salts the hot keys in `df` and replicates matching `table` rows for each salt.

    Hot keys are detected by sampling; an undetected key still joins correctly, in a single task. The salt
    is the row hash plus the partition ID, which spreads duplicate rows too and stays deterministic when
    a task is recomputed. A hot null key is salted like any other.
    """
    spark, keys = df.sparkSession, list(keys)
    fraction = min(1.0, _SAMPLES_PER_TASK / get_skew_threshold_rows(spark))
    num_salts = F.least(
        F.ceil(F.col("count") / (fraction * get_skew_threshold_rows(spark))),
        F.lit(get_shuffle_partitions(spark)),
    )
    skewed_keys = (
        df.sample(fraction, seed=0).groupBy(*keys).count().filter(num_salts > 1)
    )
    top_keys = skewed_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        stage(top_keys.select(*keys, num_salts.alias("_ways"))).frame
    )

    row_salt = F.zeroifnull(
        F.pmod(F.hash(*df.columns).cast("long") + F.spark_partition_id(), "_ways")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("_ways") - 1)))
    salted = join_null_safe(df, hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = table.join(hot_keys, keys, "left").withColumn("_salt", all_salts)
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )
