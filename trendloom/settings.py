"""Default reporting dates and session-configurable size limits."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Registered jobs score as of a fixed timestamp by default, so that their results are reproducible.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

# Default arrival-time cutoffs that registered jobs use to split a recorded month into two or three loads.
MID_MONTH = datetime(2024, 1, 16, tzinfo=UTC)
HALF_MONTH_CUTOFFS = (MID_MONTH,)
TEN_DAY_CUTOFFS = (datetime(2024, 1, 11, tzinfo=UTC), datetime(2024, 1, 21, tzinfo=UTC))

SKEW_THRESHOLD_ROWS_KEY = "spark.trendloom.sliceRows"
BROADCAST_THRESHOLD_BYTES_KEY = "spark.trendloom.broadcastBytes"
MAX_BATCH_BYTES_KEY = "spark.trendloom.batchBytes"


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS_KEY, "50000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured on-disk size at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_BYTES_KEY, str(16 * 2**20)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per micro-batch for streams that can process their files in any order."""
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(256 * 2**30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
