"""Ingestion audits: poll health, schema drift, offset gaps and message outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import row_count
from trendloom.functions.times import iso_time, utc_date
from trendloom.operators.cleaning import is_usable
from trendloom.operators.messages import COUNT_FIELDS, decode_events, top_level_fields
from trendloom.operators.polls import poll_outcomes
from trendloom.operators.quality import validation_error
from trendloom.operators.ranking import first_per_key
from trendloom.operators.running import previous_value, with_running_measures
from trendloom.plans.bronze import ARRIVAL_ORDER
from trendloom.registry import job
from trendloom.schemas import EVENT_FIELDS
from trendloom.sources.inputs import read_responses, read_table
from trendloom.sources.scratch import materialize


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each observed field and JSON type, when it was first and last seen, and whether it matches the schema."""
    by_field = top_level_fields(messages, "received_at").groupBy(
        "field_name", "json_type"
    )
    field_stats = by_field.agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    field_name = F.col("field_name")
    declared_type = F.when(field_name.isin(*COUNT_FIELDS), "integer").when(
        field_name.isin(*EVENT_FIELDS), "string"
    )
    return field_stats.withColumn(
        "expected", F.col("json_type").eqNullSafe(declared_type)
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and duplicate payloads for each topic partition."""
    # Compare SHA-256 digests to shuffle 32 bytes per message instead of the full payload.
    digest = F.when(F.octet_length("msg_value") > 0, F.unhex(F.sha2("msg_value", 256)))
    by_partition = messages.select("partition_no", digest.alias("digest")).groupBy(
        "partition_no"
    )
    duplicate_counts = by_partition.agg(
        (F.count("digest") - F.count_distinct("digest")).alias("resent")
    )

    message_share = (F.col("messages") / row_count(messages)).alias("message_share")
    audit = _find_offset_gaps(messages).join(duplicate_counts, "partition_no")
    return audit.select(
        "partition_no",
        "messages",
        message_share,
        *audit.drop("partition_no", "messages").columns
    )


def _find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Summarize the offset gaps in each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, so gaps are counted both within and between bitmaps.
    """
    bitmaps = messages.groupBy(
        "partition_no", F.shiftright("msg_offset", 6).alias("block")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("present"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    with_previous = with_running_measures(
        bitmaps, ["partition_no"], ["block"], before=previous_value("last")
    )
    gap_before = F.greatest(F.col("first") - F.col("before") - 1, F.lit(0))
    gaps_within = F.regexp_extract_all(F.bin("present"), F.lit("(0+)1"))
    offset_count = F.sum(F.bit_count("present"))
    return with_previous.groupBy("partition_no").agg(
        offset_count.alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.count_if(gap_before > 0) + F.sum(F.size(gaps_within))).alias("gaps"),
        (F.max("last") - F.min("first") - offset_count + 1).alias("missing_offsets"),
        F.max(F.greatest(gap_before, F.length(F.array_max(gaps_within)))).alias(
            "longest_gap"
        ),
    )


def count_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date and outcome, as if all were processed in a single pipeline run.

    A message is `broken` if it is not a JSON object, and `unusable` if it lacks an ID or valid counts. Of the
    remaining messages, the first per video is `quarantined` or `scored`, and the duplicates count as `repeats`.
    """
    is_valid = F.isnull(validation_error(published_at=iso_time("published_at")))
    quality_flags = (
        is_usable().eqNullSafe(True).alias("is_usable"),
        is_valid.alias("is_valid"),
    )
    events = materialize(
        decode_events(messages).select(
            "video_id", *ARRIVAL_ORDER, "is_json_object", *quality_flags
        )
    )
    received_date = utc_date("received_at").alias("received_date")
    arrival_counts = events.groupBy(received_date).agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("is_json_object")).alias("broken"),
        F.count_if(F.col("is_json_object") & ~F.col("is_usable")).alias("unusable"),
    )
    first_events = first_per_key(
        events.filter("is_usable"), ["video_id"], ARRIVAL_ORDER
    ).groupBy(received_date)
    validation_counts = first_events.agg(
        F.count_if(~F.col("is_valid")).alias("quarantined"),
        F.count_if("is_valid").alias("scored"),
    )
    daily_counts = arrival_counts.join(
        validation_counts, "received_date", "left"
    ).fillna(0)
    return daily_counts.withColumn(
        "repeats", F.expr("messages - broken - unusable - quarantined - scored")
    )


@job
def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON fields and types observed in the topic with the fixed event schema."""
    return detect_schema_drift(read_table(spark, data_dir, "topic_messages"))


@job
def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets, duplicate payloads and skew."""
    return audit_partitions(read_table(spark, data_dir, "topic_messages"))


@job
def message_fate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily topic messages by outcome: malformed, unusable, duplicate, quarantined or scored."""
    return count_message_outcomes(read_table(spark, data_dir, "topic_messages"))


@job
def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, empty and failed polls per day, with failures broken down by API call."""
    polls = poll_outcomes(*read_responses(spark, data_dir))
    entry_totals = [
        F.sum(name).alias(name) for name in ("hit_entries", "video_entries")
    ]
    return polls.groupBy(utc_date("poll_time").alias("poll_date"), "outcome").agg(
        F.count("*").alias("polls"), *entry_totals
    )
