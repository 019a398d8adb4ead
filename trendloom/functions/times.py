"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName, as_column

_DATE_AND_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIME_IN_UTC = _DATE_AND_TIME + r"Z?\z"
_TIME_WITH_OFFSET = _DATE_AND_TIME + r"[+-]\d\d:\d\d\z"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid.

    The format is validated first because a plain cast also accepts values such as '2024' and '10:15'.
    """
    text = as_column(text)
    naive = F.substring_index(text, "Z", 1)
    # Parsing a time zone doubles the cost of the cast. This condition is constant-folded at planning time.
    utc_text = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), naive).otherwise(
        F.concat(naive, F.lit("Z"))
    )
    return F.try_to_timestamp(
        F.when(text.rlike(_TIME_IN_UTC), utc_text).when(
            text.rlike(_TIME_WITH_OFFSET), text
        )
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, fractional hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def whole_second_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, fractional hours from `start` to `end`, truncating both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / HOUR_SECONDS


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width bucket containing the timestamp."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def end_of_day(date: ColumnOrName) -> Column:
    """Return midnight UTC at the start of the following day."""
    return F.timestamp_seconds((F.unix_date(date).cast("long") + 1) * DAY_SECONDS)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Text like '2024-01-05 09:30:00'; fractions of a second are dropped."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Text like '2024-01-05T09:30:00Z'; fractions of a second are dropped."""
    return F.concat(F.translate(format_utc_timestamp(timestamp), " ", "T"), F.lit("Z"))
