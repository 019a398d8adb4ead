"""Data quality checks: row-level validation, rejection reasons and table-level expectations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import (
    ColumnOrName,
    explode_records,
    first_matching_label,
)


class ExpectationError(Exception):
    """Raised when a table fails an expectation and the job is configured to stop on failure."""


@dataclass(frozen=True)
class Expectation:
    """A column-level check that fails if any row matches both SQL predicates, `applies` and `unexpected`."""

    check_name: str
    column_name: str
    applies: str
    unexpected: str


def not_null(column: str) -> Expectation:
    """Expect the column to contain no nulls."""
    return Expectation(
        "not_null", column, applies="true", unexpected=f"{column} IS NULL"
    )


def min_zero(column: str) -> Expectation:
    """Expect the column to contain no negative values. Nulls are ignored."""
    return Expectation(
        "min_zero", column, applies=f"{column} IS NOT NULL", unexpected=f"{column} < 0"
    )


VIDEO_EXPECTATIONS = (
    not_null("video_id"),
    not_null("title"),
    not_null("published_at"),
    min_zero("views"),
    min_zero("likes"),
)


def evaluate_expectations(
    df: DataFrame, expectations: Sequence[Expectation] = VIDEO_EXPECTATIONS
) -> DataFrame:
    """Evaluate all expectations in a single pass and return one result row for each."""
    counts = {}
    for i, check in enumerate(expectations):
        counts[f"evaluated_{i}"] = F.count_if(F.expr(check.applies))
        counts[f"unexpected_{i}"] = F.count_if(
            F.expr(check.applies) & F.expr(check.unexpected)
        )
    results = df.agg(*(count.alias(name) for name, count in counts.items())).select(
        explode_records(
            {
                "check_name": check.check_name,
                "column_name": check.column_name,
                "evaluated": F.col(f"evaluated_{i}"),
                "unexpected": F.col(f"unexpected_{i}"),
            }
            for i, check in enumerate(expectations)
        )
    )
    unexpected_percent = F.try_divide(100 * F.col("unexpected"), F.col("evaluated"))
    return results.withColumns(
        {"unexpected_percent": unexpected_percent, "success": F.col("unexpected") == 0}
    )


def require_success(results: DataFrame) -> None:
    """Raise `ExpectationError` if any result from `evaluate_expectations` is a failure."""
    if failures := results.filter(~F.col("success")).collect():
        messages = [
            f"{row.check_name}({row.column_name}): {row.unexpected} rows"
            for row in failures
        ]
        raise ExpectationError("; ".join(messages))


def validation_error(published_at: ColumnOrName = "published_at") -> Column:
    """Return a video row's first rejection reason, which is null if and only if `valid_videos` keeps the row."""
    # Rejection reasons in order of precedence.
    return first_matching_label(
        {
            "missing_video_id": F.isnull("video_id"),
            "missing_title": F.isnull("title"),
            "negative_views": F.col("views") < 0,
            "negative_likes": F.col("likes") < 0,
            "missing_published_at": F.isnull(published_at),
            "missing_views": F.isnull("views"),
            "missing_likes": F.isnull("likes"),
        }
    )


def valid_videos(videos: DataFrame) -> DataFrame:
    """Return the rows with no validation error, using simple predicates that Spark pushes down to the scan."""
    has_required_fields = (
        F.isnotnull("video_id") & F.isnotnull("title") & F.isnotnull("published_at")
    )
    return videos.filter(
        has_required_fields & (F.col("views") >= 0) & (F.col("likes") >= 0)
    )
