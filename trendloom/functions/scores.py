"""The trend score and its components, computed from the `views`, `likes` and `published_at` columns."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName, as_column, first_matching_label
from trendloom.functions.times import whole_second_hours

# Inclusive upper bound of each age bucket, in hours.
AGE_BUCKETS = {"last_1h": 1, "last_6h": 6, "last_24h": 24}

SCORE_DECIMALS = 9


@dataclass(frozen=True)
class TrendWeights:
    """Trend score weights for velocity (views per hour), engagement (likes per view) and reach (log views)."""

    velocity: float = 0.5
    engagement: float = 0.3
    reach: float = 0.2


DEFAULT_WEIGHTS = TrendWeights()


def hours_since_publish(as_of: datetime | Column) -> Column:
    """Return a video's age in hours; negative for an upcoming premiere."""
    return whole_second_hours("published_at", F.lit(as_of))


def engagement_rate() -> Column:
    """Return likes per view; null if there are no views."""
    return F.try_divide("likes", "views")


def view_velocity(age_hours: Column) -> Column:
    """Return views per hour since publication; null if the age is zero."""
    return F.try_divide("views", age_hours)


def log_views() -> Column:
    """Return ln(views + 1)."""
    return F.log(F.col("views") + 1.0)


def trend_score(age_hours: Column, weights: TrendWeights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted sum of velocity, engagement and reach; null if any component is null."""
    velocity = view_velocity(age_hours)
    engagement = engagement_rate()
    return (
        weights.velocity * velocity
        + weights.engagement * engagement
        + weights.reach * log_views()
    )


def round_score(score: ColumnOrName) -> Column:
    """Round a score for comparison, so that floating-point summation order can't break ties."""
    return F.round(score, SCORE_DECIMALS)


def round_score_fast(score: ColumnOrName) -> Column:
    """Round much faster than `round_score`. Differs only on exact halves, which cosines and logarithms don't hit."""
    return F.rint(as_column(score) * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS


def time_bucket(age_hours: Column) -> Column:
    """Return the first matching age bucket, or 'older' if none matches."""
    return first_matching_label(
        {name: age_hours <= limit for name, limit in AGE_BUCKETS.items()},
        otherwise="older",
    )


def audience_averages() -> list[Column]:
    """Return the `avg_views` and `avg_engagement` aggregates; the latter excludes videos with no views."""
    return [
        F.avg("views").alias("avg_views"),
        F.avg(engagement_rate()).alias("avg_engagement"),
    ]
