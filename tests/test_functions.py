"""Test edge cases of the timestamp, text and scoring column expressions."""

import math
from datetime import datetime, timedelta

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.samples import utc
from trendloom.functions import text, times
from trendloom.functions.scores import TrendWeights
from trendloom.plans.gold import score_videos
from trendloom.session import session_settings
from trendloom.settings import AS_OF


def evaluate_expression(
    spark, expression: Column, values, data_type: str = "string"
) -> dict:
    """Evaluate an expression on a `value` column of inputs and return a mapping from input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, df.select(expression).toArrow().column(0).to_pylist(), strict=True)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_time_parses_only_complete_valid_timestamps(spark, zone):
    expected = {
        "2024-01-05T09:30:00Z": utc(2024, 1, 5, 9, 30),
        "2024-01-05 09:30:00": utc(2024, 1, 5, 9, 30),
        "2024-01-05T09:30:00.1234567": utc(2024, 1, 5, 9, 30, 0, 123456),
        "2024-01-05T09:30:00+05:45": utc(2024, 1, 5, 3, 45),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59.5Z": utc(1969, 12, 31, 23, 59, 59, 500000),
    }
    incomplete = [
        None,
        "",
        "2024",
        "2024-01-05",
        "10:15:00",
        "2024-01-05 09:30",
        "17/01/2024 10:15",
    ]
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:61:00",
        "2024-01-05T10:00:00+30:00",
    ]
    padded = [" 2024-01-05 09:30:00", "2024-01-05 09:30:00\n", "2024-01-05T09:30:00ZZ"]
    expected |= dict.fromkeys([*incomplete, *out_of_range, *padded])
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(spark, times.iso_time("value"), expected) == expected
        formatted = evaluate_expression(
            spark, times.format_utc_timestamp(times.iso_time("value")), expected
        )
    assert formatted == {
        value: time and f"{time:%Y-%m-%d %H:%M:%S}" for value, time in expected.items()
    }


@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=20))
def test_iso_timestamps_round_trip(spark, instants):
    iso_strings = [f"{instant.isoformat(timespec='seconds')}Z" for instant in instants]
    assert evaluate_expression(
        spark, times.format_iso_timestamp(times.iso_time("value")), iso_strings
    ) == {value: value for value in iso_strings}


@given(st.lists(st.text("abÉяの 1_'-#́🔥\t"), min_size=20))
def test_words_extracts_tokens_of_two_or_more_letters(spark, titles):
    expected = {title: regex.findall(r"\p{L}\p{L}+", title.lower()) for title in titles}
    assert evaluate_expression(spark, text.words("value"), titles) == expected


def test_bigrams_overlap_and_break_at_non_space_separators(spark):
    expected = {
        "One  two three": ["one two", "two three"],
        "go go go": ["go go"],
        "one, two\tthree x four": [],
        "": [],
    }
    assert (
        evaluate_expression(spark, text.extract_bigrams("value"), expected) == expected
    )


def test_extract_hashtags(spark):
    expected = {"x#A#b_1 # #a": ["#a", "#b_1"], "#料理!": ["#料理"], "none": []}
    assert (
        evaluate_expression(spark, text.extract_hashtags("value"), expected) == expected
    )


def test_parse_count_returns_zero_for_missing_and_null_for_invalid(spark):
    expected = {None: 0, " 12 ": 12, "+5": 5, "-3": -3, "3000000000": 3_000_000_000}
    expected |= dict.fromkeys(["", "n/a", "1.0", "1.2K", "7\n", "9" * 20])
    assert evaluate_expression(spark, text.parse_count("value"), expected) == expected


def test_fold_text_lowercases_and_trims_only_spaces(spark):
    expected = {" Ünï ": "ünï", "\tTab\n": "\ttab\n", None: None}
    assert evaluate_expression(spark, text.fold_text("value"), expected) == expected


@pytest.mark.parametrize(
    ("age_seconds", "views", "bucket", "score"),
    [
        (3600, 100, "last_1h", 50 + 0.03 + 0.2 * math.log(101)),
        (3600.5, 3601, "last_6h", 1800 + 3 / 3601 + 0.2 * math.log(3602)),
        (6 * 3600, 0, "last_6h", None),
        (24 * 3600, 24, "last_24h", 0.5 + 3 / 24 + 0.2 * math.log(25)),
        (48 * 3600, 48, "older", 0.5 + 3 / 48 + 0.2 * math.log(49)),
        (0, 100, "last_1h", None),
        (-7200, 100, "last_1h", -25 + 0.03 + 0.2 * math.log(101)),
    ],
)
def test_score_videos_computes_trend_score_and_time_bucket(
    spark, age_seconds, views, bucket, score
):
    row = (AS_OF - timedelta(seconds=age_seconds), views, 10)
    scored = score_videos(
        spark.createDataFrame([row], "published_at timestamp, views long, likes long")
    ).first()
    assert (scored.time_bucket, scored.trend_score) == (bucket, pytest.approx(score))


def test_score_videos_uses_custom_as_of_time_and_weights(spark):
    video = spark.range(1).withColumns(
        {"published_at": F.lit(AS_OF), "views": F.lit(40), "likes": F.lit(10)}
    )
    scored = score_videos(
        video,
        AS_OF + timedelta(hours=2),
        TrendWeights(velocity=1, engagement=4, reach=0),
    )
    assert scored.first().trend_score == 21
