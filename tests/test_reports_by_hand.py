"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tests.samples import land, make_snapshot, recorded, stored, utc
from trendloom.analytics import (
    audits,
    delays,
    growth,
    keywords,
    layers,
    searches,
    titles,
    trending,
)

FIRST_DAY = date(2024, 1, 1)


def test_title_change_impact_excludes_intervals_spanning_a_change(spark, tmp_path):
    series = [("a", "old", 0), ("a", "old", 10), ("a", "new", 1000), ("a", "new", 1900)]
    series += [
        ("b", "first", 0),
        ("b", "second", 50),
        ("b", "third", 70),
        ("b", "third", 75),
    ]
    snapshots = [
        make_snapshot(i, video_id, i, title=title, views=views)
        for i, (video_id, title, views) in enumerate(series)
    ]
    changes = growth.title_change_impact(
        spark, land(tmp_path, {"video_snapshots": snapshots})
    )
    assert changes.orderBy("seen_at").drop("seen_at").collect() == [
        ("a", "old", "new", 10, 900),
        ("b", "first", "second", None, None),
        ("b", "second", "third", None, 5),
    ]


def test_reconciliation_compares_every_event_field(spark, tmp_path):
    overrides = [
        {},
        {"title": None},
        {"channel": "other"},
        {"niche": "other"},
        {"published_at": None},
        {"likes": 0},
    ]
    silver = [stored(str(i), **override) for i, override in enumerate(overrides)]
    raw_fields = {"title": " GUITAR ", "published_at": "2024-01-01T00:00:00Z"}
    snapshots = [
        make_snapshot(i, str(i), 0, **raw_fields) for i in range(len(overrides) + 1)
    ]
    data_dir = land(tmp_path, {"stored_videos": silver, "video_snapshots": snapshots})
    findings = layers.silver_reconciliation(spark, data_dir).select("finding", "videos")
    assert dict(findings.collect()) == {
        "equal": 1,
        "values_differ": 5,
        "missing_in_silver": 1,
    }


def test_keyword_frequency_handles_very_long_titles(spark, tmp_path):
    distinct_words = " ".join(
        "".join(chr(ord("a") + int(digit)) for digit in str(number))
        for number in range(10, 20_010)
    )
    videos = [
        stored("long", title=f"zebra {distinct_words} zebra zebra"),
        stored("short", title="Zebra zulu"),
    ]
    frequencies = keywords.keyword_frequency(
        spark, land(tmp_path, {"stored_videos": videos})
    )
    assert [row[:3] for row in frequencies.filter("occurrences > 1").collect()] == [
        ("zebra", 2, 4)
    ]


def test_every_message_has_exactly_one_outcome(spark, tmp_path):
    valid = {
        "video_id": "a",
        "title": "t",
        "published_at": "2024-01-01 00:00:00",
        "views": 1,
        "likes": 1,
    }
    payloads = [
        b"{",
        valid | {"views": -1},
        valid,
        valid,
        valid,
        valid | {"video_id": "b", "title": None},
    ]
    outcomes = audits.message_fate_daily(
        spark, land(tmp_path, {"topic_messages": recorded(payloads)})
    )
    assert outcomes.collect() == [(FIRST_DAY, 6, 1, 1, 1, 1, 2)]


def test_arrival_delays_exclude_unknown_and_negative_lags(spark, tmp_path):
    ingestion_times = [
        "2024-01-01 00:59:59",
        "2024-01-01 00:59:00",
        "2024-01-01 00:00:00",
        "2024-01-01 02:00:00",
        "unknown",
    ]
    snapshots = [
        make_snapshot(i, "a", 1, ingestion_time=time)
        for i, time in enumerate(ingestion_times)
    ]
    daily_delays = delays.arrival_delay_daily(
        spark, land(tmp_path, {"video_snapshots": snapshots})
    )
    assert daily_delays.collect() == [(FIRST_DAY, 3, 1, 1, 60, 3600, 3600, 3600)]


@pytest.fixture
def three_days(tmp_path) -> str:
    """Write three days of noon snapshots for two videos. View growth accelerates for "small" and slows for "large"."""
    series = {"small": [10, 20, 140], "large": [1000, 2000, 2240]}
    metadata = {"title": "t", "niche": "n", "published_at": "2024-01-01 00:00:00"}
    daily_views = [
        (video_id, day, views)
        for video_id, counts in series.items()
        for day, views in enumerate(counts)
    ]
    rows = [
        make_snapshot(i, video_id, 24 * day + 12, views=views, **metadata)
        for i, (video_id, day, views) in enumerate(daily_views)
    ]
    return land(tmp_path, {"video_snapshots": rows})


def test_acceleration_requires_increasing_daily_gain(spark, three_days):
    assert growth.accelerating_videos(spark, three_days).collect() == [
        (date(2024, 1, 3), 1, "small", 120, 10, 110)
    ]


def test_refresh_priority_is_latest_view_rate_times_elapsed_hours(spark, three_days):
    priorities = growth.refresh_priorities(
        spark, three_days, as_of=utc(2024, 1, 4)
    ).orderBy("place")
    assert priorities.select(
        "video_id", "views_per_hour", "unseen_views"
    ).collect() == [("large", 10, 120), ("small", 5, 60)]


def test_backtest_accounts_for_view_gains_missed_by_ranking(spark, tmp_path):
    view_counts = [(f"steady {n}", 100, 101) for n in range(20)] + [("sleeper", 1, 82)]
    snapshots = [
        make_snapshot(
            2 * i + day,
            video_id,
            24 * day,
            views=views[day],
            published_at="2024-01-01 00:00:00",
        )
        for i, (video_id, *views) in enumerate(view_counts)
        for day in (0, 1)
    ]
    backtest = trending.trend_score_backtest(
        spark, land(tmp_path, {"video_snapshots": snapshots})
    )
    assert backtest.collect() == [(FIRST_DAY, 20, 20, 100, 0.2)]


def test_drift_is_fraction_of_rows_that_changed_order_of_magnitude(spark, three_days):
    drift = layers.bronze_value_drift(spark, three_days).filter("shift > 0")
    assert drift.collect() == [(date(2024, 1, 3), "views", 2, 4, 0.5)]


def test_copied_titles_counts_only_later_uploads_by_other_channels(spark, tmp_path):
    uploads = [("original", "One", 10), ("own repeat", "One", 15), ("copy", "Two", 75)]
    videos = [
        stored(
            video_id,
            title="how to cook",
            channel=channel,
            views=views,
            published_at=utc(2024, 1, 1, hour),
        )
        for hour, (video_id, channel, views) in enumerate(uploads)
    ]
    copied = titles.copied_titles(spark, land(tmp_path, {"stored_videos": videos}))
    assert copied.drop("first_published_at").collect() == [
        ("how to cook", "original", "One", 1, 1, 0.75)
    ]


def test_outage_spans_gap_between_successful_searches(spark, tmp_path):
    polls = [
        {
            "poll_id": hour,
            "run_id": 1,
            "niche": "n",
            "polled_at": utc(2024, 1, 1, hour),
            "error_text": error,
        }
        for hour, error in [
            (0, None),
            (6, None),
            (7, "timeout"),
            (8, "timeout"),
            (13, None),
        ]
    ]
    outages = searches.poller_outages(
        spark, land(tmp_path, {"search_responses": polls}), as_of=utc(2024, 1, 2)
    )
    assert sorted(outages.select("hours", "failed_polls").collect()) == [
        (7, 2),
        (11, 0),
    ]
