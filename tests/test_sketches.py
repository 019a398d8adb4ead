"""Tests that approximate reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_duckdb_query, to_multiset
from trendloom.analytics import sketches
from trendloom.sources.inputs import read_snapshots, read_stop_words


def test_reach_is_within_five_percent(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """WITH seen AS (SELECT *, received_at::DATE AS day FROM snapshots WHERE video_id || niche IS NOT NULL)
        SELECT niche, day, count(*), count(DISTINCT video_id), (
            SELECT count(DISTINCT video_id) FROM seen s WHERE s.niche = seen.niche AND seen.day - s.day BETWEEN 0 AND 6
        )
        FROM seen GROUP BY niche, day""",
    )
    estimated = to_multiset(sketches.approx_rolling_reach(spark, data_dir))
    for actual, expected in zip(
        sorted(estimated.elements()), sorted(to_multiset(exact)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_percentile_thresholds_are_within_rank_error_bound(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT niche, list_sort(list(COLUMNS('^(views|engagement_rate|view_velocity)$'))) FROM valid_videos
        WHERE niche IS NOT NULL AND views > 0 AND hours_since_publish > 0 GROUP BY niche""",
    )
    exact_by_niche = {row["niche"]: row for row in exact.to_pylist()}
    thresholds = sketches.approx_viral_thresholds(spark, data_dir).collect()
    assert len(thresholds) == 9 * len(exact_by_niche)
    for niche, metric, percentile, video_count, threshold in thresholds:
        values = exact_by_niche[niche][metric]
        target_rank = video_count * percentile / 100
        tolerance = video_count / 1000 + 1
        assert video_count == len(values)
        assert bisect_left(values, threshold) + 1 <= target_rank + tolerance
        assert bisect_right(values, threshold) >= target_rank - tolerance


@pytest.mark.parametrize(
    "counters", [sketches.SKETCH_COUNTERS, 64], ids=["one sketch", "many sketches"]
)
def test_heavy_hitters_have_no_false_positives_or_negatives(spark, data_dir, counters):
    word_counts = run_duckdb_query(
        data_dir,
        r"""SELECT word, count(*)
        FROM (SELECT unnest(list_distinct(regexp_extract_all(title, '\pL{2,}'))) AS word FROM snapshots)
        ANTI JOIN stop_words USING (word) GROUP BY word""",
    )
    exact = dict(to_multiset(word_counts).keys())
    ((total,),) = to_multiset(
        run_duckdb_query(data_dir, "SELECT count(title) FROM snapshots")
    )
    snapshots = read_snapshots(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    heavy_hitters = sketches.find_heavy_hitter_words(
        snapshots, stop_words, counters=counters
    )
    assert set(to_multiset(heavy_hitters)) == {
        (word, count, total) for word, count in exact.items() if 200 * count >= total
    }
