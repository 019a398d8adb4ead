"""Tests for the quadratic discriminant quality classifier against the textbook formula and held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_ordered
from trendloom.llm.quality import STATISTICS, fit_quality, text_statistics, with_quality
from trendloom.llm.queries import document_quality


def frame(spark, features: np.ndarray, labels: list):
    rows = zip(range(len(features)), features.tolist(), labels, strict=True)
    return spark.createDataFrame(
        list(rows), "id long, statistics array<double>, quality int"
    ).repartition(3)


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = text_statistics(pa.array(["Go go go go go, $12\nabcd", ""]))[
        "statistics"
    ].to_pylist()
    ratios = np.sin(stats) ** 2
    assert stats[:2] == pytest.approx([np.log(8), np.log(1 + 18 / 7)])
    assert stats[3] == pytest.approx(np.log(6) / np.log(8))
    assert [ratios[2], *ratios[4:]] == pytest.approx(
        [6 / 7, 2 / 7, 0, 1 / 25, 2 / 25, 1 / 25, 1 / 25, 1 / 25]
    )
    assert empty_stats == [0] * len(STATISTICS)


def test_log_odds_match_direct_inversion_of_shrunk_covariances(spark):
    rng = np.random.default_rng(2)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, len(STATISTICS)))
        @ rng.normal(size=(len(STATISTICS),) * 2)
        * (1 + labels[:, None])
    )
    train_df = frame(spark, features, labels.astype(int).tolist())
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = np.average(covariances, axis=0, weights=[101, 201])

    def log_density(label: int) -> np.ndarray:
        covariance = 0.8 * (0.7 * covariances[label] + 0.3 * pooled) + 0.2 * np.diag(
            features.var(axis=0)
        )
        centred = features - features[labels == label].mean(axis=0)
        return (
            -(
                np.linalg.slogdet(covariance)[1]
                + np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
            )
            / 2
        )

    scored_df = with_quality(
        train_df, fit_quality(train_df, pooling=0.3, shrinkage=0.2)
    )
    assert collect_ordered(scored_df, "log_odds") == pytest.approx(
        log_density(1) - log_density(0) + np.log(201 / 101)
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([None, 7, None], 0.5), ([1, 1, 1], 0.8), ([0, None, None], 1 / 3)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    train_df = frame(
        spark, np.random.default_rng(3).random((3, len(STATISTICS))), labels
    )
    assert collect_ordered(
        with_quality(train_df, fit_quality(train_df)), "score"
    ) == pytest.approx([score] * 3)


def test_held_out_recall_meets_threshold_for_each_class(spark, recorded_dir):
    scored_df = document_quality(spark, recorded_dir).join(
        spark.read.parquet(f"{recorded_dir}/labels.parquet"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95
