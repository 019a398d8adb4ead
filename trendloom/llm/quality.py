"""Text quality scoring using regularised quadratic discriminant analysis on document statistics (Friedman, 1989)."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import lists, segment_sums, flatten_lists, sorted_distinct
from trendloom.llm.fitting import sigmoid
from trendloom.llm.tasks import (
    Columns,
    map_batches,
    sanitise_text,
    with_computed_columns,
)
from trendloom.llm.words import NON_ASCII, Words, is_one_of, non_space

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "word_variety",
    "doubled_words",
    "repeated_trigrams",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
)

_SENTENCE_MARKS = ".,"
_NON_SYMBOL_CHARS = (
    ascii_lowercase
    + ascii_uppercase
    + digits
    + whitespace
    + NON_ASCII
    + _SENTENCE_MARKS
)
_SHORT_WORD_BYTES = 3
_TEXT_BITS = 20


def text_statistics(texts: pa.Array) -> Columns:
    """Compute `STATISTICS` per text, log-transforming sizes and arcsine-transforming ratios to improve normality."""
    words = Words(texts, non_space)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_starts))

    def count_distinct(hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(64 - _TEXT_BITS)
        keys = sorted_distinct(
            words.text_of.astype(np.uint64) << shift | hashes >> np.uint64(_TEXT_BITS)
        )
        return np.bincount((keys >> shift).astype(np.int64), minlength=len(texts))

    def arcsin_sqrt(ratio: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(ratio))

    lengths = words.ends - words.starts
    equals_next = (words.codes == np.roll(words.codes, -1)) & (words.remaining > 1)
    columns = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(segment_sums(lengths, words.offsets) / n_words),
        "short_words": arcsin_sqrt(
            segment_sums(lengths <= _SHORT_WORD_BYTES, words.offsets) / n_words
        ),
        "word_variety": np.log1p(count_distinct(words.hashes)) / np.log1p(n_words),
        "doubled_words": arcsin_sqrt(
            segment_sums(equals_next, words.offsets) / n_words
        ),
        "repeated_trigrams": arcsin_sqrt(
            (words.counts - count_distinct(words.gram_hashes(3))) / n_words
        ),
        "capitals": arcsin_sqrt(
            count_chars(is_one_of(words.content, ascii_uppercase)) / n_bytes
        ),
        "digits": arcsin_sqrt(count_chars(is_one_of(words.content, digits)) / n_bytes),
        "sentence_marks": arcsin_sqrt(
            count_chars(is_one_of(words.content, _SENTENCE_MARKS)) / n_bytes
        ),
        "symbols": arcsin_sqrt(
            count_chars(~is_one_of(words.content, _NON_SYMBOL_CHARS)) / n_bytes
        ),
        "line_breaks": arcsin_sqrt(
            (count_chars(words.content == ord("\n")) - 1) / n_bytes
        ),
    }
    features = np.column_stack([columns[name] for name in STATISTICS])
    return {
        "statistics": lists(
            np.arange(len(texts) + 1) * len(STATISTICS), features.ravel()
        )
    }


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. Stores the inverse Cholesky factor so scoring needs one triangular matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant that depends only on the dimension."""
        squared_distances = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for poor and good texts, with the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def scores(self, statistics: pa.Array) -> Columns:
        """Return the log-odds and probability of good quality for each text."""
        features = flatten_lists(statistics)[0].reshape(len(statistics), -1)
        log_odds = (
            self.good.log_density(features)
            - self.poor.log_density(features)
            + self.prior_log_odds
        )
        return {"log_odds": log_odds, "score": sigmoid(log_odds)}


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the `statistics` column. Null text is treated as empty and gets all-zero statistics."""
    return with_computed_columns(
        df, sanitise_text(text_col), text_statistics, "statistics array<double>"
    )


def fit_quality(
    train_df: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a quality model on the `statistics` of rows labelled 1 (good) or 0 (poor). Rows are not deduplicated.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the overall
    variances by `shrinkage`. A class with no examples uses the other class's density, so every text scores
    the smoothed fraction of good examples, or 0.5 if there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("The pooling must lie in [0, 1] and the shrinkage in (0, 1].")
    labelled_df = train_df.select(
        "statistics", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    moments_df = (
        map_batches(labelled_df, _partial_moments, "cell int, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, total in moments_df.collect():
        moments.flat[flat_index] = total

    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    means, covariances = zip(
        *(_mean_and_covariance(m if m[0, 0] else total_moments) for m in moments),
        strict=True
    )
    pooled = np.average(covariances, axis=0, weights=counts + 1)
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(total_moments)[1]), 1e-6)
    )
    poor, good = (
        Gaussian.of(
            mean,
            (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
            + shrinkage * variances,
        )
        for mean, covariance in zip(means, covariances, strict=True)
    )
    return QualityModel(poor, good, float(np.log((counts[1] + 1) / (counts[0] + 1))))


def with_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `log_odds` and `score` (the probability of good quality), computed from the `statistics` column."""
    return with_computed_columns(
        stats_df, F.col("statistics"), model.scores, "log_odds double, score double"
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the outer products of (1, statistics) per class, giving the count, sums and second moments in one matrix."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        for label in (0, 1):
            features = flatten_lists(
                batch["statistics"].filter(pc.equal(batch["label"], label))
            )[0]
            augmented = np.insert(features.reshape(-1, len(STATISTICS)), 0, 1.0, axis=1)
            moments[label] += augmented.T @ augmented
    yield {"cell": np.flatnonzero(moments), "total": moments[moments != 0]}


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )
