"""Shared training utilities for the classifiers: a holdout split, bounded sampling and a small optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.scratch import stage

_SAMPLE_HASH_RANGE = 2**62


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set, based only on its id. A null id yields null."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def lot(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random value in [0, 1). It is deterministic, so task retries draw the same sample."""
    return (
        F.pmod(F.xxhash64(F.lit("lot"), *keys), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )


def sample_by_row_limit(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest key hashes. Only the hashes are sorted, so rows are not shuffled."""
    row_count = df.count()
    if row_count <= limit:
        return df
    fraction = min(1.0, (2 * limit + 100) / row_count)
    lowest_hashes = (
        df.select(lot(key).alias("lot"))
        .filter(F.col("lot") < fraction)
        .orderBy("lot")
        .limit(limit + 1)
    )
    hash_count, max_hash = lowest_hashes.agg(F.count("*"), F.max("lot")).first()
    return df.filter(lot(key) < (max_hash if hash_count > limit else fraction))


def sample_by_size_limit(
    df: DataFrame, key: str, size: Column, limit: int
) -> DataFrame:
    """Sample the rows with the lowest key hashes so that their total size is at most `limit`."""
    staged = stage(df.filter(size <= limit), total=F.sum(size))
    sample = staged.frame
    fraction = 1.0
    total_size = staged.metrics["total"]
    while total_size and total_size > limit:
        fraction *= 0.9 * max(0.5, limit / total_size)
        sample = staged.frame.filter(lot(key) < fraction)
        total_size = sample.agg(F.sum(size)).first()[0]
    return sample


def fit_map_weights(
    gradient: Callable[[np.ndarray], np.ndarray],
    prior_mean: np.ndarray,
    prior_std: np.ndarray | float,
    steps: int,
) -> np.ndarray:
    """Maximise a log-likelihood, given its gradient, under a normal prior on each weight.

    Uses resilient propagation (Rprop; Riedmiller and Braun, 1993). Each weight has its own step size,
    so the weights of rare features converge as quickly as those of common ones.
    """
    weights = prior_mean.copy()
    step_size = np.full_like(prior_mean, 0.1)
    prev_direction = np.zeros_like(prior_mean)
    for _ in range(steps):
        direction = np.sign(gradient(weights) - (weights - prior_mean) / prior_std**2)
        sign_product = direction * prev_direction
        step_size = np.clip(
            step_size
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-4,
            0.5,
        )
        prev_direction = np.where(sign_product < 0, 0.0, direction)
        weights += step_size * prev_direction
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
