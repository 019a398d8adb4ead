"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector matches it if their inner product exceeds a threshold (`height`).
The directions are all concatenations of one codeword per block of coordinates. There may be billions of filters,
but the few that a vector matches can be found using only its inner products with the codewords.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log, sqrt

import numpy as np

from trendloom.llm.arrays import mix64

# Dimension of the rotated vectors, divisible by every block count from two to six.
_WIDTH = 120

# Filters within a code are correlated, so few blocks and few filters per code minimise the total needed to find a pair.
_MAX_CODEWORDS = 1024
_FILTERS_PER_CODE = 2
_FALSE_POSITIVES_PER_FILTER = 0.02

_TRIAL_PAIRS = 2000
_MAX_CODES = 1000


@dataclass(frozen=True)
class CapFilters:
    """Filters built from `codes` random rotations of a product code with `blocks` blocks of `codewords` codewords."""

    blocks: int
    codewords: int
    codes: int = 1

    @classmethod
    def planned(cls, n_vectors: int, cosine: float, recall: float) -> "CapFilters":
        """Size the filters for `n_vectors` vectors so that unrelated vectors rarely collide.

        Codes are added until random pairs with similarity exactly `cosine` collide at the target `recall`. Random
        rotations make the collision probability equal for all pairs at this angle, and higher for closer pairs.
        """
        n_filters = max(n_vectors, 1) * _FILTERS_PER_CODE / _FALSE_POSITIVES_PER_FILTER
        n_blocks = min(6, max(2, ceil(log(n_filters, _MAX_CODEWORDS))))
        code = cls(n_blocks, ceil(n_filters ** (1 / n_blocks)))
        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, _WIDTH)
        )
        left = normalise_rows(left)
        orthogonal = normalise_rows(
            orthogonal - left * np.sum(orthogonal * left, axis=1, keepdims=True)
        )
        right = cosine * left + sqrt(1 - cosine**2) * orthogonal
        for code_id in range(_MAX_CODES):
            (rows, hashes), (other_rows, other_hashes) = code.decode(
                left, code_id
            ), code.decode(right, code_id)
            matched_rows = rows[
                np.isin(
                    hashes + rows.astype(np.uint64),
                    other_hashes + other_rows.astype(np.uint64),
                )
            ]
            left = np.delete(left, matched_rows, axis=0)
            right = np.delete(right, matched_rows, axis=0)
            if len(left) <= (1 - recall) * _TRIAL_PAIRS:
                return cls(code.blocks, code.codewords, code_id + 1)
        raise ValueError(
            f"A cosine of {cosine} is too low to reach a recall of {recall} among {n_vectors} vectors."
        )

    @cached_property
    def codebook(self) -> np.ndarray:
        """The codewords for each block, scaled so that every filter direction has unit norm."""
        codewords = np.random.default_rng(1).standard_normal(
            (self.blocks, self.codewords, _WIDTH // self.blocks)
        )
        return (normalise_rows(codewords) / sqrt(self.blocks)).astype(np.float32)

    @cached_property
    def height(self) -> float:
        """The inner product threshold at which a vector matches `_FILTERS_PER_CODE` filters per code on average."""
        thresholds = np.linspace(1, -1, 20_001)
        area = np.cumsum((1 - thresholds**2) ** ((_WIDTH - 3) / 2))
        return float(
            thresholds[
                np.searchsorted(
                    area / area[-1], _FILTERS_PER_CODE / self.codewords**self.blocks
                )
            ]
        )

    def decode(
        self, vectors: np.ndarray, code_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all filter matches for one code as parallel arrays of vector indices and filter hashes.

        A codeword prefix is pruned unless its best completion over the remaining blocks exceeds the threshold.
        Every retained prefix therefore produces a match, and no matches are missed.
        """
        subvectors = (
            rotate_vectors(vectors, code_id)
            .astype(np.float32)
            .reshape(len(vectors), self.blocks, -1)
        )
        scores = subvectors.transpose(1, 0, 2) @ self.codebook.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        filter_hashes = np.full(len(vectors), code_id + 1, np.uint64)
        slack = max_scores.sum(axis=0) - self.height
        for losses in max_scores[:, :, None] - scores:
            prefix_indices, codeword_ids = np.nonzero(losses[rows] < slack[:, None])
            rows = rows[prefix_indices]
            slack = slack[prefix_indices] - losses[rows, codeword_ids]
            filter_hashes = mix64(filter_hashes[prefix_indices]) + codeword_ids.astype(
                np.uint64
            )
        return rows, mix64(filter_hashes)


def rotate_vectors(vectors: np.ndarray, code_id: int) -> np.ndarray:
    """Rotate vectors of any dimension into a code's coordinate system and normalise them.

    Random sign flips and Hartley transforms avoid building a rotation matrix. Vectors with fewer than `_WIDTH`
    dimensions are zero-padded, preserving angles; those with more are projected, preserving angles approximately.
    """
    rotated = np.pad(vectors, [(0, 0), (0, max(0, _WIDTH - vectors.shape[1]))])
    for signs in np.random.default_rng([2, code_id]).choice(
        [-1.0, 1.0], (3, rotated.shape[1])
    ):
        spectrum = np.fft.fft(rotated * signs)
        rotated = spectrum.real - spectrum.imag
    return normalise_rows(rotated[:, :_WIDTH])


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
