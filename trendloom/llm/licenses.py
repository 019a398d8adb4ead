"""License detection: match texts against license templates with patience alignment and report the coverage."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendloom.llm.arrays import (
    lists,
    lookup_indices,
    concat_ranges,
    to_struct_array,
    run_start_mask,
)
from trendloom.llm.license_templates import TEMPLATES, LicenseTemplate
from trendloom.llm.patience import patience_alignment
from trendloom.llm.tasks import Columns, sanitise_text, with_computed_columns
from trendloom.llm.words import Words, alphanumeric

# Maximum gap within a match, in words (e.g. a copyright holder's name). Also capped at the template's length.
MAX_GAP_WORDS = 20

_MARGIN_WORDS = 2


class _Match(NamedTuple):
    """A template match with its first and last word index. `fit` is matched words minus missing and inserted words."""

    fit: int
    template: int
    coverage: float
    first: int
    last: int


class LicenseScanner:
    """Aligns each template with the passages of a text where the template's word bigrams cluster.

    Aligning passages rather than the whole text lets a word act as a unique anchor even if it also occurs
    elsewhere, and prevents words scattered across a long text from adding up to a false positive.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0.5 < min_coverage <= 1:
            raise ValueError("The least coverage must lie in (0.5, 1].")
        self._names = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._min_coverage = min_coverage
        words = _words(pa.array([template.text for template in templates], pa.string()))
        if np.any(words.counts < 2):
            raise ValueError("A template needs at least two words.")
        self._vocabulary = words.vocabulary
        self._lengths = words.counts
        self._wordings = [
            words.codes[start:stop].tolist() for start, stop in pairwise(words.offsets)
        ]
        required_words = _words(
            pa.array([template.essential for template in templates], pa.string())
        )
        codes = lookup_indices(required_words.strings, self._vocabulary)
        self._essential = [
            set(codes[start:stop].tolist())
            for start, stop in pairwise(required_words.offsets)
        ]
        positions = np.flatnonzero(words.remaining > 1)
        self._pairs, self._pair_owners = np.unique(
            [self._pair_keys(words.codes, positions), words.text_of[positions]], axis=1
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the license matches in each text. Overlaps are resolved by best fit, then by template order."""
        words = _words(texts)
        codes = lookup_indices(words.strings, self._vocabulary)
        candidates = (
            self._aligned(codes, *passage) for passage in self._passages(words, codes)
        )
        covered, matches = np.zeros(len(words), bool), []
        for match in sorted(
            filter(None, candidates), key=lambda match: (-match.fit, match.template)
        ):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                matches.append(match)
        matches.sort(key=lambda match: match.first)
        first, last, template_ids = (
            np.array(
                [(match.first, match.last, match.template) for match in matches], int
            )
            .reshape(-1, 3)
            .T
        )
        licenses = to_struct_array(
            license=self._names.take(template_ids),
            coverage=np.array([match.coverage for match in matches]),
            start=words.characters_before(words.starts[first]),
            end=words.characters_before(words.ends[last]),
        )
        return {"licenses": lists(np.searchsorted(first, words.offsets), licenses)}

    def _pair_keys(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            codes[positions].astype(np.int64) * len(self._vocabulary)
            + codes[positions + 1]
        )

    def _passages(self, words: Words, codes: np.ndarray) -> Iterator[list[int]]:
        """Return [template id, start, stop] for each passage that shares enough bigrams with a template.

        A missing word breaks two bigrams. The threshold lets insertions break half of those left at minimum coverage.
        """
        positions = np.flatnonzero(
            (codes[:-1] >= 0) & (codes[1:] >= 0) & (words.remaining[:-1] > 1)
        )
        keys = self._pair_keys(codes, positions)
        range_starts = np.searchsorted(self._pairs, keys)
        counts = np.searchsorted(self._pairs, keys, "right") - range_starts
        template_ids = self._pair_owners[concat_ranges(range_starts, counts)]
        order = np.argsort(template_ids, kind="stable")
        template_ids = template_ids[order]
        positions = np.repeat(positions, counts)[order]

        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        exceeds_gap = (
            np.diff(positions, prepend=0)
            > np.minimum(self._lengths[template_ids], MAX_GAP_WORDS) + 2
        )
        first_hits = np.flatnonzero(
            run_start_mask(template_ids, text_ids) | exceeds_gap
        )
        hit_counts = np.diff(first_hits, append=len(positions))
        has_enough_hits = hit_counts >= (self._min_coverage - 0.5) * (
            self._lengths[template_ids[first_hits]] - 1
        )
        first_hits, last_hits = (
            first_hits[has_enough_hits],
            (first_hits + hit_counts - 1)[has_enough_hits],
        )
        starts = np.maximum(
            positions[first_hits] - _MARGIN_WORDS, words.offsets[text_ids[first_hits]]
        )
        stops = np.minimum(
            positions[last_hits] + 2 + _MARGIN_WORDS,
            words.offsets[text_ids[first_hits] + 1],
        )
        return iter(np.column_stack([template_ids[first_hits], starts, stops]).tolist())

    def _aligned(
        self, codes: np.ndarray, template_id: int, start: int, stop: int
    ) -> _Match | None:
        passage = codes[start:stop].tolist()
        template = self._wordings[template_id]
        required_words = self._essential[template_id]
        if not required_words.issubset(passage):
            return None
        pairs = patience_alignment(passage, template)
        coverage = len(pairs) / len(template)
        if coverage < self._min_coverage or not required_words.issubset(
            template[i] for _, i in pairs
        ):
            return None
        first = start + pairs[0][0]
        last = start + pairs[-1][0]
        return _Match(
            3 * len(pairs) - len(template) - (last - first + 1),
            template_id,
            coverage,
            first,
            last,
        )


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add or replace the `licenses` column, which lists the template matches in the text, ordered by position.

    Each match has a `license`, `start` and `end` in code points, and `coverage`, the fraction of the template's
    words that were aligned. Matching ignores punctuation, line breaks and ASCII case. A notice repeated back
    to back is reported once. Null and empty texts have no matches, and each row is scanned independently.
    """
    schema = "licenses array<struct<license: string, coverage: double, start: int, end: int>>"
    return with_computed_columns(
        docs, sanitise_text(text), LicenseScanner(templates, min_coverage).scan, schema
    )


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), alphanumeric)
