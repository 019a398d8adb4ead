"""Detect benchmark contamination in training texts using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every sequence of t words, the k-gram with the minimum hash is selected as a fingerprint, so two texts that
share t consecutive words also share a fingerprint. Documents and benchmark items are joined on fingerprint, and
each hit is expanded to the full windows around it. Windows are verified by comparing their words, so hash
collisions cannot cause false matches. Item ids are joined last to avoid fan-out on phrases shared by many items.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from trendloom.llm.tasks import Columns, sanitise_text, with_computed_columns
from trendloom.llm.words import Words, non_punctuation
from trendloom.operators.joins import lookup
from trendloom.sources.scratch import Staged, materialize, stage

_FINGERPRINT_SCHEMA = """n_words long,
    fingerprints array<struct<fingerprint: long, position: int, behind: array<string>, ahead: array<string>>>"""

# Trade-off: longer k-grams give fewer chance matches, while shorter ones produce fewer fingerprints.
_KGRAM_RATIO = 0.6

# Size of the bitmaps produced by Spark's bitmap functions.
_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class _Sieve:
    """A 2 to 32 MB bitmap of benchmark fingerprints that pre-filters the join input, with no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, fingerprints: Staged) -> "_Sieve":
        num_bits = 2 ** min(28, max(24, (256 * fingerprints.rows).bit_length()))
        bit_indices = fingerprints.frame.select(
            (F.pmod("fingerprint", F.lit(num_bits)) + 1).alias("place")
        )
        bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("place"))
        buckets = bit_indices.groupBy(F.bitmap_bucket_number("place")).agg(bitmap)
        bits = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
        for bucket_number, bucket_bitmap in buckets.collect():
            bits[bucket_number - 1] = np.frombuffer(bucket_bitmap, np.uint8)
        return cls(bits.ravel())

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints & (8 * len(self.bits) - 1)
        return self.bits[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each input row.

    `benchmark` must have `item_id` and `text`; extra columns in either table are ignored. Text is tokenised on
    non-alphanumeric ASCII characters, with A-Z lower-cased. A word is a hit if it is part of a match with `window`
    consecutive words of an item, or with an entire shorter item. `spans` holds the runs of hit words, from `start`
    to `end` (exclusive), and `item_ids` the sorted ids of the matched items. A document is contaminated if it has
    hits and they make up at least `min_percent` of its words.

    Null and empty texts have no words and never match. Rows are evaluated independently, even with null or
    duplicate ids. Duplicate items count once, and an item with a null id produces hits but is not listed.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = with_computed_columns(
        benchmark,
        sanitise_text("text"),
        partial(_item_fingerprints, window),
        _FINGERPRINT_SCHEMA,
    )
    windows = materialize(_build_item_windows(items, window))
    item_index = stage(
        windows.select("fingerprint", "back", "length").distinct(),
        lengths=F.collect_set("length"),
    )

    thresholds = np.unique(
        _guarantee_thresholds(np.array(item_index.metrics["lengths"], np.int64), window)
    ).tolist()
    fingerprint_fn = partial(
        _document_fingerprints, window, thresholds, _Sieve.of(item_index)
    )
    texts = docs.select(F.col(id_column).alias("id"), sanitise_text(text).alias("text"))
    fingerprinted = with_computed_columns(
        texts, F.col("text"), fingerprint_fn, _FINGERPRINT_SCHEMA
    )
    fingerprinted = materialize(
        fingerprinted.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    hits = lookup(
        fingerprinted.select("row", F.inline("fingerprints")),
        item_index,
        ["fingerprint"],
    )
    overlaps = fingerprinted.select("row", "id", "n_words").join(
        _confirmed(hits, windows), "row", "left"
    )
    n_hit = F.zeroifnull(F.array_size("hit_words")).cast("long")
    return overlaps.select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(_runs(F.col("hit_words")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return each item window containing a fingerprint, with `words`, `length` and the fingerprint's offset `back`."""
    length = F.least("n_words", F.lit(window)).cast("int").alias("length")
    fingerprints = items.select("item_id", length, F.inline("fingerprints"))
    min_offset = F.greatest(F.col("length") - F.size("ahead"), F.lit(0))
    max_offset = F.greatest(
        min_offset, F.least(F.size("behind"), F.lit(window - _kgram_length(window)))
    )
    exploded = fingerprints.withColumn(
        "back", F.explode(F.sequence(min_offset, max_offset))
    )
    return exploded.select("item_id", "fingerprint", "back", "length", _window_text())


def _window_text() -> Column:
    """Concatenate `length` words starting `back` words before a fingerprint, or return null if out of bounds."""
    n_before = F.col("back")
    n_ahead = F.col("length") - F.col("back")
    words = F.concat_ws(
        " ", F.reverse(F.slice("behind", 1, n_before)), F.slice("ahead", 1, n_ahead)
    )
    return F.when(
        (n_before <= F.size("behind")) & (n_ahead <= F.size("ahead")), words
    ).alias("words")


def _confirmed(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify fingerprint hits against full windows and return each row's sorted `hit_words` positions and `item_ids`.

    Windows that occur in the same set of items share a `roster` key, so item ids are joined once per passage.
    """
    window_items = windows.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    window_items = materialize(
        window_items.withColumn("roster", F.xxhash64("item_ids"))
    )
    candidates = hits.select(
        "row",
        (F.col("position") - F.col("back")).alias("start"),
        "length",
        _window_text(),
    )
    matches = lookup(candidates, window_items.select("words", "roster"), ["words"])
    spans = F.collect_set(F.struct("start", "length"))
    covered = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
    )
    passages = matches.groupBy("row", "roster").agg(
        F.array_distinct(covered).alias("hit_words")
    )
    passage_items = lookup(
        passages, window_items.select("roster", "item_ids").distinct(), ["roster"]
    )
    return passage_items.groupBy("row").agg(
        _union_arrays("hit_words"), _union_arrays("item_ids")
    )


def _union_arrays(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(
        column
    )


def _runs(positions: Column) -> Column:
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _guarantee_thresholds(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the threshold t per item length. Short items round down to a power of two to limit winnowing passes."""
    return np.where(
        lengths >= window, window, 2 ** np.log2(np.maximum(lengths, 1)).astype(np.int64)
    )


def _kgram_length(threshold: int) -> int:
    return ceil(_KGRAM_RATIO * threshold)


def winnow(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams in each `threshold`-word window, keeping ties."""
    kgram_length = _kgram_length(threshold)
    hashes = words.gram_hashes(kgram_length).view(np.int64)
    num_windows = max(0, len(words) - threshold + 1)
    shifts = [
        slice(offset, offset + num_windows)
        for offset in range(threshold - kgram_length + 1)
    ]
    min_hashes = hashes[:num_windows].copy()
    is_full_window = words.remaining[:num_windows] >= threshold
    for shift in shifts[1:]:
        np.minimum(min_hashes, hashes[shift], out=min_hashes)
    selected = np.zeros(len(words), bool)
    for shift in shifts:
        selected[shift] |= is_full_window & (hashes[shift] == min_hashes)
    positions = np.flatnonzero(selected)
    return positions, hashes[positions]


def _item_fingerprints(window: int, texts: pa.Array) -> Columns:
    words = Words(pc.ascii_lower(texts), non_punctuation)
    thresholds = _guarantee_thresholds(words.counts, window)
    by_threshold = {}
    for threshold in np.unique(thresholds).tolist():
        positions, hashes = winnow(words, threshold)
        by_threshold[threshold] = np.stack([positions, hashes])[
            :, thresholds[words.text_of[positions]] == threshold
        ]
    return _attach_context(words, by_threshold, window)


def _document_fingerprints(
    window: int, stretches: Sequence[int], sieve: _Sieve, texts: pa.Array
) -> Columns:
    words = Words(pc.ascii_lower(texts), non_punctuation)
    by_threshold = {}
    for threshold in stretches:
        positions, hashes = winnow(words, threshold)
        by_threshold[threshold] = np.stack([positions, hashes])[:, sieve.passes(hashes)]
    return _attach_context(words, by_threshold, window)


def _attach_context(
    words: Words, by_threshold: dict[int, np.ndarray], window: int
) -> Columns:
    """Add enough context words to each fingerprint for the longest window of its t. `behind` is in reverse order."""
    merged = np.zeros((3, 0), np.int64)
    for threshold, group in by_threshold.items():
        merged = np.hstack(
            [
                merged,
                np.vstack(
                    [group, np.full(group.shape[1], min(window, 2 * threshold - 1))]
                ),
            ]
        )
    indices, hashes, max_lengths = merged[:, np.argsort(merged[0], kind="stable")]
    positions = (
        indices - words.offsets[np.searchsorted(words.offsets, indices, "right") - 1]
    )
    n_before = np.minimum(positions, max_lengths - 1)
    n_ahead = np.minimum(words.remaining[indices], max_lengths)
    fingerprints = to_struct_array(
        fingerprint=hashes,
        position=positions,
        behind=lists(
            lengths_to_offsets(n_before),
            words.strings.take(-concat_ranges(1 - indices, n_before)),
        ),
        ahead=lists(
            lengths_to_offsets(n_ahead),
            words.strings.take(concat_ranges(indices, n_ahead)),
        ),
    )
    return {
        "n_words": words.counts,
        "fingerprints": lists(np.searchsorted(indices, words.offsets), fingerprints),
    }
