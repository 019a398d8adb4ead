"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each document is indexed in one bucket per (coordinate, value) pair of its signature, and two documents are
candidates if they collide in at least T buckets. Such a pair must collide in one of its prefix buckets (all
but the T - 1 largest), so only those are joined. The larger buckets are only probed for the pairs that the
join found, and a pair is pruned as soon as it can't reach T (Li, Lu and Lu, 2008). Candidates are then
verified against their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trendloom.llm.arrays import (
    lists,
    odd_multipliers,
    lengths_to_offsets,
    segment_sums,
    flatten_lists,
    concat_ranges,
    run_start_mask,
)
from trendloom.llm.buckets import (
    TILE_FIELDS,
    TILE_KEY,
    UnresolvedBuckets,
    Tile,
    is_large,
    map_tiles,
    find_shared_buckets,
)
from trendloom.llm.groups import (
    merge_components,
    with_component_ids,
    with_representatives,
)
from trendloom.llm.tasks import Columns, sanitise_text, with_computed_columns
from trendloom.llm.words import Words, non_space
from trendloom.operators.joins import lookup
from trendloom.sources.scratch import Staged, materialize, stage

# Shingle capacity of one slot in a block. Longer documents occupy several slots.
_SHINGLES_PER_PLACE = 1024
_COORDINATE_BITS = 8
_COORDINATES_PER_PROBE = 16
_PAIRS_PER_PROBE = 50_000

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature array<long>"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two texts are linked if the Jaccard similarity of
    their shingle sets is at least `similarity`. `miss_rate` bounds the false negative rate at the threshold;
    more similar pairs are missed far less often. `block_size` bounds task memory and doesn't affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-5
    block_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.coordinates <= 2**_COORDINATE_BITS
        ):
            raise ValueError(
                "Use shingles of a word or more, a similarity in (0, 1] and 1 to 256 coordinates."
            )
        if not self.min_collisions:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for this similarity and miss rate."
            )

    @cached_property
    def min_collisions(self) -> int:
        """The match threshold T: the most collisions that can be required without exceeding `miss_rate`."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def is_similar(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= (size + other_size - intersection_size) * threshold.numerator
        )

    def signatures(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle set, along with the set's size, digest and signature.

        Each signature value stores its coordinate in its lowest bits.
        """
        hashes, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        permuted = (
            hashes.view(np.uint64) * multiplier
            for multiplier in odd_multipliers(self.coordinates, seed=2)
        )
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(values, offsets[:-1][sizes > 0])
                for values in permuted
            ]
        )
        values = min_hashes.view(np.int64) & -(2**_COORDINATE_BITS) | np.arange(
            self.coordinates
        )
        return {
            "shingles": lists(offsets, hashes),
            "n_shingles": sizes,
            "digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in np.split(hashes, offsets[1:-1])
            ],
            "signature": lists(
                lengths_to_offsets((sizes > 0) * self.coordinates), values.ravel()
            ),
        }

    def candidates(self, tile: Tile) -> Columns:
        """Return the rows of a tile that have at least T collisions with another row in the tile."""
        indices = np.union1d(*self._colliding(tile))
        return {name: tile[name][indices] for name in [*TILE_KEY, "on_right", "member"]}

    def links(self, tile: Tile) -> Columns:
        """Verify a tile's candidate pairs and return enough edges between components to connect all verified pairs."""
        first, second = self._colliding(tile)
        hashes, offsets = flatten_lists(tile.rows["shingles"])
        sizes = np.diff(offsets)
        components = tile["clan"].copy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(first)), len(first)]
        ):
            row, others = first[start], second[start:stop]
            others = others[components[others] != components[row]]
            row_hashes = hashes[offsets[row] : offsets[row + 1]]
            other_hashes = hashes[concat_ranges(offsets[others], sizes[others])]
            is_shared = (
                row_hashes.take(np.searchsorted(row_hashes, other_hashes), mode="clip")
                == other_hashes
            )
            similar_rows = others[
                self.is_similar(
                    segment_sums(is_shared, lengths_to_offsets(sizes[others])),
                    sizes[row],
                    sizes[others],
                )
            ]
            if len(similar_rows):
                to_merge = components[np.append(similar_rows, row)]
                components[np.isin(components, to_merge)] = to_merge.min()
        changed = components != tile["clan"]
        return {"clan": tile["clan"][changed], "other_clan": components[changed]}

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles, and the per-text offsets."""
        words = Words(pc.ascii_lower(texts), non_space)
        is_complete = (
            words.remaining
            >= np.minimum(words.counts, self.shingle_words)[words.text_of]
        )
        hashes = words.gram_hashes(self.shingle_words)[is_complete].view(np.int64)
        offsets = lengths_to_offsets(is_complete)[words.offsets]
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_distinct = run_start_mask(hashes, words.text_of[is_complete])
        return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]

    def _colliding(self, tile: Tile) -> np.ndarray:
        (left, right), sizes = tile.sides(), tile["n_shingles"]
        size_filter = self.is_similar(
            np.minimum(sizes[left, None], sizes[right]), sizes[left, None], sizes[right]
        )
        first, second = np.nonzero(tile.first_meetings() & size_filter)
        signatures = flatten_lists(tile.rows["signature"])[0].reshape(
            -1, self.coordinates
        )
        batches = np.array_split(
            np.stack([left[first], right[second]]),
            len(first) // _PAIRS_PER_PROBE + 1,
            axis=1,
        )
        return np.hstack([self._probed(pairs, signatures) for pairs in batches])

    def _probed(self, pairs: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Return the pairs with at least T collisions. Signatures encode bucket membership, so no bucket is read."""
        mismatches = np.zeros(pairs.shape[1], np.int64)
        for start in range(0, self.coordinates, _COORDINATES_PER_PROBE):
            values = signatures[:, start : start + _COORDINATES_PER_PROBE]
            mismatches += np.count_nonzero(values[pairs[0]] != values[pairs[1]], axis=1)
            can_reach_threshold = mismatches <= self.coordinates - self.min_collisions
            pairs = pairs[:, can_reach_threshold]
            mismatches = mismatches[can_reach_threshold]
        return pairs


def find_near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each input row. Other columns are ignored.

    `component_id` is the smallest id in the connected component, and only the document with that id is kept.
    A text shorter than a shingle is treated as a single shingle. Rows with a null id, a null text or no words
    are never linked and are always kept. Repeated rows count as exact duplicates and get identical results.
    """
    texts = docs.select(F.col(id_column).alias("id"), sanitise_text(text).alias("text"))
    signatures = with_representatives(
        with_computed_columns(
            texts, F.col("text"), method.signatures, _SIGNATURE_SCHEMA
        ).drop("text")
    )

    candidates = _find_duplicate_candidates(signatures.filter("represents"), method)
    members = candidates.frame.drop("id", "digest")
    sets = _recompute_shingle_sets(texts, candidates.frame, method)
    if candidates.metrics["in_large_lists"]:
        members = _prune_false_candidates(members, sets, method)
    members, buckets = _link_to_bucket_leaders(members, sets, method)
    if buckets:
        pooled = materialize(buckets.pooled_members())
        members = merge_components(
            members,
            _find_remaining_links(
                pooled, UnresolvedBuckets(pooled, method.block_size), sets, method
            ),
        )

    grouped = with_component_ids(
        signatures.select("id", "n_shingles", "member", "first_id"), members
    )
    return grouped.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def _find_duplicate_candidates(representatives: DataFrame, method: MinHash) -> Staged:
    """Return members with at least T shared buckets as singleton components, with their prefix buckets in `buckets`."""
    shared_buckets = find_shared_buckets(
        representatives.select("member", F.col("signature").alias("keys"))
    )
    prefix_length = F.size("buckets") - method.min_collisions + 1
    prefixes = shared_buckets.filter(prefix_length > 0).withColumn(
        "buckets", F.slice("buckets", 1, prefix_length)
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("weight")
    members = representatives.select(
        "member", "id", "first_id", "digest", F.col("member").alias("clan"), weight
    )
    return stage(
        members.join(prefixes, "member"),
        in_large_lists=F.count_if(_in_large_bucket(method)),
    )


def _in_large_bucket(method: MinHash) -> Column:
    return is_large(F.array_max("buckets"), method.block_size)


def _recompute_shingle_sets(
    texts: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Return each member's `shingles`. Sets are larger than texts, so they are recomputed for the few candidates."""
    candidate_texts = lookup(
        texts, members.select("id", "member", F.col("digest").alias("wanted")), ["id"]
    ).distinct()
    sets = with_computed_columns(
        candidate_texts,
        F.col("text"),
        method.signatures,
        f"{_SIGNATURE_SCHEMA}, shingles array<long>",
    )
    return materialize(
        sets.filter("digest = wanted").select(
            "member", "n_shingles", "signature", "shingles"
        )
    )


def _prune_false_candidates(
    members: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Remove members from large buckets if they have too many unique shingles to match any other member there.

    Short texts that share boilerplate collide often without being duplicates. Counting shingles rules
    them out in linear time, whereas pairwise comparison would be quadratic.
    """
    large_bucket_sets = lookup(
        sets,
        members.filter(_in_large_bucket(method)).select("member"),
        ["member"],
        "left_semi",
    )
    by_shingle = large_bucket_sets.select(
        "member", "n_shingles", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        F.count("*").alias("uses"),
        F.max("member").alias("member"),
        F.max("n_shingles").alias("size"),
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.col("count")
    unique_counts = shingle_counts.filter("uses = 1").groupBy("member", "size").count()
    dissimilar = unique_counts.filter(
        ~method.is_similar(max_overlap, size, max_overlap)
    )
    remaining_buckets = F.filter(
        "buckets",
        lambda bucket: F.isnull("count") | ~is_large(bucket, method.block_size),
    )
    return materialize(
        members.join(dissimilar, "member", "left")
        .withColumn("buckets", remaining_buckets)
        .drop("size", "count")
    )


def _link_to_bucket_leaders(
    members: DataFrame, sets: DataFrame, method: MinHash
) -> tuple[DataFrame, UnresolvedBuckets]:
    """Link members to bucket leaders, repeating with new leaders while `crowding` halves but exceeds the block size.

    Two-member buckets are left to the tile pass: a leader saves no comparison, and a failed pair would be sent twice.
    """
    buckets = UnresolvedBuckets(members, method.block_size)
    seeds = count()
    while buckets:
        proposals = stage(buckets.proposals(in_pairs=False))
        members = materialize(
            merge_components(members, _confirmed(proposals, sets, method))
        )
        previous_load = buckets.crowding
        buckets = UnresolvedBuckets(members, method.block_size, next(seeds))
        if not method.block_size < buckets.crowding <= previous_load / 2:
            break
    return members, buckets


def _confirmed(proposals: Staged, sets: DataFrame, method: MinHash) -> DataFrame:
    leaders = sets.select(
        F.col("member").alias("head"), F.struct(*sets.columns).alias("other")
    )
    leaders = lookup(
        leaders, proposals.frame.select("head").distinct(), ["head"], "left_semi"
    )
    pairs = lookup(lookup(sets, proposals, ["member"]), leaders, ["head"])
    collisions = F.size(F.array_intersect("signature", "other.signature"))
    intersection_size = F.size(F.array_intersect("shingles", "other.shingles")).cast(
        "long"
    )
    is_similar = method.is_similar(
        intersection_size, F.col("n_shingles"), F.col("other.n_shingles")
    )
    return pairs.filter((collisions >= method.min_collisions) & is_similar).select(
        "clan", "other_clan"
    )


def _find_remaining_links(
    members: DataFrame, buckets: UnresolvedBuckets, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Find each tile's candidates from signatures alone, then send only their shingle sets to it for verification."""
    memberships = members.select("member", "clan", "buckets")
    tiles = buckets.tiles(memberships.join(sets.drop("shingles"), "member"))
    candidates = map_tiles(
        tiles, method.candidates, f"{TILE_FIELDS}, member long"
    ).join(memberships, "member")
    return map_tiles(
        lookup(sets, candidates, ["member"]), method.links, "clan long, other_clan long"
    )
