"""Find near-duplicate embeddings by joining on spherical-cap filter keys and verifying the candidate pairs."""

from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from xxhash import xxh3_128_digest

from trendloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    flatten_lists,
)
from trendloom.llm.buckets import (
    UnresolvedBuckets,
    Tile,
    map_tiles,
    find_shared_buckets,
)
from trendloom.llm.groups import (
    merge_components,
    with_component_ids,
    with_representatives,
)
from trendloom.llm.spherical_caps import CapFilters, normalise_rows
from trendloom.llm.tasks import Columns, with_computed_columns
from trendloom.operators.joins import lookup
from trendloom.sources.scratch import materialize

_ROUNDING_MARGIN = 1e-9
_DECODE_BATCH_SIZE = 512


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and target recall for a near-duplicate search.

    Pairs exactly at the `cosine` threshold are found with a probability of about `recall`, more similar pairs more
    often, and exact duplicates always. Pairs below the threshold are never linked. `block_size` bounds task memory.
    """

    cosine: float = 0.93
    recall: float = 0.995
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("The cosine must lie in (0, 1] and the recall in (0, 1).")

    def within_half_angle(self, pairs: pa.StructArray) -> Columns:
        """Flag vectors within half the threshold angle of a centre, which guarantees that they match each other."""
        unit_vectors = _to_unit_vectors(
            pa.concat_arrays([pairs.field("vector"), pairs.field("centre")])
        )
        cosines = np.sum(
            unit_vectors[: len(pairs)] * unit_vectors[len(pairs) :], axis=1
        )
        return {"close": cosines >= sqrt((1 + self.cosine) / 2) + _ROUNDING_MARGIN}

    def links(self, tile: Tile) -> Columns:
        """Return each linked row's link count and connected-component root (its first member) within a tile."""
        (left, right), unit_vectors, spaces = (
            tile.sides(),
            _to_unit_vectors(tile.rows["vector"]),
            tile["space"],
        )
        linked = (unit_vectors[left] @ unit_vectors[right].T >= self.cosine) & (
            spaces[left, None] == spaces[right]
        )
        if linked.any():
            linked &= tile.first_meetings()
        left_i, right_i = np.nonzero(linked)
        src = np.concatenate([left[left_i], right[right_i]])
        dst = np.concatenate([right[right_i], left[left_i]])
        counts = np.bincount(src, tile["copies"][dst], len(spaces)).astype(np.int64)
        roots = np.arange(len(spaces))
        while np.any(roots[src] != roots[dst]):
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        members = tile["member"]
        return {
            "member": members[counts > 0],
            "root": members[roots[counts > 0]],
            "links": counts[counts > 0],
        }


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: CosineSearch = CosineSearch(),
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` and `kept` for each input row. Extra columns are ignored.

    Vectors are compared only if they have the same dimension and, when `within` is set, the same value in that column.
    `n_links` is the number of other directly linked rows, `component_id` is the minimum id in the connected component,
    and `kept` is true if that equals the row's id. Null, empty and zero vectors, vectors with null or non-finite
    elements, and rows with a null id or `within` value are never linked. Repeated rows count as exact duplicates.
    """
    vector_type = embeddings.select(vector).schema[0].dataType
    values = F.col(vector).cast(
        "array<float>" if vector_type == ArrayType(FloatType()) else "array<double>"
    )
    group_key = F.col(within) if within else F.lit(0)
    vectors = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(group_key.isNotNull(), values).alias("vector"),
        F.xxhash64(group_key, F.array_size(values)).alias("space"),
    )
    max_space_size = (
        vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    compute_keys = partial(
        _compute_filter_keys,
        CapFilters.planned(max_space_size, search.cosine, search.recall),
    )
    rows = with_computed_columns(
        vectors,
        F.struct("vector", "space"),
        compute_keys,
        "keys array<long>, digest binary",
    )
    rows = with_representatives(rows)

    representatives = rows.filter("represents")
    members = representatives.select("member", "first_id", "copies", "space", "vector")
    members = members.join(
        find_shared_buckets(representatives.select("member", "keys")), "member"
    )
    members = materialize(
        members.withColumns({"clan": F.col("member"), "weight": F.lit(1)})
    )
    buckets = UnresolvedBuckets(members, search.block_size)
    if buckets.crowding:
        members = _assign_to_balls(
            members, materialize(buckets.proposals().select("member", "head")), search
        )
        buckets = UnresolvedBuckets(members, search.block_size)

    tiles = buckets.tiles(
        members.select("member", "clan", "buckets", "copies", "space", "vector")
    )
    links = map_tiles(tiles, search.links, "member long, root long, links long")
    links = materialize(links.unionByName(_count_links_within_balls(members)))
    components = merge_components(
        members.withColumn("clan", F.col("member")), links.select("member", "root")
    )

    clustered = with_component_ids(
        rows.select("id", "member", "first_id", "copies"), components
    )
    with_counts = lookup(
        clustered,
        links.groupBy("member").agg(F.sum("links").alias("links")),
        ["member"],
        "left",
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return with_counts.select(
        F.col("id").alias(id_column), n_links.alias("n_links"), "component_id", "kept"
    )


def _assign_to_balls(
    members: DataFrame, proposals: DataFrame, search: CosineSearch
) -> DataFrame:
    """Assign each member to the cluster of its candidate centre (`head`) if within half the threshold angle of it."""
    centres = members.selectExpr("member AS head", "space", "vector AS centre").join(
        proposals, "head", "left_semi"
    )
    pairs = lookup(
        members.select("member", "space", "vector").join(proposals, "member"),
        centres,
        ["head", "space"],
    )
    flagged = with_computed_columns(
        pairs, F.struct("vector", "centre"), search.within_half_angle, "close boolean"
    )
    assigned = members.join(
        flagged.filter("close").select("member", "head"), "member", "left"
    )
    return materialize(
        assigned.withColumn("clan", F.coalesce("head", "clan")).drop("head")
    )


def _count_links_within_balls(members: DataFrame) -> DataFrame:
    """Count links within each ball without pairwise comparison: by the triangle inequality, all members are linked."""
    balls = members.groupBy("clan").agg(
        F.sum("copies").alias("rows"), F.expr("any(member != clan) AS gathered")
    )
    ball_members = lookup(
        members.select("member", "clan", "copies"), balls.filter("gathered"), ["clan"]
    )
    return ball_members.selectExpr("member", "clan AS root", "rows - copies AS links")


def _compute_filter_keys(filters: CapFilters, batch: pa.StructArray) -> Columns:
    values, offsets = flatten_lists(batch.field("vector"))
    dims = np.diff(offsets)
    spaces = batch.field("space").to_numpy()
    valid_mask = (segment_sums(~np.isfinite(values), offsets) == 0) & (
        segment_sums(values != 0, offsets) > 0
    )
    rows = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.int64)]
    dim_groups = (
        np.flatnonzero(valid_mask & (dims == dim))
        for dim in np.unique(dims[valid_mask])
    )
    for chunk in (
        part
        for group in dim_groups
        for part in np.array_split(group, len(group) // _DECODE_BATCH_SIZE + 1)
    ):
        unit_vectors = normalise_rows(
            values[offsets[chunk, None] + np.arange(dims[chunk[0]])]
        )
        for code in range(filters.codes):
            matched_rows, filter_keys = filters.decode(unit_vectors, code)
            rows.append(chunk[matched_rows])
            keys.append(filter_keys.view(np.int64) ^ spaces[chunk[matched_rows]])
    rows = np.concatenate(rows)
    keys = np.concatenate(keys)
    digests = [
        (
            xxh3_128_digest(
                spaces[row].tobytes()
                + values[offsets[row] : offsets[row + 1]].tobytes()
            )
            if is_valid
            else None
        )
        for row, is_valid in enumerate(valid_mask)
    ]
    key_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
    return {
        "keys": lists(key_offsets, keys[np.argsort(rows, kind="stable")]),
        "digest": digests,
    }


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    padded = np.zeros((len(vectors), np.diff(offsets).max()))
    rows = offsets_to_segment_ids(offsets)
    padded[rows, np.arange(len(values)) - offsets[rows]] = values
    return normalise_rows(padded)
