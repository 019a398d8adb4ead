"""Self-join of members that share a key, without materializing all candidate pairs per key.

Members sharing a key form a bucket. The `clan` column identifies a cluster: a set of members that need no
further comparison with each other. A search first tries to merge members into the clusters of their buckets'
representatives (`head`), which resolves a near-duplicate group of any size in linear time. The rest of each
bucket is split into blocks. Each pair of blocks left to compare is a tile: a bounded unit of work that any
task can process.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import offsets_to_segment_ids, flatten_lists, run_start_mask
from trendloom.llm.tasks import Columns, map_batches
from trendloom.operators.joins import lookup
from trendloom.settings import get_shuffle_partitions
from trendloom.sources.scratch import stage

TILE_KEY = ["bucket", "left_block", "right_block"]
TILE_FIELDS = "bucket long, left_block long, right_block long, on_right boolean"

_KEY_BITS = 57
_TILES_PER_BATCH = 256


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """For each `member`, return the 64-bit `keys` it shares with other members as `buckets`, rarest first.

    The high bits of a bucket ID hold floor(log2(size)), so sorting by ID puts smaller buckets first. A member's
    `centrality` is the total size of its shared buckets.
    """
    postings = members.select("member", F.explode("keys").alias("key"))
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    bucket = F.shiftleft(F.floor(F.log2("count")), _KEY_BITS).bitwiseOR(
        F.col("key").bitwiseAND(2**_KEY_BITS - 1)
    )
    by_member = lookup(postings, shared_keys, ["key"]).groupBy("member")
    return by_member.agg(
        F.sort_array(F.collect_list(bucket)).alias("buckets"),
        F.sum("count").alias("centrality"),
    )


def is_large(bucket: Column, block_size: int) -> Column:
    """Check whether the size encoded in a bucket ID is roughly `block_size` or larger."""
    return F.shiftright(bucket, _KEY_BITS) >= block_size.bit_length() - 1


class UnresolvedBuckets:
    """Buckets containing more than one cluster, deduplicated by member set, keeping the lowest bucket ID.

    The input has columns `member`, `buckets`, `centrality`, `clan` (cluster ID) and `weight` (the number of block
    slots the member occupies). A bucket's representative is the most central member of its largest cluster, or a
    random member of that cluster if `seed` is given.
    """

    def __init__(self, members: DataFrame, block_size: int, seed: int | None = None):
        self._block_size = block_size
        self._least_block = max(block_size // 8, 2)
        priority = (
            F.col("centrality") if seed is None else F.xxhash64(F.lit(seed), "member")
        )
        self._postings = members.withColumn("merit", priority).withColumn(
            "bucket", F.explode("buckets")
        )
        self._postings = self._postings.select(
            "member", "clan", "weight", "merit", "bucket"
        )
        cluster_stats = self._postings.groupBy("bucket", "clan").agg(
            F.count("*").alias("members"),
            F.sum("weight").alias("weight"),
            F.max(F.struct("merit", "member")).alias("head"),
            F.bit_xor(F.xxhash64("member")).alias("roster"),
        )
        bucket_stats = cluster_stats.groupBy("bucket").agg(
            F.count("*").alias("clans"),
            F.sum("weight").alias("size"),
            F.bit_xor("roster").alias("roster"),
            F.max(F.struct("members", "head", "clan", "weight")).alias("largest"),
        )
        by_member_set = bucket_stats.filter("clans > 1").groupBy(
            "roster", "clans", "size", "largest"
        )
        deduplicated = by_member_set.agg(F.min("bucket").alias("bucket"))
        estimated_tiles = self._open_blocks() * (
            self._open_blocks() + self._settled_blocks()
        )
        self._buckets = stage(
            deduplicated.drop("roster"), crowding=F.sum(estimated_tiles - 1)
        )

    def __bool__(self) -> bool:
        return self._buckets.rows > 0

    @property
    def crowding(self) -> int:
        """The estimated number of tiles in excess of one per bucket; 0 if all buckets are small."""
        return self._buckets.metrics["crowding"] or 0

    def proposals(self, in_pairs: bool = True) -> DataFrame:
        """Return a merge candidate (`head`, `other_clan`) for each (`member`, `clan`).

        The candidate is the most frequent representative of the member's buckets outside its own cluster.
        If `in_pairs` is false, two-member buckets are ignored.
        """
        candidates = lookup(self._postings, self._buckets, ["bucket"]).filter(
            "clan != largest.clan"
        )
        if not in_pairs:
            candidates = candidates.filter("clans > 2 OR largest.members > 1")
        target = F.struct(
            F.col("largest.head.member").alias("head"),
            F.col("largest.clan").alias("other_clan"),
        )
        top_candidates = candidates.groupBy("member", "clan").agg(
            F.mode(target, deterministic=True).alias("leader")
        )
        return top_candidates.select("member", "clan", "leader.*")

    def pooled_members(self) -> DataFrame:
        """Return the members of unresolved buckets, merging small `buckets` with the same largest cluster into pools.

        These buckets mostly overlap, so pooling shuffles each member once per pool instead of once per bucket.
        Members that shared an unresolved bucket still share one. Each cluster gets as many pools as the blocks its
        buckets would fill with no overlap, which keeps a pool at about one block regardless of the bucket count.
        """
        is_small = F.col("size") <= self._least_block
        buckets = self._buckets.frame.select(
            "bucket", "size", F.col("largest.clan").alias("leader")
        )
        pools = (
            buckets.filter(is_small)
            .groupBy("leader")
            .agg(F.ceil(F.sum("size") / self._block_size).alias("pools"))
        )
        # Pool IDs have no size prefix, so they sort before all bucket IDs.
        pool_id = F.xxhash64(
            "leader", F.pmod(F.xxhash64("bucket"), "pools")
        ).bitwiseAND(2**_KEY_BITS - 1)
        new_bucket_id = (
            F.when(is_small, pool_id).otherwise(F.col("bucket")).alias("number")
        )
        bucket_mapping = lookup(buckets, pools, ["leader"], "left").select(
            "bucket", new_bucket_id
        )
        by_member = lookup(self._postings, bucket_mapping, ["bucket"]).groupBy(
            "member", "clan", "weight"
        )
        return by_member.agg(
            F.sort_array(F.collect_set("number")).alias("buckets"),
            F.max("merit").alias("centrality"),
        )

    def tiles(self, member_data: DataFrame) -> DataFrame:
        """Replicate each row of `member_data` once per tile that its `member` belongs to.

        In a large bucket, the largest cluster gets dedicated blocks, which are not compared with each other.
        """
        num_unresolved = self._open_blocks()
        num_resolved = self._settled_blocks()
        resolved = (num_resolved > 0) & (F.col("clan") == F.col("largest.clan"))
        hashed = F.xxhash64("member")
        block = F.when(
            resolved, num_unresolved + F.pmod(hashed, num_resolved)
        ).otherwise(F.pmod(hashed, num_unresolved))
        num_tiles = F.when(resolved, num_unresolved).otherwise(
            num_unresolved + num_resolved
        )
        assigned = lookup(self._postings, self._buckets, ["bucket"])
        assigned = assigned.select(
            "member", "bucket", block.alias("block"), num_tiles.alias("partners")
        )
        tiled = assigned.join(member_data, "member").withColumn(
            "partner", F.expr("explode(sequence(0, partners - 1))")
        )
        return tiled.select(
            "bucket",
            F.least("block", "partner").alias("left_block"),
            F.greatest("block", "partner").alias("right_block"),
            (F.col("block") > F.col("partner")).alias("on_right"),
            *member_data.columns,
        )

    def _open_weight(self) -> Column:
        return F.col("size") - F.when(
            F.col("size") > self._least_block, F.col("largest.weight")
        ).otherwise(0)

    def _open_blocks(self) -> Column:
        return F.ceil(self._open_weight() / self._block_size)

    def _settled_blocks(self) -> Column:
        """Return the number of blocks dedicated to the largest cluster.

        When the other members are few, they are cheap to replicate, so the cluster is split into more, smaller tiles.
        """
        block_size = F.least(
            F.greatest(self._open_weight(), F.lit(self._least_block)),
            F.lit(self._block_size),
        )
        return F.ceil((F.col("size") - self._open_weight()) / block_size)


@dataclass(frozen=True)
class Tile:
    """The rows of a pair of blocks in a bucket (left block first), or of one block compared with itself."""

    rows: pa.RecordBatch

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the left and right blocks."""
        if self["left_block"][0] == self["right_block"][0]:
            return np.arange(len(self.rows)), np.arange(len(self.rows))
        return np.flatnonzero(~self["on_right"]), np.flatnonzero(self["on_right"])

    def first_meetings(self) -> np.ndarray:
        """Return a mask of the (left, right) row pairs that are in different clusters and share no earlier bucket.

        This deduplicates candidate pairs: each is selected in exactly one tile.
        """
        (left, right), clusters = self.sides(), self["clan"]
        buckets, offsets = flatten_lists(self.rows["buckets"])
        is_earlier = buckets < self["bucket"][0]
        _, codes, counts = np.unique(
            buckets[is_earlier], return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        incidence = np.zeros((len(self.rows), np.count_nonzero(counts > 1)), np.float32)
        incidence[
            offsets_to_segment_ids(offsets)[is_earlier][is_shared],
            (np.cumsum(counts > 1) - 1)[codes[is_shared]],
        ] = 1
        return (
            (left[:, None] < right)
            & (clusters[left, None] != clusters[right])
            & (incidence[left] @ incidence[right].T == 0)
        )


def map_tiles(
    rows: DataFrame, function: Callable[[Tile], Columns], fields: str
) -> DataFrame:
    """Apply `function` to each tile and combine the NumPy columns it returns into a DataFrame."""
    shuffled = rows.repartition(get_shuffle_partitions(rows.sparkSession), *TILE_KEY)
    return map_batches(
        shuffled.sortWithinPartitions(*TILE_KEY, "on_right", "member"),
        partial(_apply, function),
        fields,
    )


def _apply(
    function: Callable[[Tile], Columns], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tiles = (
        pa.concat_batches([rows for _, rows in runs])
        for _, runs in groupby(_runs(batches), itemgetter(0))
    )
    results = (function(Tile(rows)) for rows in tiles if len(rows) > 1)
    while chunk := list(islice(results, _TILES_PER_BATCH)):
        yield {
            name: np.concatenate([result[name] for result in chunk])
            for name in chunk[0]
        }


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in TILE_KEY]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*keys)), len(batch)]
        ):
            yield tuple(key[start] for key in keys), batch.slice(start, stop - start)
