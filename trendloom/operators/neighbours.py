"""Exact and approximate top-k maximum inner product search.

Queries have the columns `query` and `vector`, members have `member` and `vector`, and results have `query`,
`member`, `similarity` and `place`. To exclude members from a query's results, list them in its `excluded`
column if there are few, or pass a `barred` DataFrame of (`query`, `member`) pairs. Vectors may use a compact,
caller-defined encoding, which `unpack` decodes on the executors.

Both inputs are partitioned into tiles of bounded size. A task scores one tile at a time with a matrix
multiplication and keeps only the top k members per query, so the cross product is never materialized as rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.functions.columns import pushdown_barrier
from trendloom.functions.scores import round_score_fast
from trendloom.operators.joins import lookup
from trendloom.operators.ranking import top_per_group
from trendloom.operators.tiles import TopKScorer, Unpacker, plain_vectors
from trendloom.settings import get_shuffle_partitions
from trendloom.sources.scratch import materialize, stage

logger = logging.getLogger(__name__)

_TILE_KEYS = ["_query_shard", "_member_shard"]
_QUANTILE_ERROR = 1e-4
_MAX_BEAM_WIDTH = 1000

# Approximate number of rows sampled per cell to estimate region sizes.
_SAMPLES_PER_CELL = 16

# Queries are streamed while members are held in memory, so a task can handle more queries than members.
_QUERIES_PER_MEMBER = 4

_BISECTION_STEPS = 10


@dataclass(frozen=True)
class SearchSettings:
    """Tile sizing and index parameters.

    A tile holds at most about `tile_rows` queries and members. One in `fan_out` members is sampled as the
    centroid of an index cell. Beyond `tile_rows` cells, cell count and cell size grow at the same rate.
    Neighbouring cells form regions of up to about `region_tiles * tile_rows` members. Each query probes its
    `beam` nearest cells, and the beam width is doubled until a sample of `audited_queries` queries reaches
    `target_recall`.
    """

    tile_rows: int = 8192
    fan_out: int = 512
    beam: int = 6
    target_recall: float = 0.88
    audited_queries: int = 400
    region_tiles: int = 32


DEFAULT_SEARCH = SearchSettings()


def exact_nearest(
    queries: DataFrame,
    members: DataFrame,
    count: int,
    barred: DataFrame | None = None,
    settings: SearchSettings = DEFAULT_SEARCH,
    by_direction: bool = False,
    unpack: Unpacker = plain_vectors,
) -> DataFrame:
    """Return the top `count` members per query by brute force, breaking ties by lowest member ID.

    The cost is O(queries * members). Members are counted first; if they fit in one tile, they are broadcast
    to avoid shuffling the queries. With `by_direction`, the norms of the member vectors are ignored.
    """
    scorer = TopKScorer(count, by_direction, unpack)
    num_member_shards = math.ceil(members.count() / settings.tile_rows)
    if num_member_shards <= 1:
        return _search_one_tile(queries, members, scorer, barred)

    staged = stage(queries)
    num_query_shards = max(1, math.ceil(staged.rows / settings.tile_rows))
    shard_count_cols = {
        "_query_shards": F.lit(num_query_shards),
        "_member_shards": F.lit(num_member_shards),
    }
    return _search_tiles(
        staged.frame.withColumns(shard_count_cols),
        members.withColumns(shard_count_cols),
        scorer,
        barred,
    )


def nearest_with_norm_pruning(
    queries: DataFrame,
    members: DataFrame,
    count: int,
    barred: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return the same result as `exact_nearest`, for unit-norm queries and members with widely varying norms.

    A member's norm is an upper bound on its score. Members are therefore searched in descending norm order,
    in buckets that grow fourfold, and a query is complete once its k-th score exceeds every remaining norm
    (Teflioudi et al., 2015).
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    staged = stage(members.withColumn("length", norm))
    bucket_rows = settings.tile_rows
    remaining = staged.frame
    pending = materialize(queries)
    top_k = None
    while True:
        cutoff = -1.0
        if bucket_rows < staged.rows:
            # Undersize the bucket slightly: a single extra member would replicate every query to another tile.
            quantile = min(1.0, 1 - bucket_rows / staged.rows + 2 * _QUANTILE_ERROR)
            (cutoff,) = staged.frame.approxQuantile(
                "length", [quantile], _QUANTILE_ERROR
            )
        bucket = remaining.filter(F.col("length") > cutoff)
        remaining = remaining.filter(F.col("length") <= cutoff)
        nearest = exact_nearest(pending, bucket.drop("length"), count, barred, settings)
        top_k = materialize(
            nearest
            if top_k is None
            else _merge_top_k(nearest.unionByName(top_k).drop("place"), count)
        )
        completed = top_k.filter(
            (F.col("place") == count)
            & (round_score_fast("similarity") > round_score_fast(F.lit(cutoff)))
        )
        if (
            cutoff < 0
            or (
                pending := materialize(pending.join(completed, "query", "left_anti"))
            ).isEmpty()
        ):
            return top_k
        bucket_rows *= 4


def approximate_nearest(
    queries: DataFrame,
    members: DataFrame,
    count: int,
    settings: SearchSettings = DEFAULT_SEARCH,
    unpack: Unpacker = plain_vectors,
) -> DataFrame:
    """Return the approximate top `count` members per query, using an index over all members.

    The beam width is tuned on a sample of queries, then every query is searched once. Only queries with fewer
    than `count` results are retried with wider beams. The returned similarities are exact. Falls back to exact
    search if the members fit in one tile. Both inputs are read several times.
    """
    member_count = members.count()
    if member_count <= settings.tile_rows:
        return exact_nearest(queries, members, count, settings=settings, unpack=unpack)

    index = _Index(members, member_count, settings, unpack)
    beam = _tune_beam_width(index, queries, count)
    results = []
    while beam < _MAX_BEAM_WIDTH:
        top_k = stage(
            index.search(queries, count, beam),
            filled=F.count_if(F.col("place") == count),
        )
        if top_k.metrics["filled"] == queries.count():
            return reduce(DataFrame.unionByName, results, top_k.frame)
        queries = materialize(
            queries.join(
                top_k.frame.filter(F.col("place") == count), "query", "left_anti"
            )
        )
        results.append(top_k.frame.join(queries, "query", "left_anti"))
        beam *= 4
    return reduce(
        DataFrame.unionByName, results, index.search(queries, count, _MAX_BEAM_WIDTH)
    )


def _tune_beam_width(index: "_Index", queries: DataFrame, count: int) -> int:
    """Double the beam width until a query sample reaches the target recall or the width reaches its limit.

    A true neighbour is found if and only if the beam covers its cell, so no trial search is needed.
    """
    settings = index.settings
    query_sample = materialize(
        queries.orderBy(F.hash("query"), "query").limit(settings.audited_queries)
    )
    ground_truth = exact_nearest(
        query_sample, index.members, count, settings=settings, unpack=index.unpack
    )
    true_cells = index.members.join(F.broadcast(ground_truth), "member").select(
        "query", index.cells(1)[0].alias("home")
    )
    probed_cells = F.broadcast(
        query_sample.select("query", index.cells(_MAX_BEAM_WIDTH).alias("cells"))
    )
    ranks = (
        true_cells.join(probed_cells, "query")
        .select(F.array_position("cells", F.col("home")))
        .toArrow()[0]
        .to_numpy()
    )
    beam = settings.beam
    while beam < _MAX_BEAM_WIDTH and len(ranks):
        recall = np.mean((ranks > 0) & (ranks <= beam))
        logger.info("Recall with a beam of %d: %s", beam, recall)
        if recall >= settings.target_recall:
            break
        beam *= 2
    return beam


class _Index:
    """An inverted file (IVF) index with centroids sampled from the members.

    Each member is assigned to the cell of its nearest centroid, and cells are grouped into regions. A query is
    routed once to each region it probes and gets one result list per region. Most probed cells share a few
    regions, so a wider beam adds little shuffle volume. Only the centroids are collected to the driver: about
    130,000 for a billion members with the default settings.
    """

    def __init__(
        self,
        members: DataFrame,
        member_count: int,
        settings: SearchSettings,
        unpack: Unpacker,
    ):
        self.members = members
        self.settings = settings
        self.unpack = unpack
        sc = members.sparkSession.sparkContext
        self._cell_rows = max(
            settings.fan_out,
            math.isqrt(member_count * settings.fan_out // settings.tile_rows),
        )
        sample = members.filter(
            F.pmod(F.xxhash64("member"), F.lit(self._cell_rows)) == 0
        ).toArrow()
        sample = (
            sample.sort_by("member")
            if len(sample)
            else members.orderBy("member").limit(1).toArrow()
        )
        centroids = unpack(sample["vector"].combine_chunks())
        self._centres = sc.broadcast(centroids)

        rows_per_core = max(
            settings.tile_rows, 2 * member_count // sc.defaultParallelism
        )
        self._region_rows = min(
            settings.region_tiles * settings.tile_rows, rows_per_core
        )
        cell_sizes = self._loads(members, "member", self.cells(1), len(centroids))
        self._region_of = _assign_regions(centroids, cell_sizes, self._region_rows)
        self._member_shards = _shards(
            np.bincount(self._region_of, cell_sizes), self._region_rows
        )

    def cells(self, beam: int) -> Column:
        """Return the IDs of the `beam` cells whose centroids are nearest to `vector`, nearest first."""
        centroids = self._centres
        scorer = TopKScorer(beam, by_direction=True, unpack=self.unpack)

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array) -> pa.Array:
            top_k = scorer.positions(
                pa.table({"vector": vectors}), centroids.value
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                np.arange(0, top_k.size + 1, top_k.shape[1], dtype=np.int32),
                top_k.ravel(),
            )

        return nearest_cells("vector")

    def search(self, queries: DataFrame, count: int, beam: int) -> DataFrame:
        """Return each query's top `count` members from its `beam` nearest cells.

        Regions with many queries or members are split into multiple shards on that side.
        """
        query_counts = self._loads(
            queries,
            "query",
            self._regions_of(self.cells(beam)),
            len(self._member_shards),
        )
        num_shards = {
            "query": _shards(query_counts, _QUERIES_PER_MEMBER * self._region_rows),
            "member": self._member_shards,
        }
        members = self._dealt(self.members, "member", "query", 1, num_shards)
        combined = members.unionByName(
            self._dealt(queries, "query", "member", beam, num_shards),
            allowMissingColumns=True,
        )
        tiles = combined.repartitionById(
            int(num_shards["query"] @ num_shards["member"]), "tile"
        )
        partial_results = tiles.sortWithinPartitions("tile", "is_query").mapInArrow(
            TopKScorer(count, unpack=self.unpack).score_regions,
            _result_schema(queries, self.members),
        )
        return _merge_top_k(partial_results.drop("place"), count)

    def _dealt(
        self,
        rows: DataFrame,
        side: str,
        other_side: str,
        beam: int,
        num_shards: dict[str, np.ndarray],
    ) -> DataFrame:
        """Replicate each row to every `tile` that needs it, filtering its `cells` to that tile's region."""
        routed = rows.withColumn("cells", pushdown_barrier(self.cells(beam)))
        exploded = routed.withColumn(
            "_region", F.explode(self._regions_of(F.col("cells")))
        )
        region = F.col("_region")
        tile_counts = num_shards["query"] * num_shards["member"]
        shard_count_cols = {
            f"_{name}_shards": _entry(counts, region)
            for name, counts in num_shards.items()
        }
        sharded = exploded.withColumns(shard_count_cols).select(
            "*", _hash_shard(side).alias(f"_{side}_shard"), _explode_shards(other_side)
        )
        tile_offset = _entry(np.cumsum(tile_counts) - tile_counts, region)
        tile_id = (
            tile_offset
            + F.col("_query_shard") * F.col("_member_shards")
            + F.col("_member_shard")
        )
        return sharded.select(
            *rows.columns,
            tile_id.cast("int").alias("tile"),
            F.lit(side == "query").alias("is_query"),
            F.filter(
                "cells", lambda cell: _entry(self._region_of, cell) == region
            ).alias("cells"),
        )

    def _regions_of(self, cells: Column) -> Column:
        return F.array_distinct(
            F.transform(cells, lambda cell: _entry(self._region_of, cell))
        )

    def _loads(
        self, rows: DataFrame, side: str, bucket_ids: Column, num_buckets: int
    ) -> np.ndarray:
        """Estimate the row count per cell or region. Used only for load balancing; does not affect results."""
        sample_interval = max(1, self._cell_rows // _SAMPLES_PER_CELL)
        sample = rows.filter(F.pmod(F.hash(side), F.lit(sample_interval)) == 0)
        counts = (
            sample.select(F.explode_outer(bucket_ids).alias("place"))
            .groupBy("place")
            .count()
            .toArrow()
        )
        return sample_interval * np.bincount(
            counts["place"].to_numpy(), counts["count"].to_numpy(), num_buckets
        )


def _assign_regions(
    centroids: np.ndarray, cell_sizes: np.ndarray, max_rows: int
) -> np.ndarray:
    """Return the region ID of each cell.

    Cells are bisected by centroid direction until each cluster has at most `max_rows` members or a single cell.
    """
    unit_vectors = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
    )
    cell_to_region = np.zeros(len(centroids), int)
    num_regions = 0
    stack = [np.arange(len(centroids))]
    while stack:
        cells = stack.pop()
        if len(cells) == 1 or cell_sizes[cells].sum() <= max_rows:
            cell_to_region[cells], num_regions = num_regions, num_regions + 1
        else:
            mask = _bisect_points(unit_vectors[cells])
            stack += [cells[mask], cells[~mask]]
    return cell_to_region


def _bisect_points(points: np.ndarray) -> np.ndarray:
    """Return a mask for the first of two k-means clusters, initialized by a median split on the principal axis."""
    centred = points - points.mean(axis=0)
    principal_axis = np.linalg.eigh(np.nan_to_num(centred.T @ centred))[1][:, -1]
    mask = np.argsort(np.argsort(centred @ principal_axis)) >= len(points) // 2
    for _ in range(_BISECTION_STEPS):
        centroid_a = points[mask].mean(axis=0)
        centroid_b = points[~mask].mean(axis=0)
        new_mask = (points - (centroid_a + centroid_b) / 2) @ (
            centroid_a - centroid_b
        ) > 0
        if new_mask.any() and not new_mask.all():
            mask = new_mask
    return mask


def _shards(row_counts: np.ndarray, max_rows: int) -> np.ndarray:
    return np.maximum(1, np.ceil(row_counts / max_rows)).astype(int)


def _entry(values: np.ndarray, position: Column) -> Column:
    # Spark constant-folds this into a single literal. Passing the array to `lit` would cost one JVM call per element.
    return F.from_json(F.lit(str(values.tolist())), "array<int>")[position]


def _search_one_tile(
    queries: DataFrame, members: DataFrame, scorer: TopKScorer, barred: DataFrame | None
) -> DataFrame:
    if barred is not None:
        queries = _with_exclusions(queries, members.select("member"), barred)
    broadcast_members = queries.sparkSession.sparkContext.broadcast(members.toArrow())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scorer.score(
                pa.table(batch), broadcast_members.value
            ).to_batches()

    return queries.mapInArrow(score_batches, _result_schema(queries, members))


def _search_tiles(
    queries: DataFrame, members: DataFrame, scorer: TopKScorer, barred: DataFrame | None
) -> DataFrame:
    """Score every query shard against every member shard and merge the per-tile top-k results."""
    members = members.withColumn("_member_shard", _hash_shard("member"))
    queries = queries.select(
        "*", _hash_shard("query").alias("_query_shard"), _explode_shards("member")
    )
    if barred is not None:
        queries = _with_exclusions(
            queries, members.select("member", "_member_shard"), barred
        )
    tiles = _group_by_tile(queries).cogroup(
        _group_by_tile(members.select("*", _explode_shards("query")))
    )
    partial_results = tiles.applyInArrow(
        lambda left, right: scorer.score(left, right), _result_schema(queries, members)
    )
    return _merge_top_k(partial_results.drop("place"), scorer.count)


def _merge_top_k(partial_results: DataFrame, count: int) -> DataFrame:
    # A query's partial results are in different tasks, so ranking before the shuffle would not drop any rows.
    repartitioned = partial_results.repartition(
        get_shuffle_partitions(partial_results.sparkSession), "query"
    )
    return top_per_group(
        repartitioned,
        ["query"],
        [round_score_fast("similarity").desc(), "member"],
        count,
    )


def _with_exclusions(
    queries: DataFrame, member_assignments: DataFrame, barred: DataFrame
) -> DataFrame:
    """Add each query's `excluded` members, collected per tile so that no list exceeds the tile size."""
    join_keys = ["query", *member_assignments.drop("member").columns]
    exclusions = (
        lookup(barred, member_assignments, ["member"])
        .groupBy(*join_keys)
        .agg(F.collect_list("member").alias("excluded"))
    )
    return queries.join(exclusions, join_keys, "left")


def _group_by_tile(df: DataFrame) -> GroupedData:
    # Both sides may derive from the same DataFrame, so `cogroup` needs fresh aliases to disambiguate their columns.
    columns = [
        F.col(name).alias(name)
        for name in df.drop("_query_shards", "_member_shards").columns
    ]
    return (
        df.select(*columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )


def _hash_shard(side: str) -> Column:
    return F.pmod(F.xxhash64(side, F.lit(side)), F.col(f"_{side}_shards"))


def _explode_shards(side: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.col(f"_{side}_shards") - 1)
    ).alias(f"_{side}_shard")


def _result_schema(queries: DataFrame, members: DataFrame) -> StructType:
    id_schema = StructType([queries.schema["query"], members.schema["member"]])
    return id_schema.add("similarity", "double").add("place", "integer").toNullable()
