"""Algorithms on undirected graphs. Iterations are checkpointed to shared storage, so executor loss is cheap."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import explode_records
from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.settings import get_skew_threshold_rows
from trendloom.sources.scratch import Staged, materialize, stage

_MAX_RANK_CHECKPOINTS = 200
_RANK_STEPS_PER_CHECKPOINT = 4


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that identifies each node's connected component.

    `edges` has two columns of node IDs. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each iteration maps every node to its minimum-hash neighbour under a new seed and relabels the edges
    to match. The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    mappings: list[Staged] = []
    remaining = stage(edges.toDF("_a", "_b").filter("_a != _b"))
    while remaining.rows:
        # Most iterations run on a small contracted graph, which needs few tasks and no edge deduplication.
        num_tasks = math.ceil(
            remaining.rows / get_skew_threshold_rows(edges.sparkSession)
        )
        mapping = stage(
            _min_neighbour_by_hash(remaining.frame, seed=len(mappings)).coalesce(
                num_tasks
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining.frame, "_a", mapping), "_b", mapping
        ).filter("_a != _b")
        previous = remaining
        remaining = stage(
            _deduplicate_edges(relabelled) if num_tasks > 1 else relabelled
        )
        previous.discard()
        mappings.append(mapping)

    labelled = nodes.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, starting from the smallest, so that each is joined only once.
    composed = mappings.pop()
    while mappings:
        composed = stage(_relabel_nodes(mappings.pop().frame, "_new", composed))
    return _relabel_nodes(labelled, "component", composed)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")
    ).distinct()


def _min_neighbour_by_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (`_old`) to its neighbour with the smallest hash (`_new`).

    Odd seeds include the node itself as a candidate, so that isolated edges contract. Even seeds
    exclude it, so that all leaves of a hub get the same label in one iteration, regardless of the hub's hash.
    """
    pairs = [("_a", "_b"), ("_b", "_a")] + (
        [("_a", "_a"), ("_b", "_b")] if seed % 2 else []
    )
    candidates = edges.select(
        explode_records(
            {"_old": F.col(src), "_offer": F.col(dst)} for src, dst in pairs
        )
    )
    min_neighbour = F.min(F.struct(F.xxhash64(F.lit(seed), "_offer"), "_offer"))[
        "_offer"
    ]
    return candidates.groupBy("_old").agg(min_neighbour.alias("_new"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: Staged) -> DataFrame:
    joined = lookup(rows, mapping.renamed(_new="_name", _old=column), [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*rows.columns)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank of every node in `edges`, with a relative error of at most `tolerance`.

    `edges` has one row per edge: two distinct nodes and a positive weight. The result has the columns
    `node`, `links` (degree), `strength` (weighted degree) and `centrality`.

    The convergence criterion bounds the error at every node. A residual within m * teleport causes a relative
    error of at most m. So does one within m times the second term of `residual_scale`, since any multiple of the
    strength vector is stationary under the random walk. The error is therefore at most about twice `misfit`,
    the maximum scaled residual.
    """
    pairs = materialize(edges.toDF("node", "target", "weight"))
    links = pairs.unionByName(pairs.toDF("target", "node", "weight"))
    degrees = links.groupBy("node").agg(
        F.count("*").alias("links"), F.sum("weight").alias("strength")
    )
    nodes = stage(degrees, total=F.sum("strength"))
    if not nodes.rows:
        return nodes.frame.withColumn("centrality", F.lit(0.0))

    # Zero-weight self-loops carry each node's state forward, so that an iteration reads the ranks only once.
    links = links.unionByName(
        nodes.frame.selectExpr("node", "node AS target", "0 AS weight")
    )
    teleport = (1 - damping) / nodes.rows
    min_share = F.expr("greatest(min(rank / strength), 0)")
    initial_rank = teleport + damping * F.col("strength") / nodes.metrics["total"]
    ranks = stage(
        nodes.frame.withColumns({"rank": initial_rank, "earlier": initial_rank}),
        least_share=min_share,
    )
    step_sizes = _chebyshev_step_sizes(damping)
    for _ in range(_MAX_RANK_CHECKPOINTS):
        residual_scale = teleport + (1 - damping) * ranks.metrics[
            "least_share"
        ] * F.col("strength")
        previous = ranks
        updated = _rank_steps(links, ranks, teleport, damping, step_sizes)
        ranks = stage(
            updated,
            misfit=F.max(F.abs("residual") / residual_scale),
            least_share=min_share,
        )
        previous.discard()
        if ranks.metrics["misfit"] <= tolerance / (2 + tolerance):
            return ranks.frame.select(
                "node", "links", "strength", F.col("earlier").alias("centrality")
            )
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}.")


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes for Chebyshev acceleration, which needs about a third of the steps of power iteration.

    It applies because the transition matrix of an undirected graph has only real eigenvalues.
    """
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield step_size


def _rank_steps(
    links: DataFrame,
    ranks: Staged,
    teleport: float,
    damping: float,
    steps: Iterator[float],
) -> DataFrame:
    """Run one PageRank iteration, or several if the ranks can be broadcast, since iterating preserves their size."""
    updated = _rank_step(lookup(links, ranks, ["node"]), teleport, damping, next(steps))
    if fits_broadcast(ranks):
        for step_size in islice(steps, _RANK_STEPS_PER_CHECKPOINT - 1):
            updated = _rank_step(
                links.join(F.broadcast(updated), "node"), teleport, damping, step_size
            )
    return updated


def _rank_step(
    ranked_links: DataFrame, teleport: float, damping: float, step_size: float
) -> DataFrame:
    """Compute the next `rank`, and return it with the previous rank (`earlier`) and that rank's `residual`."""
    state_sql = [
        f"max(if(node = target, {name}, NULL)) AS {name}"
        for name in ("links", "strength", "rank", "earlier")
    ]
    power_step_sql = (
        f"{teleport}d + {damping}d * sum(rank * weight / strength) AS plain"
    )
    aggregated = ranked_links.groupBy("target").agg(
        *map(F.expr, [power_step_sql, *state_sql])
    )
    return aggregated.selectExpr(
        "target AS node",
        "links",
        "strength",
        f"earlier + {step_size}d * (plain - earlier) AS rank",
        "rank AS earlier",
        "plain - rank AS residual",
    )
