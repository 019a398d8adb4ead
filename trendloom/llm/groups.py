"""Duplicate groups: reduce exact duplicates to one representative before a search, then propagate the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.graphs import with_components
from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.sources.scratch import materialize, stage


def with_representatives(df: DataFrame) -> DataFrame:
    """Mark one representative row per `digest`. Requires an `id`; rows with a null id or digest are not grouped.

    Adds `member` (the duplicate group's id), `copies` (its row count), `first_id` (its minimum `id`)
    and `represents`, which is true for the one row that takes part in the search.
    """
    digest = F.when(F.col("id").isNotNull(), F.col("digest"))
    indexed = materialize(
        df.withColumns({"digest": digest, "row": F.monotonically_increasing_id()})
    )
    groups = indexed.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups = groups.agg(
        F.min("row").alias("member"),
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    groups = stage(groups.filter("copies > 1"))
    member = F.coalesce("member", "row")
    joined = lookup(indexed, groups, ["digest"], "left")
    # The result is read several times. A broadcast join is cheap to recompute, but a shuffle join is not.
    return (joined if fits_broadcast(groups) else materialize(joined)).withColumns(
        {
            "member": member,
            "first_id": F.coalesce("first_id", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
            "represents": F.col("digest").isNotNull() & (member == F.col("row")),
        }
    )


def merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge transitively linked clusters, setting each member's `clan` to its connected component."""
    return (
        with_components(members, "clan", links)
        .withColumn("clan", F.col("component"))
        .drop("component")
    )


def with_component_ids(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add `component_id` (the minimum id in the row's cluster, or else among its exact duplicates) and `kept`."""
    min_ids = members.groupBy("clan").agg(F.min("first_id").alias("component_id"))
    duplicates = lookup(members.select("member", "clan", "first_id"), min_ids, ["clan"])
    duplicates = duplicates.filter("first_id != component_id").select(
        "member", "component_id"
    )
    component_id = F.coalesce("component_id", "first_id")
    return lookup(df, duplicates, ["member"], "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )
