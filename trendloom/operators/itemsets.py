"""Co-occurrence counts for string items, such as title words or video niches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import fits_broadcast, lookup
from trendloom.operators.word_lists import word_codes
from trendloom.settings import get_shuffle_partitions
from trendloom.sources.scratch import Staged, materialize, stage

# Maximum number of basket items per stripe. One task pairs each of them with all subsequent items.
_STRIPE_SIZE = 64


def co_occurrences(
    baskets: DataFrame,
    item_prefix: str,
    weight_col: str,
    min_support: int = 1,
    summed: Sequence[str] = (),
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Return item pairs whose shared baskets have a total weight of at least `min_support`. Counts are exact.

    Each basket has an `items` array of distinct strings, `weight_col` and the `summed` columns. Items in the
    single-column DataFrame `ignored` are excluded. Pairs are ordered as `<item_prefix>_a` < `<item_prefix>_b`,
    with each item's support in `<weight_col>_a` and `<weight_col>_b`. `weight_col` and the `summed` columns
    are summed over the baskets that contain both items.
    """
    pairs, items = encoded_pairs(baskets, weight_col, min_support, summed, ignored)
    for side in "ab":
        item_lookup = items.renamed(
            code=f"code_{side}",
            item=f"{item_prefix}_{side}",
            support=f"{weight_col}_{side}",
        )
        # A lookup against a large table reads the left side twice, so materialize the pairs to avoid recomputing them.
        pairs = lookup(
            pairs if fits_broadcast(item_lookup) else materialize(pairs),
            item_lookup,
            [f"code_{side}"],
        )
    return pairs.select(
        f"{item_prefix}_a",
        f"{item_prefix}_b",
        f"{weight_col}_a",
        f"{weight_col}_b",
        weight_col,
        *summed,
    )


def encoded_pairs(
    baskets: DataFrame,
    weight_col: str,
    min_support: int = 1,
    summed: Sequence[str] = (),
    ignored: DataFrame | None = None,
) -> tuple[DataFrame, Staged]:
    """Return the `co_occurrences` pairs as `code_a` and `code_b`, and a lookup table of `code`, `item` and `support`.

    Avoids a self-join. Infrequent items are pruned first and the rest are dictionary-encoded, so a pair
    is two integers. Large baskets are split into stripes and distributed across tasks, and pairs are
    aggregated map-side before the shuffle.
    """
    sum_cols = [weight_col, *summed]
    baskets = materialize(
        baskets.select(
            F.monotonically_increasing_id().alias("_basket"), "items", *sum_cols
        )
    )
    supports = (
        baskets.select(F.explode("items").alias("_item"), weight_col)
        .groupBy("_item")
        .sum(weight_col)
    )
    candidates = supports.toDF("_item", "_support").filter(
        F.col("_support") >= min_support
    )
    included_items = (
        candidates
        if ignored is None
        else candidates.join(ignored.toDF("_item"), "_item", "left_anti")
    )
    frequent_items = stage(
        included_items.withColumn("_code", F.monotonically_increasing_id())
    )

    totals = (
        _pairs(_encode_baskets(baskets, frequent_items))
        .groupBy("_a", "_b")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    pairs = totals.filter(F.col(weight_col) >= min_support).toDF(
        "code_a", "code_b", *sum_cols
    )
    return pairs, frequent_items.renamed(_code="code", _item="item", _support="support")


def _encode_baskets(baskets: DataFrame, frequent_items: Staged) -> DataFrame:
    """Replace `items` with `_codes`, the integer codes of the frequent items, sorted by item text."""
    passthrough_cols = baskets.drop("items").columns
    if fits_broadcast(frequent_items):
        codes = word_codes(
            F.col("items"), frequent_items.renamed(_item="keyword", _code="code")
        )
        return baskets.select(*passthrough_cols, codes.alias("_codes"))
    basket_items = lookup(
        baskets.select(*passthrough_cols, F.explode("items").alias("_item")),
        frequent_items,
        ["_item"],
    )
    codes = F.sort_array(F.collect_list(F.struct("_item", "_code")))["_code"]
    return basket_items.groupBy(*passthrough_cols).agg(codes.alias("_codes"))


def _pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per pair of `_codes`, where `_a` precedes `_b` in the array."""
    stripe_starts = F.when(
        F.size("_codes") > 1,
        F.sequence(F.lit(1), F.size("_codes") - 1, F.lit(_STRIPE_SIZE)),
    )
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    stripes = baskets.withColumn("_start", F.explode(stripe_starts)).repartition(
        num_partitions, "_basket", "_start"
    )
    left_items = stripes.select(
        "*",
        F.posexplode(F.slice("_codes", F.col("_start"), _STRIPE_SIZE)).alias(
            "_offset", "_a"
        ),
    )
    subsequent_codes = F.slice(
        "_codes", F.col("_start") + F.col("_offset") + 1, F.size("_codes")
    )
    return left_items.select(
        "_a", F.explode(subsequent_codes).alias("_b"), *baskets.drop("_codes").columns
    )
