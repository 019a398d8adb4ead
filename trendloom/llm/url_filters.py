"""URL filtering with manual host and path rules, falling back to association rules mined from labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.tasks import sanitise_text
from trendloom.operators.joins import lookup
from trendloom.settings import get_shuffle_partitions
from trendloom.sources.scratch import Staged, materialize, stage

_REPEATS_PER_ROW = 1000


class Rule(NamedTuple):
    """A manual rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for turning itemsets of up to `max_tokens` tokens into block rules.

    An itemset must reach both `min_support` (a fraction) and `min_count` among the distinct blocked URLs,
    and at least `min_confidence` of the labelled URLs containing it must be blocked. FP-growth enumerates every
    subset of a frequent basket, so URLs with more than `basket_size` tokens are split into overlapping baskets.
    Every token is still mined, but tokens that are far apart don't form a candidate together.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.95
    max_tokens: int = 3
    basket_size: int = 12


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed by component, e.g. `tld:com`, `host:shop`, `path:de`, `query:ref`."""

    def tokenise(prefix: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    host = F.regexp_replace(url_host(url), r"^.*@|\.?(:[0-9]*)?$", "")
    tld = F.substring_index(host, ".", -1)
    return F.array_distinct(
        F.concat(
            tokenise("host:", F.left(host, F.length(host) - F.length(tld))),
            tokenise("tld:", tld),
            tokenise("path:", url_path(url)),
            tokenise("query:", F.regexp_extract(url, "://[^?#]*([^#]*)", 1)),
        )
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("name")
        verdict = F.lit(rule.verdict).alias("verdict")
        best_match = best_match.when(is_match, F.struct(name, verdict))
    return best_match


def mine_block_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> Staged:
    """Mine rules (`tokens`, `support`, `confidence`, `rarest` token) from rows with `url` and a boolean `blocked`.

    FP-growth finds candidate itemsets that are frequent among blocked URLs. These are then counted over all
    labelled URLs, pre-aggregated by token list. A rule is pruned if a proper subset of its tokens also qualifies.
    Duplicate rows count once and null labels are ignored. The result is empty if no URLs are blocked.
    """
    deduped = (
        labelled_urls.select(sanitise_text("url").alias("url"), "blocked")
        .filter("blocked IS NOT NULL")
        .distinct()
    )
    tokenised = deduped.select(url_tokens(F.col("url")).alias("url_tokens"), "blocked")
    url_counts = tokenised.groupBy("url_tokens").agg(
        F.count_if("blocked").alias("bad"), F.count("*").alias("urls")
    )
    examples = stage(url_counts, bad=F.zeroifnull(F.sum("bad")))
    min_count = max(settings.min_count, settings.min_support * examples.metrics["bad"])

    matched = _match_rules(
        examples.frame, stage(_frequent_itemsets(examples.frame, min_count, settings))
    )
    itemset_counts = matched.groupBy("tokens", "rarest").agg(
        F.sum("bad").alias("bad"), F.sum("urls").alias("urls")
    )
    support = F.col("bad") / max(examples.metrics["bad"], 1)
    confidence = F.col("bad") / F.col("urls")
    rules = itemset_counts.filter(
        (F.col("bad") >= min_count) & (confidence >= settings.min_confidence)
    )
    rules = stage(
        rules.select(
            "tokens", "rarest", support.alias("support"), confidence.alias("confidence")
        )
    )

    redundant = _match_rules(
        rules.frame.select(F.col("tokens").alias("url_tokens")), rules
    ).filter("tokens != url_tokens")
    return stage(
        rules.frame.join(
            redundant.select(F.col("url_tokens").alias("tokens")), "tokens", "left_anti"
        )
    )


def with_url_verdicts(
    pages: DataFrame,
    manual_rules: Sequence[Rule],
    mined_rules: Staged,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `mined_rule`, `confidence` and `verdict` columns.

    A matching manual `rule` takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined rule,
    and allowed if not. If several mined rules match, the highest by confidence, then support, then tokens is
    reported. A URL that is null or has no `://` gets an empty host and path, and is allowed.
    """
    rows = pages.select(F.struct("*").alias("row"), sanitise_text(url_col).alias("url"))
    matched = _match_rules(
        rows.select("url", url_tokens(F.col("url")).alias("url_tokens")), mined_rules
    )
    best_matches = matched.groupBy("url").agg(
        F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    )
    enriched = lookup(rows, best_matches, ["url"], "left")
    enriched = enriched.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    enriched = enriched.withColumn(
        "written", longest_matching_rule(F.col("host"), F.col("path"), manual_rules)
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("written.name"),
        "mined_rule": F.array_join("mined.tokens", " "),
        "confidence": F.col("mined.confidence"),
        "verdict": F.coalesce(
            "written.verdict",
            F.when(F.col("mined").isNull(), "allow").otherwise("block"),
        ),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return enriched.select(row.alias("row")).select("row.*")


def _frequent_itemsets(
    examples: DataFrame, min_count: float, settings: MiningSettings
) -> DataFrame:
    """Return the sorted `tokens` itemsets in at least `min_count` blocked baskets, with their rarest token by URL count."""
    stride = max(1, settings.basket_size // 2)
    last_start = F.greatest(
        F.size("url_tokens") - settings.basket_size + stride, F.lit(1)
    )
    starts = examples.filter("bad > 0").withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start, F.lit(stride)))
    )
    baskets = stage(
        _replicate_baskets(
            starts.select(
                F.slice("url_tokens", "start", settings.basket_size).alias("items"),
                "bad",
            )
        )
    )
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(baskets.rows, 1)))
    itemsets = (
        fp_growth.setNumPartitions(get_shuffle_partitions(examples.sparkSession))
        .fit(baskets.frame)
        .freqItemsets
    )
    candidates = itemsets.filter(F.size("items") <= settings.max_tokens)
    candidates = materialize(candidates.select(F.sort_array("items").alias("tokens")))

    postings = candidates.select("tokens", F.explode("tokens").alias("token"))
    occurrences = examples.select(F.explode("url_tokens").alias("token"), "urls")
    occurrences = lookup(occurrences, postings.select("token").distinct(), ["token"])
    token_counts = lookup(
        postings,
        occurrences.groupBy("token").agg(F.sum("urls").alias("urls")),
        ["token"],
    )
    return token_counts.groupBy("tokens").agg(
        F.min(F.struct("urls", "token"))["token"].alias("rarest")
    )


def _replicate_baskets(baskets: DataFrame) -> DataFrame:
    """Repeat each basket `bad` times, as FP-growth takes no weights. Common baskets span tasks to avoid skew."""
    chunks = baskets.withColumn(
        "done", F.expr(f"explode(sequence(0, bad - 1, {_REPEATS_PER_ROW}))")
    )
    shuffled = chunks.repartition("items", "done")
    return shuffled.select(
        "items", F.expr(f"explode(sequence(1, least(bad - done, {_REPEATS_PER_ROW})))")
    ).select("items")


def _match_rules(urls: DataFrame, rules: Staged) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of its `url_tokens`.

    The rules form an inverted index keyed by their rarest token, so the join yields few false candidates.
    """
    probes = urls.withColumn("rarest", F.explode("url_tokens"))
    return lookup(probes, rules, ["rarest"]).filter(
        F.size(F.array_except("tokens", "url_tokens")) == 0
    )
