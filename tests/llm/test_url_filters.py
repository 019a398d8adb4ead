"""Tests for manual URL rules against known verdicts, and for mined rules against brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpus import collect_ordered, land, generate_text
from trendloom.llm.queries import page_verdicts
from trendloom.llm.url_filters import (
    MiningSettings,
    Rule,
    mine_block_rules,
    url_tokens,
    with_url_verdicts,
)


def make_labelled_urls(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_longest_matching_manual_rule_takes_precedence(spark, tmp_path):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/de/#top": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "ftp://com/de/a://b.com/fr/": ("com", "/de/a://b.com/fr/", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = page_verdicts(spark, land(tmp_path, pages=enumerate(expected)))
    assert collect_ordered(verdicts_df, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_mined_rules_and_verdicts_match_brute_force(spark, as_if_large):
    rng, rows = random.Random(5), []
    for page in range(600):
        site, tld, folder, key = map(
            rng.choice, (["news", "shop", "free-win"], ["com", "net"], "abc", "qr")
        )
        blocked = (
            site == "free-win"
            or (tld, folder) == ("net", "a")
            or (site, folder, key) == ("shop", "b", "q")
        )
        rows.append(
            (
                f"http://{site}.{tld}/{folder}/{page}?{key}=1",
                blocked != (rng.random() < 0.02),
            )
        )
    train_df = make_labelled_urls(
        spark, rows + rows[:1] * 300 + [("http://free-win.com", None)]
    )
    mined_rules = mine_block_rules(
        train_df, MiningSettings(min_support=0.05, min_confidence=0.9)
    )

    tokens = dict(
        train_df.select("url", F.sort_array(url_tokens(F.col("url")))).collect()
    )
    itemsets = {
        url: [items for k in (1, 2, 3) for items in combinations(basket, k)]
        for url, basket in tokens.items()
    }
    counts = Counter(
        (items, blocked) for url, blocked in rows for items in itemsets[url]
    )
    min_count = 0.05 * sum(blocked for _, blocked in rows)
    candidates = [
        set(items)
        for items, blocked in counts
        if blocked and counts[items, True] >= max(min_count, 9 * counts[items, False])
    ]
    minimal_itemsets = [
        sorted(items)
        for items in candidates
        if not any(other < items for other in candidates)
    ]
    assert sorted(row.tokens for row in mined_rules.frame.collect()) == sorted(
        minimal_itemsets
    )
    assert {len(items) for items in minimal_itemsets} == {1, 2, 3}

    for row in with_url_verdicts(train_df, [], mined_rules).collect():
        assert (row.verdict == "block") == any(
            items <= set(tokens[row.url]) for items in candidates
        )


def test_mined_rules_apply_to_unseen_hosts_unless_overridden_by_manual_rules(spark):
    rows = [
        (f"http://cheap-{goods}.com/{page}", goods == "pills")
        for goods in ("pills", "trips")
        for page in range(5)
    ]
    urls = ["http://pills4u.net/", "http://cheap.net/", "http://pills.org/"]
    pages_df = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    manual_rules = [
        Rule("allow", "org"),
        Rule("allow", "cheap.net"),
        Rule("block", "cheap.net"),
    ]
    verdicts_df = with_url_verdicts(
        pages_df, manual_rules, mine_block_rules(make_labelled_urls(spark, rows))
    )
    assert collect_ordered(verdicts_df, "mined_rule") == [
        "host:pills",
        None,
        "host:pills",
    ]
    assert collect_ordered(verdicts_df, "verdict") == ["block", "block", "allow"]


def test_mines_trailing_tokens_of_frequent_urls_exceeding_basket_size(spark):
    path = "/".join(dict.fromkeys(generate_text("path", 45).split()))
    rows = [
        (f"http://a.com/{path}/{last}/{page}", last == "scam")
        for last in ("scam", "fine")
        for page in range(4)
    ]
    assert collect_ordered(
        mine_block_rules(
            make_labelled_urls(spark, rows), MiningSettings(basket_size=8)
        ).frame,
        "tokens",
    ) == [["path:scam"]]
