"""Test URL filtering against a brute-force scan of every rule."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from cupel.llm.urls import ALLOW, BLOCK, BloomFilter, apply_url_rules
from tests.llm.corpus import add_conflicting_columns, split_words
from tests.support import collect_sorted_values

RULES = [
    ("net", "/", BLOCK),
    ("Example.net", "/en/", ALLOW),
    ("a.example.net", "/e", BLOCK),
    ("org", None, ALLOW),
    ("org", None, ALLOW),
    ("example.org", "/é", ALLOW),
    ("example.org", "/é", BLOCK),
    *((f"listed{i}.example", f"/{i}", BLOCK) for i in range(400)),
]
HOSTS = [
    "net",
    "EXAMPLE.net",
    "a.example.net",
    "badexample.net",
    "example.net:80",
    "net.",
    "É.example.org",
]
HOSTS += [".net", ""]
PATHS = ["", "/", "/en", "/en/x?q=://org", "/EN/", "/été#/en/", "?/en/", "/\n"]
URLS = [
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    *(f"x://www.listed{i}.example/{i % 30}" for i in range(60)),
    *["http://hot.net/a"] * 60,
    *(None, "", "example.net/en/", "://net/" + "x" * 50_000),
]


def run_judge_urls(spark, urls, rules, **limits):
    pages_df = (
        spark.createDataFrame([(url,) for url in urls], "url string")
        .coalesce(2)
        .checkpoint()
    )
    rules_df = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(2)
    return apply_url_rules(
        add_conflicting_columns(pages_df, "row", "hits", "keys", "host"),
        rules_df,
        default="unlisted",
        **limits,
    )


def brute_force(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = "".join(split_words(host, lower_case=True))
    matching_rules = [
        (
            len(domain + (prefix or "")),
            verdict == BLOCK,
            domain.lower() + (prefix or ""),
            verdict,
        )
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain.lower()}") and path.startswith(prefix or "")
    ]
    return (
        url,
        host,
        path,
        *max(matching_rules, default=(None, "unlisted"))[-2:],
        "mine",
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_filter_bytes": 64, "max_broadcast_bytes": 0}],
    ids=["roomy", "overfull"],
)
def test_longest_matching_rule_takes_precedence(large, limits):
    result_df = run_judge_urls(
        large,
        URLS,
        [*RULES, (None, "/", BLOCK), ("", "", BLOCK), ("net", "/en", None)],
        **limits,
    )
    verdicts = collect_sorted_values(
        result_df, "url", "host", "path", "rule", "verdict", "hits"
    )
    assert Counter(verdicts) == Counter(map(brute_force, URLS))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(large):
    keys_df = large.range(0, 40_000, 1, 2).select(
        col("id").cast("string").alias("key"), "id"
    )
    might_contain = BloomFilter(
        keys_df.filter("id < 5000").select("key"), 2**20
    ).passes(array("key"))[0]
    matched_ids = collect_sorted_values(keys_df.filter(might_contain), "id")
    assert matched_ids[:5_000] == list(range(5_000))
    assert len(matched_ids) < 5_100


def test_handles_empty_pages_or_rules(large):
    assert run_judge_urls(large, [], RULES).isEmpty()
    assert collect_sorted_values(
        run_judge_urls(large, ["http://a.net/"], []), "rule", "verdict"
    ) == [(None, "unlisted")]
