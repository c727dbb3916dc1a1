"""Test the general-purpose operators on code paths that only run for large or skewed inputs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, zeroifnull

from cupel.operators.components import connected_components
from cupel.operators.joins import join_skewed, build_key_filter, salt_count
from cupel.operators.ordered import OrderedGroups, number_rows
from cupel.operators.skew import MAX_SAMPLES, sample_heavy_keys, compute_sample_stride
from cupel.operators.substrings import find_first_substring_matches
from tests.brute_force.audits import find_connected_components
from tests.brute_force.values import group_by
from tests.support import create_large_data_session, collect_sorted_values


@pytest.fixture(scope="module")
def large(spark):
    return create_large_data_session(spark)


@pytest.fixture(scope="module")
def skewed(large):
    """Return a DataFrame where a third of the rows share one key, a third have a null key, and most timestamps tie."""
    return large.range(0, 900, 1, 3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS key",
        "timestamp_micros(id * 7 % 5) AS time",
        "id",
        "IF(id % 4 = 0, NULL, id * 37 % 101 - id) AS value",
    )


def test_blocked_windows_match_native_windows(skewed):
    value = col("value")
    amount = zeroifnull("value")
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    actual_df = (
        groups.previous("a", value)
        .running_sum("b", amount)
        .running_min("c", value)
        .total("d", amount)
        .rows()
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    window_exprs = (
        lag(value).over(window),
        F.sum(amount).over(window),
        F.min(value).over(window),
    )
    expected = collect_sorted_values(
        skewed, "id", *window_exprs, F.sum(amount).over(Window.partitionBy("key"))
    )
    assert collect_sorted_values(actual_df, "id", "a", "b", "c", "d") == expected


def test_heavy_groups_are_split_into_small_blocks(skewed):
    block_sizes_df = (
        OrderedGroups.of(skewed, ["key"], ["time", "id"])
        .blocked.groupBy("key", "_block")
        .count()
    )
    assert max(collect_sorted_values(block_sizes_df, "count")) < 40


def test_rows_are_numbered_without_gaps(skewed):
    assert collect_sorted_values(number_rows(skewed, "n", ["id"]), "id", "n") == [
        (index, index + 1) for index in range(900)
    ]


def test_sample_size_is_capped(large):
    sample = sample_heavy_keys(
        large.range(5 * MAX_SAMPLES).selectExpr("id % 2 AS key"), ["key"]
    )
    assert sum(map(len, sample.values())) == MAX_SAMPLES


def test_heavy_key_detection_uses_absolute_row_count(large):
    df = large.range(4_000_000).selectExpr("greatest(id, 60) AS key")
    assert len(sample_heavy_keys(df, ["key"])) == 1


def test_computed_stride_detects_task_sized_key_as_heavy(spark):
    df = spark.range(0, 3_000, 1, 2).selectExpr("greatest(id, 1500) AS key")
    assert not sample_heavy_keys(df, ["key"])
    assert len(sample_heavy_keys(df, ["key"], stride=compute_sample_stride(df))) == 1


def test_salt_count_scales_with_key_frequency(large):
    df = large.range(0, 6_101, 1, 2).selectExpr(
        "IF(id < 6000, 'hot', IF(id < 6100, 'warm', 'cold')) AS key"
    )
    salts_per_key = dict(
        collect_sorted_values(
            df.distinct(), "key", salt_count(["key"], sample_heavy_keys(df, ["key"]))
        )
    )
    assert (salts_per_key["hot"], salts_per_key["cold"]) == (1_024, 1)
    assert 4 <= salts_per_key["warm"] <= 32


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(large, skewed, how):
    right_df = large.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, partner int"
    )
    expected_df = skewed.join(right_df, ["key"], how)
    salted_df = join_skewed(skewed, right_df, ["key"], ["id"], how)
    assert collect_sorted_values(
        salted_df, *expected_df.columns
    ) == collect_sorted_values(expected_df, *expected_df.columns)


def test_key_filter_keeps_matching_rows_and_is_noop_above_max_keys(large, skewed):
    keys_df = large.createDataFrame([("5",), (None,)], "key string")
    assert set(collect_sorted_values(build_key_filter(keys_df)(skewed), "key")) == {
        "5",
        None,
    }
    assert build_key_filter(keys_df, max_keys=1)(skewed) is skewed


def test_connected_components_on_chain_star_and_random_edges(large):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 500)),
        (7, 7),
        (500, 400),
    ]
    edges += [tuple(rng.sample(range(600, 750), 2)) for _ in range(80)]
    labels = connected_components(
        large.createDataFrame(edges, "src bigint, dst bigint")
    ).collect()
    actual = [
        [row.node for row in rows]
        for rows in group_by(labels, lambda row: row.component).values()
    ]
    expected = find_connected_components(
        {
            node: [edge for edge in edges if node in edge]
            for pair in edges
            for node in pair
        }
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))
    assert {row.component for row in labels} == set(map(min, actual))


@pytest.mark.parametrize("max_broadcast_heads", [0, 10_000])
def test_finds_first_substring_match_for_any_fragment_length(
    large, max_broadcast_heads
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab%\U0001f600", k=rng.randrange(20))) for _ in range(60)
    ]
    fragments = {
        text[start : start + size]
        for text in texts
        for start, size in ((0, 30), (1, rng.randrange(14)))
    }
    fragments |= {"b" * 25, texts[0] + "a", "_"}
    actual_df = find_first_substring_matches(
        large.createDataFrame([(text,) for text in texts], "text string"),
        large.createDataFrame(
            [(fragment,) for fragment in [*fragments, None]], "fragment string"
        ),
        max_broadcast_heads,
    )
    matches = {
        fragment: [text for text in texts if fragment in text]
        for fragment in fragments
        if fragment
    }
    assert collect_sorted_values(actual_df, "fragment", "text") == sorted(
        (key, min(hits)) for key, hits in matches.items() if hits
    )
