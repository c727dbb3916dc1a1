"""Test source mixing against an iterative reference allocation of target sizes."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from cupel.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.brute_force.values import group_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, collect_sorted_values

# Sorted by code point, which differs from UTF-16 order for the last two strings.
SOURCES = ["", "Hot", "a", "a ", "blank", "z", "\uff5e", "\U0001f600", None]


def make_corpus_df(spark, rows):
    docs_df = (
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        .coalesce(2)
        .checkpoint()
    )
    return add_conflicting_columns(docs_df, "row", "key", "range", "weight", "SIZE")


def allocate_target_sizes(sizes, weights, budget_ratio, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        targets = {
            name: remaining_budget
            * weights[name]
            / sum(weights[n] for n in sizes if n not in capped)
            for name in sizes
        }
        if not (
            over_cap := {
                name
                for name in sizes.keys() - capped
                if targets[name] > max_epochs * sizes[name]
            }
        ):
            return {
                name: float(
                    max_epochs * sizes[name] if name in capped else targets[name]
                )
                for name in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    non_empty_sources = [name for name in SOURCES if name != "blank"]
    rows = [
        (i, f"\n{prose(i, i % 50)} ", "Hot" if i % 3 else non_empty_sources[i % 8])
        for i in range(300)
    ]
    rows += [
        (400 + i, text, "z")
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 2_000)])
    ]
    return [*rows, *rows[:3], (None, "no id", None), (500, " ", "blank")]


@pytest.fixture(scope="module")
def plan(large, rows):
    return plan_mix(
        make_corpus_df(large, rows),
        round_robin_weights([5, 2, 1]),
        1.5,
        2,
        range_bits=3,
    )


def test_every_source_meets_its_target_exactly(rows, plan):
    sizes = {
        name: sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in SOURCES
    }
    targets = allocate_target_sizes(
        sizes, dict(zip(SOURCES, cycle([5, 2, 1]))), Fraction(3, 2), 2
    )
    plan_rows = plan.collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert all(
        row.size == len(split_words(row.text)) and row.taken <= 2 * row.size
        for row in plan_rows
    )
    for name, source_rows in group_by(plan_rows, lambda row: row.source).items():
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - targets[name]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    assert {(row.row, row.key, row["a.b"]) for row in plan_rows} == {("mine",) * 3}
    assert not any(
        node in physical_plan(plan)
        for node in ("EvalPython", "InArrow", "InPandas", "SinglePartition")
    )


def test_apply_mix_plan_emits_exactly_the_planned_words(plan):
    expected = Counter(
        (row.doc_id, epoch, *split_words(row.text)[: row.taken - start])
        for row in plan.where("size > 0").collect()
        for epoch, start in enumerate(range(0, row.taken, row.size))
    )
    assert (
        Counter(
            (row.doc_id, row.epoch, *split_words(row.text))
            for row in apply_mix_plan(plan).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "salted"]
)
def test_mix_is_independent_of_row_order_and_range_bits(large, rows, plan, limits):
    reordered_plan = plan_mix(
        make_corpus_df(large, rows[::-1]),
        round_robin_weights([5, 2, 1]),
        1.5,
        2,
        **limits,
    )
    assert collect_sorted_values(
        reordered_plan, "doc_id", "taken"
    ) == collect_sorted_values(plan, "doc_id", "taken")


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(large):
    docs_df = make_corpus_df(
        large, [(1, "a b", "web"), (2, "c d e", None), (3, "f " * 100, "spam")]
    )
    plan = plan_mix(docs_df, weights_by_name({"web": 1, None: 3}), max_epochs=3)
    assert collect_sorted_values(plan, "doc_id", "taken") == [(1, 6), (2, 9), (3, 0)]


def test_empty_input_returns_empty_mix(large):
    assert apply_mix_plan(
        plan_mix(make_corpus_df(large, []), round_robin_weights([1]))
    ).isEmpty()
