"""Test anchor-based removal of repeated passages against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from cupel.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    find_repeated_positions,
    split_words,
)
from tests.support import physical_plan, collect_sorted_values


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passage = prose(0, 60).split()

    def make_text_with_quote(seed):
        start = rng.randrange(40)
        quote = rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + rng.randint(10, 20)]
        )
        return f"{prose(seed, seed % 9)} {quote} {prose(-seed, seed % 4)}"

    texts = [
        *map(make_text_with_quote, range(1, 70)),
        *[prose(100, 30)] * 50,
        # A two-word vocabulary makes every block frequent and produces all kinds of overlapping repeats.
        *(" ".join(rng.choices("ab", k=60)) for _ in range(25)),
        *("la " * count for count in (12, 13, 14, 500)),
        prose(200, 20_000),
        " ".join(passage).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-3), (5, texts[8]), (None, prose(100, 30))]
    rows += [(900, prose(0, 60)), (900, prose(7, 60))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("min_words", [1, 13, 16])
def test_removes_exactly_the_words_in_repeated_windows(large, rows, min_words):
    docs = documents(large, rows, "row", "starts", "version", "cut", "n_words")
    actual = remove_repeats(docs, min_words, shard_bytes=50_000).collect()
    expected = Counter()
    for (doc_id, text), removed in zip(
        rows, find_repeated_positions(rows, min_words), strict=True
    ):
        remaining = tuple(
            word for i, word in enumerate(split_words(text)) if i not in removed
        )
        starts, ends = (
            sorted(bounds)
            for bounds in (
                removed - {i + 1 for i in removed},
                {i + 1 for i in removed} - removed,
            )
        )
        expected[
            doc_id,
            len(split_words(text)),
            len(removed),
            remaining,
            tuple(zip(starts, ends, strict=True)),
        ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            tuple(map(tuple, row.repeats)),
        )
        for row in actual
    )
    assert {(row.row, row.starts, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_preserves_remaining_whitespace_and_shuffles_texts_once(large):
    texts = ["a b c", " é\n\na  b\tc\nd\n", "a b c ", None, " x  y\n"]
    trimmed_df = remove_repeats(documents(large, [*enumerate(texts)]), min_words=3)
    assert [row.text for row in sorted(trimmed_df.collect())] == [
        "a b c",
        " é\n\nd\n",
        "",
        None,
        " x  y\n",
    ]
    assert "ReusedExchange" in physical_plan(trimmed_df)


def test_empty_input_returns_no_rows(large):
    assert collect_sorted_values(remove_repeats(documents(large, [])), "text") == []
