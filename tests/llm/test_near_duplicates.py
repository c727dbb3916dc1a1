"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from cupel.llm.near_duplicates import (
    CirculantMinHash,
    SimilarityConfig,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_near_duplicate_components,
    prose,
    get_shingles,
)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    numbered_words = [f"w{number}" for number in range(11)]
    edit_chain = [prose(2, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 4))
    texts = [
        *[prose(0, 50)] * 60,
        # Most variants don't match each other; their similarity to the original falls on both sides of the threshold.
        *(apply_random_edits(prose(1, 100), rng, i % 9) for i in range(0, 200, 4)),
        *edit_chain,
        # Sharing 8 of 10 bigrams exactly meets the threshold; sharing 6 of 8 does not.
        *(" ".join(numbered_words[:count]) for count in (11, 9, 7)),
        *(prose(seed, 30) for seed in range(10, 30)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "é\u00a0é \U0001f600",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5, texts[5]),
        (None, texts[5]),
        (900, prose(10, 30)),
        (900, prose(11, 30)),
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**63, 3_000).astype(np.uint64)
    minhash = CirculantMinHash(2_000, seed=0)
    assert np.mean(
        minhash.sign(shingles[:2_400]) == minhash.sign(shingles[600:])
    ) == pytest.approx(0.6, abs=0.04)


def test_groups_match_brute_force_when_buckets_span_multiple_blocks(large, rows):
    docs_df = documents(large, rows, "digest", "bucket", "component_id", "kept")
    groups_df = near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=2), block_load=4_000
    )
    component_by_id = find_near_duplicate_components(rows, 2)
    expected = [
        (
            doc_id,
            len(get_shingles(text, 2)),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def test_empty_input_returns_no_groups(large):
    assert near_duplicate_groups(documents(large, [])).isEmpty()
