"""Test tokenization against the reference tokenizer, and packing for size bounds and a lossless round trip."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import patterns, tokens
from cupel.llm.packing import assemble_sequences, pack_pieces
from tests.brute_force.values import group_by
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [*"aéàí×÷7.,  \n\n\t\u00a0\u2003\x85\x1c", "Zed", "'s", "<|endoftext|>"]


def count_slots_by_length(plan, size):
    return np.bincount(
        [length for pattern in plan.elements() for length in pattern], minlength=size
    )


def assert_contiguous(pieces, capacity):
    for sequence in group_by(
        sorted(pieces, key=lambda row: row.offset), lambda row: row.sequence_id
    ).values():
        ends = np.cumsum([row.length for row in sequence]).tolist()
        assert [row.offset for row in sequence] == [0, *ends[:-1]]
        assert ends[-1] <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_path, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    tokenizer_json = Path(tokenizer_path).with_name(name).read_text(encoding="utf-8")
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=24))
def test_pattern_fit_is_optimal_and_plan_has_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    full_patterns = patterns.enumerate_full_patterns(histogram)
    repeats = patterns.fit_pattern_counts(full_patterns, histogram)
    residuals = np.append(
        0,
        (
            histogram
            - np.bincount(full_patterns.ravel(), np.repeat(repeats, 3), len(histogram))
        )[1:],
    )
    gains = residuals[full_patterns].sum(axis=1)
    assert (
        (repeats >= 0).all()
        and (gains < 0.25).all()
        and np.allclose(gains[repeats > 0], 0, atol=1e-6)
    )

    plan = patterns.plan_sequences(histogram)
    assert count_slots_by_length(plan, len(histogram)).tolist() == histogram.tolist()
    assert all(sum(pattern) <= len(counts) for pattern in plan)


def test_planner_finds_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[45, 35, 30, 25]] = [10**9, 2 * 10**9, 2 * 10**9, 10**9]
    assert (
        patterns.plan_sequences(histogram).total()
        == 2 * 10**9
        < patterns.best_fit(histogram).total()
    )


def test_documents_round_trip_through_splitting_packing_and_assembly(
    large, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose(0, 3_000),
        *("a" + " a" * count for count in (61, 62, 63)),
        *["same"] * 40,
    ]
    texts += [prose(seed, seed) for seed in range(60)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = documents(large, rows, "row", "units", "rank", "length", "offset")
    packed_df = pack_pieces(
        tokens.tokenized_pieces(docs, tokenizer_path, capacity=64, end_id=2), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[
                doc_id,
                piece_index,
                max(end - 64, 0),
                ids[max(end - 64, 0) : end].tobytes(),
            ] += 1

    def get_piece_bytes(row):
        return bytes(
            sequences[row.sequence_id].token_ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
        )

    assert (
        Counter(
            (row.doc_id, row.piece, row.start, get_piece_bytes(row)) for row in pieces
        )
        == expected
    )
    assert {(row.row, row.units, row["a.b"]) for row in pieces} == {("mine",) * 3}
    assert_contiguous(pieces, 64)
    assert len(sequences) <= 1.02 * math.ceil(sum(row.length for row in pieces) / 64)


def test_long_sequences_are_planned_at_coarser_granularity(large):
    pieces_df = large.range(0, 60, 1, 2).selectExpr(
        "id AS doc_id", "0 AS piece", "5001 - id * 997 % 5001 AS length"
    )
    packed = pack_pieces(pieces_df, 5_001).collect()
    assert sorted(row.doc_id for row in packed) == list(range(60))
    assert_contiguous(packed, 5_001)
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(pieces_df, 5_000)


def test_empty_input_returns_no_sequences(large, tokenizer_path):
    assert pack_pieces(
        tokens.tokenized_pieces(documents(large, []), tokenizer_path, 64, 2), 64
    ).isEmpty()
