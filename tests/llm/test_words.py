"""Test word splitting and hashing against regex- and tuple-based reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.arrays import sub_batch_slices
from cupel.llm.words import TokenizedTexts, iter_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, get_shingles, split_words

text_lists = st.lists(
    st.none() | st.text("aaaAb@[é\x00\x1c\u00a0  \t\n\x0b\r", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(text_lists, st.booleans())
def test_words_match_reference_and_hashes_map_one_to_one(batch, lower_case):
    words = TokenizedTexts.of(
        pa.array(["sliced away", *batch], pa.string())[1:], lower_case
    )
    expected = [word for text in batch for word in split_words(text, lower_case)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes().tolist())) == 100


@settings(deadline=None, database=None)
@given(text_lists, st.integers(1, 5))
def test_shingle_set_intersection_sizes_match_reference(batch, width):
    actual = [
        set(hashes.tolist())
        for hashes in iter_shingle_sets(pa.array(batch, pa.string()), width)
    ]
    expected = [get_shingles(text, width) for text in batch]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


def test_sub_batches_cover_batch_without_splitting_texts():
    batch = pa.array([*EDGE_CASE_TEXTS, "tail"] * 2)
    slices = sub_batch_slices(batch, max_bytes=1_000)
    assert len(slices) == 3
    assert [
        text for batch_slice in slices for text in batch[batch_slice].to_pylist()
    ] == batch.to_pylist()
