"""Test shingle sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from cupel.llm.fingerprints import (
    sketch_to_hex,
    containment,
    merge,
    jaccard_similarity,
    shingle_sketch,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, get_shingles
from tests.support import collect_sorted_values


def evaluate_sketches(spark, texts, *sketch_fns):
    """Apply each function to the sketches of `texts` and return the results as a single row."""
    texts_df = spark.createDataFrame([texts]).coalesce(1)
    sketches_df = texts_df.select(
        *(shingle_sketch(col(name)).alias(name) for name in texts_df.columns)
    )
    return sketches_df.select(
        *(sketch_fn(*map(col, texts_df.columns)) for sketch_fn in sketch_fns)
    ).first()


def test_sketch_keeps_hashes_below_fraction_threshold(large):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), prose(0, 30_000)]
    text_col = col("text")
    actual = collect_sorted_values(
        documents(large, [*enumerate(texts)]),
        "doc_id",
        shingle_sketch(text_col, 1),
        shingle_sketch(text_col, 0.1),
    )
    assert [len(full) for _, full, _ in actual] == [
        len(get_shingles(text, 5)) for text in texts
    ]
    assert all(
        sampled == [value for value in full if value < 0.1 * 2**63]
        for _, full, sampled in actual
    )
    assert len(actual[-1][2]) == pytest.approx(3_000, rel=0.1)
    assert actual[-1][1:] == actual[-2][1:]
    assert collect_sorted_values(documents(large, []), shingle_sketch(text_col)) == []


def test_containment_detects_excerpt_in_long_document(large):
    long_text = f"{prose(1, 20_000)} {prose(2, 400)} {prose(3, 20_000)}"
    texts = (
        long_text,
        prose(2, 400).upper().replace("É", "é"),
        f"{prose(2, 400)} {prose(4, 400)}",
    )
    full_containment, partial_containment, similarity = evaluate_sketches(
        large,
        texts,
        lambda document, excerpt, _: containment(excerpt, document),
        lambda document, _, partial_match: containment(partial_match, document),
        lambda document, excerpt, _: jaccard_similarity(excerpt, document),
    )
    assert (full_containment, partial_containment, similarity) == (
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.01, abs=0.005),
    )


def test_merged_chunk_sketches_equal_full_document_sketch(large):
    words = prose(5, 1_000).split()
    texts = (" ".join(words), " ".join(words[:604]), " ".join(words[600:]))
    full, merged = evaluate_sketches(
        large,
        texts,
        lambda document, *_: sketch_to_hex(document),
        lambda _, *chunks: sketch_to_hex(merge(*chunks)),
    )
    assert full == merged != ""


def test_empty_sketches_match_only_empty_sketches(large):
    metrics = (
        lambda blank, empty, _: jaccard_similarity(blank, empty),
        lambda blank, _, non_empty: jaccard_similarity(blank, non_empty),
        lambda blank, _, non_empty: containment(blank, non_empty),
    )
    assert tuple(evaluate_sketches(large, (" ", "", prose(6, 100)), *metrics)) == (
        1,
        0,
        None,
    )
    with pytest.raises(ValueError, match="fraction"):
        shingle_sketch(col("text"), 0)
