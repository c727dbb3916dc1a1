"""Test the quality classifier's gradients, held-out accuracy and edge-case handling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cupel.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_values


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def collect_quality_scores(docs, model):
    return collect_sorted_values(
        docs, "doc_id", quality.quality_score(col("text"), model)
    )


@pytest.fixture(scope="module")
def model(large):
    rows = [(doc_id, (junk, prose)[doc_id % 2](doc_id, 80)) for doc_id in range(60)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS[:3], start=100),
        (None, "no id"),
        rows[0],
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in (*range(60), 0, 100, 101, 999)] + [
        (None, 1),
        (102, None),
    ]
    docs = documents(large, rows + edge_case_rows, "quality", "chunks")
    return quality.train_quality_model(docs, make_labels_df(large, labels), steps=100)


def test_chunks_overlap_and_cover_every_byte():
    text = "".join(f"{i:04d}" for i in range(250))
    chunks, counts = quality.split_into_chunks(pa.array([text, "ab", None]))
    assert counts.tolist() == [6, 1, 1]
    raw_chunks = [chunk.tobytes() for chunk in chunks]
    assert all(
        any(text[start : start + 8].encode() in chunk for chunk in raw_chunks[:6])
        for start in range(len(text))
    )
    assert [chunk.rstrip(b"\xff") for chunk in raw_chunks[6:]] == [b"ab", b""]


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    base_model = quality.QualityModel(
        *(rng.normal(0, 0.2, weights.shape) for weights in model)
    )
    chunks = rng.integers(0, 256, (6, quality.CHUNK_BYTES), np.uint8)
    is_good = np.array([True, False])

    def compute_loss(weights):
        activations = quality._hidden_activations(
            weights, quality._convolve(weights, chunks).max(axis=0)
        )
        probabilities = quality._predict_probability(
            weights, activations.reshape(2, 3, -1).mean(axis=1)
        )
        return -np.log(np.where(is_good, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        quality._gradients(base_model, chunks, is_good)._asdict().items()
    ):
        delta = rng.normal(0, 1e-8, gradient.shape)
        perturbed = base_model._replace(**{name: getattr(base_model, name) + delta})
        assert compute_loss(perturbed) - compute_loss(base_model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_score_uses_full_text_and_handles_edge_cases(large, model):
    texts = [prose(900, 50), prose(900, 50) + " " + junk(901, 20_000), *EDGE_CASE_TEXTS]
    clean_score, junk_score, null_score, empty_score, *other_scores = dict(
        collect_quality_scores(documents(large, [*enumerate(texts)]), model)
    ).values()
    assert junk_score < 0.3 < 0.7 < clean_score
    assert null_score == empty_score
    assert all(0 <= score <= 1 for score in (null_score, *other_scores))


def test_model_round_trips_through_save_and_load(large, model, tmp_path):
    quality.save_quality_model(large, model, str(tmp_path))
    assert all(
        map(np.array_equal, quality.load_quality_model(large, str(tmp_path)), model)
    )


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(large):
    docs = documents(large, [(1, "a"), (2, "b")])
    empty_docs = documents(large, [])
    labels_df = make_labels_df(large, [(1, 1), (2, 1)])
    assert dict(
        collect_quality_scores(docs, quality.train_quality_model(docs, labels_df))
    ) == pytest.approx({1: 0.75, 2: 0.75})
    untrained = quality.train_quality_model(empty_docs, labels_df)
    assert (
        collect_quality_scores(docs, untrained),
        collect_quality_scores(empty_docs, untrained),
    ) == ([(1, 0.5), (2, 0.5)], [])


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    folder = data_root / "sf0.01"
    scored_df = queries.document_quality(spark, str(folder)).filter("held_out")
    predictions = collect_sorted_values(
        scored_df.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"),
        "quality",
        "predicted",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in predictions
                    if true_label == label
                ]
            )
            >= 0.9
        )
