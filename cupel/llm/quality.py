"""Document quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer embed each chunk, and the
mean chunk embedding yields one probability. Byte input needs no tokenizer and is language-agnostic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from cupel.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    to_ragged_bytes,
    ragged_indices,
)
from cupel.llm.frames import map_sub_batches
from cupel.llm.weights import weights_from_dataframe, weights_to_dataframe
from cupel.locations import Location
from cupel.sinks.versions import VersionedTable

CHUNK_BYTES = 192
_STRIDE = 176
_FILTER_WIDTH = 4
_FILTERS = 32
_HIDDEN_UNITS = 32

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF

# Number of chunks convolved at once, small enough for their activations to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16

# Mini-batch size: documents sampled per class, and chunks sampled per document.
_DOCUMENTS_PER_STEP = 24
_SAMPLED_CHUNKS_PER_DOCUMENT = 3
_LEARNING_RATE = 0.01


class QualityModel(NamedTuple):
    """Network weights. `filters[k, b]` is the contribution of byte `b` at window offset `k` to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    chunks_per_example: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the network on `labels` (`doc_id`, `quality` of 0 or 1), using document `text` as the only feature.

    Training uses a bounded sample: at most `max_examples` labelled documents, selected by id hash, with at most
    `chunks_per_example` evenly spaced chunks from each. With the defaults, the sample is up to 12 MB.
    Null labels and labels with no matching document are ignored, rows are deduplicated, and conflicting labels
    resolve to the minimum. If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = split_into_chunks(texts)
        n_samples = np.minimum(counts, chunks_per_example)
        row_idx, sample_idx = ragged_indices(n_samples)
        indices = sizes_to_offsets(counts)[row_idx] + (2 * sample_idx + 1) * counts[
            row_idx
        ] // (2 * n_samples[row_idx])
        return as_binary(
            chunks[indices].ravel(), sizes_to_offsets(n_samples * CHUNK_BYTES)
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("chunks", map_sub_batches(sample_chunks, "binary", col("text")))
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = to_ragged_bytes(examples["chunks"].combine_chunks())
    is_positive = examples["quality"].to_numpy() == 1
    return _fit(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        is_positive,
        steps,
        np.random.default_rng(seed),
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Null and empty texts score as one padding chunk."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks, counts = split_into_chunks(texts)
        pooled = np.empty((len(chunks), _FILTERS))
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch_slice = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled[batch_slice] = _convolve(model, chunks[batch_slice]).max(axis=0)
        features = (
            np.add.reduceat(
                _hidden_activations(model, pooled), sizes_to_offsets(counts)[:-1]
            )
            / counts[:, None]
        )
        # Round off floating-point noise, which depends on a text's position in its batch.
        return pa.array(_predict_probability(model, features).round(10))

    return map_sub_batches(score_batch, "double", text)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model as a table with one row per weight array."""
    VersionedTable(Location(spark, path)).replace(
        weights_to_dataframe(spark, model._asdict())
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load the latest model saved at `path`."""
    return QualityModel(
        **weights_from_dataframe(VersionedTable(Location(spark, path)).read())
    )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and the chunk count per text. The last chunk is aligned to the end of its text."""
    data, offsets = to_ragged_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + (last_starts + _STRIDE - 1) // _STRIDE
    row_idx, chunk_idx = ragged_indices(counts)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )
    chunks = windows[
        offsets[row_idx] + np.minimum(chunk_idx * _STRIDE, last_starts[row_idx])
    ]
    chunks[np.arange(CHUNK_BYTES) >= lengths[row_idx, None]] = _PADDING
    return chunks, counts


def _convolve(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, chunk, filter). On one-hot bytes, convolution is a sum of lookups."""
    columns = chunks.T.astype(np.intp, order="C")
    n_positions = CHUNK_BYTES - _FILTER_WIDTH + 1
    activations = model.filters[0].take(columns[:n_positions], axis=0)
    for offset in range(1, _FILTER_WIDTH):
        activations += model.filters[offset].take(
            columns[offset : offset + n_positions], axis=0
        )
    return activations


def _hidden_activations(model: QualityModel, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ model.hidden + model.hidden_bias, 0)


def _predict_probability(model: QualityModel, features: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features @ model.output + model.output_bias) / 2)


def _fit(
    chunks: np.ndarray,
    offsets: np.ndarray,
    is_positive: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> QualityModel:
    """Train with Adam on class-balanced mini-batches, then add the prior log odds to the output bias."""
    model = QualityModel(
        filters=rng.normal(0, 0.1, (_FILTER_WIDTH, 256, _FILTERS)).astype(np.float32),
        hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)).astype(
            np.float32
        ),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1) if len(positives) and len(negatives) else ():
        batch = np.concatenate(
            [
                rng.choice(examples, _DOCUMENTS_PER_STEP)
                for examples in (positives, negatives)
            ]
        )
        indices = rng.integers(
            offsets[batch, None],
            offsets[batch + 1, None],
            (len(batch), _SAMPLED_CHUNKS_PER_DOCUMENT),
        )
        gradients = _gradients(model, chunks[indices.ravel()], is_positive[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    model.output_bias[0] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return model


def _gradients(
    model: QualityModel, chunks: np.ndarray, is_positive: np.ndarray
) -> QualityModel:
    """Compute the gradient of the mean log loss. Every document must have the same number of consecutive chunks."""
    n_docs = len(is_positive)
    chunks_per_doc = len(chunks) // n_docs
    activations = _convolve(model, chunks)
    max_positions = activations.argmax(axis=0)
    pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
    hidden = _hidden_activations(model, pooled)
    features = hidden.reshape(n_docs, chunks_per_doc, -1).mean(axis=1)

    d_logits = (_predict_probability(model, features) - is_positive) / n_docs
    d_hidden = np.outer(
        np.repeat(d_logits, chunks_per_doc) / chunks_per_doc, model.output
    ) * (hidden > 0)
    d_pooled = d_hidden @ model.hidden.T
    # Max pooling backpropagates only through the window with each filter's highest activation.
    d_filters = np.zeros_like(model.filters)
    for offset in range(_FILTER_WIDTH):
        window_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
        np.add.at(d_filters[offset], (window_bytes, np.arange(_FILTERS)), d_pooled)
    return QualityModel(
        d_filters,
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        features.T @ d_logits,
        d_logits.sum(keepdims=True),
    )
