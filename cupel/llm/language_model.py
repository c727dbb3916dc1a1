"""Score documents with a hidden Markov language model that is trained on the corpus itself.

Tokens are the lower-cased words of a text plus an end token. The base model is a smoothed unigram distribution. Each
hidden state scales that distribution by learned lifts, so states come to represent languages, topics and noise types.

The most frequent tokens have their own lift in each state. Rare and unseen tokens share one lift and differ only by
their exact counts. The broadcast part of the model therefore has a fixed size, while the vocabulary remains a table
that grows with the corpus and is joined. Both cover every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from cupel.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    iter_sub_batches,
    row_sums,
    ragged_indices,
)
from cupel.llm.frames import nest_columns, map_sub_batches, stored, unnest_columns
from cupel.llm.markov import MarkovChain, Lattice
from cupel.llm.weights import weights_from_dataframe, weights_to_dataframe
from cupel.llm.words import TokenizedTexts
from cupel.locations import Location
from cupel.session import materialize
from cupel.sinks.versions import VersionedTable

# Tokens are 64-bit word hashes. This value marks the end of a text.
END_TOKEN = 0

# Additive smoothing constant for the base model.
_PSEUDO_COUNT = 0.5

# Each state is interpolated with the base model at this weight, and uses it as a prior worth this many tokens.
_BASE_SHARE = 0.02
_PRIOR_TOKENS = 1_000

# Training splits texts into segments of this many tokens, so that long texts vectorize well. A segment's start type
# records whether it opens or continues its text. Scoring never splits a text.
_SEGMENT_TOKENS = 256
_OPENING, _CONTINUATION = 0, 1

_SCORING_SUB_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The `counts` of all training tokens, and the `common` tokens in memory. Symbol i is the i-th common token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    common: np.ndarray
    common_counts: np.ndarray

    @property
    def smoothed_total(self) -> float:
        """The sum of all smoothed counts, including one pseudo-count for unseen tokens."""
        return self.tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)

    @property
    def symbol_shares(self) -> np.ndarray:
        """The base model's probability of each symbol. The last symbol represents all rare and unseen tokens."""
        smoothed_counts = self.common_counts + _PSEUDO_COUNT
        return (
            np.append(smoothed_counts, self.smoothed_total - smoothed_counts.sum())
            / self.smoothed_total
        )


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and an HMM whose emissions are lifts: ratios of a state's symbol probability to the base model's."""

    vocabulary: Vocabulary
    chain: MarkovChain


def train_language_model(
    docs: DataFrame,
    states: int = 16,
    passes: int = 4,
    own_lifts: int = 32_768,
    min_count: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens of every `text`, then run `passes` Baum-Welch iterations over the full corpus.

    The `own_lifts` most frequent tokens get their own lifts if they occur at least `min_count` times. Null texts are
    treated as empty, and rows are not deduplicated. A model trained on no rows gives every text probability 1.
    """
    texts = docs.select("text")
    vocabulary = _build_vocabulary(_count_tokens(texts), own_lifts, min_count)
    base_probs = vocabulary.symbol_shares
    # Initialize with strong self-transitions and perturbed emissions, so even the first pass clusters whole passages.
    noise = np.random.default_rng(seed).lognormal(0, 0.3, (len(base_probs), states))
    chain = MarkovChain(
        np.full((2, states), 1 / states),
        0.99 * np.eye(states) + 0.01 / states,
        noise / (base_probs @ noise),
    )
    for _ in range(passes):
        chain = _estimate_chain(
            _expected_counts(texts, vocabulary.common, chain), base_probs
        )
    return LanguageModel(vocabulary, chain)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with its exact log10 probability under the model (`score`) and the base model (`base_score`).

    Also adds `n_tokens` and `n_known`, the number of tokens seen in training. A null or blank text consists of just
    the end token. Scores depend only on the text, so ids may be null or duplicated.
    """
    vocabulary = model.vocabulary
    # Rare tokens are first scored as unseen. Their counts are then looked up with a join, which has no hot keys.
    log_base_probs = np.log10(
        (np.append(vocabulary.common_counts, 0) + _PSEUDO_COUNT)
        / vocabulary.smoothed_total
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.common, log_base_probs, tuple(model.chain))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        common_tokens, log_base, chain = broadcast_model.value
        tokens, lengths = tokenize_texts(texts)
        symbols = _symbols(tokens, common_tokens)
        offsets = sizes_to_offsets(lengths)
        is_rare = symbols == len(common_tokens)
        columns = {
            "n_tokens": lengths,
            "log_base": np.add.reduceat(log_base[symbols], offsets[:-1]),
            "log_lift": Lattice(
                symbols, lengths, np.full(len(lengths), _OPENING)
            ).log_likelihoods(MarkovChain(*chain)),
            "rare": as_lists(
                tokens[is_rare], sizes_to_offsets(row_sums(is_rare, offsets))
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = (
        "struct<n_tokens bigint, log_base double, log_lift double, rare array<bigint>>"
    )
    passthrough = struct(
        *(col("row")[name].alias(name) for name in docs.columns if name != "text")
    )
    score_parts = map_sub_batches(
        score_batch, schema, col("row.text"), max_bytes=_SCORING_SUB_BATCH_BYTES
    )
    scored = (
        nest_columns(docs)
        .select(passthrough.alias("row"), score_parts.alias("parts"))
        .select("row", "parts.*")
    )
    scored = stored(
        scored.withColumns(
            {"row_id": monotonically_increasing_id(), "n_rare": size("rare")}
        ),
        "scores",
    )

    rare_counts = scored.select("row_id", explode("rare").alias("token")).join(
        vocabulary.counts, "token"
    )
    corrections = rare_counts.groupBy("row_id").agg(
        count("*").alias("n_counted"),
        F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("log_counts"),
    )
    base_score = col("log_base") + zeroifnull("log_counts")
    return unnest_columns(
        scored.join(corrections, "row_id", "left"),
        n_tokens=col("n_tokens"),
        n_known=col("n_tokens") - col("n_rare") + zeroifnull("n_counted"),
        base_score=base_score,
        score=base_score + col("log_lift"),
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the token counts and HMM parameters as one table, so that readers never see one without the other."""
    chain_df = weights_to_dataframe(spark, model.chain._asdict())
    VersionedTable(Location(spark, path)).replace(
        model.vocabulary.counts.unionByName(chain_df, allowMissingColumns=True)
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the latest model saved under `path`. The full token counts are not collected to the driver."""
    model_df = VersionedTable(Location(spark, path)).read()
    chain = MarkovChain(**weights_from_dataframe(model_df.filter(isnull("token"))))
    counts = model_df.filter(isnotnull("token")).select("token", "count")
    return LanguageModel(
        _build_vocabulary(counts, own_lifts=len(chain.emissions) - 1, min_count=1),
        chain,
    )


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts as one flat array, and the token count of each text."""
    words = TokenizedTexts.of(texts, lower_case=True)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN),
        words.counts + 1,
    )


def _symbols(tokens: np.ndarray, common_tokens: np.ndarray) -> np.ndarray:
    return pc.fill_null(
        pc.index_in(tokens, pa.array(common_tokens)), len(common_tokens)
    ).to_numpy()


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sub_batches(batches, _SCORING_SUB_BATCH_BYTES):
            yield pa.record_batch(
                list(np.unique(tokenize_texts(batch["text"])[0], return_counts=True)),
                ["token", "count"],
            )

    partial_counts = texts.mapInArrow(count_partition, "token bigint, count bigint")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(counts: DataFrame, own_lifts: int, min_count: int) -> Vocabulary:
    total_tokens, distinct_tokens = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    common = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(own_lifts)
        .toArrow()
    )
    return Vocabulary(
        counts,
        total_tokens,
        distinct_tokens,
        common["token"].to_numpy(),
        common["count"].to_numpy(),
    )


def _expected_counts(
    texts: DataFrame, common_tokens: np.ndarray, chain: MarkovChain
) -> MarkovChain:
    """Accumulate expected counts per partition, then sum them in Spark with one row per parameter matrix row."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (common_tokens, [matrix.astype(np.float32) for matrix in chain])
    )
    row_offsets = sizes_to_offsets([len(matrix) for matrix in chain])
    state_columns = [f"state_{i}" for i in range(len(chain.transitions))]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_with_lifts, matrices = broadcast_model.value
        totals = np.zeros((row_offsets[-1], len(state_columns)))
        for batch in iter_sub_batches(batches):
            tokens, lengths = tokenize_texts(batch["text"])
            text_idx, segment_idx = ragged_indices(
                (lengths + _SEGMENT_TOKENS - 1) // _SEGMENT_TOKENS
            )
            lattice = Lattice(
                _symbols(tokens, tokens_with_lifts),
                np.minimum(
                    lengths[text_idx] - segment_idx * _SEGMENT_TOKENS, _SEGMENT_TOKENS
                ),
                np.where(segment_idx == 0, _OPENING, _CONTINUATION),
            )
            totals += np.concatenate(lattice.expected_counts(MarkovChain(*matrices)))
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T.astype(np.float32)],
            ["line", *state_columns],
        )

    partial_counts = texts.mapInArrow(
        accumulate_counts,
        ", ".join(["line bigint", *(f"{name} float" for name in state_columns)]),
    )
    summed = (
        partial_counts.groupBy("line")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros((row_offsets[-1], len(state_columns)))
    counts[summed["line"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in state_columns]
    )
    return MarkovChain(*np.split(counts, row_offsets[1:-1]))


def _estimate_chain(counts: MarkovChain, base_probs: np.ndarray) -> MarkovChain:
    """Estimate maximum-likelihood parameters from the counts (the M-step), smoothed to avoid zero probabilities."""
    initial, transitions = (
        (matrix + 0.1) / (matrix + 0.1).sum(axis=1, keepdims=True)
        for matrix in counts[:2]
    )
    lifts = (counts.emissions / base_probs[:, None] + _PRIOR_TOKENS) / (
        counts.emissions.sum(axis=0) + _PRIOR_TOKENS
    )
    return MarkovChain(initial, transitions, _BASE_SHARE + (1 - _BASE_SHARE) * lifts)
