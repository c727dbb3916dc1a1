"""Test the forward-backward algorithm against path enumeration, and scores against reference token counts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.language_model import (
    load_language_model,
    save_language_model,
    score_documents,
    tokenize_texts,
    train_language_model,
)
from cupel.llm.markov import MarkovChain, Lattice
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import collect_sorted_values

LANGUAGES = [("ba", "Do", "ké"), ("um", "ix", "orn")]


def reference_tokenize(text):
    return [*split_words(text, lower_case=True), None]


@pytest.fixture(scope="module")
def training_texts():
    return [
        *(prose(seed, 20 * seed, LANGUAGES[seed % 2]) for seed in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(large, training_texts):
    return train_language_model(
        documents(large, [*enumerate(training_texts)], "token"), states=4, own_lifts=100
    )


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(3)
    chain = MarkovChain(
        rng.dirichlet([1] * 3, 2),
        rng.dirichlet([1] * 3, 3),
        rng.dirichlet([1] * 4, 3).T,
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 2], [3, 3, 0, 0, 1]]
    initial_indices = np.array([0, 1, 0, 0])
    likelihoods = []
    counts = MarkovChain(*map(np.zeros_like, chain))
    for symbols, initial_index in zip(sequences, initial_indices, strict=True):
        path_probs = {
            path: chain.initial[initial_index, path[0]]
            * math.prod(chain.transitions[transition] for transition in pairwise(path))
            * chain.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            counts.initial[initial_index, path[0]] += prob / likelihoods[-1]
            np.add.at(counts.emissions, (symbols, list(path)), prob / likelihoods[-1])
            for transition in pairwise(path):
                counts.transitions[transition] += prob / likelihoods[-1]

    lattice = Lattice(
        np.concatenate(sequences), np.array([*map(len, sequences)]), initial_indices
    )
    assert np.allclose(lattice.log_likelihoods(chain), np.log10(likelihoods))
    assert all(map(np.allclose, lattice.expected_counts(chain), counts))


def test_state_probabilities_sum_to_one(model):
    assert np.allclose(model.vocabulary.symbol_shares @ model.chain.emissions, 1)
    assert np.allclose(np.concatenate(model.chain[:2]).sum(axis=1), 1)


def test_scores_match_reference_counts_and_forward_pass(large, training_texts, model):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    assert (model.vocabulary.tokens, model.vocabulary.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "never seen BA",
        prose(100, 9_000, LANGUAGES[0]),
        prose(101, 50, LANGUAGES[1]),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "ba um")]
    scored_rows = score_documents(
        documents(large, rows, "row", "rare", "count", "score"), model
    ).collect()
    assert Counter((row.doc_id, row.rare) for row in scored_rows) == Counter(
        (doc_id, "mine") for doc_id, _ in rows
    )

    symbol_by_token = {
        token: symbol for symbol, token in enumerate(model.vocabulary.common)
    }
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        token_counts = np.array([counts[token] for token in reference_tokenize(text)])
        base_score = np.log10(
            (token_counts + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        state_probs = model.chain.initial[0]
        log_lift = 0.0
        for token in tokenize_texts(pa.array([text], pa.string()))[0]:
            joint = state_probs * model.chain.emissions[symbol_by_token.get(token, -1)]
            state_probs = joint / joint.sum() @ model.chain.transitions
            log_lift = log_lift + math.log10(joint.sum())
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, base_score + log_lift), rel=1e-10
        )


def test_held_out_text_beats_baseline_only_when_monolingual(large, model):
    first_text, second_text = (prose(200, 400, language) for language in LANGUAGES)
    mixed_text = " ".join(
        map(" ".join, zip(first_text.split(), second_text.split(), strict=True))
    )
    scored_rows = score_documents(
        documents(large, [*enumerate([first_text, second_text, mixed_text])]), model
    ).collect()
    *monolingual_lifts, mixed_lift = (
        (row.score - row.base_score) / row.n_tokens for row in sorted(scored_rows)
    )
    assert mixed_lift < 0 < 0.15 < min(monolingual_lifts)


def test_save_and_load_preserves_scores(large, model, tmp_path):
    save_language_model(large, model, str(tmp_path))
    docs_df = documents(
        large, [*enumerate([None, "never seen", prose(300, 200, LANGUAGES[1])])]
    )
    loaded_model = load_language_model(large, str(tmp_path))
    before, after = (
        collect_sorted_values(
            score_documents(docs_df, scoring_model), "doc_id", "n_known", "score"
        )
        for scoring_model in (model, loaded_model)
    )
    assert np.array(after) == pytest.approx(np.array(before), rel=1e-12)


def test_training_and_scoring_handle_empty_input(large):
    empty_df = documents(large, [])
    empty_model = train_language_model(empty_df, passes=1)
    assert score_documents(empty_df, empty_model).isEmpty()
    scored_df = score_documents(documents(large, [(1, "a b")]), empty_model)
    assert collect_sorted_values(scored_df, "n_tokens", "n_known", "score") == [
        (3, 0, pytest.approx(0))
    ]
