"""The forward-backward algorithm for hidden Markov models, vectorized over many sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cupel.llm.arrays import sizes_to_offsets, ragged_indices


class MarkovChain(NamedTuple):
    """HMM parameters, or the counts used to estimate them. The last axis of each array is the destination state.

    `initial` has one row per start type, `transitions` one per source state, and `emissions` one per symbol.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Lattice:
    """Symbol sequences packed in time-major order, longest first, so that each time step is a contiguous slice."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, start_types: np.ndarray
    ) -> None:
        """`lengths` must be positive. `start_types` gives each sequence's row index in `MarkovChain.initial`."""
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        time_step, batch_idx = ragged_indices(active_counts)
        self._sequences = longest_first[batch_idx]
        self._symbols = symbols[
            sizes_to_offsets(lengths)[self._sequences] + time_step
        ].astype(np.intp)
        self._beginnings = start_types[longest_first]
        self._steps = list(pairwise(sizes_to_offsets(active_counts).tolist()))

    def log_likelihoods(self, chain: MarkovChain) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalized over all state paths."""
        _, scales = self._forward(chain, chain.emissions.take(self._symbols, axis=0))
        return np.bincount(self._sequences, np.log10(scales[:, 0]))

    def expected_counts(self, chain: MarkovChain) -> MarkovChain:
        """Compute the expected initial-state, transition and emission counts (the Baum-Welch E-step)."""
        evidence = chain.emissions.take(self._symbols, axis=0)
        state_probs, scales = self._forward(chain, evidence.copy())
        evidence /= scales
        transition_sums = np.zeros(chain.transitions.shape)
        for (prev_start, _), (start, end) in reversed(list(pairwise(self._steps))):
            step_evidence = evidence[start:end]
            prev_step = slice(prev_start, prev_start + end - start)
            transition_sums += state_probs[prev_step].T @ step_evidence
            backward = step_evidence @ chain.transitions.T
            state_probs[prev_step] *= backward
            evidence[prev_step] *= backward
        return MarkovChain(
            _sum_by_key(
                self._beginnings,
                state_probs[: len(self._beginnings)],
                len(chain.initial),
            ),
            transition_sums * chain.transitions,
            _sum_by_key(self._symbols, state_probs, len(chain.emissions)),
        )

    def _forward(
        self, chain: MarkovChain, state_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, converting emission probabilities to filtered state probabilities in place.

        Each step is normalized to sum to 1 to avoid underflow. The product of the scale factors is the likelihood.
        """
        scales = np.empty((len(state_probs), 1), state_probs.dtype)
        ones = np.ones((state_probs.shape[1], 1), state_probs.dtype)
        predicted = chain.initial[self._beginnings]
        for start, end in self._steps:
            step_probs = state_probs[start:end]
            step_probs *= predicted[: end - start]
            step_probs /= np.dot(step_probs, ones, out=scales[start:end])
            predicted = np.dot(step_probs, chain.transitions)
        return state_probs, scales


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, num_keys: int) -> np.ndarray:
    return np.column_stack([np.bincount(keys, column, num_keys) for column in rows.T])
