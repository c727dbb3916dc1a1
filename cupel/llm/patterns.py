"""Compute a sequence packing plan from a length histogram alone.

This is histogram packing by non-negative least squares (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Its cost depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# The piece lengths packed into one sequence.
Pattern = tuple[int, ...]

# The fit converges when every pattern's summed residual is below this value. Finer precision is lost in rounding.
_TOLERANCE = 0.25

# Maximum solver iterations per length. If the fit does not converge, the remaining pieces are packed by `best_fit`.
_STEPS_PER_LENGTH = 8


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that provide exactly one slot for each of the `histogram[n]` pieces of length n.

    The last index of the histogram is the sequence capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    fitted_counts = fit_pattern_counts(patterns, histogram)
    plan: Counter[Pattern] = Counter()
    remaining = histogram.copy()
    # Allocate the integer part of each count first, then the rounded-up part while pieces remain.
    for target_counts in (
        np.floor(fitted_counts),
        np.round(fitted_counts) - np.floor(fitted_counts),
    ):
        for index in np.flatnonzero(target_counts):
            pattern = patterns[index][patterns[index] > 0]
            lengths, required = np.unique(pattern, return_counts=True)
            count = int(
                min(target_counts[index], (remaining[lengths] // required).min())
            )
            remaining[lengths] -= count * required
            plan[tuple(pattern.tolist())] += count
    return plan + best_fit(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly; 0 marks an empty slot."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    second, third = np.meshgrid(
        *(np.flatnonzero(is_present[: capacity // parts + 1]) for parts in (2, 3))
    )
    first = capacity - second - third
    return np.stack([first, second, third], axis=-1)[
        (first >= second) & (second >= third) & is_present[first]
    ]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts to the histogram using the Lawson-Hanson active set method.

    The method uses no more patterns than there are lengths, so rounding the counts introduces little error.
    """
    active_set = _ActiveSet(patterns, histogram)
    counts = np.empty(0)
    first, second, third = np.ascontiguousarray(patterns.T)
    norms = np.sqrt(
        (
            (patterns[:, :, None] == patterns[:, None, :]) & (patterns[:, :, None] > 0)
        ).sum(axis=(1, 2))
    )
    for _ in range(_STEPS_PER_LENGTH * len(histogram)):
        residual = active_set.lacking(counts)
        gains = residual[first] + residual[second] + residual[third]
        if gains.max(initial=0) < _TOLERANCE or not active_set.add(
            (gains / norms).argmax()
        ):
            break
        counts = np.append(counts, 0.0)
        while len(
            negative := np.flatnonzero((unconstrained := active_set.solve(counts)) < 0)
        ):
            # Step toward the unconstrained solution until a count reaches zero, then drop that pattern.
            ratios = counts[negative] / (counts[negative] - unconstrained[negative])
            counts = active_set.remove(
                negative[ratios.argmin()],
                counts + ratios.min() * (unconstrained - counts),
            )
        counts = unconstrained
    return np.bincount(active_set.members, counts, len(patterns))


def best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces using best-fit decreasing, updating sequences with identical patterns as a group."""
    capacity = len(histogram) - 1
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in histogram]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern, available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, used)
            )
            if pattern and used < available:
                by_free_space[free_space].append((pattern, available - used))
            remaining -= used * per_sequence
    plan: Counter[Pattern] = Counter()
    for sequences in by_free_space:
        for pattern, count in sequences:
            plan[pattern] += count
    return plan


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, updated incrementally as patterns are added and removed."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray) -> None:
        self._patterns = patterns
        self._histogram = histogram
        self._inverse = np.zeros((len(histogram), len(histogram)))
        self.members = np.empty(0, np.intp)

    def lacking(self, counts: np.ndarray) -> np.ndarray:
        """Return the residual per length: the histogram minus the slots provided by the active pattern counts."""
        slots = np.bincount(
            self._patterns[self.members].ravel(),
            np.repeat(counts, 3),
            len(self._histogram),
        )
        return np.append(0.0, (self._histogram - slots)[1:])

    def solve(self, counts: np.ndarray) -> np.ndarray:
        """Solve for the unconstrained least-squares counts, using iterative refinement so errors do not accumulate."""
        return counts + self._inverse_times(self._products(self.lacking(counts)))

    def add(self, pattern_index: int) -> bool:
        """Append a pattern, or return False if it is linearly dependent on the active patterns."""
        column = np.append(
            0.0,
            np.bincount(self._patterns[pattern_index], minlength=len(self._histogram))[
                1:
            ],
        )
        dot_products = self._products(column)
        direction = np.append(self._inverse_times(dot_products), -1.0)
        schur_complement = column @ column - dot_products @ direction[:-1]
        if schur_complement < 1e-9:
            return False
        self._inverse[: len(direction), : len(direction)] += np.outer(
            direction, direction / schur_complement
        )
        self.members = np.append(self.members, pattern_index)
        return True

    def remove(self, index: int, counts: np.ndarray) -> np.ndarray:
        """Remove the member at `index` by swapping in the last one, and return the counts in the new order."""
        inverse = self._inverse[: len(self.members), : len(self.members)]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        inverse[-1] = inverse[:, -1] = 0
        self.members[index], counts[index] = self.members[-1], counts[-1]
        self.members = self.members[:-1]
        return np.maximum(counts[:-1], 0)

    def _products(self, values_by_length: np.ndarray) -> np.ndarray:
        return values_by_length[self._patterns[self.members]].sum(axis=1)

    def _inverse_times(self, values: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self._inverse[: len(values), : len(values)], values)
