"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a combination of lengths that fills a sequence exactly. Pattern repeat counts are fitted to
the histogram and rounded, and the remaining pieces are packed using best-fit decreasing. The histogram has
one entry per length, so planning takes seconds regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Piece lengths in descending order.
Pattern = tuple[int, ...]

_PRICING_ROUNDS = 12
_STEPS_PER_ROUND = 300


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences to build per pattern, so that every piece has exactly one slot.

    `histogram[n]` counts the pieces of length n, for n from 0 to the capacity. `histogram[0]` must be 0.
    """
    remaining, plan = histogram.tolist(), Counter()
    patterns, repeats = fit_repeats(enumerate_exact_patterns(histogram), histogram)
    for i in np.argsort(-repeats, kind="stable"):
        pattern = tuple(filter(None, patterns[i].tolist()))
        n_sequences = min(
            round(repeats[i]), *(remaining[n] // pattern.count(n) for n in pattern)
        )
        plan[pattern] += n_sequences
        for length in pattern:
            remaining[length] -= n_sequences
    return plan + best_fit(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that fill a sequence. A 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((0, 3), np.int32)]
    for longest in np.flatnonzero(histogram).tolist():
        free_space = capacity - longest
        middle = np.arange(
            (free_space + 1) // 2, min(longest, free_space) + 1, dtype=np.int32
        )
        middle = middle[is_available[middle] & is_available[free_space - middle]]
        patterns.append(
            np.column_stack(
                [np.full_like(middle, longest), middle, free_space - middle]
            )
        )
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active patterns and the non-negative repeat counts that best fit the histogram.

    Squared errors are weighted by length, since short leftover pieces are easy to pack. Each pricing round
    adds, for every length, the pattern that reduces the error fastest, then refits by accelerated projected
    gradient descent. This keeps the solution sparse, so the rounding error is small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    # Break score ties with fixed random factors; otherwise the selected patterns would all share a length.
    jitter = 1 + np.random.default_rng(0).random(len(patterns), np.float32)

    def compute_weighted_residuals(
        lengths: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return weights * (
            histogram - np.bincount(lengths.ravel(), np.tile(counts, 3), len(histogram))
        )

    for _ in range(_PRICING_ROUNDS):
        residuals = compute_weighted_residuals(patterns[active].T, repeats).astype(
            np.float32
        )
        scores, best_scores = sum(
            residuals[lengths] for lengths in patterns.T
        ) * jitter, np.zeros_like(residuals)
        for lengths in patterns.T:
            np.maximum.at(best_scores, lengths, scores)
        is_best = np.any(
            [scores == best_scores[lengths] for lengths in patterns.T], axis=0
        )
        new_indices = np.setdiff1d(np.flatnonzero(is_best & (scores > 0.05)), active)
        active = np.append(active, new_indices)
        repeats = np.append(repeats, np.zeros(len(new_indices)))

        lengths = np.ascontiguousarray(patterns[active].T, np.int64)
        step_sizes = 1 / (
            weights * np.bincount(lengths.ravel(), minlength=len(histogram))
        )[lengths].sum(axis=0)
        lookahead = repeats
        for step in range(_STEPS_PER_ROUND):
            updated = np.maximum(
                lookahead
                + step_sizes
                * compute_weighted_residuals(lengths, lookahead)[lengths].sum(axis=0),
                0,
            )
            lookahead = updated + step / (step + 3) * (updated - repeats)
            repeats = updated
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns[active], repeats


def best_fit(histogram: list[int]) -> Counter[Pattern]:
    """Run best-fit decreasing on a histogram, filling sequences with the same pattern in bulk."""
    capacity, plan = len(histogram) - 1, Counter()
    # Open sequences as (free space, pattern, count), fullest first. There are always enough empty ones.
    open_bins = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern, n_bins = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            n_per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // n_per_bin)
            remaining -= n_filled * n_per_bin
            if n_filled < n_bins:
                insort(open_bins, (free_space, pattern, n_bins - n_filled))
            insort(
                open_bins,
                (
                    free_space - n_per_bin * length,
                    pattern + (length,) * n_per_bin,
                    n_filled,
                ),
            )
    for _, pattern, n_bins in open_bins:
        plan[pattern] += n_bins if pattern else 0
    return +plan
