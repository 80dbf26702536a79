"""Build a sequence packing plan from a length histogram using non-negative least squares (NNLS).

A pattern is a combination of up to three lengths that fills a sequence exactly. Repeat counts are
fitted so that the total usage of each length matches the histogram. The counts are then rounded,
and the remaining pieces are packed with best-fit decreasing. Based on Krell et al., "Efficient
sequence packing without cross-contamination" (2021).

The cost depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

from starmart.llm.learning import minimise

Pattern = tuple[int, ...]

_PASSES = 12
_STEPS_PER_PASS = 150


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece is packed exactly once."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns, repeats = fit_repeats(counts)

    def build_plan(mask: np.ndarray) -> Counter[Pattern]:
        plan, remaining = _round_repeats(
            patterns[mask], repeats[mask], Counter(histogram)
        )
        return plan + best_fit(remaining, capacity)

    # Also try subsets of the patterns: scarce short pieces are better used to fill the gaps
    # left by long ones.
    candidate_masks = repeats > 0, 2 * patterns[:, 0] > capacity, patterns[:, 2] == 0
    return min(map(build_plan, candidate_masks), key=Counter.total)


def fit_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (zero-padded rows of three lengths) and their fitted, positive repeat counts.

    `counts[length]` is the histogram, indexed up to the capacity. There are about capacity^2 / 12
    patterns, but the optimum is sparse. Each pass therefore scans all patterns, adds the one per
    length that reduces the error fastest, and refits the active set. Residuals are weighted more
    heavily for longer pieces, since short pieces are easy to pack later.
    """
    weights = (np.arange(len(counts)) / (len(counts) - 1)) ** 2
    patterns = np.zeros((0, 3), int)
    repeats = np.zeros(0)
    for _ in range(_PASSES):
        residuals = weights * (
            counts - _count_pieces_by_length(patterns, repeats, len(counts))
        )
        candidates = np.vstack(
            [patterns, _select_steepest_patterns(residuals, weights, counts > 0)]
        )
        patterns, first_indices = np.unique(candidates, axis=0, return_index=True)
        repeats = np.append(repeats, np.zeros(len(candidates) - len(repeats)))[
            first_indices
        ]
        repeats = _solve_nonnegative_least_squares(patterns, repeats, counts, weights)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def best_fit(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack with best-fit decreasing, processing sequences with the same pattern as one group."""
    groups: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(groups, (length,))
            is_new = best_index == len(groups)
            free_space, pattern, n_sequences = (
                (capacity, (), remaining) if is_new else groups.pop(best_index)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences and not is_new:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            remaining -= per_sequence * n_filled

    plan: Counter[Pattern] = Counter()
    for _, pattern, n_sequences in groups:
        plan[pattern] += n_sequences
    return plan


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)


def _select_steepest_patterns(
    residuals: np.ndarray, weights: np.ndarray, is_present: np.ndarray
) -> np.ndarray:
    """For each length, select the pattern of present lengths with the largest positive residual.

    Each selection is immediately deducted from the residuals; otherwise every length would be
    paired with the same complementary lengths.
    """
    capacity = len(residuals) - 1
    gain = np.where(is_present, residuals, -np.inf)
    gain[0] = 0
    selected = []
    for length in np.flatnonzero(is_present)[::-1].tolist():
        candidate_gain = gain[: capacity - length + 1]
        second_length = int(np.argmax(candidate_gain + candidate_gain[::-1]))
        pattern = sorted(
            (length, second_length, capacity - length - second_length), reverse=True
        )
        if (total_gain := gain[pattern].sum()) > 0:
            selected.append(pattern)
            np.subtract.at(
                gain, pattern, total_gain * weights[pattern] / weights[pattern].sum()
            )
    return np.array(selected, int).reshape(-1, 3)


def _solve_nonnegative_least_squares(
    patterns: np.ndarray,
    initial_repeats: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    lengths_by_slot = patterns.T.copy()

    def objective(repeats: np.ndarray) -> tuple[float, np.ndarray]:
        errors = _count_pieces_by_length(patterns, repeats, len(counts)) - counts
        return np.sum(weights * errors**2) / 2, (weights * errors)[
            lengths_by_slot
        ].sum(axis=0)

    occurrences = _count_pieces_by_length(patterns, np.ones(len(patterns)), len(counts))
    curvature = (weights * occurrences)[lengths_by_slot].sum(axis=0)
    return minimise(
        objective,
        initial_repeats,
        curvature,
        lambda x, _: np.maximum(x, 0),
        _STEPS_PER_PASS,
    )


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: Counter[int]
) -> tuple[Counter[Pattern], Counter[int]]:
    """Floor all repeat counts, then round up the largest fractional parts while pieces remain."""
    plan: Counter[Pattern] = Counter()

    def allocate(index: int, requested: int) -> None:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        allocated = min(
            requested,
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        plan[pattern] += allocated
        for length in pattern:
            remaining[length] -= allocated

    integer_parts, fractional_parts = np.divmod(repeats, 1)
    for index in np.argsort(-patterns[:, 0], kind="stable"):
        allocate(index, int(integer_parts[index]))
    for index in np.argsort(-fractional_parts, kind="stable")[
        : np.sum(fractional_parts >= 0.5)
    ]:
        allocate(index, 1)
    return +plan, +remaining
