"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A *pattern* lists the piece lengths packed into one sequence. The plan's size and cost depend only on the
number of lengths, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def enumerate_packing_patterns(
    capacity: int, max_depth: int, max_length: int | None = None
) -> Iterator[Pattern]:
    """Yield every pattern of at most `max_depth` lengths that sums to `capacity`, each in descending order."""
    if not capacity:
        yield ()
    elif max_depth:
        for first in range(
            min(capacity, max_length or capacity), (capacity - 1) // max_depth, -1
        ):
            for rest in enumerate_packing_patterns(
                capacity - first, max_depth - 1, first
            ):
                yield first, *rest


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson active set method.

    `patterns` has one zero-padded row of lengths per pattern. Each length's squared error is weighted by that
    length, because short leftover pieces are easy to pack. At most one pattern per length is used.
    """
    weights = np.arange(len(histogram), dtype=np.float64)
    tolerance = 1e-9 * max((weights * histogram).max(), 1)
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(histogram)))
    gram = np.zeros((0, 0))
    slot_lengths = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram)):
        gains = (weights * (histogram - repeats @ columns))[slot_lengths].sum(axis=0)
        gains[active] = 0
        if gains.max() <= tolerance:
            break
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [columns, np.bincount(patterns[active[-1]], minlength=len(histogram))]
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ (weights * columns[-1])
        while (target := np.linalg.solve(gram, columns @ (weights * histogram))).min(
            initial=1
        ) <= 0:
            # Step toward the unconstrained optimum until a count reaches zero, then deactivate that pattern.
            steps = np.where(
                target <= 0, repeats / np.maximum(repeats - target, 1e-100), np.inf
            )
            repeats += steps.min() * (target - repeats)
            keep = np.arange(len(active)) != steps.argmin()
            active = active[keep]
            repeats = repeats[keep]
            columns = columns[keep]
            gram = gram[keep][:, keep]
        repeats = target
    return np.bincount(active, repeats, len(patterns))


def _greedy_pack_sequence(remaining: np.ndarray) -> Pattern:
    """Fill one sequence greedily with the longest remaining pieces."""
    pattern, capacity = [], len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        copies = min(capacity // length, int(remaining[length]))
        pattern += [length] * copies
        capacity -= length * copies
    return tuple(pattern)


def plan_sequences(
    histogram: np.ndarray, max_depth: int = 3
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that cover exactly the pieces in the histogram.

    ``histogram[n]`` counts the pieces of length n, up to the full sequence length; ``histogram[0]`` must be 0.
    The solved repeat counts are rounded and capped by the available pieces, and the remainder is packed greedily.
    """
    remaining, plan = histogram.copy(), []

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        required = Counter(pattern)
        repeats = int(
            min(
                max_repeats,
                *(remaining[length] // copies for length, copies in required.items()),
            )
        )
        if repeats:
            remaining[list(required)] -= repeats * np.array(list(required.values()))
            plan.append((pattern, repeats))

    patterns = list(enumerate_packing_patterns(len(histogram) - 1, max_depth))
    solution = solve_repeats(
        np.array([pattern + (0,) * (max_depth - len(pattern)) for pattern in patterns]),
        histogram,
    )
    for index in sorted(np.flatnonzero(solution), key=lambda index: -solution[index]):
        add_pattern(patterns[index], round(solution[index]))
    while remaining.any():
        add_pattern(_greedy_pack_sequence(remaining), np.inf)
    return plan
