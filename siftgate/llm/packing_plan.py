"""Compute a bin packing plan from a histogram of chunk sizes: which size combinations to use, and how many times.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost scales with the number of
distinct sizes rather than the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """`repeats` sequences that each hold one chunk per entry in `sizes`. `solved` is False for the greedy fallback."""

    sizes: tuple[int, ...]
    repeats: int
    solved: bool


def plan_packing(
    histogram: Mapping[int, int], capacity: int, depth: int = 3
) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot per chunk, given the number of chunks of each size.

    Enumerates all combinations of up to `depth` sizes that fill `capacity` exactly, then uses non-negative least
    squares to find the repeat counts that best fit the histogram. The counts are rounded and capped by the chunks
    available. Any remaining chunks are packed greedily, with no depth limit.
    """
    remaining = +Counter(histogram)
    patterns = []

    def add_pattern(sizes: Sequence[int], max_repeats: int, solved: bool) -> None:
        size_counts = Counter(sizes)
        if repeats := min(
            max_repeats,
            *(remaining[size] // count for size, count in size_counts.items()),
        ):
            patterns.append(PackingPattern(tuple(sizes), repeats, solved))
            remaining.subtract(
                {size: repeats * count for size, count in size_counts.items()}
            )

    if exact_fills := list(
        _enumerate_exact_fills(sorted(remaining, reverse=True), capacity, depth)
    ):
        padded_fills = np.array(
            [sizes + (0,) * (depth - len(sizes)) for sizes in exact_fills]
        )
        repeats = solve_repeats(
            padded_fills,
            np.array([remaining[size] for size in range(capacity + 1)], float),
        )
        for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
            add_pattern(exact_fills[index], round(repeats[index]), solved=True)
    while remaining.total():
        add_pattern(_greedy_fill(+remaining, capacity), remaining.total(), solved=False)
    return patterns


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the repeat counts x >= 0 that minimize |Ax - histogram|, using the Lawson-Hanson active set method.

    Column j of A counts the sizes in row j of `combinations`, where 0 marks an empty slot. A is never materialized, and
    the inverse Gram matrix of the active columns is updated incrementally as columns are added and removed.
    """
    target = np.concatenate([[0], histogram[1:]])
    rhs = target[combinations].sum(axis=1)
    active = np.empty(0, int)
    repeats = np.empty(0)
    gram_inverse = np.empty((0, 0))

    def compute_histogram(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = combinations[rows].ravel()
        return np.bincount(
            sizes, np.repeat(weights, combinations.shape[1]) * (sizes > 0), len(target)
        )

    for _ in range(10 * len(target)):
        neg_gradient = (target - compute_histogram(active, repeats))[combinations].sum(
            axis=1
        )
        entering = neg_gradient.argmax(keepdims=True)
        column = compute_histogram(entering, np.ones(1))
        inner_products = column[combinations[active]].sum(axis=1)
        direction = np.append(gram_inverse @ inner_products, -1)
        schur_complement = column @ column - inner_products @ direction[:-1]
        if neg_gradient[entering[0]] <= 1e-6 * target.max() or schur_complement <= 1e-9:
            break
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        while (unconstrained := gram_inverse @ rhs[active]).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            leaving = infeasible[step_sizes.argmin()]
            gram_inverse -= np.outer(
                gram_inverse[leaving],
                gram_inverse[leaving] / gram_inverse[leaving, leaving],
            )
            gram_inverse = np.delete(
                np.delete(gram_inverse, leaving, axis=0), leaving, axis=1
            )
            active = np.delete(active, leaving)
            repeats = np.delete(repeats, leaving).clip(min=0)
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _enumerate_exact_fills(
    sizes: Sequence[int], capacity: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield all combinations, with replacement, of up to `depth` of the descending `sizes` that sum to `capacity`."""
    for index, size in enumerate(sizes):
        if size * depth < capacity:
            return
        if size == capacity:
            yield (size,)
        elif size < capacity:
            yield from (
                (size, *rest)
                for rest in _enumerate_exact_fills(
                    sizes[index:], capacity - size, depth - 1
                )
            )


def _greedy_fill(available: Counter, capacity: int) -> list[int]:
    """Repeatedly select the largest chunk that fits, preferring (after the first) one that allows an exact fill."""
    selected = []
    while candidates := [
        size
        for size in sorted(available, reverse=True)
        if size <= capacity and available[size]
    ]:
        exact_fits = (
            size
            for size in candidates
            if size == capacity or available[capacity - size] > (2 * size == capacity)
        )
        size = next(exact_fits, candidates[0]) if selected else candidates[0]
        selected.append(size)
        available[size] -= 1
        capacity -= size
    return selected
