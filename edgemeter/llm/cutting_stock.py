"""Pack a histogram of lengths into a near-minimal number of sequences using column generation.

Implements the cutting-stock method of Gilmore and Gomory (1961). Runtime depends only on the
sequence length, not on the number of pieces in the histogram.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

_MAX_SIZES = 256
_MAX_PIVOTS = 20_000
_GAP = 5e-4

Pattern = tuple[int, ...]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return packing patterns and their repeat counts, covering every piece exactly once.

    Lengths are rounded up to at most 256 distinct sizes to keep the linear program fast. This
    wastes about 0.2% of a sequence per piece.
    """
    granularity = -(-capacity // _MAX_SIZES)
    scaled_capacity = capacity // granularity
    lengths_by_size = [Counter() for _ in range(scaled_capacity + 1)]
    for length, count in histogram.items():
        lengths_by_size[min(-(-length // granularity), scaled_capacity)][
            length
        ] += count
    sizes = np.array(
        [size for size, lengths in enumerate(lengths_by_size) if lengths.total()],
        np.int64,
    )
    demand = np.array([lengths_by_size[size].total() for size in sizes], np.int64)
    if not len(sizes):
        return []
    rounded = _round_solution(
        *solve_relaxation(sizes, demand, scaled_capacity),
        sizes,
        demand,
        scaled_capacity,
    )
    return [
        exact
        for pattern, repeats in rounded
        for exact in _assign_actual_lengths(pattern, repeats, lengths_by_size)
    ]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts per size) and fractional repeats.

    Uses the revised simplex method, where the entering column is the pattern with the highest value
    at the dual prices. Stops within 0.05% of a lower bound. Every intermediate basis is feasible,
    so hitting the pivot limit that guards against cycling can only add padding.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    repeats = basis_inv @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PIVOTS):
        best_value, entering = solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        lower_bound = max(lower_bound, repeats.sum() / best_value)
        if repeats.sum() <= lower_bound * (1 + _GAP):
            break
        direction = basis_inv @ entering
        blocking = np.flatnonzero(direction > 1e-7)
        leaving = blocking[np.argmin(repeats[blocking] / direction[blocking])]
        step = repeats[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        repeats = np.maximum(repeats - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        patterns[leaving], repeats[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return patterns, repeats


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem, returning the best value and item counts per size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = best_value[:space] + price_by_size[space:0:-1]
        remainder = int(candidates.argmax())
        best_value[space], last_size[space] = candidates[remainder], space - remainder
    counts = np.zeros(capacity + 1, np.int64)
    space = capacity
    while space:
        counts[last_size[space]] += price_by_size[last_size[space]] > 0
        space -= last_size[space]
    return best_value[capacity], counts[sizes]


def _round_solution(
    patterns: np.ndarray,
    repeats: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> list[tuple[Pattern, int]]:
    """Round repeats down, then up while demand remains, and pack the rest best-fit decreasing."""
    remaining = demand.copy()
    int_repeats = np.zeros(len(repeats), np.int64)
    for target in (np.floor(repeats), np.ceil(repeats - 1e-6)):
        for index in np.argsort(-(repeats % 1), kind="stable"):
            in_pattern = patterns[index] > 0
            available = (remaining[in_pattern] // patterns[index][in_pattern]).min()
            increment = max(0, min(int(target[index]) - int_repeats[index], available))
            int_repeats[index] += increment
            remaining -= increment * patterns[index]

    extra_bins: list[list[int]] = []
    for size in np.repeat(sizes, remaining)[::-1].tolist():
        best_bin = max(
            (items for items in extra_bins if sum(items) + size <= capacity),
            key=sum,
            default=None,
        )
        if best_bin:
            best_bin.append(size)
        else:
            extra_bins.append([size])
    rounded = [
        (np.repeat(sizes, row)[::-1].tolist(), int(n))
        for row, n in zip(patterns, int_repeats)
    ]
    return [
        (tuple(items), n)
        for items, n in [*rounded, *((items, 1) for items in extra_bins)]
        if n
    ]


def _assign_actual_lengths(
    pattern: Pattern, repeats: int, lengths_by_size: list[Counter]
) -> Iterator[tuple[Pattern, int]]:
    """Replace a pattern's rounded sizes with actual lengths, consumed from ``lengths_by_size``."""
    while repeats:
        lengths = []
        for size in pattern:
            lengths.append(max(+lengths_by_size[size]))
            lengths_by_size[size][lengths[-1]] -= 1
        required = Counter(zip(pattern, lengths))
        extra_repeats = min(
            repeats - 1,
            *(
                lengths_by_size[size][length] // n
                for (size, length), n in required.items()
            ),
        )
        for (size, length), n in required.items():
            lengths_by_size[size][length] -= extra_repeats * n
        repeats -= 1 + extra_repeats
        yield tuple(lengths), 1 + extra_repeats
