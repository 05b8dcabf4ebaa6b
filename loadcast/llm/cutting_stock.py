"""Cutting-stock solver that plans packing from a size histogram (column generation; Gilmore and Gomory, 1961).

A pattern specifies how many items of each size one sequence holds. Running time depends on the capacity, not on the
number of items.
"""

import numpy as np

# Absolute optimality gap to ignore; rounding to whole sequences loses more than this anyway.
_NEGLIGIBLE_SEQUENCES = 0.5

# The pivot limit guards against stalling. Every basis is feasible, so stopping early can only add padding.
_PIVOTS_PER_SIZE = 40
_PIVOTS_BETWEEN_INVERSIONS = 200

Pattern = dict[int, int]


def plan_patterns(
    histogram: dict[int, int], capacity: int, tolerance: float = 1e-4
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the per-size item counts in `histogram`.

    The LP solution is rounded down. That leaves less than one sequence's worth of items per size, which are packed
    greedily, largest first.
    """
    if not histogram:
        return []
    if not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    sizes = np.array(sorted(histogram))
    remaining = np.array([histogram[size] for size in sizes], np.int64)
    plan = []

    def add_pattern(pattern: np.ndarray, max_sequences: float) -> None:
        size_indices = np.flatnonzero(pattern)
        if num_sequences := int(
            min(max_sequences, (remaining[size_indices] // pattern[size_indices]).min())
        ):
            remaining[size_indices] -= num_sequences * pattern[size_indices]
            plan.append(
                (
                    dict(
                        zip(
                            sizes[size_indices].tolist(), pattern[size_indices].tolist()
                        )
                    ),
                    num_sequences,
                )
            )

    patterns, counts = solve_relaxation(sizes, remaining, capacity, tolerance)
    for pattern, count in zip(patterns.T, counts):
        add_pattern(pattern, np.floor(count + 1e-6))
    while remaining.any():
        add_pattern(_pack_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as columns and their fractional counts, within `tolerance` of the minimum number of sequences.

    Uses the revised simplex method, solving a knapsack over the dual prices instead of enumerating all columns.
    """
    # Perturb each demand by a slightly different amount to break ties that could cause cycling.
    perturbed_demand = demand + 1e-4 * np.sqrt(
        np.arange(2, len(sizes) + 2) / len(sizes)
    )
    basis = _build_initial_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    for iteration in range(_PIVOTS_PER_SIZE * len(sizes)):
        if iteration % _PIVOTS_BETWEEN_INVERSIONS == 0:
            inverse = _invert_matrix(basis)
        counts = np.maximum(inverse @ perturbed_demand, 0)
        value, pattern = solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        lower_bound = max(lower_bound, counts.sum() / value)
        if counts.sum() - lower_bound <= max(
            tolerance * lower_bound, _NEGLIGIBLE_SEQUENCES
        ):
            break
        direction = inverse @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving_index = candidates[
            (counts[candidates] / direction[candidates]).argmin()
        ]
        _eliminate(inverse, direction, leaving_index)
        basis[:, leaving_index] = pattern
    return basis, np.maximum(_invert_matrix(basis) @ demand, 0)


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem for ascending `sizes`, returning the maximum total price and its pattern."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_capacity, num_candidates in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    ):
        if num_candidates:
            totals = (
                best_value[free_capacity - sizes[:num_candidates]]
                + prices[:num_candidates]
            )
            item = totals.argmax()
            if totals[item] > 0:
                best_value[free_capacity], last_item[free_capacity] = totals[item], item
    pattern = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while (item := last_item[free_capacity]) >= 0:
        pattern[item] += 1
        free_capacity -= sizes[item]
    return best_value[capacity], pattern


def _eliminate(matrix: np.ndarray, column: np.ndarray, pivot: int) -> None:
    """Update `matrix` in place with the row operations that would turn `column` into the unit vector at `pivot`."""
    pivot_row = matrix[pivot] / column[pivot]
    matrix -= np.outer(column, pivot_row)
    matrix[pivot] = pivot_row


def _invert_matrix(basis: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination. Threaded `np.linalg` can deadlock in a process that has started Spark."""
    augmented = np.hstack([basis, np.eye(len(basis))])
    for step in range(len(basis)):
        pivot_index = step + np.abs(augmented[step:, step]).argmax()
        augmented[[step, pivot_index]] = augmented[[pivot_index, step]]
        _eliminate(augmented, augmented[:, step], step)
    return augmented[:, len(basis) :].copy()


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build greedy patterns that each exhaust one size, so they are linearly independent and cover the demand."""
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    patterns = []
    while is_active.any():
        pattern = _pack_largest_first(sizes, capacity * is_active, capacity)
        size_indices = np.flatnonzero(pattern)
        limiting_index = size_indices[
            (remaining[size_indices] / pattern[size_indices]).argmin()
        ]
        remaining -= pattern * remaining[limiting_index] / pattern[limiting_index]
        is_active[limiting_index] = False
        patterns.append(pattern)
    return np.column_stack(patterns)


def _pack_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for item in np.flatnonzero(remaining)[::-1]:
        pattern[item] = min(remaining[item], free_capacity // sizes[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern
