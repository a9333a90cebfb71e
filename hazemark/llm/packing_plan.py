"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a length histogram.

Identical sequences are represented as a single run, so runtime and plan size do not grow with the number
of pieces. Both are bounded by the number of distinct lengths, which is at most the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class PackingScheme(NamedTuple):
    """Pieces longer than `large_share` of the capacity are rounded up within `size_groups` equal-frequency groups."""

    large_share: float
    size_groups: int


# Fine-grained groups minimise rounding loss and suit corpora with enough short texts to fill the gaps. When
# short texts are scarce, more pieces must be optimised, which is only affordable with coarser groups.
SCHEMES = (PackingScheme(1 / 3, 1024), PackingScheme(1 / 6, 256))

_TOLERANCE = 1e-9
# Stop once the solution is provably within this relative gap, or half a sequence, of the optimum.
_OPTIMALITY_GAP = 1e-4
# Cap the iterations: each one ends with a feasible packing, and later ones gain less than is lost to rounding.
_PRICING_STEPS = 30


class Run(NamedTuple):
    """`sequences` identical sequences, each with `free` unused tokens and ordered (length, copies) `contents`."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, copies: int, n_sequences: int) -> "Run":
        return Run(
            self.free - length * copies, n_sequences, (*self.contents, (length, copies))
        )


def plan_packing(
    counts: Mapping[int, int], capacity: int, schemes: Sequence[PackingScheme] = SCHEMES
) -> list[Run]:
    """Pack exactly `counts[length]` pieces of each length into runs, using the scheme with the fewest sequences."""
    plans = (_plan_with_scheme(counts, capacity, *scheme) for scheme in schemes)
    return min(plans, key=lambda runs: sum(run.sequences for run in runs))


def _plan_with_scheme(
    counts: Mapping[int, int], capacity: int, large_share: float, size_groups: int
) -> list[Run]:
    """Solve the LP for the rounded sizes, assign actual pieces to its slots, then pack the rest by best fit."""
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_share * capacity < length < capacity
    }
    groups = _group_lengths(large_counts, size_groups)
    sizes = np.array(list(groups), int)
    demand = np.array([group.total() for group in groups.values()], float)
    runs, unassigned = [], Counter(counts)
    for configuration, n_sequences in (
        _solve_configuration_lp(sizes, demand, capacity) if large_counts else ()
    ):
        filled_runs = [Run(capacity, n_sequences)]
        for size in configuration:
            filled_runs = [
                part
                for run in filled_runs
                for part in _assign_group_pieces(run, groups[size], unassigned)
            ]
        runs += filled_runs
    return _pack_best_fit_decreasing(
        [run for run in runs if run.contents], unassigned, capacity
    )


def _group_lengths(counts: Mapping[int, int], n_groups: int) -> dict[int, Counter]:
    """Map each rounded size to the counts of its actual lengths, merging groups that round to the same size."""
    pieces_per_group = -(-sum(counts.values()) // n_groups)
    groups: dict[int, Counter] = {}
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = pieces_per_group
            n_assigned = min(count, free_slots)
            group[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the LP relaxation and return each configuration (the sizes in one sequence) with its rounded-down count.

    Uses column generation (Gilmore and Gomory, 1961): the simplex basis holds one configuration per
    size, and the dual prices identify configurations whose value exceeds the cost of one sequence.
    """
    basis = [[size] * (capacity // size) for size in sizes.tolist()]
    prices = 1 / (capacity // sizes)
    basis_inverse = np.diag(prices)
    solution = demand * prices
    for _ in range(_PRICING_STEPS):
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        values = np.append(prices, 0)[candidates].sum(axis=1)
        if solution.sum() * (1 - 1 / values.max()) <= max(
            0.5, _OPTIMALITY_GAP * solution.sum()
        ):
            break
        for _ in sizes:
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = [index for index in candidates[values.argmax()] if index >= 0]
            direction = basis_inverse[:, entering].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _TOLERANCE**0.5)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(abs(direction) > _TOLERANCE)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis_inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                sizes[entering].tolist(),
            )
            prices = prices - (values.max() - 1) * pivot_row
            values = np.append(prices, 0)[candidates].sum(axis=1)
    sequence_counts = np.floor(solution + _TOLERANCE).astype(int).tolist()
    return (
        (configuration, n_sequences)
        for configuration, n_sequences in zip(basis, sequence_counts)
        if n_sequences
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, as indices into `sizes` padded with -1.

    Solves the unbounded knapsack problem for all remaining capacities at once by dynamic programming.
    """
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(block_start, block_start + sizes.min())
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    size_indices = [np.arange(len(sizes))]
    capacities = capacity - sizes
    while ((added := last_added[capacities]) >= 0).any():
        size_indices.append(added)
        capacities = np.where(added >= 0, capacities - sizes[added], 0)
    return np.column_stack(size_indices)


def _assign_group_pieces(
    run: Run, group: Counter, unassigned: Counter
) -> Iterator[Run]:
    """Assign one piece from `group` to each sequence in `run`, longest first, splitting the run by piece length."""
    n_remaining = run.sequences
    for length in group:
        if n_assigned := min(n_remaining, group[length]):
            group[length] -= n_assigned
            unassigned[length] -= n_assigned
            n_remaining -= n_assigned
            yield run.adding(length, 1, n_assigned)
    if n_remaining:
        yield run._replace(sequences=n_remaining)


def _pack_best_fit_decreasing(
    runs: list[Run], counts: Counter, capacity: int
) -> list[Run]:
    """Pack pieces, longest first, into the fullest sequence they fit, which remains the best fit until no more fit."""
    runs = sorted([*runs, Run(capacity, counts.total())])
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            run = runs.pop(bisect_left(runs, length, key=lambda run: run.free))
            copies = min(run.free // length, count)
            n_filled = min(run.sequences, count // copies)
            insort(runs, run.adding(length, copies, n_filled))
            if n_filled < run.sequences:
                insort(runs, run._replace(sequences=run.sequences - n_filled))
            count -= copies * n_filled
    return [run for run in runs if run.contents]
