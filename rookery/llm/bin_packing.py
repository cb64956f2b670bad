"""Bin packing over a histogram of item lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker (1981). Identical bins are stored once with a count, so time
and memory depend on the capacity rather than on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Items up to this fraction of the capacity are small and are only used to fill leftover space.
_SMALL_ITEM_RATIO = 1 / 4
# Column generation stops once the solution is provably within this relative gap of the optimum.
_TOLERANCE = 1e-3


class BinGroup(NamedTuple):
    """A group of `count` identical bins, each holding items of the given `lengths` in order."""

    count: int
    lengths: tuple[int, ...]


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[BinGroup]:
    """Pack all items of a `{length: count}` histogram into bins.

    Large items are sorted into `n_groups` groups of equal cardinality and rounded up to their
    group's maximum length. A linear program finds the best bin configurations for the rounded
    sizes, and the actual items are assigned to the resulting slots. Small items, and any left over
    after rounding the LP solution down, are packed by best-fit decreasing.
    """
    large_items = {
        n: count for n, count in histogram.items() if n > capacity * _SMALL_ITEM_RATIO
    }
    remaining = Counter(
        {n: count for n, count in histogram.items() if n not in large_items}
    )
    queues = _build_linear_groups(large_items, n_groups)
    demand = [sum(count for _, count in queue) for queue in queues.values()]
    bins = []
    for count, sizes in _solve_configuration_lp(list(queues), demand, capacity):
        bins += _assign_items_to_slots(count, [queues[size] for size in sizes])
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit_decreasing(bins, remaining, capacity)


def _dequeue_items(
    queue: deque[tuple[int, int]], limit: int
) -> Iterator[tuple[int, int]]:
    """Remove and yield up to `limit` items from the front of a queue of `(length, count)`."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
            count = limit
        limit -= count
        yield length, count


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Group items into longest-first queues, keyed by the size they are rounded up to."""
    items = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    queues: dict[int, deque[tuple[int, int]]] = {}
    while items:
        queues.setdefault(items[0][0], deque()).extend(
            _dequeue_items(items, cardinality)
        )
    return queues


def _solve_configuration_lp(
    sizes: list[int], demand: list[int], capacity: int
) -> list[BinGroup]:
    """Solve the LP relaxation by column generation (Gilmore and Gomory) and round counts down."""
    if not sizes:
        return []
    widths = np.array(sizes)
    # Perturb the demands slightly to keep the simplex method from cycling.
    perturbed_demand = np.array(demand) * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    basis = _build_greedy_configurations(widths, perturbed_demand, capacity)
    basis_inv = np.linalg.inv(basis)
    bin_counts, lower_bound = (
        basis_inv @ perturbed_demand,
        perturbed_demand @ widths / capacity,
    )
    while True:
        dual_prices = basis_inv.sum(axis=0)
        configuration = _solve_pricing_knapsack(widths, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (dual_prices @ configuration))
        if bin_counts.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        direction = basis_inv @ configuration
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        direction[leaving] -= 1
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        basis[:, leaving] = configuration
    return [
        BinGroup(int(n), tuple(widths.repeat(x).tolist()))
        for n, x in zip(bin_counts, basis.T)
        if n >= 1
    ]


def _build_greedy_configurations(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build the initial basis: fill each bin longest first and repeat it until a size runs out."""
    remaining = demand.copy()
    available = np.ones(len(widths), bool)
    configurations = np.zeros((len(widths), len(widths)), np.int64)
    for configuration in configurations:
        free_space = capacity
        while len(candidates := np.flatnonzero(available & (widths <= free_space))):
            configuration[candidates[0]], free_space = divmod(
                free_space, widths[candidates[0]]
            )
        used = np.flatnonzero(configuration)
        bottleneck = used[np.argmin(remaining[used] / configuration[used])]
        remaining -= remaining[bottleneck] / configuration[bottleneck] * configuration
        available[bottleneck] = False
    return configurations.T


def _solve_pricing_knapsack(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return the item count per size in the highest-value bin."""
    # best_value[capacity + c] is the optimum for capacity c; negative capacities are infeasible.
    best_value = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    min_width = widths.min()
    for start in range(capacity + min_width, 2 * capacity + 1, min_width):
        indices = np.arange(start, min(start + min_width, 2 * capacity + 1))
        best_value[indices] = (best_value[indices[:, None] - widths] + dual_prices).max(
            axis=1, initial=0
        )
    configuration = np.zeros(len(widths), np.int64)
    index = 2 * capacity
    while best_value[index] > 0:
        chosen = np.argmax(best_value[index - widths] + dual_prices)
        configuration[chosen] += 1
        index -= widths[chosen]
    return configuration


def _assign_items_to_slots(
    count: int, slot_queues: list[deque[tuple[int, int]]]
) -> list[BinGroup]:
    """Fill each slot of `count` bins from its queue, leaving it empty once the queue runs out."""
    bins = [BinGroup(count, ())]
    for queue in slot_queues:
        updated = []
        for n_bins, lengths in bins:
            assigned = [
                BinGroup(n, (*lengths, length))
                for length, n in _dequeue_items(queue, n_bins)
            ]
            updated += [
                *assigned,
                BinGroup(n_bins - sum(group.count for group in assigned), lengths),
            ]
        bins = [group for group in updated if group.count]
    return bins


def _pack_best_fit_decreasing(
    bins: list[BinGroup], items: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    by_free_space = sorted((capacity - sum(group.lengths), group) for group in bins)
    insort(by_free_space, (capacity, BinGroup(sum(items.values()), ())))
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            free_space, (count, lengths) = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            remaining -= bins_used * per_bin
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinGroup(bins_used, lengths + (length,) * per_bin),
                ),
            )
            if bins_used < count:
                insort(
                    by_free_space, (free_space, BinGroup(count - bins_used, lengths))
                )
    return [group for _, group in by_free_space if group.lengths]
