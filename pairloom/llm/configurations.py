"""Bin packing over a length histogram: choose combinations of lengths and a count for each.

A configuration is a multiset of piece lengths that fits in one sequence. The LP relaxation minimizes the fractional
number of sequences whose configurations cover the histogram (Gilmore and Gomory 1961). Its size depends only on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

MAX_PASSES = 32
TOLERANCE = 1e-4
LEARNING_RATE = 0.35
# Long pieces start with a slightly higher price per token because short ones are easier to place.
START_EXPONENT = 1.1
# Full knapsack table rebuilds per pass. It goes stale as lengths run out; backtracking only refreshes visited entries.
TABLES_PER_PASS = 8
_EPSILON = 1e-9


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The capacity is the histogram's last index. The fractional solution is rounded, and the remaining pieces are packed
    by best fit. Rounding leaves small gaps, so partially filled sequences are repacked if that reduces the total.
    """
    if not histogram.any():
        return Counter()
    plan = pack_best_fit(
        _round_solution(solve_fractional_packing(histogram), histogram), histogram
    )
    full_configs = Counter(
        {
            config: count
            for config, count in plan.items()
            if sum(config) == len(histogram) - 1
        }
    )
    return min(plan, pack_best_fit(full_configs, histogram), key=Counter.total)


def solve_fractional_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Find fractional configuration counts that cover the demand, using multiplicative weights.

    Each length has a price (its dual variable). A pass covers the demand with the highest-value configurations. Each
    price is then scaled according to how far the configurations containing its length fell below the mean value, so
    the next pass prioritizes hard-to-pack lengths (based on Belov and Scheithauer 2007). The search stops when the best
    pass is within ``TOLERANCE`` of the dual lower bound, or after ``MAX_PASSES``.
    """
    sizes = np.arange(len(demand)) / (len(demand) - 1)
    prices = sizes**START_EXPONENT
    lower_bound = demand @ sizes
    best = None
    for _ in range(MAX_PASSES):
        solution = _cover_demand(demand, prices)
        best = solution if best is None or solution.total() < best.total() else best
        lower_bound = max(
            lower_bound,
            demand @ prices / knapsack_values(np.where(demand, prices, -np.inf))[-1],
        )
        if best.total() <= lower_bound * (1 + TOLERANCE) + 1:
            break
        pieces, config_ids = np.array(
            [(piece, i) for i, config in enumerate(solution) for piece in config]
        ).T
        values = np.bincount(config_ids, prices[pieces])
        weights = np.array(list(solution.values()))
        deficits = weights * (1 - values / np.average(values, weights=weights))
        prices *= np.exp(
            LEARNING_RATE
            * np.bincount(pieces, deficits[config_ids], len(demand))
            / np.maximum(demand, 1)
        )
    return best


def _cover_demand(demand: np.ndarray, prices: np.ndarray) -> Counter[Configuration]:
    """Cover demand longest first, using each highest-value configuration until one of its lengths is exhausted."""
    remaining = demand.astype(float).tolist()
    active_prices = np.where(demand, prices, -np.inf)
    solution = Counter()
    lengths = np.flatnonzero(demand)[::-1].tolist()
    for length in lengths:
        while remaining[length]:
            if len(solution) % (len(lengths) // TABLES_PER_PASS + 1) == 0:
                values = knapsack_values(active_prices)
            config = _backtrack_configuration(length, active_prices, values)
            counts = Counter(config)
            solution[config] = amount = min(
                remaining[piece] / count for piece, count in counts.items()
            )
            for piece, count in counts.items():
                if amount * count < remaining[piece] * (1 - _EPSILON):
                    remaining[piece] -= amount * count
                else:
                    remaining[piece], active_prices[piece] = 0, -np.inf
    return solution


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table: the maximum total price of pieces that fit each capacity."""
    values = np.zeros(len(prices))
    reversed_prices = prices[:0:-1].copy()
    for capacity in range(1, len(prices)):
        candidates = reversed_prices[-capacity:] + values[:capacity]
        values[capacity] = max(0, candidates[candidates.argmax()])
    return values


def _backtrack_configuration(
    length: int, prices: np.ndarray, values: np.ndarray
) -> Configuration:
    """Backtrack to a configuration containing ``length`` at current prices, updating the knapsack table in place."""
    pieces = [length]
    capacity = len(prices) - 1 - length
    while capacity:
        candidates = prices[capacity:0:-1] + values[:capacity]
        next_capacity = int(candidates.argmax())
        values[capacity] = max(0, candidates[next_capacity])
        if candidates[next_capacity] < 0:
            break
        pieces.append(capacity - next_capacity)
        capacity = next_capacity
    return tuple(sorted(pieces, reverse=True))


def _round_solution(
    solution: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round counts down, then round up configurations with at least average fill while pieces remain."""
    mean_fill = (
        sum(sum(config) * amount for config, amount in solution.items())
        / solution.total()
    )
    dense_configs = [
        config for config in solution if sum(config) >= mean_fill - _EPSILON
    ]
    targets = [
        (config, int(amount + _EPSILON))
        for config, amount in solution.items()
        if amount + _EPSILON >= 1
    ]
    targets += [
        (config, 1)
        for config in sorted(dense_configs, key=lambda config: -(solution[config] % 1))
    ]
    plan, remaining = Counter(), histogram.copy()
    for config, target_count in targets:
        count = min(
            target_count,
            *(int(remaining[piece]) // config.count(piece) for piece in config),
        )
        if count:
            plan[config] += count
            np.subtract.at(remaining, list(config), count)
    return plan


def pack_best_fit(
    plan: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Pack the pieces missing from ``plan`` using best-fit decreasing.

    Identical sequences are updated in bulk, so the cost does not grow with the number of pieces.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    for config, n_bins in plan.items():
        np.subtract.at(remaining, list(config), n_bins)
    bins = sorted(
        (capacity - sum(config), config, n_bins) for config, n_bins in plan.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = int(remaining[length])
        while n_pieces:
            index = bisect_left(bins, (length,))
            slack, config, n_bins = (
                bins.pop(index) if index < len(bins) else (capacity, (), n_pieces)
            )
            per_bin = min(slack // length, n_pieces)
            n_used = min(n_bins, n_pieces // per_bin)
            if config and n_bins > n_used:
                insort(bins, (slack, config, n_bins - n_used))
            insort(
                bins,
                (
                    slack - per_bin * length,
                    tuple(sorted(config + (length,) * per_bin, reverse=True)),
                    n_used,
                ),
            )
            n_pieces -= per_bin * n_used
    packed = Counter()
    for _, config, n_bins in bins:
        packed[config] += n_bins
    return packed
