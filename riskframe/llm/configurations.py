"""Bin-packing solver that plans sequences from the histogram of piece lengths alone.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (LP)
minimizes the fractional number of sequences whose configurations cover the histogram. It is solved by
multiplicative weights, following Garg and Könemann (1998) and Fleischer (2000): each length has a dual price,
and each iteration solves a knapsack problem for the highest-priced configuration, adds a small amount of it
to the solution, and decays the prices of its lengths.
Runtime depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np

Configuration = tuple[int, ...]

# Price decay rates. A low rate favours exact fills; a high rate suits lengths that make padding unavoidable.
_DECAY_RATES = (0.02, 0.5)
_MAX_DECAY_EXPONENT = 30.0
# Maximum fraction of any length's demand covered in one iteration.
_STEP_SIZE = 0.2
# Stop early once a plan is within this relative gap of the lower bound.
_OPTIMALITY_TOLERANCE = 0.001
# Fractions of the LP solution to try retaining during rounding.
_RETAINED_FRACTIONS = (1.0, 0.9, 0.75, 0.5, 0.25, 0.1)


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack ``demand[n]`` pieces of each length n.

    The capacity is ``len(demand) - 1``. Pieces must have non-zero length.
    """
    is_sparse = _STEP_SIZE * demand.sum() < np.count_nonzero(demand)
    plans = []
    for rate, round_fn in product(
        _DECAY_RATES,
        [_round_single_pass, _round_iteratively] if is_sparse else [_round_single_pass],
    ):
        plans.append(
            _select_best_plan(round_fn(demand, rate), compute_lower_bound(demand))
        )
        if plans[-1].total() <= compute_lower_bound(demand) * (
            1 + _OPTIMALITY_TOLERANCE
        ):
            break
    return min(plans, key=Counter.total)


def compute_lower_bound(demand: np.ndarray) -> int:
    """Compute the Martello and Toth (1990) lower bound on the number of sequences.

    For each k, ignore pieces shorter than k. A piece that leaves fewer than k tokens free counts as a full sequence.
    """
    capacity = len(demand) - 1
    k = np.arange(1, (capacity + 1) // 2 + 1)
    cum_tokens = np.cumsum(demand * np.arange(len(demand)))
    num_longer = demand.sum() - np.cumsum(demand)
    tokens = (
        capacity * num_longer[capacity - k]
        + cum_tokens[capacity - k]
        - cum_tokens[k - 1]
    )
    return int(max(-(-tokens.max() // capacity), num_longer[capacity // 2]))


def solve_lp_relaxation(demand: np.ndarray, rate: float) -> dict[Configuration, float]:
    """Return an approximate LP solution that covers the demand exactly."""
    lengths = np.arange(len(demand))
    uncovered = demand.astype(float)
    prices = np.where(demand > 0, lengths, 0.0)
    # Decay the prices of short pieces fastest, so they are not used up where no filler is needed.
    decay = np.minimum(rate * lengths[-1] / np.maximum(lengths, 1), _MAX_DECAY_EXPONENT)
    solution: dict[Configuration, float] = defaultdict(float)
    dp_table = solve_knapsack(prices)
    while prices.any():
        # Prices only decrease, so a stale table can be reused while its configurations remain near-optimal.
        configuration = _backtrack_configuration(prices, dp_table)
        if prices[list(configuration)].sum() < dp_table[-1] * np.exp(
            -rate * _STEP_SIZE
        ):
            dp_table = solve_knapsack(prices)
            configuration = _backtrack_configuration(prices, dp_table)
        length_counts = Counter(configuration)
        amount = min(
            min(_STEP_SIZE * demand[length], uncovered[length]) / n
            for length, n in length_counts.items()
        )
        solution[configuration] += amount
        for length, n in length_counts.items():
            uncovered[length] -= amount * n
            has_demand = uncovered[length] > 1e-12 * demand[length]
            prices[length] *= (
                np.exp(-decay[length] * amount * n / demand[length])
                if has_demand
                else 0
            )
    return solution


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    dp_table = np.zeros(len(prices))
    for length in np.flatnonzero(prices).tolist():
        size, price = length, prices[length]
        # Skip lengths dominated by shorter ones. Add the rest by doubling: 1, 2, 4, ... copies.
        if price > dp_table[length]:
            while size < len(dp_table):
                np.maximum(
                    dp_table[size:], dp_table[:-size] + price, out=dp_table[size:]
                )
                size, price = 2 * size, 2 * price
    return dp_table


def best_fit_decreasing(demand: np.ndarray) -> Counter[Configuration]:
    """Assign pieces, longest first, to the fullest sequence they fit in. Identical sequences are batched."""
    capacity = len(demand) - 1
    bins_by_residual: dict[int, list[tuple[Configuration, int]]] = {
        capacity: [((), int(demand.sum()))]
    }
    residuals = [capacity]

    def add_bins(residual: int, configuration: Configuration, copies: int) -> None:
        if copies:
            if residual not in bins_by_residual:
                insort(residuals, residual)
            bins_by_residual.setdefault(residual, []).append((configuration, copies))

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(residuals, length)
            residual = residuals[index]
            configuration, copies = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[index]
            pieces_per_bin = min(residual // length, remaining)
            num_filled = min(copies, remaining // pieces_per_bin)
            add_bins(residual, configuration, copies - num_filled)
            add_bins(
                residual - pieces_per_bin * length,
                configuration + (length,) * pieces_per_bin,
                num_filled,
            )
            remaining -= pieces_per_bin * num_filled
    plan: Counter[Configuration] = Counter()
    for configuration, copies in (
        group for groups in bins_by_residual.values() for group in groups
    ):
        plan[configuration] += copies
    del plan[()]
    return plan


def _backtrack_configuration(prices: np.ndarray, dp_table: np.ndarray) -> Configuration:
    """Reconstruct a configuration from the knapsack table, breaking ties by longest length."""
    residual, selected = len(prices) - 1, []
    scores = np.where(prices > 0, prices + 1e-9 * np.arange(len(prices)), -np.inf)
    while length := int((scores[: residual + 1] + dp_table[residual::-1]).argmax()):
        selected.append(length)
        residual -= length
    return tuple(sorted(selected, reverse=True))


def _round_single_pass(
    demand: np.ndarray, rate: float
) -> Iterator[Counter[Configuration]]:
    """Yield plans that round the LP solution to integers and pack the remaining pieces with best-fit decreasing.

    The remaining lengths may be too skewed to pack well. Retaining less of the solution, or only its exact
    fills, then leaves a more balanced distribution.
    """
    solution = solve_lp_relaxation(demand, rate)
    all_configs = _sort_by_fill_desc(solution)
    exact_fills = [
        lengths for lengths in all_configs if sum(lengths) == len(demand) - 1
    ]
    for fraction, retained in product(
        _RETAINED_FRACTIONS, [all_configs, exact_fills or all_configs]
    ):
        remaining = demand.tolist()
        plan = Counter(
            {
                lengths: _consume_demand(
                    remaining, lengths, round(fraction * solution[lengths])
                )
                for lengths in retained
            }
        )
        yield plan + best_fit_decreasing(np.array(remaining))


def _round_iteratively(
    demand: np.ndarray, rate: float
) -> Iterator[Counter[Configuration]]:
    """Yield plans by repeatedly fixing a quarter of the sequences and re-solving. Suits LP values below one."""
    remaining, plan = demand.tolist(), Counter()
    while any(remaining):
        solution = solve_lp_relaxation(np.array(remaining), rate)
        previous_total = plan.total()
        quota = int(sum(solution.values()) / 4) + 1
        for lengths in _sort_by_fill_desc(solution):
            copies = _consume_demand(
                remaining, lengths, min(quota, int(solution[lengths] / 4) + 1)
            )
            plan[lengths] += copies
            quota -= copies
        yield plan + best_fit_decreasing(np.array(remaining))
        if plan.total() == previous_total:
            return


def _sort_by_fill_desc(solution: dict[Configuration, float]) -> list[Configuration]:
    return sorted(solution, key=lambda lengths: (-sum(lengths), -solution[lengths]))


def _consume_demand(
    remaining: list[int], configuration: Configuration, max_copies: int
) -> int:
    """Subtract up to ``max_copies`` of the configuration from ``remaining`` in place and return the number used."""
    copies = min(
        max_copies,
        *(remaining[length] // n for length, n in Counter(configuration).items()),
    )
    for length in configuration:
        remaining[length] -= copies
    return copies


def _select_best_plan(
    plans: Iterable[Counter[Configuration]], lower_bound: int
) -> Counter[Configuration]:
    candidates = []
    for plan in plans:
        candidates.append(plan)
        if plan.total() == lower_bound:
            break
    return min(candidates, key=Counter.total)
