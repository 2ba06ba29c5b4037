"""Bin packing of a length histogram using the cutting-stock (configuration) linear program.

A pattern is a multiset of lengths that fits in one bin. The LP chooses how often to use each
pattern so that the demand for every length is met with the fewest bins. It is solved by column
generation with multiplicative updates: a length's dual price rises while it is under-covered and
falls while it is over-covered, a knapsack over the prices generates new patterns, and each
pattern's usage is scaled by its value. The fractional solution is rounded and best-fit decreasing
packs the remainder. Running time depends on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

# Exponent applied to a pattern's value when updating its usage, one per pricing round. Larger
# exponents penalise smaller amounts of wasted space.
SHARPNESS = np.geomspace(10, 1000, 60)
STEPS_PER_ROUND = 40
PRICE_STEP = 0.05
JITTER = 0.3
NEW_PATTERN_SHARE = 0.05
NEGLIGIBLE_SHARE = 2e-3
# Usage is rounded up when its fractional part reaches the threshold; the best plan is kept.
ROUNDING_THRESHOLDS = (1.0, 0.5, 0.1)

Pattern = tuple[tuple[int, int], ...]
"""Pairs of (item length, number of copies)."""
Plan = list[tuple[Pattern, int]]
"""Pairs of (pattern, number of bins)."""


@dataclass(frozen=True, eq=False)
class Patterns:
    """A sparse matrix with one entry per pattern and length, sorted by pattern."""

    owners: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.owners, prepend=-1))

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, prices[self.lengths] * self.copies)

    def coverage(self, usage: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.lengths, usage[self.owners] * self.copies, size)

    def most_uses(self, demand: np.ndarray) -> np.ndarray:
        """Return each pattern's maximum usage without exceeding the demand for any length."""
        return np.minimum.reduceat(demand[self.lengths] / self.copies, self.starts)

    def select(self, mask: np.ndarray) -> "Patterns":
        entry_mask = mask[self.owners]
        pattern_ids = (np.cumsum(mask) - 1)[self.owners[entry_mask]]
        return Patterns(pattern_ids, self.lengths[entry_mask], self.copies[entry_mask])

    def extended(self, other: "Patterns") -> "Patterns":
        return Patterns(
            np.append(self.owners, other.owners + len(self.starts)),
            np.append(self.lengths, other.lengths),
            np.append(self.copies, other.copies),
        )


def generate_patterns(
    prices: np.ndarray, demand: np.ndarray, jitter: float, rng: np.random.Generator
) -> Patterns:
    """For each length with a non-zero price, generate the highest-value pattern containing it.

    All patterns share one knapsack table, which holds the best packing for each amount of free
    space. Choices within about ``jitter`` of the best are sampled in proportion to their demand;
    otherwise all patterns would be filled with the same few lengths.
    """
    capacity = len(prices) - 1
    best = np.zeros(capacity + 1)
    first_item = np.zeros(capacity + 1, np.int64)
    scores = prices + jitter * np.log(np.maximum(demand, 1e-3))
    noise = jitter * rng.gumbel(size=8 * capacity)
    for space, i in enumerate(rng.integers(7 * capacity, size=capacity), start=1):
        item = (
            scores[1 : space + 1] + best[space - 1 :: -1] + noise[i : i + space]
        ).argmax() + 1
        first_item[space], best[space] = item, prices[item] + best[space - item]

    item = np.flatnonzero(prices)
    pattern_ids = np.arange(len(item))
    space = np.full(len(item), capacity)
    entries = []
    while len(item):
        # A zero-price item represents unused space.
        entries.append((pattern_ids * len(prices) + item)[prices[item] > 0])
        pattern_ids = pattern_ids[space > item]
        space = (space - item)[space > item]
        item = first_item[space]
    keys, copies = np.unique(np.concatenate(entries), return_counts=True)
    return Patterns(*np.divmod(keys, len(prices)), copies)


def solve_lp_relaxation(demand: np.ndarray) -> tuple[Patterns, np.ndarray]:
    """Return patterns and their fractional usage covering ``demand[length]`` items per length."""
    size = len(demand)
    lengths = np.flatnonzero(demand)
    patterns = Patterns(np.arange(len(lengths)), lengths, (size - 1) // lengths)
    usage = patterns.most_uses(demand)
    prices = np.where(demand > 0, np.arange(size) / (size - 1), 0)
    rng = np.random.default_rng(0)
    for sharpness in SHARPNESS:
        candidates = generate_patterns(prices, demand, JITTER / sharpness, rng)
        # Split each length's demand among the candidate patterns that contain it.
        max_usage = candidates.most_uses(demand)
        length_scale = demand / np.maximum(candidates.coverage(max_usage, size), 1e-12)
        pattern_scale = np.minimum.reduceat(
            length_scale[candidates.lengths], candidates.starts
        )
        patterns = patterns.extended(candidates)
        usage = np.append(usage, NEW_PATTERN_SHARE * max_usage * pattern_scale)
        for _ in range(STEPS_PER_ROUND):
            demand_ratio = demand / np.maximum(patterns.coverage(usage, size), 1e-12)
            values = patterns.worth(prices * demand_ratio ** (1 / sharpness))
            usage *= np.minimum(values, 2 ** (1 / sharpness)) ** sharpness
            factors = np.clip(demand_ratio[lengths], 0.5, 2) ** (PRICE_STEP / sharpness)
            prices[lengths] = np.clip(prices[lengths] * factors, 1e-6, 1)
        is_active = usage > NEGLIGIBLE_SHARE * np.minimum(patterns.most_uses(demand), 1)
        patterns = patterns.select(is_active)
        usage = usage[is_active]
    return patterns, usage


def best_fit_decreasing(plan: Plan, demand: list[int]) -> Plan:
    """Add items to a plan, longest first, placing each in the fullest bin that can hold it."""
    capacity = len(demand) - 1
    bins_by_space: dict[int, Plan] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: Pattern, n_bins: int, space: int) -> None:
        if not bins_by_space[space]:
            insort(free_spaces, space)
        bins_by_space[space].append((pattern, n_bins))

    for pattern, n_bins in plan:
        add_bins(
            pattern,
            n_bins,
            capacity - sum(length * copies for length, copies in pattern),
        )
    add_bins((), sum(demand), capacity)
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            idx = bisect_left(free_spaces, length)
            space = free_spaces[idx]
            pattern, n_bins = bins_by_space[space].pop()
            if not bins_by_space[space]:
                del free_spaces[idx]
            copies = min(space // length, remaining)
            n_filled = min(n_bins, remaining // copies)
            add_bins((*pattern, (length, copies)), n_filled, space - length * copies)
            if n_filled < n_bins:
                add_bins(pattern, n_bins - n_filled, space)
            remaining -= n_filled * copies
    return [
        entry
        for space in free_spaces
        if space < capacity
        for entry in bins_by_space[space]
    ]


def _round_solution(
    lp_solution: list[tuple[Pattern, float]], demand: np.ndarray, threshold: float
) -> Plan:
    remaining, plan = demand.tolist(), []
    for pattern, usage in lp_solution:
        n_bins = min(
            int(usage + 1 - threshold),
            *(remaining[length] // n for length, n in pattern)
        )
        if n_bins:
            plan.append((pattern, n_bins))
            for length, copies in pattern:
                remaining[length] -= n_bins * copies
    return best_fit_decreasing(plan, remaining)


def plan_bins(demand: np.ndarray) -> Plan:
    """Pack exactly ``demand[length]`` items per length into bins of size ``len(demand) - 1``."""
    if not demand.any():
        return []
    patterns, usage = solve_lp_relaxation(demand)
    entries = list(zip(patterns.lengths.tolist(), patterns.copies.tolist()))
    offsets = [*patterns.starts.tolist(), len(entries)]
    usage_by_pattern: dict[Pattern, float] = defaultdict(float)
    for start, stop, pattern_usage in zip(offsets, offsets[1:], usage.tolist()):
        usage_by_pattern[tuple(reversed(entries[start:stop]))] += pattern_usage
    lp_solution = sorted(usage_by_pattern.items(), key=lambda entry: -entry[1])
    plans = (
        _round_solution(lp_solution, demand, threshold)
        for threshold in ROUNDING_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))
