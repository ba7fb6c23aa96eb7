"""A grouping genetic algorithm for a single bin-packing problem (after Falkenauer, 1996).

A packing is an array mapping each item to a bin ID, with IDs numbered consecutively from 0. Genes
are whole bins rather than individual items, so that offspring inherit well-filled bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1

# Crossover and mutation change a few bins at a time, since most bins of a good packing are full.
_INJECTED_BINS = 8
_DISSOLVED_BINS = 24

# Maximum relative noise applied to item sizes when sorting them for a randomized initial packing.
_INITIAL_POPULATION_JITTER = 0.05


@dataclass(frozen=True)
class Island:
    """The item sizes, bin capacity and random number generator used to evolve one population."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized variants of it.

        Including the plain best-fit decreasing packing guarantees that the result is never worse.
        """
        empty = np.full(len(self.sizes), _UNPLACED)
        jitters = [0.0] + [_INITIAL_POPULATION_JITTER] * (population_size - 1)
        return [self.best_fit(empty, jitter) for jitter in jitters]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the ``size`` fittest packings, best first."""
        min_bins = -(-int(self.sizes.sum()) // self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(by_cost)[:size]
            if costs[0][0] == min_bins:
                break
            receiver_rank, donor_rank = np.sort(
                self.random.integers(len(costs), size=2)
            )
            child = self.mutate(
                self.cross(by_cost[costs[receiver_rank]], by_cost[costs[donor_rank]])
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads. Lower is better.

        Ties favor uneven loads, because a nearly empty bin is easier to eliminate.
        """
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item size) of each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by injecting donor bins that are fuller than their items' receiver bins.

        Receiver bins containing those items are removed to avoid duplicates, and their remaining
        items are reinserted by best fit.
        """
        gains = np.bincount(
            donor, self.fills(donor)[donor] - self.fills(receiver)[receiver]
        )
        donor_bins = self.random.permutation(np.flatnonzero(gains > 0))[:_INJECTED_BINS]
        is_injected = np.isin(donor, donor_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty random bins, favoring underfilled ones, and repack their items by subset sum."""
        weights = np.sqrt(self.capacity - self.fills(packing)) + 0.1
        count = min(_DISSOLVED_BINS, len(weights))
        emptied = self.random.choice(
            len(weights), count, replace=False, p=weights / weights.sum()
        )
        unplaced = np.flatnonzero(np.isin(packing, emptied))
        unplaced = unplaced[np.argsort(-self.sizes[unplaced], kind="stable")]
        items = unplaced.tolist()
        sizes = self.sizes[unplaced].tolist()
        child, new_bin = packing.copy(), len(weights)
        while items:
            child[items.pop(0)] = new_bin
            for index in _solve_subset_sum(self.capacity - sizes.pop(0), sizes):
                child[items.pop(index)] = new_bin
                del sizes[index]
            new_bin += 1
        return _renumber_bins(child)

    def best_fit(self, partial_packing: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, largest first, to the bin where it fits most tightly."""
        packing = _renumber_bins(partial_packing)
        free_space = self.capacity - self.fills(packing)
        open_bins = np.flatnonzero(free_space)
        by_free_space = sorted(
            zip(free_space[open_bins].tolist(), open_bins.tolist(), strict=True)
        )
        unplaced = np.flatnonzero(packing == _UNPLACED)
        sort_keys = self.sizes[unplaced] * self.random.uniform(
            1 - jitter, 1 + jitter, len(unplaced)
        )
        unplaced = unplaced[np.argsort(-sort_keys, kind="stable")]
        assignments, bin_count = [], len(free_space)
        for size in self.sizes[unplaced].tolist():
            index = bisect_left(by_free_space, (size, 0))
            if index < len(by_free_space):
                available, bin_id = by_free_space.pop(index)
            else:
                available = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            assignments.append(bin_id)
            if available > size:
                insort(by_free_space, (available - size, bin_id))
        packing[unplaced] = assignments
        return packing


def _solve_subset_sum(target: int, sizes: list[int]) -> list[int]:
    """Return the indices, descending, of the subset with the largest sum at most ``target``."""
    # Bit s of reachable[n] is set if a subset of the first n sizes sums to s.
    reachable, mask = [1], (2 << target) - 1
    for size in sizes:
        if reachable[-1] >> target:
            break
        reachable.append((reachable[-1] | reachable[-1] << size) & mask)
    indices = []
    remaining = reachable.pop().bit_length() - 1
    while remaining:
        if not reachable.pop() >> remaining & 1:
            indices.append(len(reachable))
            remaining -= sizes[len(reachable)]
    return indices


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    in_use = np.bincount(packing + 1) > 0
    in_use[0] = False
    return (np.cumsum(in_use) - 1)[packing + 1]
