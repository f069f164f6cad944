"""Grouping genetic algorithm for bin packing: evolves a single island between migrations.

Each gene is a whole bin, so offspring inherit groups of items that pack well together.
"""

import random
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Fractions of a packing's bins that crossover and mutation change. Large changes help most while
# the packing is still poor, and small ones fine-tune the last few bins.
_CROSSOVER_FRACTION = 1 / 64
_MUTATION_FRACTIONS = (0, 1 / 16, 1 / 4)
_MIN_CROSSOVER_BINS = 8
_MIN_MUTATION_BINS = 24


class Bin(NamedTuple):
    room: int
    items: tuple[int, ...]


# Bins are kept sorted by remaining capacity, fullest first.
Packing = list[Bin]


def _count_full_bins(packing: Packing) -> int:
    return bisect_left(packing, (1,))


def cost(packing: Packing) -> tuple[int, int]:
    """Return a sort key that prefers fewer bins, then free space concentrated in few bins."""
    return len(packing), -sum(
        slack * slack for slack, _ in packing[_count_full_bins(packing) :]
    )


class Island:
    """Evolve packings for items of the given sizes. Results are deterministic for a given seed."""

    def __init__(self, sizes: Sequence[int], capacity: int, seed: str):
        self._sizes, self._capacity = sizes, capacity
        self._random = random.Random(seed)

    def packing_of(self, bins: Iterable[Sequence[int]]) -> Packing:
        size_of = self._sizes.__getitem__
        return sorted(
            Bin(self._capacity - sum(map(size_of, items)), tuple(items))
            for items in bins
        )

    def best_fit(self, packing: Packing, items: Iterable[int]) -> Packing:
        """Add items to a packing in place using best-fit decreasing."""
        for item in sorted(items, key=self._sizes.__getitem__, reverse=True):
            size = self._sizes[item]
            idx = bisect_left(packing, (size,))
            slack, bin_items = (
                packing.pop(idx) if idx < len(packing) else (self._capacity, ())
            )
            insort(packing, Bin(slack - size, (*bin_items, item)))
        return packing

    def _full_bins(self, items: Iterable[int]) -> tuple[Packing, list[int]]:
        """Return bins filled exactly by two or three of the items, and the remaining items."""
        by_size = defaultdict(list)
        for item in items:
            by_size[self._sizes[item]].append(item)
        size_counts = np.zeros(self._capacity + 1, int)
        size_counts[list(by_size)] = [len(group) for group in by_size.values()]

        def pop_item(size: int) -> int:
            size_counts[size] -= 1
            return by_size[size].pop()

        full_bins, remaining = [], []
        for size in sorted(by_size, reverse=True):
            slack = self._capacity - size
            while by_size[size]:
                item = pop_item(size)
                if by_size[slack]:
                    full_bins.append(Bin(0, (item, pop_item(slack))))
                    continue
                splits = np.arange(1, (slack + 1) // 2)
                splits = splits[size_counts[splits] * size_counts[slack - splits] > 0]
                if len(splits):
                    # Small items are scarce, so prefer near-even splits of the remaining capacity.
                    split = int(splits[-self._random.randint(1, min(len(splits), 3))])
                    full_bins.append(
                        Bin(0, (item, pop_item(slack - split), pop_item(split)))
                    )
                else:
                    remaining.append(item)
        return full_bins, remaining

    def _refill(self, packing: Packing, items: Iterable[int]) -> Packing:
        full_bins, remaining = self._full_bins(items)
        for bin_ in full_bins:
            insort(packing, bin_)
        return self.best_fit(packing, remaining)

    def founders(self, n: int) -> list[Packing]:
        """Return an initial population of the best-fit baseline and randomized variants of it.

        Including the baseline ensures the result is never worse than best fit. The variants keep
        bins holding an item larger than half the capacity and repack all other items.
        """
        baseline = self.best_fit([], range(len(self._sizes)))
        fixed_bins, free_items = [], []
        for bin_ in baseline:
            if 2 * self._sizes[bin_.items[0]] > self._capacity:
                fixed_bins.append(bin_)
            else:
                free_items += bin_.items
        return [
            baseline,
            *(self._refill(list(fixed_bins), free_items) for _ in range(n - 1)),
        ]

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins that contain items from the receiver's non-full bins.

        Receiver bins that overlap the injected bins are removed, and the displaced items are
        reinserted by best fit.
        """
        loose_items = {
            item
            for _, items in receiver[_count_full_bins(receiver) :]
            for item in items
        }
        well_filled = donor[: max(_count_full_bins(donor), len(donor) // 2)]
        candidates = [
            bin_ for bin_ in well_filled if not loose_items.isdisjoint(bin_.items)
        ]
        n_injected = max(_MIN_CROSSOVER_BINS, int(_CROSSOVER_FRACTION * len(donor)))
        injected = self._random.sample(candidates, min(len(candidates), n_injected))
        injected_items = {item for _, items in injected for item in items}
        child, displaced = [], []
        for bin_ in receiver:
            if injected_items.isdisjoint(bin_.items):
                child.append(bin_)
            else:
                displaced += [item for item in bin_.items if item not in injected_items]
        for bin_ in injected:
            insort(child, bin_)
        return self.best_fit(child, displaced)

    def mutate(self, packing: Packing) -> Packing:
        """Repack a random sample of non-full bins together with a sample of the remaining bins.

        Exact-filling bins around the largest items can exhaust the small items, so a random
        fraction of the largest is deferred to the best-fit pass.
        """
        child, freed = list(packing), []
        n_bins = max(
            _MIN_MUTATION_BINS,
            int(self._random.choice(_MUTATION_FRACTIONS) * len(child)),
        )
        for start in (_count_full_bins(packing), 0):
            for _ in range(min(n_bins, len(child) - start)):
                freed += child.pop(self._random.randrange(start, len(child))).items
        freed.sort(key=self._sizes.__getitem__)
        cutoff = int(len(freed) * min(self._random.uniform(0.5, 1.15), 1))
        full_bins, remaining = self._full_bins(freed[:cutoff])
        return self.best_fit(sorted(child + full_bins), remaining + freed[cutoff:])

    def evolve(
        self, population: Sequence[Packing], generations: int, size: int
    ) -> list[Packing]:
        """Evolve for up to ``generations`` and return the top ``size`` packings, best first."""
        lower_bound = -(-sum(self._sizes) // self._capacity)
        # Deduplicate by cost so that the population does not fill up with copies.
        by_cost = {cost(packing): packing for packing in population}
        for _ in range(generations):
            if min(by_cost)[0] == lower_bound:
                break
            parent_costs = sorted(
                self._random.sample(sorted(by_cost), min(2, len(by_cost)))
            )
            receiver = by_cost[parent_costs[0]]
            donor = by_cost[parent_costs[-1]]
            for child in (self.crossover(receiver, donor), self.mutate(receiver)):
                by_cost[cost(child)] = child
            by_cost = {key: by_cost[key] for key in sorted(by_cost)[:size]}
        return [by_cost[key] for key in sorted(by_cost)[:size]]
