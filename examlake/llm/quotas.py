"""Allocate a budget across sources, and assign words from overlapping sources to their quotas.

Both steps operate on totals per source or membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import pairwise

Source = Hashable
SourcePattern = tuple[Source, ...]

# Number of times the per-word cost increases during each epoch over a pattern.
STEPS_PER_EPOCH = 8


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Return each source's weighted share of the budget, capped at ``max_epochs`` times its size.

    Any excess over a cap is redistributed by weight among the sources with remaining capacity.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget_left * active_weights[source] / weight_left,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        budget_left = budget_left - target
        weight_left = weight_left - active_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each of its sources, using min-cost max-flow.

    A pattern supplies up to ``max_epochs`` times its size through parallel arcs of increasing
    cost, which puts a convex penalty on repeating text. All other arcs have zero cost. The
    shortest augmenting path therefore always starts with the cheapest supply arc that can still
    reach an unmet quota, so the arcs can simply be saturated in cost order.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH - supplied[pattern]
            while capacity and (flow := network.augment(pattern, capacity)):
                capacity -= flow
                supplied[pattern] += flow
    return {
        pattern: {
            source: words
            for source in pattern
            if (words := network.inflow[source].get(pattern))
        }
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual flow network linking patterns, sources and their quotas."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.unmet = defaultdict(int, quotas)
        self.inflow: dict[Source, dict[SourcePattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._closed: set[Source] = set()

    def augment(self, pattern: SourcePattern, capacity: int) -> int:
        """Push up to ``capacity`` along one augmenting path and return the flow pushed."""
        path = self._find_path(pattern)
        if not path:
            return 0
        back_arcs = [
            (supplier, source) for (_, source), (supplier, _) in pairwise(path)
        ]
        last_source = path[-1][1]
        flow = min(
            capacity,
            self.unmet[last_source],
            *(self.inflow[v][u] for u, v in back_arcs),
        )
        for supplier, source in path:
            self.inflow[source][supplier] += flow
        for supplier, source in back_arcs:
            self.inflow[source][supplier] -= flow
        self.unmet[last_source] -= flow
        return flow

    def _find_path(self, pattern: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path to an unmet quota using breadth-first search.

        Each arc displaces another pattern's flow, which is rerouted along the next arc.
        """
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self._closed
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return paths[source]
            for supplier, flow in self.inflow[source].items():
                for neighbor in supplier if flow else ():
                    if neighbor not in paths and neighbor not in self._closed:
                        paths[neighbor] = [*paths[source], (supplier, neighbor)]
                        queue.append(neighbor)
        # Prune the visited sources: no later augmentation can connect them to an unmet quota.
        self._closed.update(paths)
        return []
