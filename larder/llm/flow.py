"""Min-cost flow solver for source mixing: allocates tokens from document pools to each source's quota."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_PASS = 8


def route_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], passes: int
) -> dict[Pattern, Counter]:
    """Return the number of tokens each membership pattern allocates to each of its sources.

    Edges run from a start node to the patterns, from each pattern to its sources, and from each source to the sink,
    with its quota as capacity. A pattern supplies its tokens up to ``passes`` times, in steps of an eighth of a pass.
    Each step costs more per token than the previous one, making the cost of repetition convex. All other edges have
    zero cost, so the cheapest augmenting path always starts at the lowest unsaturated step. The result is a
    min-cost maximum flow for any increasing step costs.
    """
    network = _FlowNetwork(quotas)
    for step in range(passes * STEPS_PER_PASS):
        for pattern, size in sizes.items():
            supply = size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            while supply and (sent := network.augment(pattern, supply)):
                supply -= sent
    return {
        pattern: +Counter(
            {source: network.inflow[source][pattern] for source in pattern}
        )
        for pattern in sizes
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = Counter(quotas)
        self.inflow: dict[Source, Counter] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def augment(self, pattern: Pattern, supply: int) -> int:
        """Push up to ``supply`` tokens along one augmenting path, rerouting flow away from saturated sources."""
        paths = {source: [] for source in pattern if source not in self._dead_ends}
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return self._send(pattern, paths[source], source, supply)
            for supplier in +self.inflow[source]:
                for neighbour in supplier:
                    if neighbour not in paths and neighbour not in self._dead_ends:
                        paths[neighbour] = [
                            *paths[source],
                            (source, supplier, neighbour),
                        ]
                        queue.append(neighbour)
        self._dead_ends.update(paths)
        return 0

    def _send(
        self,
        pattern: Pattern,
        path: list[tuple[Source, Pattern, Source]],
        end: Source,
        supply: int,
    ) -> int:
        amount = min(
            supply,
            self.unmet[end],
            *(self.inflow[from_source][supplier] for from_source, supplier, _ in path),
        )
        self.inflow[path[0][0] if path else end][pattern] += amount
        for from_source, supplier, to_source in path:
            self.inflow[from_source][supplier] -= amount
            self.inflow[to_source][supplier] += amount
        self.unmet[end] -= amount
        return amount
