"""Plan data transfers between shards as a minimum-cost flow problem.

Bytes flow from the old shards to the new ones. Keeping a byte in place is free; moving it costs 1 and routes it
through a per-zone hub, so the network grows linearly rather than quadratically with the number of shards. Crossing
to another zone's hub costs 1 more. The optimal flow minimizes total bytes moved first, then cross-zone bytes.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise, product

Node = tuple[str, Hashable]

_SOURCE: Node = ("source", None)
_SINK: Node = ("sink", None)


class _FlowNetwork:
    """A flow network that tracks the residual capacity of each arc and its reverse."""

    def __init__(self) -> None:
        self.room: dict[Node, dict[Node, float]] = defaultdict(dict)
        self.cost: dict[tuple[Node, Node], int] = {}
        self.heads: dict[Node, list[Node]] = defaultdict(list)

    def add_arc(
        self, tail: Node, head: Node, capacity: float = math.inf, cost: int = 0
    ) -> None:
        self.room[tail][head], self.room[head][tail] = capacity, 0
        self.cost[tail, head], self.cost[head, tail] = cost, -cost
        self.heads[tail].append(head)

    def cheapest_path(self) -> list[Node]:
        """Return a minimum-cost augmenting path using Bellman-Ford, or an empty list if there is none."""
        distance = {_SOURCE: 0}
        predecessor = {}
        queue = deque([_SOURCE])
        while queue:
            tail = queue.popleft()
            for head, residual in self.room[tail].items():
                if residual and distance[tail] + self.cost[tail, head] < distance.get(
                    head, math.inf
                ):
                    distance[head], predecessor[head] = (
                        distance[tail] + self.cost[tail, head],
                        tail,
                    )
                    queue.append(head)
        path = [_SINK] if _SINK in predecessor else []
        while path and path[0] != _SOURCE:
            path.insert(0, predecessor[path[0]])
        return path

    def used_path(self) -> list[Node]:
        """Return a source-to-sink path with positive flow, or an empty list if there is none."""
        path = [_SOURCE]
        while head := next(
            (head for head in self.heads[path[-1]] if self.room[head][path[-1]]), None
        ):
            path.append(head)
        return path if path[-1] == _SINK else []

    def fill(self, path: list[Node]) -> int:
        """Augment the flow along a path by its bottleneck capacity and return that amount."""
        bottleneck = min(self.room[tail][head] for tail, head in pairwise(path))
        for tail, head in pairwise(path):
            self.room[tail][head] -= bottleneck
            self.room[head][tail] += bottleneck
        return bottleneck


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes to move, keyed by (old shard, new shard). Shards missing from ``zones`` share a default zone."""
    if min(capacities, default=0) < 0 or sum(capacities) < sum(sizes.values()):
        raise ValueError("the new shards cannot hold the data")
    zones, network = zones or {}, _FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add_arc(_SOURCE, ("old", shard), size)
        network.add_arc(("old", shard), ("leaving", zones.get(shard)), cost=1)
    for shard, capacity in enumerate(capacities):
        network.add_arc(("old", shard), ("new", shard))
        network.add_arc(("arriving", zones.get(shard)), ("new", shard))
        network.add_arc(("new", shard), _SINK, capacity)
    for source_zone, target_zone in product(
        dict.fromkeys([None, *zones.values()]), repeat=2
    ):
        network.add_arc(
            ("leaving", source_zone),
            ("arriving", target_zone),
            cost=int(source_zone != target_zone),
        )

    while path := network.cheapest_path():
        network.fill(path)
    transfers: Counter = Counter()
    while path := network.used_path():
        transfers[path[1][1], path[-2][1]] += network.fill(path[::-1])
    return {
        (old, new): n_bytes for (old, new), n_bytes in transfers.items() if old != new
    }
