"""Minimum-cost flow solver for networks with a few nodes and edges per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Edge:
    head: Hashable
    room: int
    cost: int
    reverse: "Edge" = field(default=None, repr=False)

    @property
    def flow(self) -> int:
        return self.reverse.room


class FlowNetwork:
    """A directed flow network with integer capacities and non-negative costs."""

    def __init__(self):
        self._edges: dict[Hashable, list[Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Edge:
        edge = Edge(head, capacity, cost)
        edge.reverse = Edge(tail, 0, -cost, edge)
        self._edges[tail].append(edge)
        self._edges[head].append(edge.reverse)
        return edge

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths.

        Each phase saturates all paths of minimum cost and length, so only a few phases are needed.
        """
        while sink in (distances := self._distances(source)):
            admissible_edges = {
                node: [
                    e
                    for e in self._edges[node]
                    if distances.get(e.head) == (c + e.cost, n + 1)
                ]
                for node, (c, n) in distances.items()
            }
            while path := _find_augmenting_path(admissible_edges, source, sink):
                bottleneck = min(edge.room for edge in path)
                for edge in path:
                    edge.room -= bottleneck
                    edge.reverse.room += bottleneck

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, edge count) to each node reachable in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, (cost, length) = queue.popleft()
            for edge in self._edges[node] if distances[node] == (cost, length) else ():
                new_distance = cost + edge.cost, length + 1
                if edge.room and new_distance < distances.get(edge.head, (math.inf,)):
                    distances[edge.head] = new_distance
                    queue.append((edge.head, new_distance))
        return distances


def _find_augmenting_path(
    admissible_edges: dict[Hashable, list[Edge]], source: Hashable, sink: Hashable
) -> list[Edge]:
    """Find an augmenting path, pruning saturated edges and dead ends from `admissible_edges`."""
    path: list[Edge] = []
    while (node := path[-1].head if path else source) != sink:
        edges = admissible_edges[node]
        while edges and not (
            edges[-1].room
            and (edges[-1].head == sink or admissible_edges[edges[-1].head])
        ):
            edges.pop()
        if edges:
            path.append(edges[-1])
        elif path:
            path.pop()
        else:
            break
    return path
