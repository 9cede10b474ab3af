"""Bidirectional Dijkstra over a lattice of (position, state) nodes."""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

Node = tuple[int, int]


class Transition(NamedTuple):
    """An edge between two states. It leads to the next position if `advances` is set; otherwise its cost must be positive.

    The outgoing edges of a node must have distinct letters.
    """

    letter: str
    source: int
    target: int
    cost: int
    advances: bool = True


def find_shortest_path(
    layers: Sequence[Collection[Transition]],
    entry_state: int,
    exit_states: Collection[int],
) -> list[Transition] | None:
    """Return the minimum-cost path from `entry_state` at the first position to any of `exit_states` at the last, or None.

    `layers` holds the outgoing edges at each position. Ties are broken by choosing the path whose
    letters are lexicographically smallest.
    """

    def outgoing_edges(position: int, state: int) -> Iterator[tuple[Transition, Node]]:
        return (
            (edge, (position + edge.advances, edge.target))
            for edge in layers[position]
            if edge.source == state
        )

    def incoming_edges(position: int, state: int) -> Iterator[tuple[Transition, Node]]:
        for start in range(max(position - 1, 0), position + 1):
            edges = (
                edge
                for edge in layers[start]
                if edge.target == state and start + edge.advances == position
            )
            yield from ((edge, (start, edge.source)) for edge in edges)

    origin = (0, entry_state)
    goals = [(len(layers) - 1, state) for state in exit_states]
    forward = _Frontier([origin], outgoing_edges)
    reverse = _Frontier(goals, incoming_edges)
    best_cost = 0 if origin in goals else math.inf
    # Continue while the two frontiers can still tie the best cost, so that every optimal meeting node is found.
    while (
        forward.heap and reverse.heap and forward.radius + reverse.radius <= best_cost
    ):
        active, opposite = sorted(
            (forward, reverse),
            key=lambda frontier: (frontier.radius, len(frontier.costs)),
        )
        for node in active.settle_next():
            best_cost = min(
                best_cost, active.costs[node] + opposite.costs.get(node, math.inf)
            )
    if best_cost == math.inf:
        return None
    meeting_nodes = [
        node
        for node, cost in forward.costs.items()
        if cost + reverse.costs.get(node, math.inf) == best_cost
    ]
    forward_edges = (
        (predecessor, edge, node)
        for node, edge, predecessor in forward.ways_back(meeting_nodes)
    )
    return _find_lexicographic_min_path(
        origin, [*forward_edges, *reverse.ways_back(meeting_nodes)]
    )


class _Frontier:
    """Search state for one direction: the heap, the best known costs, and each node's minimum-cost predecessors."""

    def __init__(
        self,
        origins: Iterable[Node],
        neighbours: Callable[[int, int], Iterator[tuple[Transition, Node]]],
    ):
        self.costs = dict.fromkeys(origins, 0)
        self.heap = sorted((0, node) for node in self.costs)
        self._neighbours = neighbours
        self._reached_from: dict[Node, list[tuple[Transition, Node]]] = {}

    @property
    def radius(self) -> int:
        """The minimum cost in the heap. Every node with a lower cost is settled."""
        return self.heap[0][0]

    def settle_next(self) -> Iterator[Node]:
        """Pop the lowest-cost node, relax its edges, and yield the neighbours whose cost decreased."""
        cost, node = heapq.heappop(self.heap)
        for edge, neighbour in (
            self._neighbours(*node) if cost == self.costs[node] else ()
        ):
            known_cost = self.costs.get(neighbour, math.inf)
            if cost + edge.cost < known_cost:
                self.costs[neighbour], self._reached_from[neighbour] = (
                    cost + edge.cost,
                    [(edge, node)],
                )
                heapq.heappush(self.heap, (cost + edge.cost, neighbour))
                yield neighbour
            elif cost + edge.cost == known_cost:
                self._reached_from[neighbour].append((edge, node))

    def ways_back(
        self, nodes: Collection[Node]
    ) -> Iterator[tuple[Node, Transition, Node]]:
        """Backtrack from `nodes` to this frontier's origins, yielding each shortest-path edge once."""
        visited, stack = set(nodes), list(nodes)
        while stack:
            node = stack.pop()
            for edge, predecessor in self._reached_from.get(node, ()):
                yield node, edge, predecessor
                if predecessor not in visited:
                    visited.add(predecessor)
                    stack.append(predecessor)


def _find_lexicographic_min_path(
    origin: Node, edges: Iterable[tuple[Node, Transition, Node]]
) -> list[Transition]:
    """Return the lexicographically smallest path from `origin` through the given shortest-path edges.

    There may be exponentially many paths, so the result is built greedily instead of by enumerating them.
    """
    adjacency = defaultdict(list)
    for start, edge, end in edges:
        adjacency[start].append((edge, end))
    path, node = [], origin
    while node in adjacency:
        edge, node = min(adjacency[node])
        path.append(edge)
    return path
