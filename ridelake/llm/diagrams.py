"""Count-weighted decision diagrams over sets of failed filters.

A diagram asks one filter a level. Each node has a branch for what passes
and one for what fails, and weighs what the documents below it weigh; its
leaves are the weights of single failure masks. Equal branches are one
node. Two neighbouring filters swap places by rebuilding only the nodes of
their two levels, so that all orders of the filters can be read from one
diagram, a swap apart.
"""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """Weights of the documents below a node, with its two branches; a leaf has none."""

    __slots__ = ("weight", "passed", "failed")

    def __init__(self, weight: tuple[int, ...], passed: Node | None = None, failed: Node | None = None):
        self.weight, self.passed, self.failed = weight, passed, failed


class Diagram:
    """A diagram of ``filters`` from weights by failure mask (bit i: filter i fails)."""

    def __init__(self, weights: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self.levels: list[dict[tuple[int, int], Node]] = [{} for _ in range(filters)]
        nothing = (0,) * len(next(iter(weights.values())))
        leaves: dict[tuple[int, ...], Node] = {}

        def build(level: int, mask: int) -> Node:
            if level == filters:
                weight = weights.get(mask, nothing)
                return leaves.setdefault(weight, Node(weight))
            return self._node(self.levels[level], build(level + 1, mask), build(level + 1, mask | 1 << level))
        self.top = build(0, 0)

    @staticmethod
    def _node(level: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in level:
            level[key] = Node(tuple(map(sum, zip(passed.weight, failed.weight))), passed, failed)
        return level[key]

    def swap(self, level: int) -> None:
        """Let the filters of ``level`` and the next one change places."""
        below: dict[tuple[int, int], Node] = {}
        upper = list(self.levels[level].values())
        for node in upper:
            one, other = node.passed, node.failed
            node.passed = self._node(below, one.passed, other.passed)
            node.failed = self._node(below, one.failed, other.failed)
        self.levels[level] = {(id(n.passed), id(n.failed)): n for n in upper}
        self.levels[level + 1] = below
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path that passes every filter: the filter, what it keeps and what it removes."""
        node = self.top
        for which in self.order:
            yield which, node.passed.weight, node.failed.weight
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that every order of ``n`` things comes up once."""
    if n < 2:
        return
    yield from reversed(range(n - 1))
    for turn, place in enumerate(adjacent_swaps(n - 1)):
        # The last thing walks through the order of the others, which move on while it stands at an end.
        yield place + 1 - turn % 2
        yield from range(n - 1) if turn % 2 == 0 else reversed(range(n - 1))
