"""BK-tree over 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations


class BKTree:
    """Every child hangs on its parent by its integer distance to it.

    Everything within ``radius`` of a query lies under edges whose distance differs from the
    query's distance to the parent by at most ``radius``, so a search follows only those edges.
    """

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All stored values at most ``radius`` bits away from ``value``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = (value ^ stored).bit_count()
            if distance <= radius:
                found.append(stored)
            if len(children) > 2 * radius + 1:
                for edge in range(distance - radius, distance + radius + 1):
                    if edge in children:
                        open_nodes.append(children[edge])
            else:
                open_nodes.extend(c for edge, c in children.items() if abs(edge - distance) <= radius)
        return found


def linked_pairs(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values connected by steps of at most ``radius`` bits.

    One tree is built while it is searched.  Of the links found, a spanning forest is returned:
    fewer pairs than values, with the same connected groups as all links.
    """
    tree, parent, pairs = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        if value in parent:
            continue
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                pairs.append((value, other))
        tree.add(value)
    return pairs
