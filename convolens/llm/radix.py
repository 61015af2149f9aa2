"""An adaptive radix tree over byte keys: paths are compressed, and nodes grow with their children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class FewChildren:
    """Up to `room` children: their bytes in order, and the nodes beside them."""

    __slots__ = ("keys", "nodes", "room")

    def __init__(self, room: int = 4):
        self.keys, self.nodes, self.room = bytearray(), [], room

    def get(self, key: int) -> Node | None:
        at = self.keys.find(key)
        return None if at < 0 else self.nodes[at]

    def put(self, key: int, node: Node) -> FewChildren | IndexedChildren:
        at = bisect_left(self.keys, key)
        if at < len(self.keys) and self.keys[at] == key:
            self.nodes[at] = node
            return self
        if len(self.keys) == self.room:
            larger = FewChildren(16) if self.room < 16 else IndexedChildren()
            for old in zip(self.keys, self.nodes, strict=True):
                larger.put(*old)
            return larger.put(key, node)
        self.keys.insert(at, key)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.nodes, strict=True)


class IndexedChildren:
    """Up to 48 children in a list, and for each of the 256 bytes its place there."""

    __slots__ = ("nodes", "places")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, key: int) -> Node | None:
        place = self.places[key]
        return self.nodes[place - 1] if place else None

    def put(self, key: int, node: Node) -> IndexedChildren | AllChildren:
        place = self.places[key]
        if place:
            self.nodes[place - 1] = node
            return self
        if len(self.nodes) == 48:
            larger = AllChildren()
            for old in self:
                larger.put(*old)
            return larger.put(key, node)
        self.nodes.append(node)
        self.places[key] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((key, self.nodes[place - 1]) for key, place in enumerate(self.places) if place)


class AllChildren:
    """One slot for each byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, key: int) -> Node | None:
        return self.nodes[key]

    def put(self, key: int, node: Node) -> AllChildren:
        self.nodes[key] = node
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((key, node) for key, node in enumerate(self.nodes) if node)


class Node:
    """The bytes that lead here from its parent (the first is the parent's key for it), what ends here, and its children."""

    __slots__ = ("children", "ends", "path")

    def __init__(self, path: bytes):
        self.path = path
        self.ends: list[int] = []
        self.children: FewChildren | IndexedChildren | AllChildren = FewChildren()


def shared_length(one: bytes, other: bytes) -> int:
    """Number of leading bytes that both have."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Byte keys, each with the values put under it in order."""

    def __init__(self):
        self.root = Node(b"")

    def put(self, key: bytes, value: int) -> None:
        node, parent = self.root, None
        while True:
            shared = shared_length(node.path, key)
            if shared < len(node.path):
                # The key leaves the path: a new node takes its upper part. The root's is empty, so there is a parent.
                upper = Node(node.path[:shared])
                node.path = node.path[shared:]
                upper.children = upper.children.put(node.path[0], node)
                parent.children = parent.children.put(upper.path[0], upper)
                node = upper
            key = key[shared:]
            if not key:
                node.ends.append(value)
                return
            child = node.children.get(key[0])
            if child is None:
                child = Node(key)
                node.children = node.children.put(key[0], child)
                child.ends.append(value)
                return
            node, parent = child, node
