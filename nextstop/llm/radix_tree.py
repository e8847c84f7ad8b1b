"""An adaptive radix tree (Leis, Kemper and Neumann, 2013).

The tree branches on one byte at a time. A node starts as a leaf and grows to hold 4, 16, 48 and
then 256 children as it fills. Path compression stores non-branching bytes in the child's `path`,
whose first byte is the label of the edge from its parent.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Node:
    """A leaf node, and the base class for inner nodes. `value` belongs to the key ending here."""

    __slots__ = ("path", "value", "labels", "slots")
    capacity = 0

    def __init__(self, path: bytes, value: Any = None) -> None:
        self.path, self.value = path, value
        self.labels, self.slots = self.blank()

    def blank(self) -> tuple[bytearray | None, list[Node | None] | tuple]:
        return None, ()

    def find(self, byte: int) -> Node | None:
        return None

    def is_full(self) -> bool:
        return len(self.slots) == self.capacity

    def children(self) -> list[Node]:
        """Return the children in ascending order of their first byte."""
        return list(self.slots)

    def grown(self) -> Node:
        larger_node = NODE_TYPES[NODE_TYPES.index(type(self)) + 1](
            self.path, self.value
        )
        for child in self.children():
            larger_node.put(child)
        return larger_node


class Node4(Node):
    """A node with parallel arrays of sorted labels and children, using linear search."""

    __slots__ = ()
    capacity = 4

    def blank(self) -> tuple[bytearray, list[Node]]:
        return bytearray(), []

    def find(self, byte: int) -> Node | None:
        idx = self.labels.find(byte)
        return self.slots[idx] if idx >= 0 else None

    def put(self, child: Node) -> None:
        """Insert a child, replacing any existing child with the same first byte."""
        idx = bisect_left(self.labels, child.path[0])
        target_slice = slice(idx, idx + (self.find(child.path[0]) is not None))
        self.labels[target_slice], self.slots[target_slice] = child.path[:1], [child]


class Node16(Node4):
    """A node with the same layout as `Node4`, using binary search."""

    __slots__ = ()
    capacity = 16

    def find(self, byte: int) -> Node | None:
        idx = bisect_left(self.labels, byte)
        return self.slots[idx] if byte in self.labels[idx : idx + 1] else None


class Node48(Node):
    """A node with a 256-entry index from byte to 1-based child slot, where 0 means no child."""

    __slots__ = ()
    capacity = 48

    def blank(self) -> tuple[bytearray, list[Node]]:
        return bytearray(256), []

    def find(self, byte: int) -> Node | None:
        return self.slots[self.labels[byte] - 1] if self.labels[byte] else None

    def put(self, child: Node) -> None:
        slot_no = self.labels[child.path[0]] = (
            self.labels[child.path[0]] or len(self.slots) + 1
        )
        self.slots[slot_no - 1 : slot_no] = [child]

    def children(self) -> list[Node]:
        return [self.slots[slot_no - 1] for slot_no in self.labels if slot_no]


class Node256(Node):
    """A node whose child slots are indexed directly by byte value."""

    __slots__ = ()
    capacity = 256

    def blank(self) -> tuple[None, list[Node | None]]:
        return None, [None] * 256

    def find(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, child: Node) -> None:
        self.slots[child.path[0]] = child

    def is_full(self) -> bool:
        return False

    def children(self) -> list[Node]:
        return list(filter(None, self.slots))


NODE_TYPES = (Node, Node4, Node16, Node48, Node256)


class RadixTree:
    """A map from byte strings to values. A key may be a prefix of another key."""

    def __init__(self) -> None:
        self.root = Node256(b"")

    def insert(self, key: bytes, value: Any) -> None:
        parent, node, depth = None, self.root, 0
        while True:
            if not key.startswith(node.path, depth):
                prefix_len = _common_prefix_length(node.path, key[depth:])
                suffix_node = node
                node = Node4(node.path[:prefix_len])
                parent.put(node)
                suffix_node.path = suffix_node.path[prefix_len:]
                node.put(suffix_node)
            depth += len(node.path)
            if depth == len(key):
                node.value = value
                return
            child = node.find(key[depth])
            if child is None:
                if node.is_full():
                    parent.put(node := node.grown())
                node.put(Node(key[depth:], value))
                return
            parent, node = node, child

    def bottom_up(self) -> Iterator[tuple[Node, Node, int]]:
        """Yield (node, parent, byte offset of the node's path) in post-order, excluding the root."""
        stack = [(child, self.root, 0, False) for child in self.root.children()]
        while stack:
            node, parent, depth, visited = stack.pop()
            if visited:
                yield node, parent, depth
            else:
                stack.append((node, parent, depth, True))
                child_depth = depth + len(node.path)
                stack += [
                    (child, node, child_depth, False) for child in node.children()
                ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_len = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_len], "big") ^ int.from_bytes(
        right[:min_len], "big"
    )
    return min_len - (diff_bits.bit_length() + 7) // 8
